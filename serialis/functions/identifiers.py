"""Parsing, validation and join keys for ISSNs and id strings.

A journal is identified by its *id string*: its print and online ISSN joined by ``", "``. This is
the only field that directories and ranking services share, so all their join keys derive from it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from serialis.functions.text import SEPARATOR, ColumnOrName, join_list, list_items, trim

# Accepted id formats. Possessive quantifiers let arbitrarily long lists match without recursion,
# and \z is used because $ would accept a trailing newline.
ISSN = r"\d{4}-\d{3,4}X?"
ID_STRING_PATTERN = rf"\A{ISSN}(?:\s*,\s*{ISSN})*+\z"
CANONICAL_ID_STRING_PATTERN = rf"\A{ISSN}(?:, {ISSN})*+\z"
SINGLE_ISSN_PATTERN = rf"\A{ISSN}\z"
COMPLETE_ISSN_PATTERN = r"\A\d{4}-\d{3}[\dX]\z"
PLACEHOLDER_ISSN = "0000-0000"

# A complete ISSN whose hyphen may be missing or replaced by a space or another dash.
_LOOSE_ISSN_PATTERN = r"(?<!\d)(\d{4})[\p{Pd}\p{Zs}]?(\d{3}[\dX])(?!\d)"
_ISSN_PREFIX_PATTERN = r"\d{4}-\d{3}"
# Maximum number of ISSNs in a join key, which also caps the candidate keys per ISSN in a text.
_MAX_ISSNS_PER_RUN = 64
_ISSN_RUN_PATTERN = rf"{_ISSN_PREFIX_PATTERN}(?:\d?x?\s*,\s*{_ISSN_PREFIX_PATTERN}){{0,{_MAX_ISSNS_PER_RUN - 1}}}+"


def build_id_string(issn: ColumnOrName, eissn: ColumnOrName) -> Column:
    """Join the trimmed, non-empty ISSNs with ``", "``; return an empty string if there are none."""
    return join_list(F.array_remove(F.array(trim(issn), trim(eissn)), ""))


def is_journal_id(text: ColumnOrName) -> Column:
    """Check whether the text is a single ISSN or a comma-separated list of ISSNs."""
    return F.rlike(text, F.lit(ID_STRING_PATTERN))


def extract_issns(journal_ids: ColumnOrName) -> Column:
    """Return the distinct ISSNs in an id string."""
    return F.array_distinct(list_items(journal_ids))


def linkable_issns(values: ColumnOrName) -> Column:
    """Return the distinct complete ISSNs in an array, trimmed and upper-cased.

    The placeholder ISSN is excluded because many unrelated journals share it and would be linked.
    """
    normalized = F.transform(values, lambda value: F.upper(trim(value)))
    complete_issns = F.filter(
        normalized, lambda value: value.rlike(COMPLETE_ISSN_PATTERN)
    )
    return F.array_distinct(F.array_remove(complete_issns, PLACEHOLDER_ISSN))


def repair_id_string(journal_ids: ColumnOrName) -> Column:
    """Rebuild a malformed id string from its recognisable ISSNs; empty if there are none."""
    matches = F.regexp_extract_all(F.upper(journal_ids), F.lit(_LOOSE_ISSN_PATTERN), 0)
    return F.regexp_replace(join_list(matches), _LOOSE_ISSN_PATTERN, "$1-$2")


def candidates(journal_ids: ColumnOrName) -> Column:
    """Return lower-cased lookup keys in priority order: the full id string, then each part."""
    full_id = F.lower(journal_ids)
    return F.array_union(F.array(full_id), F.split(full_id, SEPARATOR))


def substring_join_key(candidate: ColumnOrName) -> Column:
    """Return the join key used to match a lower-cased id as a substring.

    The key is the id truncated after the prefix (first eight characters) of its last ISSN. Any text
    containing the id has this key among its ``candidate_join_keys``, which turns substring search
    into an equi-join. Ids with the same key differ only in their last two characters, so lists do
    not collide merely because they share frequent ISSNs.
    """
    return F.regexp_extract(candidate, _ISSN_RUN_PATTERN, 0)


def candidate_join_keys(text: ColumnOrName) -> Column:
    """Return every possible ``substring_join_key`` of an id contained in the lower-cased text."""

    def build_prefix_keys(issn_run: Column) -> Column:
        def truncate_at_issn(issn_position: Column) -> Column:
            before_hyphen = F.call_function(
                "substring_index", issn_run, F.lit("-"), issn_position
            )
            return F.left(issn_run, F.length(before_hyphen) + 4)

        issn_count = F.length(issn_run) - F.length(F.replace(issn_run, F.lit("-")))
        return F.transform(F.sequence(F.lit(1), issn_count), truncate_at_issn)

    issn_runs = F.regexp_extract_all(text, F.lit(f"(?=({_ISSN_RUN_PATTERN}))"), 1)
    return F.array_distinct(F.flatten(F.transform(issn_runs, build_prefix_keys)))


def join_key_contexts(text: ColumnOrName, join_key: ColumnOrName) -> Column:
    """Return the substrings of a lower-cased text that ids with the given join key can span.

    ``join_key`` is one of the text's ``candidate_join_keys``. Texts with equal contexts contain the
    same ids for that key.
    """
    context_pattern = F.concat(F.lit(r"(?<!\s)(?=(\s*"), join_key, F.lit(r"\d?x?\s*))"))
    contexts = F.sort_array(
        F.array_distinct(F.regexp_extract_all(text, context_pattern, 1))
    )
    may_be_truncated = F.regexp_count(join_key, F.lit("-")) == _MAX_ISSNS_PER_RUN
    return F.when(may_be_truncated, F.array(text)).otherwise(contexts)
