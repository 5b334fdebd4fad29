"""Text helpers for whitespace and case normalization, null handling and delimited lists."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# The characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SEPARATOR = ", "

_TRIMMED_ITEM_PATTERN = r"(?U)[^,\s](?:[^,]*[^,\s])?"


def trim(text: ColumnOrName) -> Column:
    """Remove Unicode whitespace from both ends; Spark's built-in ``trim`` removes only spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def fold(text: ColumnOrName) -> Column:
    """Trim and lower-case the text for comparison."""
    return F.lower(trim(text))


def null_to_empty_string(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def null_to_empty_array(items: ColumnOrName) -> Column:
    """Replace null with an empty array."""
    return F.coalesce(items, F.array())


def is_yes(flag: ColumnOrName) -> Column:
    """Check whether the flag is ``yes``, ignoring case but without trimming; false for null."""
    return F.lower(flag).eqNullSafe("yes")


def is_yes_or_no(flag: ColumnOrName) -> Column:
    """Check whether the flag is ``yes`` or ``no``, ignoring case; never returns null."""
    return F.lower(null_to_empty_string(flag)).isin("yes", "no")


def join_list(items: ColumnOrName) -> Column:
    """Join the non-null items with ``", "``; a null or empty array yields an empty string."""
    return F.concat_ws(SEPARATOR, items)


def list_items(text: ColumnOrName) -> Column:
    """Parse a comma-separated list leniently, trimming items and dropping empty ones."""
    return F.regexp_extract_all(text, F.lit(_TRIMMED_ITEM_PATTERN), 0)


def list_pieces(text: ColumnOrName) -> Column:
    """Invert ``join_list``: split on ``", "`` and drop empty items, without trimming."""
    return F.array_remove(F.split(text, SEPARATOR), "")


def normalize_names(names: ColumnOrName) -> Column:
    """Lower-case and deduplicate names, dropping nulls; a null array yields an empty array."""
    return null_to_empty_array(
        F.array_distinct(F.array_compact(F.transform(names, F.lower)))
    )
