"""Filter conditions for listings and subjects.

All filters handle arguments the same way: ``None`` elements are dropped, an empty filter matches
any value, and unknown names match nothing. Values are passed as literals, never interpolated into
SQL.
"""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from serialis.functions.text import WHITESPACE

FilterValues = Iterable[str | None] | str | None

QUARTILES = ("Q1", "Q2", "Q3", "Q4")


def normalize_filter_values(values: FilterValues) -> list[str]:
    """Return the sorted, distinct, non-null values; a bare string counts as one value."""
    if isinstance(values, str):
        return [values]
    return sorted({value for value in values or () if value is not None})


def _any_of(conditions: list[Column]) -> Column:
    return reduce(operator.or_, conditions) if conditions else F.lit(True)


def contains(field: str, phrase: str | None) -> Column:
    """Check whether the field contains the phrase as a literal substring, ignoring case."""
    return F.lower(field).contains((phrase or "").lower())


def matches_license(licenses: FilterValues) -> Column:
    """Check whether ``license`` contains any trimmed licence: ``CC BY`` matches ``CC BY-NC``."""
    return _any_of(
        [
            contains("license", name.strip(WHITESPACE))
            for name in normalize_filter_values(licenses)
        ]
    )


def matches_pattern(field: str, patterns: FilterValues) -> Column:
    """Check whether the entire field matches any of the LIKE patterns, ignoring case.

    ``%`` matches any sequence of characters and ``_`` a single character; backslashes are literal.
    """
    escaped_patterns = [
        pattern.lower().replace("\\", "\\\\")
        for pattern in normalize_filter_values(patterns)
    ]
    return _any_of([F.lower(field).like(pattern) for pattern in escaped_patterns])


def _matches_name(name_col: Column, names: list[str]) -> Column:
    return (
        F.lower(name_col).isin([name.lower() for name in names])
        if names
        else name_col.isNotNull()
    )


def in_areas(areas: FilterValues) -> Column:
    """Check whether the ``areas`` array contains any of the given names, ignoring case."""
    return F.exists(
        "areas", lambda area: _matches_name(area, normalize_filter_values(areas))
    )


def in_categories(categories: FilterValues, quartiles: FilterValues = None) -> Column:
    """Check whether any ``categories`` entry matches both the name and quartile filters.

    Names are case-insensitive. A null quartile passes every quartile filter, and passing any value
    other than Q1 to Q4 disables the quartile filter.
    """
    quartile_values = normalize_filter_values(quartiles)

    def matches_category(entry: Column) -> Column:
        name_matches = _matches_name(entry["id"], normalize_filter_values(categories))
        if quartile_values and set(quartile_values) <= set(QUARTILES):
            return name_matches & (
                entry["quartile"].isNull() | entry["quartile"].isin(quartile_values)
            )
        return name_matches

    return F.exists("categories", matches_category)
