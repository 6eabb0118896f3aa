"""Column expressions for string and categorical data."""

from collections.abc import Collection, Mapping
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    lower,
    map_from_arrays,
    nullif,
    regexp_extract,
    regexp_replace,
    try_element_at,
    upper,
    when,
)

WHITESPACE_CHARS = " \t\r\n"


def normalize_case(text: Column, case: Literal["lower", "upper"]) -> Column:
    """Convert the text to lower or upper case. Whitespace is not trimmed, so padded codes still show up as invalid."""
    return {"lower": lower, "upper": upper}[case](text)


def extract_token(text: Column, pattern: str) -> Column:
    """Extract and trim capture group 1 of the first regex match; null if nothing is captured."""
    return btrim(
        nullif(regexp_extract(text, pattern, 1), lit("")), lit(WHITESPACE_CHARS)
    )


def replace_pattern(text: Column, pattern: str, replacement: str) -> Column:
    """Replace all regex matches. `.` also matches line breaks, and `$1` refers to capture group 1."""
    return regexp_replace(text, f"(?s){pattern}", replacement)


def translate(value: Column, mapping: Mapping) -> Column:
    """Look up the value in `mapping`, returning null if it is not a key."""
    if not mapping:
        return lit(None)
    return try_element_at(
        map_from_arrays(lit(list(mapping)), lit(list(mapping.values()))), value
    )


def recode(value: Column, groups: Mapping[str, Collection[str]]) -> Column:
    """Replace the value with the name of the group containing it, leaving ungrouped values unchanged.

    The value is evaluated twice, so compute an expensive expression as a separate column first.
    """
    group_by_member = {
        member: name for name, members in groups.items() for member in members
    }
    return coalesce(translate(value, group_by_member), value)


def is_present(text: Column) -> Column:
    """Return whether the text is neither null nor empty. The result is never null."""
    return text.isNotNull() & (text != "")


def null_outside_domain(value: Column, allowed: Collection) -> Column:
    """Return the value if it is in `allowed`, otherwise null."""
    return when(value.isin(*allowed), value)


def replace_sentinels(
    value: Column, sentinels: Collection, replacement: object
) -> Column:
    """Replace sentinel values that represent "unknown" with `replacement`."""
    return when(value.isin(*sentinels), replacement).otherwise(value)
