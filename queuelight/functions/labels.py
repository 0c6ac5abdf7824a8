"""Flag and label expressions with explicit null handling."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def is_in(value: Column, values: Sequence) -> Column:
    """Null-safe ``isin``. Null input returns false, so negating the result keeps null values."""
    return F.coalesce(value.isin(*values), F.lit(False)) if values else F.lit(False)


def contains_any(text: Column | str, keywords: Sequence[str]) -> Column:
    """Check whether the text contains any of the keywords, ignoring case. Never returns null."""
    has_match = F.lit(False)
    for keyword in keywords:
        has_match = has_match | F.lower(text).contains(keyword.lower())
    return F.coalesce(has_match, F.lit(False))


def recode(value: Column, labels: Mapping, default: object = None) -> Column:
    """Map a value to its label. Unmapped and null values get ``default``, which may be a column."""
    label_map = F.create_map(*(F.lit(item) for pair in labels.items() for item in pair))
    return F.coalesce(F.try_element_at(label_map, value), F.lit(default))


def bucket(value: Column, upper_bounds: Mapping[float, str], default: object) -> Column:
    """Return the label of the first upper bound >= the value, or ``default`` if there is none or the value is null."""
    return F.coalesce(
        *(F.when(value <= bound, label) for bound, label in upper_bounds.items()),
        F.lit(default)
    )
