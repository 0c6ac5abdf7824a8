"""Parsing of numbers and currency amounts from strings. Unparseable values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from queuelight.functions.text import once_per_name, trim

_NUMBER_PATTERN = r"\A[+-]?\d{1,15}(?:\.\d+)?\z"


def _numeric_text_or_null(text: Column | str) -> Column:
    """Return the trimmed text if it is a plain number, else null. A cast alone would accept ``1e3`` and ``NaN``."""
    text = trim(text)
    return F.when(text.rlike(_NUMBER_PATTERN), text)


@once_per_name
def number(text: Column | str) -> Column:
    return _numeric_text_or_null(text).cast("double")


@once_per_name
def whole_number(text: Column | str) -> Column:
    """Parse a number as a bigint, truncating toward zero."""
    return F.substring_index(_numeric_text_or_null(text), ".", 1).cast("bigint")


@once_per_name
def exact_number(text: Column | str) -> Column:
    """Parse a number as a decimal with enough spare precision to add two values without rounding."""
    return _numeric_text_or_null(text).cast("decimal(37,21)")


@once_per_name
def money(text: Column | str) -> Column:
    """Parse a currency amount formatted like ``$ 1.234,50`` as a decimal."""
    return exact_number(F.translate(text, ",$.", "."))


def round_to_cents(amount: Column) -> Column:
    """Round a decimal to two places using half-even rounding."""
    return F.bround(amount, 2).cast("decimal(18,2)")


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))
