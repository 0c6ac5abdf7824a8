"""Normalisation of manually entered text. All string transformations preserve nulls."""

import unicodedata
from collections.abc import Callable
from functools import cache, wraps

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\u2028\u2029\u202f\u205f\u3000"
)
# ASCII replacements for letters and spaces that do not decompose into a base character and an accent.
CHAR_REPLACEMENTS = {"ß": "ss", "æ": "ae", "Æ": "AE", "ø": "o", "Ø": "O", "\xa0": " "}
# Missing-value marker used in staff sheets and exports.
PLACEHOLDER = "-"

_LATIN_LETTERS = map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)])
_SINGLE_CHAR_REPLACEMENTS = {
    old: new for old, new in CHAR_REPLACEMENTS.items() if len(new) == 1
}
_UNACCENT_MAP = _SINGLE_CHAR_REPLACEMENTS | {
    letter: _SINGLE_CHAR_REPLACEMENTS.get(parts[0], parts[0])
    for letter in _LATIN_LETTERS
    if len(parts := unicodedata.normalize("NFD", letter)) > 1
}
_COMBINING_ACCENTS = r"(?=[\x{300}-\x{36f}])(?<=\p{IsLatin})[\x{300}-\x{36f}]+"

# Fast path: most values are ASCII words, digits, or words followed by digits, which the built-in functions handle.
_WORDS_THEN_DIGITS = r"\A[A-Za-z ]*+[ -@]*+\z"


def once_per_name(
    build: Callable[[Column | str], Column],
) -> Callable[[Column | str], Column]:
    """Cache the expression built for each column name.

    Building an expression takes hundreds of JVM calls, and columns are immutable, so it is safe to reuse.
    """
    cached_build = cache(build)

    @wraps(build)
    def wrapper(value: Column | str) -> Column:
        return cached_build(value) if isinstance(value, str) else build(value)

    return wrapper


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, quoting it so that dots are literal. A Column is returned unchanged."""
    return (
        F.col("`" + value.replace("`", "``") + "`") if isinstance(value, str) else value
    )


def padded_pattern(pattern: str) -> str:
    """Anchor ``pattern`` to the whole string, allowing surrounding whitespace. This is cheaper than trimming."""
    padding = r"[\t-\r\x85\p{Z}]*+"
    return rf"\A{padding}(?:{pattern}){padding}\z"


def trim(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace, including tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def fold(text: Column | str) -> Column:
    """Strip precomposed and combining accents from Latin letters."""
    text = as_column(text)
    unaccented = F.translate(
        F.regexp_replace(text, _COMBINING_ACCENTS, ""),
        "".join(_UNACCENT_MAP),
        "".join(_UNACCENT_MAP.values()),
    )
    for char, replacement in CHAR_REPLACEMENTS.items():
        if len(replacement) > 1:
            unaccented = F.replace(unaccented, F.lit(char), F.lit(replacement))
    # Fast path: most values are ASCII, and comparing byte and character lengths is far cheaper than replacing.
    return F.when(F.octet_length(text) == F.length(text), text).otherwise(unaccented)


def title_case(text: Column | str) -> Column:
    """Capitalise each letter that follows a non-letter and lower the rest: ``Uno_Dos Y/O 3Er``."""
    # ``initcap`` only treats spaces as word boundaries, so split on all other boundaries first.
    segments = F.regexp_extract_all(text, F.lit(r"[\p{L} ]*+\P{L}*+"), 0)
    return F.array_join(F.transform(segments, lambda segment: F.initcap(segment)), "")


@once_per_name
def plain(text: Column | str) -> Column:
    """Trim whitespace and strip accents, preserving case."""
    return trim(fold(text))


@once_per_name
def tidy(text: Column | str) -> Column:
    """Trim, strip accents and title-case, so that variants of the same label compare equal."""
    is_simple = as_column(text).rlike(_WORDS_THEN_DIGITS)
    return F.when(is_simple, F.initcap(F.trim(text))).otherwise(title_case(plain(text)))


def column_name(header: Column | str, style: str = "snake") -> Column:
    """Normalise an export header to a trimmed, unaccented column name in ``snake``, ``lower`` or ``upper`` case."""
    name = plain(header)
    return {
        "snake": F.translate(F.lower(name), " ", "_"),
        "lower": F.lower(name),
        "upper": F.upper(name),
    }[style]


@once_per_name
def is_filled(text: Column | str) -> Column:
    """Check that the text is neither null nor blank."""
    return F.coalesce(~as_column(text).rlike(padded_pattern("")), F.lit(False))


@once_per_name
def is_present(key: Column | str) -> Column:
    """Check that the key is not null, blank or the missing-value placeholder."""
    return F.coalesce(
        ~as_column(key).rlike(padded_pattern(f"{PLACEHOLDER}?")), F.lit(False)
    )
