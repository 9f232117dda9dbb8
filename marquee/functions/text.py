"""Column expressions for parsing, tokenizing and formatting text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed from both ends of a field: the space and the ASCII control characters below it.
TRIM_CHARS = "".join(map(chr, range(0x21)))
INTEGER_PATTERN = r"^[\x00-\x20]*+[+-]?[0-9]++[\x00-\x20]*+\z"
DECIMAL_PATTERN = r"^[\x00-\x20]*+[+-]?[0-9]++(\.[0-9]++)?[\x00-\x20]*+\z"
SCIENTIFIC_PATTERN = (
    r"^[\x00-\x20]*+[+-]?[0-9]++(\.[0-9]++(E-?[0-9]++)?)?[\x00-\x20]*+\z"
)
SEARCH_TERM_PATTERN = r"[\p{L}\p{N}]+"
GENRE_WORD_PATTERN = r"[^|\s]+"


def unpadded(text: Column | str) -> Column:
    """Trim leading and trailing spaces and control characters."""
    return F.btrim(text, F.lit(TRIM_CHARS))


def parse_integer(text: Column) -> Column:
    """Parse an optionally padded and signed 64-bit integer; return null for invalid input."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column, exponents: bool = False) -> Column:
    """Parse an optionally padded and signed number like `4` or `4.5` (or `1.0E-4` if `exponents`); null if invalid."""
    return F.when(
        text.rlike(SCIENTIFIC_PATTERN if exponents else DECIMAL_PATTERN),
        text.try_cast("double"),
    )


def unquoted(text: Column) -> Column:
    """Unquote a CSV field by stripping its enclosing double quotes and unescaping the doubled quotes inside."""
    is_quoted = (F.length(text) >= 2) & text.startswith('"') & text.endswith('"')
    content = F.substring(text, 2, F.length(text) - 2)
    return F.when(is_quoted, F.replace(content, F.lit('""'), F.lit('"'))).otherwise(
        text
    )


def search_terms(text: Column | str) -> Column:
    """Tokenize text into lowercase alphanumeric terms, preserving order and duplicates."""
    return F.regexp_extract_all(F.lower(text), F.lit(SEARCH_TERM_PATTERN), 0)


def genre_words(genres: Column | str) -> Column:
    """Split a genres string into lowercase words; "Science Fiction" yields two and null yields an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(genres, F.lit(""))), F.lit(GENRE_WORD_PATTERN), 0
    )


def name_hash(name: Column | str) -> Column:
    """Compute Java's `String.hashCode`, which the site uses to derive new account ids."""
    code_units = F.regexp_extract_all(
        F.hex(F.encode(name, "UTF-16BE")), F.lit(".{4}"), 0
    )
    return F.aggregate(
        code_units,
        F.lit(0).cast("bigint"),
        lambda acc, code_unit: (acc * 31 + F.conv(code_unit, 16, 10).cast("bigint"))
        % 2**32,
        lambda acc: (acc + 2**31) % 2**32 - 2**31,
    )


def shortest_decimal(value: Column) -> Column:
    """Format a finite double as its shortest round-trip string, such as `4.0`, `4.25` or `1.0E-4`.

    Before Java 19, a plain cast emits extra digits for some very large and very small numbers, so
    those are formatted at increasing precision until the result round-trips.
    """
    candidates = F.transform(
        F.sequence(F.lit(1), F.lit(16)),
        lambda digits: F.printf(F.concat(F.lit("%."), digits, F.lit("E")), value),
    )
    shortest = F.get(F.filter(candidates, lambda text: text.cast("double") == value), 0)
    plain = value.cast("string")
    return F.when(
        plain.contains("E"), F.regexp_replace(shortest, r"E\+?(-?)0*", "E$1")
    ).otherwise(plain)
