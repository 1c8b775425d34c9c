"""Column expressions shared by every job. All are built-in Spark functions (no UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.isspace() treats as white space; blank text holds only these.
WHITESPACE = (
    "\\t\\n\\x0b\\x0c\\r\\x1c\\x1d\\x1e\\x1f\\x20\\x85\\xa0\\u1680"
    "\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
)
NOT_SPACE = f"[^{WHITESPACE}]"

# Leading numeric prefix of dirty text: optional space and sign, digits with an optional point
# (or a point then digits), optional exponent.
NUMERIC_PREFIX = r"^[\s]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_double() -> Column:
    return F.lit(None).cast("double")


def finite(c: str | Column) -> Column:
    """The value, with NaN and both infinities turned into null."""
    c = col_of(c)
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), null_double()).otherwise(c)


def z(c: str | Column) -> Column:
    """A missing measure is 0 and still counts: null and NaN become 0."""
    c = col_of(c)
    return F.coalesce(F.nanvl(c, null_double()), F.lit(0.0))


def positive(c: str | Column) -> Column:
    """Above 0. NaN is not positive (Spark orders NaN above every number)."""
    return F.nanvl(col_of(c), null_double()) > 0


def present(c: str | Column) -> Column:
    """Neither null nor empty text."""
    c = col_of(c)
    return c.isNotNull() & (c != F.lit(""))


def blank(c: str | Column) -> Column:
    """Null, or text made only of white space."""
    c = col_of(c)
    return c.isNull() | ~c.rlike(NOT_SPACE)


def strip_space(c: str | Column) -> Column:
    """Text with leading and trailing white space removed."""
    return F.regexp_replace(col_of(c), f"^[{WHITESPACE}]+|[{WHITESPACE}]+$", "")


def unknown_if_missing(c: str | Column) -> Column:
    """A null or empty group key becomes `Unknown`."""
    c = col_of(c)
    return F.when(present(c), c).otherwise(F.lit("Unknown"))


def parse_number(text: str | Column) -> Column:
    """Dirty text to a double by its leading numeric prefix: `12abc` is 12, `1,000` is 1,
    `$5`, `''` and `Infinity` are null. NaN and infinities never come out."""
    prefix = F.regexp_extract(col_of(text), NUMERIC_PREFIX, 1)
    return finite(prefix.try_cast("double"))


def money(c: str | Column, decimals: int = 0) -> Column:
    """`$` and the value (null or NaN as 0) rounded half away from zero, comma grouped.

    A negative reads `$-1,234`. Rounding happens before formatting because
    `format_number` alone rounds half to even.
    """
    r = F.round(z(c), decimals)
    r = F.when(r == 0, F.lit(0.0)).otherwise(r)
    return F.concat(F.lit("$"), F.format_number(r, decimals))


def iso_date(c: str | Column) -> Column:
    """`yyyy-MM-dd`, or empty text when missing."""
    return F.coalesce(F.date_format(col_of(c), "yyyy-MM-dd"), F.lit(""))


def iso_timestamp(c: str | Column) -> Column:
    """ISO-8601 in UTC ending in `Z`, with six fraction digits only when they are not all 0."""
    c = col_of(c)
    fraction = F.when(
        F.unix_micros(c) % 1_000_000 != 0, F.date_format(c, ".SSSSSS")
    ).otherwise(F.lit(""))
    return F.concat(F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss"), fraction, F.lit("Z"))


def text_or_empty(c: str | Column) -> Column:
    return F.coalesce(col_of(c), F.lit(""))


def whole_json(text: str | Column) -> Column:
    """The one JSON value that makes up the text, as a variant; null if there is none or anything
    follows it. The parser ignores what follows a value, so the text is read as the first element of a
    list whose second one, a hash of the text, can't be found unless the first ends where the text does."""
    text = col_of(text)
    seal = F.xxhash64(text)
    read = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), seal.cast("string"), F.lit("]")))
    return F.when(F.try_variant_get(read, "$[1]", "long") == seal, F.try_variant_get(read, "$[0]", "variant"))
