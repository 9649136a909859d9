"""Column expressions used across jobs.  All are built-in Spark expressions (whole-stage codegen)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal or scientific number, optionally signed; anything else is not a number.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def lenient_double(col: Column | str) -> Column:
    """Text to double; null for null, empty, NaN or anything that is not a number (never an error)."""
    c = F.trim(F.col(col) if isinstance(col, str) else col)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def lenient_int(col: Column | str) -> Column:
    """Text read as a number and truncated toward zero ('123.0000' gives 123); null when unreadable."""
    return lenient_double(col).try_cast("int")


def area_of_ten(col: Column | str) -> Column:
    """A numeric code read leniently, divided by ten and truncated (01234 gives 123)."""
    return (lenient_double(col) / 10).try_cast("int")


def date_from_filename(col: Column | str) -> Column:
    """Trade date from a name ending ``ddMMyy.CSV``; years 2000-2099; null for an impossible date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_date(F.regexp_extract(c, r"([0-9]{6})\.CSV$", 1), "ddMMyy")


def hash_unit(key: Column, seed: int) -> Column:
    """Repeatable pseudo-random number in [0, 1): the first 8 hex digits of md5('<key>:<seed>') over 2^32.

    Evaluates identically on every engine that has md5, so splits and samples are reproducible.
    """
    return hash_u32(key, seed) / F.lit(4294967296.0)


def hash_u32(key: Column, seed: int) -> Column:
    """The first 8 hex digits of md5('<key>:<seed>') as an unsigned integer."""
    digest = F.md5(F.concat(key.cast("string"), F.lit(f":{seed}")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def split_on_capitals(col: Column | str) -> Column:
    """Split before each ASCII capital, keeping it with the following text; no empty first item."""
    c = F.col(col) if isinstance(col, str) else col
    return F.split(c, "(?=[A-Z])")


def name_code(col: Column | str) -> Column:
    """Last five characters, two dashes, first two characters ('SAM' gives 'SAM--SA')."""
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(_right(c, 5), F.lit("--"), F.substring(c, 1, 2))


def _right(c: Column, n: int) -> Column:
    length = F.char_length(c)
    return F.when(length <= n, c).otherwise(F.substring(c, -n, n))
