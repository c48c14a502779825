"""Column expressions for splitting delimited text and reading numbers safely.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number between optional spaces, optionally signed, with an optional exponent:
# "12", " -73.9 ", ".5", "1e-3". Words such as "nan" or "inf" do not match.
DECIMAL_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$"

CLOCK_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def split_fields(text: Column, sep: str) -> Column:
    """Split on every ``sep`` (a literal character), keeping empty and trailing fields."""
    pattern = "\\" + sep if sep in ".$|()[]{}^?*+\\" else sep
    return F.split(text, pattern, -1)


def field(fields: Column, index: int) -> Column:
    """0-based field of a split array; NULL when the array is shorter."""
    return F.get(fields, index)


def parse_finite(text: Column) -> Column:
    """The double written in ``text`` (spaces around it allowed), or NULL.

    NULL for empty text, anything that is not a plain decimal number (``nan``, ``inf``, ``abc``)
    and numbers that overflow a double (``1e400``): ``abs(v) < inf`` is false for both.
    """
    value = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(value) < F.lit(float("inf"))), value)


def value_problem(value: Column) -> Column:
    """Why a parsed number (see :func:`parse_finite`) is unusable: 'bad_number', 'zero_number' or NULL."""
    return F.when(value.isNull(), F.lit("bad_number")).when(value == 0, F.lit("zero_number"))


def nonzero(value: Column) -> Column:
    """A parsed number, with 0 turned into NULL."""
    return F.when(value != 0, value)


def first_problem(problems: list[Column]) -> Column:
    """The most severe problem among ``problems``: any 'bad_number' before any 'zero_number'."""
    if not problems:
        return F.lit(None).cast("string")
    arr = F.array(*problems)
    return (
        F.when(F.array_contains(arr, "bad_number"), F.lit("bad_number"))
        .when(F.array_contains(arr, "zero_number"), F.lit("zero_number"))
    )


def number_text(value: Column) -> Column:
    """Decimal text of a double that parses back to the same double; NULL stays empty."""
    return F.coalesce(value.cast("string"), F.lit(""))


def clock_seconds(text: Column) -> Column:
    """Seconds since 1970 of a ``yyyy-MM-dd HH:mm:ss`` text, whatever the session's time zone; null if it isn't one."""
    # The text stands here once, so a filter on the result does not split its line again for every part of the time.
    time = F.regexp_extract(text, CLOCK_PATTERN, 0).try_cast("timestamp_ntz")
    return (time - F.lit("1970-01-01").cast("timestamp_ntz")).cast("interval second").cast("long")
