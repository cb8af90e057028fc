"""Numeric parsing for dirty strings, plus sums and means that are independent of row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    date_from_unix_date,
    floor,
    lit,
    nullif,
    regexp_extract,
    replace,
    rint,
    struct,
    trim,
    try_divide,
    when,
    zeroifnull,
)

# An optionally signed integer part (captured), followed by an optional fractional part.
DECIMAL_PATTERN = r"\A([+-]?[0-9]+)(?:\.[0-9]+)?\z"

# Doubles at or above this magnitude have no fractional part, so such inputs and results don't
# need decimal arithmetic.
EXACT_INTEGER_LIMIT = 2.0**53
# Integer parts are scaled by this factor so that summing finite doubles cannot overflow.
UNIT_SCALE = 2.0**-64
ROW_COUNT_TYPE = "decimal(15,0)"

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59, UTC.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799
SECONDS_PER_DAY = 86_400


def is_finite(number: Column) -> Column:
    """Return false for positive or negative infinity and NaN, which Spark orders above infinity."""
    return F.abs(number) < float("inf")


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(number), number)


def try_parse_number(text: Column) -> Column:
    """Parse a plain decimal number, ignoring surrounding spaces. Return null for other input."""
    trimmed = trim(text)
    return when(trimmed.rlike(DECIMAL_PATTERN), trimmed.cast("double"))


def remove_commas(text: Column) -> Column:
    return replace(text, lit(","))


def parse_price(text: Column) -> Column:
    """Parse ``$19.99`` as 19.99. Return null for ranges, thousands separators and free text."""
    return try_parse_number(replace(text, lit("$")))


def try_parse_votes(text: Column) -> Column:
    """Parse ``1,234`` as 1234, truncating toward zero; null if non-numeric or on int32 overflow."""
    integer_part = regexp_extract(trim(remove_commas(text)), DECIMAL_PATTERN, 1)
    return nullif(integer_part, lit("")).try_cast("int")


def parse_votes(text: Column) -> Column:
    """Parse the helpful vote count, defaulting to 0 if it is missing or invalid."""
    return coalesce(try_parse_votes(text), lit(0))


def utc_date(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date, or null outside the years 1 to 9999."""
    epoch_days = floor(epoch_seconds / SECONDS_PER_DAY).cast("int")
    return when(
        epoch_seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS),
        date_from_unix_date(epoch_days),
    )


def exact_sum(number: Column, count: Column | None = None) -> Column:
    """Aggregate function: sum all finite values, optionally weighted by ``count``.

    Returns a sum struct with separate integer and fractional parts. Integer parts are summed as
    doubles, which is exact below 2^53 and loses only the least significant digits above that.
    Fractional parts are summed using their decimal representation, to 18 places. Integer values
    such as star ratings skip decimal arithmetic.
    """
    integer_part = rint(finite_or_null(number))
    fraction = number.cast("decimal(34,18)") - integer_part.cast("bigint").cast(
        "decimal(16,0)"
    )
    fraction = when(number != integer_part, fraction.cast("decimal(18,18)"))
    integer_part *= UNIT_SCALE
    if count is not None:
        integer_part = integer_part * count
        fraction = fraction * count.cast(ROW_COUNT_TYPE)
    return _sum_components(integer_part, fraction)


def merged_sum(total: Column) -> Column:
    """Aggregate function: merge partial sums produced by ``exact_sum``."""
    return _sum_components(total["units"], total["fraction"])


def total_as_double(total: Column, digits: int | None = None) -> Column:
    """Convert a sum struct to a double, rounded half up if ``digits`` is given; null if empty."""
    decimal_sum = (
        _total_as_decimal(total)
        if digits is None
        else F.round(_total_as_decimal(total), digits)
    )
    return coalesce(decimal_sum.cast("double"), total["units"] / UNIT_SCALE)


def mean(total: Column, count: Column, digits: int | None = None) -> Column:
    """Divide a sum struct by a count, returning null if there are no values.

    If ``digits`` is given (at most 2), the result is rounded half up.
    """
    approx_mean = try_divide(total["units"], count) / UNIT_SCALE
    if digits is None:
        return coalesce(ratio(_total_as_decimal(total), count), approx_mean)
    return coalesce(
        rounded_ratio(_total_as_decimal(total), count, digits),
        F.round(approx_mean, digits),
    )


def ratio(total: Column, count: Column) -> Column:
    """Return ``total / count`` as a double, or null if the count is zero."""
    return try_divide(total.cast("double"), count.cast("double"))


def rounded_ratio(total: Column, count: Column, digits: int) -> Column:
    """Divide a decimal or integer by a count and round the exact quotient half up.

    Integer division truncates the quotient with one extra digit of precision, which avoids double
    rounding. Returns null if the count is zero.
    """
    scale = 10 ** (digits + 1)
    truncated = call_function("div", total * scale, nullif(count, lit(0)))
    return F.round(truncated, -1) / scale


def _sum_components(integer_part: Column, fraction: Column) -> Column:
    fraction_sum = F.sum(fraction).cast("decimal(33,18)")
    return struct(F.sum(integer_part).alias("units"), fraction_sum.alias("fraction"))


def _total_as_decimal(total: Column) -> Column:
    """Convert a sum struct to an exact decimal, or null unless its magnitude is below 2^53."""
    integer_part = total["units"] / UNIT_SCALE
    exact_integer = (
        when(F.abs(integer_part) < EXACT_INTEGER_LIMIT, integer_part)
        .cast("bigint")
        .cast("decimal(16,0)")
    )
    return exact_integer + zeroifnull(total["fraction"])
