"""Parse numbers and dates from string columns."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stricter than Spark's cast, which also accepts "7d", "NaN" and hexadecimal.
DECIMAL_NUMBER_PATTERN = (
    r"^ *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
)
# Fast path: nearly all numbers match these patterns, for which a cast is exact and much cheaper.
_PLAIN_INTEGER_PATTERN = r"^-?[0-9]+\z"
_PLAIN_DECIMAL_PATTERN = r"^-?[0-9]{1,18}(?:\.[0-9]{1,18})?\z"


def coerce_int(text: Column) -> Column:
    """Truncate a decimal string toward zero, returning 0 for invalid input or 32-bit overflow."""
    fast_path = F.when(text.rlike(_PLAIN_INTEGER_PATTERN), text)
    int_part = fast_path.when(
        text.rlike(DECIMAL_NUMBER_PATTERN), _split_at_decimal_point(text)[0]
    )
    return F.coalesce(int_part.try_cast("int"), F.lit(0))


def whole_number(number: Column) -> Column:
    """Parse a decimal string as a bigint (1.5e3 gives 1500); null if fractional or out of range."""
    int_part, frac_part = _split_at_decimal_point(number)
    fast_path = F.when(number.rlike(_PLAIN_INTEGER_PATTERN), number)
    return fast_path.when(~frac_part.rlike("[1-9]"), int_part).try_cast("bigint")


def round_to_decimal(number: Column, precision: int, scale: int) -> Column:
    """Round a decimal string half away from zero using its exact digits; null on overflow.

    ``precision`` must be at most 17.
    """
    data_type = f"decimal({precision},{scale})"
    unscaled = _split_at_decimal_point(number, scale + 1)[0].try_cast("bigint")
    rounded = (unscaled * F.lit(Decimal(1).scaleb(-scale - 1))).try_cast(data_type)
    return F.when(
        number.rlike(_PLAIN_DECIMAL_PATTERN), number.try_cast(data_type)
    ).otherwise(rounded)


def _split_at_decimal_point(number: Column, shift: int = 0) -> tuple[Column, Column]:
    """Split ``number * 10 ** shift`` into its signed integer digits and its fractional digits."""
    int_part = F.regexp_extract(number, "^ *[+-]?([0-9]*)", 1)
    digits = F.concat(int_part, F.regexp_extract(number, r"\.([0-9]*)", 1))
    exponent = F.regexp_extract(number, "[eE]([+-]?[0-9]+)", 1).try_cast("double")
    point_pos = F.length(int_part) + F.coalesce(exponent, F.lit(0)) + shift
    # Cap the padding at 20 zeros, enough for any nonzero value to overflow 64 bits.
    point_pos = F.greatest(F.least(point_pos, F.length(digits) + 20), F.lit(0)).cast(
        "int"
    )
    sign = F.regexp_extract(number, "^ *(-?)", 1)
    return F.concat(sign, F.lit("0"), F.rpad(digits, point_pos, "0")), F.substr(
        digits, point_pos + 1
    )


def parse_year(text: Column) -> Column:
    """Parse a year of one to four digits, returning null for anything else."""
    return F.regexp_substr(text, F.lit(r"^[0-9]{1,4}\z")).cast("int")


def parse_date(text: Column) -> Column:
    """Parse a valid date in strict yyyy-MM-dd format, returning null for anything else."""
    return F.when(
        text.rlike(r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )
