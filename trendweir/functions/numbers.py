"""Numeric parsing of dirty strings, and safe arithmetic.

Spark's casts accept more than plain numbers ('1d', 'NaN', control characters), so strings are
validated with a regex before casting. This is also faster, because a failed cast throws internally.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, least, lit, log, signum, try_divide, when

from trendweir.functions.text import first_match

_INTEGER_PATTERN = r"[+-]?[0-9]++"
_FRACTION_PATTERN = r"(?:\.[0-9]++)?"
_EXPONENT_PATTERN = rf"(?:[eE]{_INTEGER_PATTERN})?"
_COUNT_PATTERN = rf"\A\s*+({_INTEGER_PATTERN}){_FRACTION_PATTERN}\s*+\z"


def is_count(text: Column) -> Column:
    """Check whether the text has the format `to_count` expects, regardless of magnitude."""
    return text.rlike(_COUNT_PATTERN)


def is_decimal(text: Column) -> Column:
    """Check whether the text is only digits with an optional sign, fraction and exponent."""
    return text.rlike(rf"\A{_INTEGER_PATTERN}{_FRACTION_PATTERN}{_EXPONENT_PATTERN}\z")


def to_count(text: Column, integer_type: str = "int") -> Column:
    """Parse a counter as an integer: ' 12 ' and '12.7' are 12; '2e3' and overflow are null."""
    # Fast path: nearly all counters are plain digits and need no regex extraction.
    digits = when(text.rlike(r"\A[0-9]++\z"), text).otherwise(
        first_match(text, _COUNT_PATTERN)
    )
    return digits.try_cast(integer_type)


def to_integer(text: Column) -> Column:
    """Parse a signed 64-bit integer. Values with a fractional part return null."""
    return first_match(text, rf"\A\s*+({_INTEGER_PATTERN})\s*+\z").try_cast("long")


def to_number(text: Column) -> Column:
    """Parse a decimal number as a double: '2e3' is 2000 and '.5' is 0.5; '1,204' is null."""
    is_number = text.rlike(
        rf"\A\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++){_EXPONENT_PATTERN}\s*+\z"
    )
    return when(is_number, text.try_cast("double"))


def valid_count(text: Column) -> Column:
    """Parse a counter strictly for reporting. Anything other than 1 to 15 digits returns null."""
    return when(text.rlike(r"\A[0-9]{1,15}\z"), text.try_cast("long"))


def first_number(text: Column, pattern: str = "[0-9]+") -> Column:
    """Extract the first digit sequence as a double: '100.9 m²' is 100 and '1 200 m²' is 1."""
    return first_match(text, pattern, group=0).try_cast("double")


def to_whole(number: Column) -> Column:
    """Truncate a double toward zero to a 32-bit integer. NaN and overflow return null."""
    return number.try_cast("int")


def is_positive_finite(number: Column) -> Column:
    """Check whether a double is positive and finite. NaN fails, as Spark sorts it last."""
    return (number > 0) & (number < float("inf"))


def unit_price(price: Column, size: Column) -> Column:
    """Return the price per unit of size, or null if the size is not positive."""
    return when(size > 0, try_divide(price, size))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator` as a double, or null if the denominator is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def clamp(number: Column, low: float | Column, high: float | Column) -> Column:
    """Clamp a number to the range [low, high], preserving nulls."""
    return when(number < low, low).when(number > high, high).otherwise(number)


def widen_integer(counter: Column) -> Column:
    """Cast an integer to a wide decimal so that sums stay exact and do not overflow."""
    return counter.cast("decimal(28,0)")


def log_bucket(number: Column, resolution: int) -> Column:
    """Return an order-preserving bucket index on a logarithmic scale.

    Each bucket has a relative width of about `1 / resolution`. Bucket boundaries do not depend on
    the data, so a retried task assigns every row to the same bucket.
    """
    value = number.cast("double")
    # The logarithm of a finite double lies between -745 and 710.
    magnitude = when(value == 0, 0.0).otherwise(
        least(log(F.abs(value)), lit(710)) + 746
    )
    return floor(signum(value) * magnitude * resolution)
