"""Parse raw strings as numbers and dates. Invalid values become null and never fail a job.

Spark's own casts also accept control characters, non-ASCII digits and partial dates, and they are
slow on invalid input. Each parser therefore validates the format first. Parsing dominates the cost
of jobs on raw rows, so common integer and amount formats have a fast path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, FractionalType, IntegralType, LongType

from tallyhouse.functions.money import MONEY, to_cents

_PADDING = r"[ \t\r\n]*+"
_INTEGER = rf"\A{_PADDING}[+-]?[0-9]++{_PADDING}\z"
_DIGITS = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_DECIMAL = rf"\A{_PADDING}{_DIGITS}{_PADDING}\z"
_SCIENTIFIC = rf"\A{_PADDING}{_DIGITS}[eE]([+-]?[0-9]++){_PADDING}\z"
# No numeric type supports this many digits on either side of the decimal point.
_MAX_DECIMAL_MAGNITUDE = 400
_TWO_PLACES = r"\A-?[0-9]{1,16}+\.[0-9][0-9]\z"
_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def read_as(text: Column, data_type: DataType) -> Column:
    """Parse text as ``data_type``: strictly for numbers and dates, otherwise with Spark's cast."""
    if isinstance(data_type, FractionalType):
        return _sanitize_numeric_string(text).try_cast(data_type)
    value = text.try_cast(data_type)
    if isinstance(data_type, IntegralType):
        return F.when(_looks_like_digits(text) | text.rlike(_INTEGER), value)
    if isinstance(data_type, DateType):
        return F.when(text.rlike(_DATE), value)
    return value


def read_integer(text: Column) -> Column:
    """Parse a 64-bit integer with an optional sign: ``010`` becomes 10, ``10.0`` becomes null."""
    return read_as(text, LongType())


def read_money(text: Column) -> Column:
    """Parse a decimal number, rounding half away from zero to cents: ``1.005`` becomes 1.01."""
    return read_as(text, MONEY)


def read_cents(text: Column) -> Column:
    """Parse an amount like ``read_money``, but return integer cents."""
    fast_path_cents = F.replace(text, F.lit(".")).cast("long")
    return F.when(text.rlike(_TWO_PLACES), fast_path_cents).otherwise(
        to_cents(read_money(text))
    )


def read_date(text: Column) -> Column:
    """Parse a valid calendar date in strict ``YYYY-MM-DD`` format."""
    return read_as(text, DateType())


def _sanitize_numeric_string(text: Column) -> Column:
    """Return a numeric string that is safe to cast, or null if the input is invalid.

    A cast would hang rounding 1e-999999999 and treat 0e90 as an overflow. Values that are clearly
    zero or out of range from their digits and exponent alone are therefore resolved here.
    """
    exponent = F.regexp_extract(text, _SCIENTIFIC, 1).try_cast("double")
    max_exponent = F.length(text) + _MAX_DECIMAL_MAGNITUDE
    is_zero = (exponent < -max_exponent) | ~text.rlike(r"\A[^eE]*[1-9]")
    sanitized = F.when(is_zero, "0").when(exponent <= max_exponent, text)
    return F.when(text.rlike(_DECIMAL), text).when(text.rlike(_SCIENTIFIC), sanitized)


def _looks_like_digits(text: Column) -> Column:
    """Check for digits much faster than a regex. Hex letters also pass; the cast rejects them."""
    return (text != "") & F.unhex(text).isNotNull()
