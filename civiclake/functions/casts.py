"""Safe casts that parse well-formed strings and return null for anything else.

Spark's casts are too permissive here (`2024` as a timestamp, `1.5d` as a number), so each
function validates the format first and leaves range and calendar checks to the cast.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_replace, try_to_timestamp, when

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-2][0-9]:[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"
_TIMEZONE_PATTERN = r"(?:Z|[+-][0-9]{2}:[0-9]{2})"
_TIMESTAMP_PATTERN = (
    rf"\A *{_DATE_PATTERN}(?:[T ]{_TIME_PATTERN}{_TIMEZONE_PATTERN}?)? *\z"
)

DAY_MONTH_YEAR_PATTERN = r"([0-9]{1,2})/([0-9]{1,2})/((?!0000)[0-9]{4})"


def to_bigint(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a 64-bit integer."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def to_double(text: Column) -> Column:
    """Parse a finite number with an optional sign, decimal point and exponent."""
    number = when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
    return when(F.abs(number) < math.inf, number)


def to_timestamp(text: Column) -> Column:
    """Parse an ISO date with optional time, fraction and offset (default: session time zone)."""
    # Fast path: most values look like 2024-03-05T10:11:12.000. If one passes these checks and
    # casts, every field is full width, so it can skip the regex, which costs four times the cast.
    is_common_format = (
        (text.substr(20, 5) == ".000") & (text.substr(5, 1) == "-") & (text >= "0001")
    )
    return when(
        is_common_format | text.rlike(_TIMESTAMP_PATTERN), try_to_timestamp(text)
    )


def day_month_year(text: Column) -> Column:
    """Parse a date in the loader's day/month/year format, such as `5/3/2024` or `05/03/2024`."""
    pattern = rf"\A{DAY_MONTH_YEAR_PATTERN}\z"
    return when(
        text.rlike(pattern), regexp_replace(text, pattern, "$3-$2-$1").try_cast("date")
    )


CASTS = {"bigint": to_bigint, "double": to_double, "timestamp": to_timestamp}
