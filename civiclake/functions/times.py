"""Instants, elapsed time and calendar periods."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, timestamp_micros, trunc, unix_micros

from civiclake.functions.numbers import div

# Lengths in microseconds, the resolution of a timestamp.
SECOND = 1_000_000
HOUR = 3600 * SECOND
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def timestamp_literal(moment: date | datetime) -> Column:
    """A timestamp literal. Dates and naive times mean UTC, whatever the machine's own zone."""
    if not isinstance(moment, datetime):
        moment = datetime.combine(moment, time())
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=UTC)
    return timestamp_micros(lit((moment - _EPOCH) // timedelta(microseconds=1)))


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Microseconds from `start` to `end`."""
    return unix_micros(end) - unix_micros(start)


def elapsed_units(unit: int, start: Column | str, end: Column | str) -> Column:
    """The number of complete units (`SECOND`, `HOUR` or `DAY`) from `start` to `end`."""
    return div(elapsed_micros(start, end), unit)


def time_bucket(moment: Column | str, length: int) -> Column:
    """Number the consecutive slots of `length` microseconds, before 1970 as well as after."""
    micros = unix_micros(moment)
    return div(micros - pmod(micros, lit(length)), length)


def truncate_to_month(moment: Column | str) -> Column:
    """The first day of the moment's month."""
    return trunc(moment, "month")
