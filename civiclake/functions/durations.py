"""Request resolution times and closure timestamp validation."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, datediff, lit, when

from civiclake import labels
from civiclake.functions.cleaning import lookup_status_group
from civiclake.functions.times import DAY, timestamp_literal, elapsed_units

# Inclusive upper bounds, in days, of the fast and medium resolution buckets.
FAST_DAYS = 7
MEDIUM_DAYS = 30

# Closure timestamps before this date are the portal's sentinel values for "unknown".
EARLIEST_CLOSURE = date(1901, 1, 1)


def is_valid_closure(
    as_of: datetime, created: str = "data_criacao", closed: str = "data_fechamento"
) -> Column:
    """Check that both timestamps exist and closure is between creation and `as_of`. Never null."""
    return coalesce(_is_plausible_closure(as_of, created, closed), lit(False))


def resolution_days(
    as_of: datetime, created: str = "data_criacao", closed: str = "data_fechamento"
) -> Column:
    """Return the number of complete 24-hour periods from creation to closure.

    A missing or invalid closure timestamp returns 0, which biases published means downwards. A
    plausible closure timestamp with no creation timestamp returns null.
    """
    is_invalid = col(closed).isNull() | ~_is_plausible_closure(as_of, created, closed)
    return when(is_invalid, 0).otherwise(elapsed_units(DAY, created, closed))


def speed_bucket(
    days: Column, fast_days: int = FAST_DAYS, medium_days: int = MEDIUM_DAYS
) -> Column:
    """Bucket a duration in days as fast, medium or slow. Nulls are classified as slow."""
    return (
        when(days <= fast_days, labels.FAST)
        .when(days <= medium_days, labels.MEDIUM)
        .otherwise(labels.SLOW)
    )


def status_speed_class(
    status: Column, created: str = "data_criacao", closed: str = "data_fechamento"
) -> Column:
    """Return the staging class: the calendar-day speed bucket if resolved, else the status group.

    `status` is the raw status. Unmapped statuses default to unspecified here.
    """
    group = coalesce(lookup_status_group(status), lit(labels.UNSPECIFIED))
    speed = speed_bucket(datediff(closed, created))
    return when(group == labels.RESOLVED, speed).otherwise(group)


def _is_plausible_closure(as_of: datetime, created: str, closed: str) -> Column:
    in_range = col(closed).between(
        timestamp_literal(EARLIEST_CLOSURE), timestamp_literal(as_of)
    )
    return in_range & (col(closed) >= col(created))
