"""Arithmetic on timestamps without a time zone (TIMESTAMP_NTZ).

`date_trunc`, `unix_timestamp` and `timestampdiff` first convert these to the session time zone,
where daylight saving can shift them. Interval arithmetic avoids that conversion.
"""

from collections.abc import Iterable
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, expr, floor, lit, unix_date

_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_MAX_RANGES = 8


def minutes_to_interval(minutes: int) -> Column:
    """Return an interval of the given number of minutes."""
    return expr(f"INTERVAL {int(minutes)} MINUTES")


def interval_to_minutes(interval: Column) -> Column:
    """Convert a non-negative interval to minutes, rounding down."""
    return floor(interval.cast("bigint") / 60)


def time_bucket(timestamp: Column, width_minutes: int) -> Column:
    """Return the index of the bucket containing `timestamp`, counted from a midnight origin."""
    return floor(interval_to_minutes(timestamp - expr(_ORIGIN)) / width_minutes)


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate `timestamp` to the start of the hour."""
    return expr(_ORIGIN) + minutes_to_interval(60) * time_bucket(timestamp, 60)


def to_epoch_day(timestamp: Column) -> Column:
    """Convert a date or timestamp to days since 1970-01-01."""
    return unix_date(timestamp.cast("date"))


def build_date_range_filter(date: Column, epoch_days: Iterable[int]) -> Column:
    """Build a predicate covering `epoch_days` that can be pushed down to Parquet scans.

    The days are grouped into a few ranges, split at the widest gaps, so other days may also match.
    """
    sorted_days = sorted(set(epoch_days))
    if not sorted_days:
        return lit(False)
    gaps = [(end, start) for end, start in pairwise(sorted_days) if start > end + 1]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
    )
    range_starts = [sorted_days[0], *(start for _, start in widest_gaps)]
    range_ends = [*(end for end, _ in widest_gaps), sorted_days[-1]]
    predicates = (
        date.between(date_from_unix_date(lit(start)), date_from_unix_date(lit(end)))
        for start, end in zip(range_starts, range_ends, strict=True)
    )
    return reduce(or_, predicates)
