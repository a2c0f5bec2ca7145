"""Event-time windows and report labels, independent of the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY = 86_400
WEEK = 7 * DAY
#: 1970-01-01 was a Thursday; shifting by four days aligns weeks on Monday.
MONDAY_OFFSET = 4 * DAY

#: Report labels read 'Non-committers dd-MM-yyyy-<window end in ms>.info'.
LABEL_PREFIX = "Non-committers "
LABEL_DATE_FORMAT = "dd-MM-yyyy"
LABEL_SUFFIX = ".info"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def window_start(ts, duration: int = DAY, offset: int = 0) -> Column:
    """Start of the half-open tumbling window of ``duration`` seconds holding ``ts``.

    Windows are aligned on the epoch shifted by ``offset`` seconds, so the
    defaults give UTC days whatever the session time zone.
    """
    us = F.unix_micros(_col(ts))
    dur = F.lit(duration * 1_000_000)
    off = F.lit(offset * 1_000_000)
    return F.timestamp_micros(us - F.pmod(us - off, dur))


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, as a DATE."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(DAY)).cast("int"))


def report_label(start, duration: int = DAY, prefix: str = LABEL_PREFIX) -> Column:
    """Label of the report of the window starting at ``start``."""
    start = _col(start)
    end_ms = F.unix_millis(start) + F.lit(duration * 1000)
    return F.concat(F.lit(prefix), F.date_format(utc_date(start), LABEL_DATE_FORMAT),
                    F.lit("-"), end_ms.cast("string"), F.lit(LABEL_SUFFIX))


def utc_instant(value: str) -> Column:
    """A literal timestamp for an ISO date or date-time read as UTC."""
    import datetime as _dt
    parsed = _dt.datetime.fromisoformat(value)
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=_dt.timezone.utc)
    return F.timestamp_micros(F.lit(int(parsed.timestamp() * 1_000_000)))


def window_range(first, last, duration: int = DAY) -> Column:
    """Array of window starts from ``first`` to ``last`` in steps of ``duration`` seconds.

    Built on epoch microseconds, so the steps are exact whatever the session
    time zone (a timestamp sequence steps in local time across DST changes).
    """
    step = duration * 1_000_000
    return F.transform(F.sequence(F.unix_micros(_col(first)), F.unix_micros(_col(last)),
                                  F.lit(step).cast("bigint")), F.timestamp_micros)
