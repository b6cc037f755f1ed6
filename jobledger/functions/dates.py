"""Date and time expressions. Timestamps are `timestamp_ntz` in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_sub,
    floor,
    hour,
    lit,
    make_dt_interval,
    regexp_extract,
    regexp_replace,
    substring,
    translate,
    weekday,
    when,
)

from jobledger.functions.columns import built_once, to_column
from jobledger.functions.text import trim

# Run logs and legacy snapshot file names use Western Indonesian Time, UTC+7.
LOCAL_ZONE = "WIB"
LOCAL_OFFSET_HOURS = 7

_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ISO_TIME = (
    rf"\A({_DATE})(?:([T ]{_HOUR_MINUTE}(?::[0-5]\d(?:\.\d+)?)?)"
    r"(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?)?\z"
)


def _reformat_match(text: Column | str, pattern: str, replacement: str) -> Column:
    """Format the capture groups of `pattern` using `replacement`; null if the text does not match."""
    return when(
        to_column(text).rlike(pattern), regexp_replace(text, pattern, replacement)
    )


@built_once
def posted_date_label(posted: Column | str) -> Column:
    """Format the date part of an ISO timestamp string as dd/MM/yyyy, without time zone conversion.

    Null becomes '', and text that is not a valid ISO date or timestamp passes through unchanged.
    """
    iso_date = regexp_extract(posted, _ISO_TIME, 1).try_cast("date").cast("string")
    return coalesce(
        regexp_replace(iso_date, r"(\d+)-(\d+)-(\d+)", "$3/$2/$1"), posted, lit("")
    )


def parse_posted_timestamp(posted: Column | str) -> Column:
    """Parse an ISO string to a UTC timestamp; null if invalid. The offset defaults to UTC, the time to midnight."""
    sign, hours, minutes = (
        regexp_extract(posted, _ISO_TIME, group) for group in (3, 4, 5)
    )
    offset_minutes = concat(sign, hours).try_cast("int") * 60 + concat(
        sign, minutes
    ).try_cast("int")
    local_time = _reformat_match(posted, _ISO_TIME, "$1$2").try_cast("timestamp_ntz")
    return local_time - make_dt_interval(mins=coalesce(offset_minutes, lit(0)))


def parse_label_date(label: Column | str) -> Column:
    """Parse a tracker cell strictly as a dd/MM/yyyy date; null if invalid."""
    return _reformat_match(label, r"\A(\d{2})/(\d{2})/(\d{4})\z", "$3-$2-$1").try_cast(
        "date"
    )


def format_snapshot_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as yyyyMMdd_HHmmss."""
    return translate(substring(to_column(timestamp).cast("string"), 1, 19), " -:", "_")


def local_to_utc(local_time: Column) -> Column:
    """Convert a local (WIB) timestamp to UTC."""
    return local_time - make_dt_interval(hours=lit(LOCAL_OFFSET_HOURS))


def parse_snapshot_timestamp(path: Column | str) -> Column:
    """Parse the local time in a path ending in 'all_jobs_yyyyMMdd_HHmmss.json' to UTC; null if invalid."""
    pattern = r"(?s)\A.*all_jobs_(\d{4})(\d{2})(\d{2})_(\d{2})(\d{2})(\d{2})\.json\z"
    return local_to_utc(
        _reformat_match(path, pattern, "$1-$2-$3 $4:$5:$6").try_cast("timestamp_ntz")
    )


def parse_log_local_time(line: Column | str) -> Column:
    """Parse the local timestamp from a 'Run at yyyy-MM-dd HH:mm:ss WIB' log line; null if invalid."""
    pattern = rf"\ARun at ({_DATE} {_HOUR_MINUTE}:[0-5]\d) {LOCAL_ZONE}\z"
    return regexp_extract(trim(line), pattern, 1).try_cast("timestamp_ntz")


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return to_column(timestamp).cast("date")


def local_day(timestamp: Column | str) -> Column:
    """Return the date of a UTC timestamp in the owners' time zone (WIB)."""
    return to_utc_date(
        to_column(timestamp) + make_dt_interval(hours=lit(LOCAL_OFFSET_HOURS))
    )


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour. Avoids `date_trunc`, which depends on the session time zone."""
    return to_utc_date(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday on or before the timestamp's date."""
    return date_sub(to_utc_date(timestamp), weekday(to_utc_date(timestamp)))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from `start` to `end`, with microsecond precision."""
    return (to_column(end) - to_column(start)).cast("decimal(20,6)")


def epoch_seconds(timestamp: Column | str) -> Column:
    """Return whole seconds since the Unix epoch."""
    return floor(
        seconds_between(lit("1970-01-01").cast("timestamp_ntz"), timestamp)
    ).cast("bigint")
