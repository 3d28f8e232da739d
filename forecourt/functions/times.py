"""SQL timestamp expressions. Calendar fields use UTC regardless of the session time zone."""

SECONDS_PER_DAY = 86_400

# yyyy-MM-ddTHH:mm:ss followed by Z, +/-hhmm or +/-hh:mm. Year 0000 is rejected.
POSTING_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:Z|[+-]\d\d:?\d\d)\z"


def parse_posting_time(text: str) -> str:
    """Parse a posting date into a timestamp, or null if the format or date is invalid."""
    return f"if({text} RLIKE r'{POSTING_TIME_PATTERN}', try_cast({text} AS TIMESTAMP_LTZ), NULL)"


def instant(epoch_microseconds: int | None) -> str:
    """Build a timestamp literal. Epoch values avoid local time zone conversion in Python."""
    micros = "bigint(NULL)" if epoch_microseconds is None else f"{epoch_microseconds}L"
    return f"timestamp_micros({micros})"


def epoch_period(time: str, seconds: int) -> str:
    """Return the number of whole periods of the given length since the Unix epoch."""
    return f"floor(unix_seconds({time}) / {seconds})"


def hour_bucket(time: str) -> str:
    """Return a monotonic hourly bucket index; each has at most 3,600 distinct posting times."""
    return epoch_period(time, 3600)


def utc_hour(time: str) -> str:
    """Truncate a timestamp to the start of its UTC hour."""
    return f"timestamp_seconds({hour_bucket(time)} * 3600)"


def utc_day(time: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int({epoch_period(time, SECONDS_PER_DAY)}))"


def utc_week_start(time: str) -> str:
    """Return the date of the Monday that starts the UTC week."""
    return f"trunc({utc_day(time)}, 'WEEK')"


def utc_weekday_name(time: str) -> str:
    """Return the lowercase English name of the UTC weekday."""
    names = (
        "'monday', 'tuesday', 'wednesday', 'thursday', 'friday', 'saturday', 'sunday'"
    )
    return f"elt(weekday({utc_day(time)}) + 1, {names})"


def utc_clock(time: str) -> str:
    """Convert a timestamp to UTC wall-clock time as a ``TIMESTAMP_NTZ``."""
    return f"timestampadd(MICROSECOND, unix_micros({time}), TIMESTAMP_NTZ'1970-01-01 00:00:00')"


def seconds_between(start: str, end: str) -> str:
    """Return the elapsed seconds, rounded down; negative if ``end`` precedes ``start``."""
    return f"unix_seconds(timestamp_micros(unix_micros({end}) - unix_micros({start})))"
