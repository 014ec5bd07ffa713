"""Date and time arithmetic on ``timestamp_ntz`` values, independent of the session time zone.

Spark's ``timestampdiff`` and ``date_trunc`` interpret wall-clock times in the session time zone,
which gives wrong results around daylight saving transitions. These expressions are unaffected.
"""


def epoch_minute(ts: str) -> str:
    """Return the number of minutes since 1970-01-01 00:00, rounded down.

    On ``timestamp_ntz``, ``unix_timestamp`` is a simple division and several times cheaper than the
    calendar functions. It truncates towards zero, though, so it is only used from 1970 onwards.
    """
    return (
        f"if({ts} >= timestamp_ntz'1970-01-01', unix_timestamp({ts}) div 60, "
        f"unix_date(date({ts})) * 1440L + hour({ts}) * 60 + minute({ts}))"
    )


def minutes_between(start: str, end: str) -> str:
    """Count minute boundaries crossed: 10:00:59 to 10:01:00 is 1, and 10:00:00 to 10:00:59 is 0."""
    return f"({epoch_minute(end)} - {epoch_minute(start)})"


def hour_of_day(ts: str) -> str:
    return f"pmod(floor({epoch_minute(ts)} / 60), 24)"


def day_of_week(ts: str) -> str:
    """Return 0 (Sunday) to 6 (Saturday). The offset is 4 because 1970-01-01 was a Thursday."""
    return f"pmod(floor({epoch_minute(ts)} / 1440) + 4, 7)"


def date_of(ts: str) -> str:
    return f"date_from_unix_date(int(floor({epoch_minute(ts)} / 1440)))"


def month_start(ts: str) -> str:
    return f"trunc({date_of(ts)}, 'month')"


def hour_start(ts: str) -> str:
    return f"(timestamp_ntz'1970-01-01' + floor({epoch_minute(ts)} / 60) * INTERVAL '1' HOUR)"
