"""Conversions between ledger dates, hour keys and Unix timestamps.

Timestamps are bigint seconds in UTC, so results do not depend on the session time zone.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3600
DAY = 24 * HOUR
WEEK = 7 * DAY

# Unix timestamp of the ledger epoch, 2000-01-01 00:00 UTC. Ledger dates are seconds since then.
LEDGER_EPOCH = 946_684_800

_HOUR_KEY_FORMAT = "%Y-%m-%d-%H"


def parse_hour(hour: str) -> int:
    """The first unix second of an hour key such as ``2024-01-31-00``."""
    start = datetime.strptime(hour, _HOUR_KEY_FORMAT).replace(tzinfo=UTC)
    if start.strftime(_HOUR_KEY_FORMAT) != hour:
        raise ValueError(f"hour {hour!r} is not written as YYYY-MM-DD-HH")
    return int(start.timestamp())


def shift_hour(hour: str, hours: int) -> str:
    """Shift an hour key forward by ``hours``, or backward if ``hours`` is negative."""
    return datetime.fromtimestamp(parse_hour(hour) + hours * HOUR, UTC).strftime(
        _HOUR_KEY_FORMAT
    )


def ledger_time(ledger_date: Column | str = "ledger_date") -> Column:
    """Convert a numeric ledger date to Unix seconds."""
    return F.try_add(ledger_date, F.lit(LEDGER_EPOCH))


def hour_key_to_seconds(hour_key: Column | str = "hour_key") -> Column:
    """Convert an hour key to the start of that hour in Unix seconds."""
    days = F.unix_date(F.substring(hour_key, 1, 10).try_cast("date")).cast("bigint")
    return days * DAY + F.substring(hour_key, 12, 2).try_cast("int") * HOUR


def seconds_to_hour_key(seconds: Column) -> Column:
    """Convert Unix seconds to an hour key."""
    day = F.date_from_unix_date(F.floor(seconds / DAY).cast("int")).cast("string")
    hour = F.floor(F.pmod(seconds, F.lit(DAY)) / HOUR).cast("string")
    return F.concat(day, F.lit("-"), F.lpad(hour, 2, "0"))


def floor_to(seconds: Column, step: int) -> Column:
    """Round a timestamp down to a multiple of ``step``."""
    return seconds - F.pmod(seconds, F.lit(step))


def ceil_to(seconds: Column, step: int) -> Column:
    """Round a timestamp up to a multiple of ``step``."""
    return seconds + F.pmod(-seconds, F.lit(step))
