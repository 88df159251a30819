"""Conversions between epoch milliseconds, bin numbers and UTC timestamps.

A bin is a left-closed 15-minute interval. Plans operate on bin numbers (quarter hours since 1970)
and convert them to timestamps at the end. Timestamps are TIMESTAMP_NTZ, so results do not depend on
the session time zone.
"""

from orbitherm.functions.sql import quoted

BIN_MS = 15 * 60 * 1000
HOUR_MS = 60 * 60 * 1000
DAY_MS = 24 * HOUR_MS
BINS_PER_HOUR = HOUR_MS // BIN_MS
BINS_PER_DAY = DAY_MS // BIN_MS

# The first and last millisecond of the years 1 to 9999.
MIN_EPOCH_MS = -62_135_596_800_000
MAX_EPOCH_MS = 253_402_300_799_999

# A leap year, so that any date, including 29 February, can be mapped to it.
CALENDAR_YEAR = 2000

LATE_AFTER_MS = DAY_MS

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_TIMESTAMP_PATTERN = quoted(r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z")


def is_valid_epoch_ms(ms: str) -> str:
    """Check that epoch milliseconds fall in the years 1 to 9999. Null input gives null."""
    return f"({ms} >= {MIN_EPOCH_MS} AND {ms} <= {MAX_EPOCH_MS})"


def millis_to_timestamp(ms: str) -> str:
    """Convert epoch milliseconds to a timestamp, or null outside the years 1 to 9999."""
    return (
        f"if({is_valid_epoch_ms(ms)}, timestampadd(MILLISECOND, {ms}, {_EPOCH}), NULL)"
    )


def timestamp_to_millis(timestamp: str) -> str:
    """Convert a timestamp to epoch milliseconds."""
    # Avoid `timestampdiff`: it uses the session time zone, where daylight saving skips an hour.
    return f"(({timestamp} - {_EPOCH}) div INTERVAL 1 MILLISECOND)"


def millis_to_bin(ms: str) -> str:
    """Convert epoch milliseconds to the number of the containing bin."""
    return f"floor(({ms}) / {BIN_MS})"


def timestamp_to_bin(timestamp: str) -> str:
    """Convert a timestamp to the number of the containing bin."""
    return millis_to_bin(timestamp_to_millis(timestamp))


def bin_to_timestamp(bin_number: str) -> str:
    """Convert a bin number to the bin's start timestamp."""
    return f"timestampadd(MILLISECOND, ({bin_number}) * {BIN_MS}L, {_EPOCH})"


# Select expressions that convert between the bin number and the `bin_start` output column.
BIN_START = f"{bin_to_timestamp('bin')} AS bin_start"
BIN = f"{timestamp_to_bin('bin_start')} AS bin"


def midnight(date: str) -> str:
    """Return the start-of-day timestamp for a date or timestamp."""
    return f"CAST(CAST({date} AS date) AS timestamp_ntz)"


def calendar_time(timestamp: str) -> str:
    """Replace a timestamp's year with `CALENDAR_YEAR` so that all years share one time axis."""
    return f"timestampadd(YEAR, {CALENDAR_YEAR} - year({timestamp}), {timestamp})"


def parse_time(text: str) -> str:
    """Parse a strict `yyyy-MM-dd HH:mm:ss` timestamp, returning null if malformed or invalid."""
    return f"if({text} RLIKE {_TIMESTAMP_PATTERN}, try_cast({text} AS timestamp_ntz), NULL)"


def format_time(timestamp: str) -> str:
    """Format a whole-second timestamp as a string that `parse_time` accepts."""
    return f"CAST({timestamp} AS string)"


def is_late(event_ms: str) -> str:
    """Check whether `received_at` is over a day after the event time. False if either is null."""
    received_ms = f"ceil((received_at - {_EPOCH}) div INTERVAL 1 MICROSECOND / 1000)"
    return f"coalesce({received_ms} - {LATE_AFTER_MS} > {event_ms}, false)"
