"""Default run dates and country for the named queries.

Fixed defaults make results deterministic for the same input tables. Pass None for a timestamp to use the current time.
"""

from datetime import UTC, date, datetime

LOGICAL_DATE = date(2024, 12, 1)
LOADED_AT = datetime(2024, 12, 4, tzinfo=UTC)
NOW = datetime(2024, 12, 8, tzinfo=UTC)
TODAY = NOW.date()
COUNTRY = "XAB"


def shift_default_timestamp(
    timestamp: datetime | None, logical_date: date
) -> datetime | None:
    """Shift a default timestamp by the logical date's offset, so later runs get later times. Others pass through."""
    return (
        timestamp + (logical_date - LOGICAL_DATE)
        if timestamp is LOADED_AT or timestamp is NOW
        else timestamp
    )
