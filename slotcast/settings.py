"""Site settings shared by the import and the reports."""

from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta
from typing import Self
from zoneinfo import ZoneInfo

TIME_ZONE = "Europe/London"
IDENTITY_DOMAIN = "example.edu"
LOOKAHEAD_HOURS = 24
RECOVERY_MINUTES = 1
PAGE_SIZE = 25

# Larger than the daylight saving shift of any time zone.
_DST_MARGIN = timedelta(hours=3)

# Jobs never read the system clock, so runs are reproducible. This UTC timestamp is used as "now"
# unless the caller overrides it.
AS_OF = datetime(2024, 4, 9, 8)


@dataclass(frozen=True)
class ImportSettings:
    """Configuration for the scope of an import run and the resources it creates.

    Attributes:
        as_of: The logical run time, as a naive UTC datetime.
        lookahead_hours: How far ahead events are booked; ``None`` books all future events.
        time_zone: The time zone of the timetable's wall-clock times.
        identity_domain: The domain in lecturers' user keys and email addresses.
        recovery_minutes: How early a recording ends, so that its recorder is ready for the next.
        public_folders: Whether new lecturer folders are public.
        match_rooms_by: Strategies for matching a room to a recorder, in priority order. Any of
            ``"lookup"``, ``"external_id"`` and ``"name"``.
    """

    as_of: datetime = AS_OF
    lookahead_hours: int | None = LOOKAHEAD_HOURS
    time_zone: str = TIME_ZONE
    identity_domain: str = IDENTITY_DOMAIN
    recovery_minutes: int = RECOVERY_MINUTES
    public_folders: bool = True
    match_rooms_by: tuple[str, ...] = ("name",)

    def __post_init__(self) -> None:
        if self.as_of.tzinfo is not None:
            raise ValueError("as_of must be a naive UTC time")
        if self.lookahead_hours is not None and self.lookahead_hours < 0:
            raise ValueError("lookahead_hours must not be negative")

    def local_bounds(self) -> tuple[datetime, datetime | None]:
        """Return DST-padded local bounds of the lookahead window; the end is None if unbounded."""
        localized = self.as_of.replace(tzinfo=UTC).astimezone(ZoneInfo(self.time_zone))
        now = localized.replace(tzinfo=None)
        if self.lookahead_hours is None:
            return now - _DST_MARGIN, None
        return (
            now - _DST_MARGIN,
            now + timedelta(hours=self.lookahead_hours) + _DST_MARGIN,
        )

    def shifted(self, hours: int) -> Self:
        """Return settings with ``as_of`` advanced by ``hours``."""
        return replace(self, as_of=self.as_of + timedelta(hours=hours))

    def extended(self, hours: int) -> Self:
        """Return settings with the lookahead window extended by ``hours``."""
        if self.lookahead_hours is None:
            return self
        return replace(self, lookahead_hours=self.lookahead_hours + hours)


DEFAULT_SETTINGS = ImportSettings()
