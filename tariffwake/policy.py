"""Business constants of the reactivation jobs and the run instant."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

# Natural run instant of the payment window: 2026-12-01 00:00:00 UTC.
DEFAULT_AS_OF = datetime(2026, 12, 1, tzinfo=timezone.utc)


@dataclass(frozen=True)
class Policy:
    """Tariff codes, queue states and limits the lanes work with."""

    # Blocked ("insufficient funds") tariffs of the internet lane.
    internet_blocked: tuple[int, ...] = (497, 498, 1171)
    # Targets an internet link is never restored to: the blocked tariffs
    # themselves and six further excluded tariffs.
    excluded_targets: tuple[int, ...] = (497, 498, 1171, 1161, 1165, 1167, 1168, 1169, 1170)
    # Blocked tariffs of the domain and hosting lanes.
    domain_blocked: int = 940
    hosting_blocked: int = 941
    # Domain tariffs restored from history by the domain lane.
    domain_tariffs: tuple[int, ...] = (188, 189, 190, 1206)
    # Legacy tariffs, never restored as hosting.
    legacy_tariffs: tuple[int, ...] = (629, 735, 736)
    # Service type of IP traffic services.
    traffic_service_type: int = 3
    # A fixed reactivation needs the period to end strictly later than this.
    min_seconds_left: int = 432000
    # Tariff name of a service link still on the insufficient-funds tariff.
    blocked_tariff_name: str = "Недостаточно средств [0][1]"
    # Payment ids per activation batch document.
    batch_span: int = 10000
    # Time zone of the day of month and of the log stamps.
    timezone: str = "UTC"
    # Largest catalogue table (rows) that is broadcast to the executors.
    broadcast_max_rows: int = 200_000

    @property
    def blocked_tariffs(self) -> tuple[int, ...]:
        return (*self.internet_blocked, self.domain_blocked, self.hosting_blocked)

    @property
    def non_hosting(self) -> tuple[int, ...]:
        """History tariffs the hosting lane never restores."""
        return (*self.domain_tariffs, self.domain_blocked, self.hosting_blocked, *self.legacy_tariffs)


# Queue states of temp_payments.is_locked.
NEW = 0
INTERNET_CLAIMED = 3
DOMAIN_WAITING = 12
DOMAIN_CLAIMED = 13
DOMAIN_FUNDED = 14
HOSTING_WAITING = 22
HOSTING_CLAIMED = 23
KNOWN_STATES = (NEW, INTERNET_CLAIMED, DOMAIN_WAITING, DOMAIN_CLAIMED, DOMAIN_FUNDED, HOSTING_WAITING, HOSTING_CLAIMED)

# Waiting state and claimed state of each lane.
LANE_STATES = {
    "internet": (NEW, INTERNET_CLAIMED),
    "domain": (DOMAIN_WAITING, DOMAIN_CLAIMED),
    "hosting": (HOSTING_WAITING, HOSTING_CLAIMED),
}

KINDS = ("fixed", "flexible", "domain", "hosting")


def epoch_seconds(as_of: datetime | int) -> int:
    """Epoch seconds of a run instant; naive datetimes are taken as UTC."""
    if isinstance(as_of, int):
        return as_of
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    return int(as_of.timestamp())


def lane_states(lane: str) -> tuple[int, int]:
    if lane not in LANE_STATES:
        raise ValueError(f"unknown lane {lane!r}; expected one of {sorted(LANE_STATES)}")
    return LANE_STATES[lane]
