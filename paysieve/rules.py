"""Screening rules shared by all jobs."""

import math
from dataclasses import dataclass
from datetime import timedelta

# Decision statuses. Consumers expect these exact labels in both dialects.
ACCEPTED = "Aceptada"
REJECTED = "Rechazada"


@dataclass(frozen=True)
class Rules:
    """Thresholds and window settings for rejecting transactions and raising alerts.

    Attributes:
        amount_limit: Amounts above it are rejected; the limit itself is accepted.
        max_rejections: A window with more rejections than this raises an alert.
        window: Event-time window duration, in whole seconds.
        delay: Watermark delay relative to the latest event time, in whole seconds.
    """

    amount_limit: float = 10_000.0
    max_rejections: int = 5
    window: timedelta = timedelta(minutes=1)
    delay: timedelta = timedelta(seconds=10)

    def __post_init__(self) -> None:
        if not math.isfinite(self.amount_limit):
            raise ValueError(f"amount_limit must be finite, not {self.amount_limit}")
        if self.window <= timedelta(0) or self.window.microseconds:
            raise ValueError(
                f"window must be one or more whole seconds, not {self.window}"
            )
        if self.delay < timedelta(0) or self.delay.microseconds:
            raise ValueError(
                f"delay must be zero or more whole seconds, not {self.delay}"
            )
        if self.max_rejections < 0:
            raise ValueError(
                f"max_rejections must not be negative, not {self.max_rejections}"
            )


DEFAULT_RULES = Rules()
