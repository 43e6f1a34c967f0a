"""Thresholds for detecting traffic offences and accidents."""

from dataclasses import dataclass

# Default instantaneous speed limit where no other limit is posted, in mph.
SPEED_LIMIT = 90
# Maximum gap between consecutive reports in the same trip.
MAX_SILENCE_S = 120
# Maximum difference between arrival time and event time for a report to count as on time.
MAX_DELAY_S = 120
# Window duration for traffic aggregations.
TRAFFIC_WINDOW_S = 300
# Speed below which traffic counts as jammed, in mph.
JAM_MPH = 40


@dataclass(frozen=True)
class ZoneRule:
    """A stretch under average-speed control.

    Attributes:
        first_seg: First segment of the stretch, inclusive.
        last_seg: Last segment of the stretch, inclusive.
        avg_limit: Highest lawful average speed, in mph.
        gap_s: Longest silence that still counts as one visit.
    """

    first_seg: int = 52
    last_seg: int = 56
    avg_limit: float = 60
    gap_s: int = MAX_SILENCE_S

    def __post_init__(self) -> None:
        if self.first_seg > self.last_seg:
            raise ValueError(
                f"first_seg {self.first_seg} lies beyond last_seg {self.last_seg}"
            )
        if self.gap_s < 1:
            raise ValueError(f"gap_s must be at least 1, not {self.gap_s}")


@dataclass(frozen=True)
class RunRule:
    """Alert condition: `run_length` consecutive reports that span exactly `span_s` seconds."""

    run_length: int = 4
    span_s: int = 90

    def __post_init__(self) -> None:
        if self.run_length < 2:
            raise ValueError(f"run_length must be at least 2, not {self.run_length}")
        if self.span_s < 1:
            raise ValueError(f"span_s must be at least 1, not {self.span_s}")


@dataclass(frozen=True)
class WarningRule:
    """Warning condition: an accident alert at most `live_s` seconds old and at most `reach_m` metres ahead."""

    live_s: int = 60
    reach_m: int = 5280

    def __post_init__(self) -> None:
        if self.live_s < 0:
            raise ValueError(f"live_s must not be negative, but is {self.live_s}")
        if self.reach_m < 1:
            raise ValueError(f"reach_m must be at least 1, not {self.reach_m}")


@dataclass(frozen=True)
class Rules:
    """Configuration for all three detectors."""

    speed_limit: int = SPEED_LIMIT
    zone: ZoneRule = ZoneRule()
    stop: RunRule = RunRule()
