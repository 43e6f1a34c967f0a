"""Detectors that transform a DataFrame of position reports into fines or alerts."""

from milepost.detectors.radar import speed_fines
from milepost.detectors.stops import accident_alerts
from milepost.detectors.zone import avg_speed_fines

__all__ = ["accident_alerts", "avg_speed_fines", "speed_fines"]
