"""Speed calculations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from milepost.schema import MAX_PLAUSIBLE_MPH

# Conversion factor from m/s to mph, and the scale factor for rounding fine speeds to four decimal places.
MPH_PER_M_PER_S = 2.23694
FINE_SCALE = 10000.0


def plausible_moving_speed() -> Column:
    """Return `spd` if it is in the plausible range for a moving vehicle, otherwise null."""
    return F.when(F.col("spd").between(1, MAX_PLAUSIBLE_MPH), F.col("spd"))


def mph(distance_m: Column, duration_s: Column) -> Column:
    """Compute the speed in mph using double precision. Returns null if the duration is zero."""
    return F.try_divide(distance_m * MPH_PER_M_PER_S, duration_s)


def enforced_mph(distance_m: Column, duration_s: Column) -> Column:
    """The speed that average-speed control acts on; null for a duration of zero.

    Metres per second are a 32-bit float, which decides the last decimal of about one fine in fifty.
    Spark divides in doubles, and narrowing that quotient gives exactly the 32-bit result.
    """
    return (
        _round_to_float32(
            F.try_divide(_round_to_float32(distance_m), _round_to_float32(duration_s))
        )
        * MPH_PER_M_PER_S
    )


def round_fine_speed(speed: Column) -> Column:
    """Round the speed half up to four decimal places, as shown on a fine."""
    return F.floor(speed * FINE_SCALE + 0.5) / FINE_SCALE


def _round_to_float32(value: Column) -> Column:
    """Return the nearest 32-bit float as a double. Spark would optimize away a direct integer-to-float cast."""
    return value.cast("double").cast("float").cast("double")
