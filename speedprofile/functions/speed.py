"""Speed arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from speedprofile.config import KPH_TO_MPH


def kph_to_mph(kph: Column) -> Column:
    """km/h to mph in double precision (never decimal)."""
    return kph.cast("double") * F.lit(KPH_TO_MPH)


def reciprocal(mph: Column, offset: float) -> Column:
    """1 / (speed + offset): a reading's contribution to a harmonic mean, in hours per mile."""
    return F.lit(1.0) / (mph + F.lit(offset))


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, null without error when the divisor is zero or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
