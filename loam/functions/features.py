"""Column functions for tabular features: log target, dates, distances, flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def log_target(c: Column | str, inverse: bool = False) -> Column:
    """``ln(1 + x)`` on a target, or ``e^x - 1`` to undo it on predictions."""
    return F.expm1(_col(c)) if inverse else F.log1p(_col(c))


def nonzero_flag(c: Column | str) -> Column:
    """1 when non-zero, 0 when zero, NULL when NULL."""
    return (_col(c) != 0).cast("int")


def haversine_km(lon1: Column | str, lat1: Column | str, lon2: Column | str, lat2: Column | str) -> Column:
    """Great-circle distance in km on a sphere of radius 6371 km; longitude first."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def is_real_date(y: Column | str, m: Column | str, d: Column | str) -> Column:
    """True when year, month and day name a real calendar date (so not 30 February)."""
    y, m, d = _col(y), _col(m), _col(d)
    month_ok = y.isNotNull() & m.between(1, 12) & d.isNotNull()
    last_day = F.dayofmonth(F.last_day(F.make_date(y, m, F.lit(1))))
    return F.when(month_ok, (d >= 1) & (d <= last_day)).otherwise(F.lit(False))


def assemble_date(y: Column | str, m: Column | str, d: Column | str) -> Column:
    """The date of year, month and day; NULL when they do not name a real date."""
    return F.when(is_real_date(y, m, d), F.make_date(_col(y), _col(m), _col(d)))


def days_since_mid_june(year: Column | str, date: Column | str) -> Column:
    """Days from 15 June of ``year`` to ``date``; negative when earlier."""
    return F.datediff(_col(date), F.make_date(_col(year), F.lit(6), F.lit(15))).cast("int")


def years_since_mid_june(year: Column | str, date: Column | str) -> Column:
    """Whole calendar years from 15 June of ``year`` to ``date``, truncated toward zero."""
    months = F.months_between(_col(date), F.make_date(_col(year), F.lit(6), F.lit(15)), roundOff=False)
    return (months / 12).cast("int")
