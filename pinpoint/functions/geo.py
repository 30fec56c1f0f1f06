"""Coordinate expressions.

Distances are planar, in degrees: ``sqrt(dlat^2 + dlon^2)`` with no wrap of
longitude, which is what the profile and scoring rules are defined on.  A
density is therefore in requests per square degree.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that reads as a plain decimal number: optional sign, digits with an
# optional fraction, or a bare fraction.  No exponent, no NaN or infinity words.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def planar_distance(lat1, lon1, lat2, lon2) -> Column:
    """``sqrt((lat1 - lat2)^2 + (lon1 - lon2)^2)``; squares by multiplication."""
    dy = _col(lat1) - _col(lat2)
    dx = _col(lon1) - _col(lon2)
    return F.sqrt(dy * dy + dx * dx)


def is_nan_safe(c) -> Column:
    """True when the value is NULL or NaN."""
    c = _col(c)
    return c.isNull() | F.isnan(c)


def is_present(lat, lon) -> Column:
    """Both coordinates are non-NULL and not NaN (infinite values pass)."""
    return ~is_nan_safe(lat) & ~is_nan_safe(lon)


def is_valid_position(lat, lon) -> Column:
    """Both coordinates are present, within the range of degrees, and not both 0."""
    lat, lon = _col(lat), _col(lon)
    return is_present(lat, lon) & lat.between(-90, 90) & lon.between(-180, 180) & ~((lat == 0) & (lon == 0))


def is_finite(c) -> Column:
    """Non-NULL, not NaN and not infinite."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def narrow_to_float32(c) -> Column:
    """Round a double to the nearest IEEE 32-bit float and widen it back."""
    return _col(c).cast("float").cast("double")


def parse_decimal(text) -> Column:
    """Read coordinate text as a double.

    Surrounding white space is ignored; NULL, empty, ``NaN``, ``n/a`` or any text
    that is not a finite decimal number gives NULL.  ``' 45.50'`` and ``'45.5'``
    give the same double.
    """
    t = F.trim(_col(text))
    parsed = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    return F.when(is_finite(parsed), parsed)


def grid_cell(c, size: float) -> Column:
    """Index of the ``size``-wide grid cell holding the value, as a long.

    The quotient is clamped to +-1e15 first, so absurd coordinates land in far
    away cells instead of overflowing the cast.
    """
    q = F.least(F.greatest(_col(c) / F.lit(size), F.lit(-1e15)), F.lit(1e15))
    return F.floor(q).cast("long")
