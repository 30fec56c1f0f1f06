"""Column expressions shared by the operators."""

from pinpoint.functions.csvline import split_csv_record
from pinpoint.functions.geo import (
    grid_cell,
    is_finite,
    is_nan_safe,
    is_present,
    narrow_to_float32,
    parse_decimal,
    planar_distance,
)
from pinpoint.functions.text import place_key

__all__ = [
    "grid_cell",
    "is_finite",
    "is_nan_safe",
    "is_present",
    "narrow_to_float32",
    "parse_decimal",
    "place_key",
    "planar_distance",
    "split_csv_record",
]
