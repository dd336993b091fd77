"""Column expressions shared by the jobs."""

from tessera.functions.geo import EARTH_RADIUS_MILES, haversine_miles
from tessera.functions.grid import STUDY_GRID, Grid, offsets_3d
from tessera.functions.numbering import global_row_number
from tessera.functions.parsing import (parse_decimal, parse_long, parse_pickup_time, parse_point,
                                       parse_rectangle, rectangle_is_valid, strip_line, to_text)

__all__ = [
    "EARTH_RADIUS_MILES", "Grid", "STUDY_GRID", "global_row_number", "haversine_miles", "offsets_3d",
    "parse_decimal", "parse_long", "parse_pickup_time", "parse_point", "parse_rectangle",
    "rectangle_is_valid", "strip_line", "to_text",
]
