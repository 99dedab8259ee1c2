"""Column-level helpers built only from Spark's own expressions."""

from isoterma.functions.ids import document_id
from isoterma.functions.numeric import round_half_even, round_half_up
from isoterma.functions.time import (
    day_of_week_sunday_first,
    hour_floor,
    in_half_open_range,
    in_year,
    instant_to_utc_wall_clock,
    month_name_padded,
    month_start,
    parse_feed_time,
    wall_clock_as_utc,
    wall_clock_to_instant,
)

__all__ = [
    "day_of_week_sunday_first",
    "document_id",
    "hour_floor",
    "in_half_open_range",
    "in_year",
    "instant_to_utc_wall_clock",
    "month_name_padded",
    "month_start",
    "parse_feed_time",
    "round_half_even",
    "round_half_up",
    "wall_clock_as_utc",
    "wall_clock_to_instant",
]
