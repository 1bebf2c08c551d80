"""Column expressions shared by the operators; all are Spark built-ins."""

from faregrid.functions.time import (
    day_start,
    minutes_between,
    utc_date,
    utc_hour_of_day,
    utc_hour_start,
    utc_month,
    utc_year,
)
from faregrid.functions.trips import (
    folder_months_between,
    pickup_in_window,
    ratio,
    ride_type,
    trip_duration,
    units_of,
)

__all__ = [
    "day_start", "minutes_between", "utc_date", "utc_hour_of_day", "utc_hour_start", "utc_month", "utc_year",
    "folder_months_between", "pickup_in_window", "ratio", "ride_type", "trip_duration", "units_of",
]
