"""Driver and rider jobs: attributes, names, activity and sampling."""

from farelane.plans.people.activity import (
    active_riders,
    idle_drivers,
    ride_gap_extremes,
    top_riders_and_drivers,
)
from farelane.plans.people.attributes import (
    count_people_segments,
    derive_rider_columns,
    driver_rating_cards,
    handle_missing_rider_values,
)
from farelane.plans.people.names import first_name_sets, similar_first_names
from farelane.plans.people.nesting import explode_vehicle_details, nest_driver_details
from farelane.plans.people.samples import sample_riders_by_sex, split_riders

__all__ = [
    "active_riders",
    "count_people_segments",
    "derive_rider_columns",
    "driver_rating_cards",
    "explode_vehicle_details",
    "first_name_sets",
    "handle_missing_rider_values",
    "idle_drivers",
    "nest_driver_details",
    "ride_gap_extremes",
    "sample_riders_by_sex",
    "similar_first_names",
    "split_riders",
    "top_riders_and_drivers",
]
