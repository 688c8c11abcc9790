"""Ride analytics: distributions, breakdowns, demand, ride history and routes."""

from farelane.plans.rides.breakdowns import (
    distance_cube,
    distance_density,
    distance_histograms,
    distance_letter_values,
    distance_rollup,
    pivot_found_services,
    sample_ride_scatter,
    service_mix_by_rider_group,
    student_service_pivot,
)
from farelane.plans.rides.demand import (
    quarterly_service_grid,
    rides_by_hour_and_weekday,
    rides_by_weather_day,
)
from farelane.plans.rides.derived import attach_random_draws, derive_ride_columns
from farelane.plans.rides.distributions import (
    approximate_distance_quantiles,
    approximate_distinct_counts,
    category_frequencies,
    describe_ride_measures,
    distance_duration_grid,
    distance_percentiles,
    ride_correlations,
)
from farelane.plans.rides.history import (
    driver_recent_ratings,
    rank_rides_by_distance,
    rider_ride_gaps,
    rider_service_history,
    running_ride_totals,
)
from farelane.plans.rides.load_testing import amplified_rider_statistics
from farelane.plans.rides.questions import sql_service_summary
from farelane.plans.rides.routes import longest_ride_route, route_progress

__all__ = [
    "amplified_rider_statistics",
    "approximate_distance_quantiles",
    "approximate_distinct_counts",
    "attach_random_draws",
    "category_frequencies",
    "derive_ride_columns",
    "describe_ride_measures",
    "distance_cube",
    "distance_density",
    "distance_duration_grid",
    "distance_histograms",
    "distance_letter_values",
    "distance_percentiles",
    "distance_rollup",
    "driver_recent_ratings",
    "longest_ride_route",
    "pivot_found_services",
    "quarterly_service_grid",
    "rank_rides_by_distance",
    "ride_correlations",
    "rider_ride_gaps",
    "rider_service_history",
    "rides_by_hour_and_weekday",
    "rides_by_weather_day",
    "route_progress",
    "running_ride_totals",
    "sample_ride_scatter",
    "service_mix_by_rider_group",
    "sql_service_summary",
    "student_service_pivot",
]
