"""Load, join, publish and export the ride service's tables."""

from farelane.plans.warehouse.cleaning import (
    clean_demographics,
    clean_drivers,
    clean_ride_reviews,
    clean_ride_routes,
    clean_riders,
    clean_rides,
    clean_weather,
)
from farelane.plans.warehouse.exports import (
    export_analysis_extract,
    export_riders,
    sort_rides,
)
from farelane.plans.warehouse.joining import join_rides, join_rides_with_context
from farelane.plans.warehouse.publishing import publish_catalog, rebuild_warehouse
from farelane.plans.warehouse.staff import enrich_staff_database

__all__ = [
    "clean_demographics",
    "clean_drivers",
    "clean_ride_reviews",
    "clean_ride_routes",
    "clean_riders",
    "clean_rides",
    "clean_weather",
    "enrich_staff_database",
    "export_analysis_extract",
    "export_riders",
    "join_rides",
    "join_rides_with_context",
    "publish_catalog",
    "rebuild_warehouse",
    "sort_rides",
]
