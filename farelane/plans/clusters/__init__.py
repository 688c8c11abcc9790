"""Clustering jobs for student home locations and trips."""

from farelane.plans.clusters.homes import (
    cluster_student_homes,
    student_mixture_components,
)
from farelane.plans.clusters.trips import (
    assign_trip_clusters,
    cluster_trips,
    standardize_trip_coordinates,
)

__all__ = [
    "assign_trip_clusters",
    "cluster_student_homes",
    "cluster_trips",
    "standardize_trip_coordinates",
    "student_mixture_components",
]
