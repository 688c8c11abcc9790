"""Data quality checks on the structure and plausibility of the raw tables."""

from farelane.plans.quality.plausibility import (
    check_ride_distances,
    rating_cancellation_crosstab,
    reconcile_driver_totals,
)
from farelane.plans.quality.structure import (
    audit_keys,
    infer_raw_schemas,
    profile_columns,
    summarize_numeric_columns,
)

__all__ = [
    "audit_keys",
    "check_ride_distances",
    "infer_raw_schemas",
    "profile_columns",
    "rating_cancellation_crosstab",
    "reconcile_driver_totals",
    "summarize_numeric_columns",
]
