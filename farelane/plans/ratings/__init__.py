"""Feature engineering, classification and hyperparameter tuning for ride star ratings."""

from farelane.plans.ratings.features import rating_by_feature, rating_formula_features
from farelane.plans.ratings.five_stars import classify_high_rating, rating_score_roc
from farelane.plans.ratings.modelling import build_rating_features
from farelane.plans.ratings.tuning import (
    tune_rating_cross_validation,
    tune_rating_holdout,
)

__all__ = [
    "build_rating_features",
    "classify_high_rating",
    "rating_by_feature",
    "rating_formula_features",
    "rating_score_roc",
    "tune_rating_cross_validation",
    "tune_rating_holdout",
]
