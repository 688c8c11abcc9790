"""Tune the regularization of the star rating linear regression model.

Each job reads the modelling table from the path ``table``, or builds it first if no path is given.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from farelane.ml.linear import Penalty, search_penalty
from farelane.ml.metrics import regression_quality
from farelane.plans.ratings.modelling import ModellingTable, load_modelling_table
from farelane.plans.ratings.splits import (
    HOLDOUT_FOLDS,
    VALIDATION_FOLD,
    learning_and_test,
    ride_fold,
)
from farelane.reporting import write_report
from farelane.sources.literal import from_rows
from farelane.workspace import job_folder

FOLD_SEED = 54321

_TRIALS_SCHEMA = """
    mix double, penalty double, validation_rows bigint, validation_rmse double,
    is_best boolean, test_rmse double
"""


def tune_rating_holdout(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table: str | None = None,
    l1_ratios: Sequence[float] = (0.0, 0.5, 1.0),
    penalties: Sequence[float] = (0.0, 0.002, 0.004, 0.006, 0.008, 0.01),
) -> DataFrame:
    """Grid-search elastic net parameters on one validation split, then test the best model."""
    output_dir = output or job_folder(spark, "tune_rating_holdout", data_dir)
    dataset = load_modelling_table(spark, data_dir, output_dir, table)
    param_grid = [
        Penalty(l1_ratio, strength) for l1_ratio in l1_ratios for strength in penalties
    ]
    return _tune(dataset, param_grid, HOLDOUT_FOLDS, [VALIDATION_FOLD], output_dir)


def tune_rating_cross_validation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table: str | None = None,
    penalties: Sequence[float] = (0.0, 0.1, 0.2, 0.3, 0.4, 0.5),
    num_folds: int = 3,
) -> DataFrame:
    """Select the lasso penalty by k-fold cross-validation, then test the best model."""
    output_dir = output or job_folder(spark, "tune_rating_cross_validation", data_dir)
    dataset = load_modelling_table(spark, data_dir, output_dir, table)
    param_grid = [Penalty(1.0, strength) for strength in penalties]
    trials = _tune(
        dataset,
        param_grid,
        dict.fromkeys(range(num_folds), 1),
        range(num_folds),
        output_dir,
    )
    column_renames = {"validation_rows": "train_rows", "validation_rmse": "mean_rmse"}
    return trials.drop("mix").withColumnsRenamed(column_renames)


def _tune(
    dataset: ModellingTable,
    param_grid: Sequence[Penalty],
    fold_weights: Mapping[int, float],
    validation_folds: Sequence[int],
    output_dir: str,
) -> DataFrame:
    """Hold out a test set, split the rest into folds, and return one row of metrics per penalty."""
    weighted_df = dataset.cases("star_rating", ride_fold(fold_weights, FOLD_SEED))
    train_df, test_df = learning_and_test(weighted_df)
    result = search_penalty(train_df, "star_rating", param_grid, validation_folds)
    test_rmse_by_trial = {}
    if result.model:
        predictions = result.model.transform(test_df)
        metrics = regression_quality(predictions, "prediction", "star_rating").first()
        test_rmse_by_trial[result.best] = metrics.rmse
        write_report(
            weighted_df.sparkSession,
            output_dir,
            "best_linear_model",
            **param_grid[result.best]._asdict(),
            intercept=result.model.intercept,
            coefficients=dict(
                zip(dataset.feature_names(), result.model.coefficients.toArray())
            ),
            test_r2=metrics.r2,
        )
    rows = [
        (
            *penalty,
            result.validation_rows,
            rmse,
            i == result.best,
            test_rmse_by_trial.get(i),
        )
        for i, (penalty, rmse) in enumerate(zip(param_grid, result.scores))
    ]
    return from_rows(weighted_df.sparkSession, rows, _TRIALS_SCHEMA)
