"""Cluster student riders by home location."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.concurrency import map_concurrently
from farelane.ml.mixture import GaussianMixtureModel, silhouette
from farelane.reporting import write_report, write_report_records, write_report_table
from farelane.sources.literal import from_rows
from farelane.sources.tables import clean_table
from farelane.workspace import job_folder, subfolder

SEED = 12345
# Coordinates are stored in degrees to six decimal places.
RESOLUTION = 1e-6


def student_homes(riders: DataFrame) -> DataFrame:
    """Select students with non-null home coordinates, as ``x`` (latitude) and ``y`` (longitude)."""
    return riders.filter(
        "student AND home_lat IS NOT NULL AND home_lon IS NOT NULL"
    ).selectExpr(
        "id AS rider_id", "gender", "double(home_lat) AS x", "double(home_lon) AS y"
    )


def cluster_student_homes(
    spark: SparkSession, data_dir: str, output: str | None = None, k: int = 2
) -> DataFrame:
    """Fit and save a Gaussian mixture of student homes, then assign clusters with the saved model.

    The components show where students are concentrated, such as around a campus. Also writes
    student counts by cluster and gender.
    """
    homes = student_homes(clean_table(spark, data_dir, "riders"))
    output_dir = output or job_folder(spark, "cluster_student_homes", data_dir)
    model_dir = subfolder(output_dir, "home_mixture")
    model = GaussianMixtureModel.fit(homes, k, SEED, RESOLUTION)
    model.save(spark, model_dir)
    write_report(spark, output_dir, "mixture_fit", k=k, outcome=model.outcome)
    assignments = GaussianMixtureModel.load(spark, model_dir).assign(homes)
    write_report_table(
        "students_by_cluster",
        assignments.groupBy("cluster", "gender").count(),
        output_dir,
    )
    return assignments.select("rider_id", "gender", "cluster", "probabilities")


def student_mixture_components(
    spark: SparkSession,
    data_dir: str,
    component_counts: Sequence[int] = (2, 3),
    output: str | None = None,
) -> DataFrame:
    """Compare mixture parameters, log-likelihood and silhouette score across component counts.

    ``students`` is the number of students for whom a component is the most probable. The silhouette
    score is null if all students are assigned to the same component.
    """
    homes = student_homes(clean_table(spark, data_dir, "riders"))
    models = map_concurrently(
        spark,
        lambda k: GaussianMixtureModel.fit(homes, k, SEED, RESOLUTION),
        component_counts,
    )
    models_by_k = dict(zip(component_counts, models))
    outcomes = [{"k": k, "outcome": model.outcome} for k, model in models_by_k.items()]
    output_dir = output or job_folder(spark, "student_mixture_components", data_dir)
    write_report_records(spark, output_dir, "mixture_fit", outcomes)

    def summarize_components(k: int) -> list[tuple]:
        model = models_by_k[k]
        assignments = model.assign(homes)
        cluster_stats = (
            assignments.groupBy("cluster")
            .agg(F.count("*"), F.sum("log_density"))
            .collect()
        )
        sizes = {cluster: size for cluster, size, _ in cluster_stats}
        log_likelihood = sum(log_density for _, _, log_density in sorted(cluster_stats))
        silhouette_score = silhouette(assignments) if len(sizes) > 1 else None
        return [
            (
                k,
                index,
                *component,
                sizes.get(index, 0),
                log_likelihood,
                silhouette_score,
            )
            for index, component in enumerate(model.components)
        ]

    rows = [
        row
        for summary in map_concurrently(spark, summarize_components, component_counts)
        for row in summary
    ]
    schema = """
        k int, component int, weight double, mean_lat double, mean_lon double, var_lat double,
        var_lon double, covariance double, students bigint, log_likelihood double, silhouette double
    """
    return from_rows(spark, rows, schema)
