"""Check that seeded model fits are reproducible across file layouts and partition counts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from farelane.plans import clusters, reviews
from farelane.session import overridden
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.tables import write_tables


@pytest.fixture(scope="module")
def recut_dir(spark, sample_dir, tmp_path_factory) -> str:
    """Sample tables rewritten in reverse row order, with five files per table."""
    tables = {
        name: pq.read_table(Path(sample_dir, f"{name}.parquet")).to_pylist()[::-1]
        for name in ("rides", "riders", "ride_reviews")
    }
    return write_tables(tmp_path_factory.mktemp("recut"), files=5, **tables)


@pytest.mark.parametrize(
    "job",
    [
        clusters.cluster_student_homes,
        clusters.cluster_trips,
        clusters.student_mixture_components,
        reviews.review_topic_mixtures,
        reviews.review_topics,
    ],
)
def test_results_are_independent_of_file_layout_and_partitioning(
    spark, sample_dir, recut_dir, job
):
    with overridden(spark, {"spark.sql.files.minPartitionNum": "2"}):
        expected = collect_rows(job(spark, sample_dir))
    overrides = {
        "spark.sql.files.minPartitionNum": "12",
        "spark.sql.shuffle.partitions": "3",
    }
    with overridden(spark, overrides):
        assert_rows_equal(job(spark, recut_dir), expected)
