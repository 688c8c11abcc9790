"""Test column type inference for files without a declared schema."""

import csv

from farelane.plans.quality.structure import infer_column_types
from farelane.sources.files import CSV_WITH_HEADER
from tests.support.compare import assert_rows_equal


def test_infers_narrowest_type_that_fits_all_values(spark, tmp_path):
    columns = [
        ("int", "007", "-2147483648"),
        ("int", "", "+1"),
        ("bigint", "1", "2147483648"),
        ("double", "1", "2.50"),
        ("double", "1", "5."),
        ("date", "2016-02-29", None),
        ("timestamp", "2017-01-01 10:00", "2017-01-01 10:00:30"),
        ("string", "2017-01-01 10:00", "2017-02-30 10:00"),
        ("string", "2017-01-01 10:00", "2017-03"),
        ("string", "1", "1d"),
        ("string", "1", "1,000"),
        ("string", "1", "2016-02-29"),
        ("string", None, ""),
    ]
    expected_types, *rows = zip(*columns)
    with (tmp_path / "export.csv").open("w") as file:
        csv.writer(file, lineterminator="\n").writerows(
            [range(len(expected_types)), *rows]
        )
    inferred = infer_column_types(spark, str(tmp_path)).select(
        "position", "inferred_type"
    )
    assert_rows_equal(inferred, enumerate(expected_types, 1))


def test_large_table_is_split_into_files_and_inference_reads_all(spark, tmp_path):
    codes = spark.range(300_000, numPartitions=1).selectExpr(
        "if(id < 299999, '7', 'x') AS code"
    )
    CSV_WITH_HEADER.write(codes, str(tmp_path), "overwrite")
    row_counts = [
        len(path.read_text().splitlines()) - 1 for path in tmp_path.glob("part-*")
    ]
    assert sorted(row_counts) == [50_000, 250_000]
    assert_rows_equal(
        infer_column_types(spark, str(tmp_path)), [("code", 1, "string", 300_000)]
    )
