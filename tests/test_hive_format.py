"""Test Hive-format tables, which need a separate Spark session with an embedded metastore."""

import multiprocessing
import os
from concurrent.futures import ProcessPoolExecutor

from farelane.plans.warehouse.publishing import publish
from farelane.session import build_session
from farelane.sources.catalog import Database


def publish_and_read_back(folder: str) -> tuple:
    os.chdir(folder)
    spark_conf = {
        "spark.sql.catalogImplementation": "hive",
        "spark.sql.warehouse.dir": folder,
    }
    with build_session("hive", "local[1]", spark_conf) as spark:
        database = Database(spark, "in_hive", table_format="hive")
        people_df = spark.sql(r"SELECT 'two\nlines' AS name, DATE '2017-03-01' AS born")
        publish(database, {"people": people_df}, folder)
        metadata = {
            row[0]: row[1]
            for row in spark.sql("DESCRIBE EXTENDED in_hive.people").collect()
        }
        rows = database.read("people").selectExpr("name", "string(born)").collect()
        return metadata["Provider"], database.describe("people"), list(map(tuple, rows))


def test_hive_table_preserves_newlines_and_stores_dates_as_timestamps(tmp_path):
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        provider, dtypes, rows = pool.submit(
            publish_and_read_back, str(tmp_path)
        ).result()
    assert provider == "hive"
    assert dtypes == {"name": "string", "born": "timestamp"}
    assert rows == [("two\nlines", "2017-03-01 00:00:00")]
