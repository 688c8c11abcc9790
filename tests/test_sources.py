"""Test that data round-trips through files, the catalog and in-memory sources."""

import datetime
import itertools
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.errors import AnalysisException

from farelane.sources import catalog, files
from farelane.sources.literal import array_literal, from_pandas, from_rows
from farelane.sources.schemas import RAW_FORMATS, RAW_SCHEMAS
from tests.support.awkward import NAMES, REVIEWS
from tests.support.compare import assert_rows_equal


@pytest.fixture
def texts(spark):
    non_empty_texts = [text for text in NAMES + REVIEWS if text != ""]
    rows = [(text, index, text) for index, text in enumerate(non_empty_texts)]
    return from_rows(spark, rows, "opening string, number int, closing string")


@pytest.mark.parametrize("name", sorted(set(files.FORMATS_BY_NAME) - {"text"}))
def test_free_text_round_trips_in_each_format(texts, tmp_path, name):
    path = (tmp_path / "table").as_uri()
    file_format = files.FORMATS_BY_NAME[name]
    assert_rows_equal(files.store(texts, path, file_format), texts)
    with pytest.raises(AnalysisException, match="already exists"):
        file_format.write(texts, path)


@pytest.mark.parametrize("form", [files.CSV_WITH_HEADER, files.TSV], ids=["csv", "tsv"])
def test_special_character_sequences_round_trip(spark, tmp_path, form):
    special_chars = ["", *'"\\,\t\n\r\0 #a']
    values = sorted(
        {"".join(chars) for chars in itertools.product(special_chars, repeat=4)} - {""}
    )
    df = from_rows(
        spark, zip(values, reversed(values)), "opening string, closing string"
    )
    assert_rows_equal(files.store(df, str(tmp_path / "table"), form), df)


def test_raw_fields_map_by_position_and_malformed_values_become_null(spark, tmp_path):
    (tmp_path / "a.tsv").write_text("other\theader\tnames\n007\t41000\t30.5\n")
    (tmp_path / "b.tsv").write_text("other\theader\tnames\n008\tn/a\t\n009\t5\n")
    df = RAW_FORMATS["demographics"].read(
        spark, str(tmp_path), RAW_SCHEMAS["demographics"]
    )
    assert_rows_equal(
        df, [("007", 41000, Decimal("30.5")), ("008", None, None), ("009", 5, None)]
    )


def test_with_options_overrides_format_defaults(spark, tmp_path):
    (tmp_path / "export.csv").write_bytes(b"code,day\r\n007,2017-01-02\r\n")
    file_format = files.CSV_WITH_HEADER.with_options(lineSep="\r\n", inferSchema=True)
    assert_rows_equal(
        file_format.read(spark, str(tmp_path)), [(7, datetime.date(2017, 1, 2))]
    )


def test_only_finished_writes_are_complete(spark, tmp_path):
    (tmp_path / "begun").mkdir()
    files.store(spark.range(1), str(tmp_path / "finished"))
    assert files.list_complete_subfolders(spark, str(tmp_path)) == ["finished"]
    assert files.is_complete(spark, str(tmp_path / "finished"))
    assert not files.is_complete(spark, str(tmp_path / "begun"))
    assert not files.is_complete(spark, str(tmp_path / "absent"))


def test_database_lifecycle(spark, texts, tmp_path):
    unrelated_file = tmp_path / "neighbour.txt"
    unrelated_file.write_text("not the database's")
    database = catalog.Database(spark, "scratch")
    database.create(str(tmp_path))
    for name in ("kept", "dropped"):
        database.save(name, texts)
    database.drop_table("dropped")
    catalog.register_views({"only_a_view": texts})

    assert "scratch" in catalog.list_databases(spark)
    assert database.tables() == ["kept"]
    assert database.describe("kept") == dict(texts.dtypes)
    assert_rows_equal(database.read("kept"), spark.sql("SELECT * FROM only_a_view"))
    database.drop()
    assert "scratch" not in catalog.list_databases(spark)
    assert list(tmp_path.iterdir()) == [unrelated_file]


def test_sql_functions_can_be_looked_up(spark):
    assert_rows_equal(catalog.list_functions(spark, "leven*"), [("levenshtein",)])
    assert "Examples" in catalog.describe_function(spark, "levenshtein")


def test_missing_pandas_values_become_null(spark):
    pandas_df = pd.DataFrame({"x": [1.5, float("nan")], "name": [None, "b"]})
    assert_rows_equal(from_pandas(spark, pandas_df), [(1.5, None), (None, "b")])


def test_array_literal_preserves_arbitrary_strings(spark):
    assert_rows_equal(spark.range(1).select(array_literal(NAMES, "string")), [(NAMES,)])
