import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlens.sources import files
from marketlens.sources.raw_load import LoadFailed, current_version, published_folder
from marketlens.sources.tables import RAW_TABLES, SCHEMAS

# Texts made up for the test: everything that a delimited file could lose.
ODD = [None, "", " ", "a\rb", "a\r\nb", "\n", "\\", "a\\", '\\"', '"', '""', "a,b", " padded ", "\ttab\t", "#x", "null", "\\N", "é😀", " ", " ", "00123"]


def test_every_text_comes_back(spark, tmp_path):
    columns = SCHEMAS["order_reviews"]
    at = dt.datetime(2018, 1, 2, 3, 4, 5, 123)
    made = spark.createDataFrame([(str(i), a, i, a, b, at, None) for i, a in enumerate(ODD) for b in ODD] + [(None,) * 7] * 2, columns)
    path = str(tmp_path / "reviews.csv")
    files.write_text(made.repartition(3), path)
    loaded = files.read_text(spark, path, columns)
    assert files.text_records(spark, path, columns) == loaded.count() == len(ODD) ** 2 + 2
    assert files.changed_rows(loaded, made) == 0
    assert files.changed_rows(loaded, made.where("review_id <> '3'")) == len(ODD) + 2
    assert files.changed_rows(made.union(made), made) == len(ODD) ** 2 + 2


@pytest.fixture
def delivery(spark, tmp_path):
    folder = str(tmp_path / "files")
    values = {"string": "x, y", "int": 3, "timestamp_ntz": dt.datetime(2018, 1, 2), "decimal(10,2)": Decimal("0.10")}
    for name in RAW_TABLES:
        row = tuple(values[f.dataType.simpleString()] for f in SCHEMAS[name])
        files.write_text(spark.createDataFrame([row, row], SCHEMAS[name]), f"{folder}/{name}.csv")
    asked = spark.createDataFrame([('How many "orders"?\n', None, "easy"), ("", "select 1", None)], files.QUESTIONS)
    for name in ("examples", "questions"):
        asked.agg(F.to_json(F.collect_list(F.struct("*")))).write.text(f"{folder}/{name}.json")
    return folder


def test_sources_are_published_together_or_not_at_all(spark, delivery, tmp_path):
    root = str(tmp_path / "raw")
    report = files.import_files(spark, delivery, root).collect()
    assert {(r["source"], r["file_rows"], r["loaded_rows"], r["status"]) for r in report} == {
        (name, 2, 2, "OK") for name in (*RAW_TABLES, "examples", "questions")}
    before = current_version(spark, root)
    assert {r["question"] for r in spark.read.parquet(f"{published_folder(spark, root)}/questions.parquet").collect()} == {'How many "orders"?\n', ""}
    originals = {name: spark.read.parquet(f"{root}/{before}/{name}.parquet") for name in (*RAW_TABLES, "examples", "questions")}
    with pytest.raises(LoadFailed) as failed:
        files.import_files(spark, delivery, root, originals | {"sellers": originals["sellers"].limit(1)})
    assert [row[0] for row in failed.value.report if row[-1] == "MISMATCH"] == ["sellers"]
    spark.createDataFrame([("x", "not a number")], "order_id string, order_item_id string").write.mode("append").option("header", True).csv(f"{delivery}/order_items.csv")
    with pytest.raises(Exception):
        files.import_files(spark, delivery, root)
    assert current_version(spark, root) == before
