import pytest
from pyspark.sql import functions as F

from marketlens.sources.versions import VersionedTable

COLUMNS = "id string, month string, n int"


def rows(table, version=None):
    return sorted(tuple(r) for r in table.read(version).collect())


def test_merge_replaces_by_key_and_keeps_versions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    first = [("a", "01", 1), ("b", "01", 2), ("c", "02", 3), ("d", None, 4)]
    assert table.merge(spark.createDataFrame(first, COLUMNS), "one", "id", F.col("month"))
    second = spark.createDataFrame([("b", "03", 20), ("c", "02", 30), ("e", "01", 5)], COLUMNS)
    assert table.merge(second, "two", "id", F.col("month"))
    after = [("a", "01", 1), ("b", "03", 20), ("c", "02", 30), ("d", None, 4), ("e", "01", 5)]
    assert rows(table) == after and rows(table, 1) == first
    assert not table.merge(second, "two", "id", F.col("month"))
    assert rows(table) == after
    log = {r["version"]: r for r in table.log().collect()}
    assert [(log[v]["rows_written"], log[v]["rows_replaced"]) for v in (1, 2)] == [(4, 0), (3, 2)]
    # The part without a changed row is not written again.
    assert log[1]["parts"]["none"] == log[2]["parts"]["none"]


def test_part_left_empty_goes_and_failed_merge_changes_nothing(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    table.merge(spark.createDataFrame([("a", "01", 1)], COLUMNS), "one", "id", F.col("month"))
    bad = spark.createDataFrame([("a", "02", 1)], COLUMNS).withColumn("n", F.raise_error(F.lit("broken delivery")).cast("int"))
    with pytest.raises(Exception, match="broken delivery"):
        table.merge(bad, "two", "id", F.col("month"))
    assert rows(table) == [("a", "01", 1)] and not table.has("two")
    table.merge(spark.createDataFrame([("a", "02", 2)], COLUMNS), "two", "id", F.col("month"))
    assert rows(table) == [("a", "02", 2)]
    assert set(table.log().orderBy(F.desc("version")).first()["parts"]) == {"02"}


def test_replace_writes_a_whole_new_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    with pytest.raises(FileNotFoundError):
        table.read()
    for n in (1, 2):
        assert table.replace(spark.createDataFrame([("a", "01", n)], COLUMNS)).count() == 1
    assert rows(table) == [("a", "01", 2)] and rows(table, 1) == [("a", "01", 1)]
    assert table.replace(spark.createDataFrame([], COLUMNS)).count() == 0 and rows(table) == []
