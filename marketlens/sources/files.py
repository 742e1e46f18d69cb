"""Loads tables from delimited text and JSON files without losing a value.

Text files are comma-separated with a header. A null is an empty field and an empty text is a quoted empty
field, so both come back as they were; quotes inside a field are doubled, and quoted fields may span lines. All
sources of a delivery are published together, or none.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.sources.raw_load import LoadFailed, publish
from marketlens.sources.tables import RAW_TABLES, SCHEMAS

TEXT = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
# Stands for an unquoted empty field while a file is parsed; no text is expected to equal it.
NO_VALUE = "\0no value\0"
QUESTIONS = T.StructType([T.StructField(name, T.StringType()) for name in ("question", "sql", "level")])
REPORT = "source string, file_rows bigint, loaded_rows bigint, changed_rows bigint, status string"


def write_text(rows: DataFrame, path: str) -> None:
    rows.write.options(**TEXT, nullValue="", emptyValue='""').csv(path)


def read_text(spark: SparkSession, path: str, columns: T.StructType) -> DataFrame:
    """A text file, or a folder of them, with its declared types; a malformed record or another header is an error."""
    return spark.read.schema(columns).options(**TEXT, nullValue=NO_VALUE, emptyValue="", multiLine=True, enforceSchema=False, mode="FAILFAST").csv(path)


def text_records(spark: SparkSession, path: str, columns: T.StructType) -> int:
    """Records of a text file, whatever their values; a quoted field that spans lines doesn't add any."""
    texts = T.StructType([T.StructField(name, T.StringType()) for name in columns.names])
    return spark.read.schema(texts).options(**TEXT, multiLine=True).csv(path).count()


def read_json_array(spark: SparkSession, path: str, columns: T.StructType) -> DataFrame:
    """The objects of a file that holds one JSON array."""
    return spark.read.schema(columns).options(multiLine=True, mode="FAILFAST").json(path)


def changed_rows(loaded: DataFrame, original: DataFrame) -> int:
    """Rows of ``loaded`` without an equal row of ``original``, each of which serves once."""
    both = loaded.withColumn("_n", F.lit(1)).unionByName(original.select(loaded.columns).withColumn("_n", F.lit(-1)))
    left = both.groupBy(*loaded.columns).agg(F.sum("_n").alias("_n")).where("_n > 0")
    return left.agg(F.coalesce(F.sum("_n"), F.lit(0))).first()[0]


def import_files(spark: SparkSession, folder: str, root: str, originals: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Load ``<table>.csv`` of the eight raw tables, ``examples.json`` and ``questions.json`` from ``folder``.

    Returns a row per source with the records in its file and the rows loaded. With ``originals``, tables by source
    name that the files were made from, every row is also compared with them. If all agree, the new layer is
    published under ``root``; otherwise the one before stays, and ``LoadFailed`` holds the report.
    """
    version, report = f"v-{uuid.uuid4().hex}", []
    sources = [(name, f"{folder}/{name}.csv", SCHEMAS[name]) for name in RAW_TABLES]
    sources += [(name, f"{folder}/{name}.json", QUESTIONS) for name in ("examples", "questions")]
    for name, path, columns in sources:
        if path.endswith(".csv"):
            rows, records = read_text(spark, path, columns), text_records(spark, path, columns)
        else:
            rows = read_json_array(spark, path, columns)
            records = spark.read.text(path, wholetext=True).select(F.sum(F.expr("json_array_length(value)"))).first()[0]
        target = f"{root}/{version}/{name}.parquet"
        rows.write.parquet(target)
        loaded = spark.read.schema(columns).parquet(target)
        count = loaded.count()
        changed = changed_rows(loaded, originals[name]) if originals else 0
        report.append((name, records, count, changed, "OK" if records == count and not changed else "MISMATCH"))
    if any(row[-1] != "OK" for row in report):
        raise LoadFailed(report)
    publish(spark, root, version)
    return spark.createDataFrame(report, REPORT)
