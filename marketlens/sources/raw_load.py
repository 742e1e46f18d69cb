"""All-or-nothing load of the eight raw order tables.

Each table is read with its declared schema (a differing file fails the load), written to a new
staged version, and read back to reconcile row counts with the source. Only when every table
reconciles is the version published, by rewriting one small pointer dataset; readers always
resolve the pointer, so they see either the previous raw layer or the complete new one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import table_exists
from marketlens.sources.tables import RAW_TABLES, SchemaMismatch, read_table

REPORT_SCHEMA = "table_name string, source_rows bigint, loaded_rows bigint, status string"


class LoadFailed(RuntimeError):
    def __init__(self, report: list[tuple]):
        super().__init__("raw load did not reconcile; previous raw layer kept")
        self.report = report


def current_version(spark: SparkSession, root: str) -> str | None:
    if not table_exists(spark, f"{root}/_current"):
        return None
    row = spark.read.schema("version string").json(f"{root}/_current").first()
    return row["version"] if row else None


def published_folder(spark: SparkSession, root: str) -> str:
    """The folder of the currently published raw layer (one ``<table>.parquet`` per table)."""
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no raw layer published under {root}")
    return f"{root}/{version}"


def publish(spark: SparkSession, root: str, version: str) -> None:
    """Make a staged version the current one."""
    spark.createDataFrame([(version,)], "version string").coalesce(1).write.mode("overwrite").json(f"{root}/_current")


def load_raw(spark: SparkSession, source_folder: str, root: str,
             tables: tuple[str, ...] = RAW_TABLES) -> DataFrame:
    """Stage, reconcile and publish; returns the reconciliation report (one row per table)."""
    version = f"v-{uuid.uuid4().hex}"
    report = []
    for name in tables:
        try:
            src = read_table(spark, source_folder, name, check=True)
        except SchemaMismatch:
            report.append((name, None, None, "MISMATCH"))
            continue
        src.write.mode("errorifexists").parquet(f"{root}/{version}/{name}.parquet")
        source_rows = src.count()
        loaded_rows = spark.read.parquet(f"{root}/{version}/{name}.parquet").count()
        report.append((name, source_rows, loaded_rows, "OK" if source_rows == loaded_rows else "MISMATCH"))
    out = spark.createDataFrame(report, REPORT_SCHEMA)
    if all(r[3] == "OK" for r in report):
        publish(spark, root, version)
    else:
        raise LoadFailed(report)
    return out
