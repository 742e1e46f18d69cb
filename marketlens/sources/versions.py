"""Written tables that keep their earlier versions.

A version is a list of folders, one for each part of the table; a log row names them. Writers add new folders
and then one log row, so readers see either the version before or the complete new one, and a write that
fails changes nothing. A merge rewrites only the parts that it touches. Nothing is ever deleted here. One
writer at a time is assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.session import state_dir, table_exists

LOG = ("version int, change string, applied_at timestamp, rows_written bigint, rows_replaced bigint, columns string, "
       "parts map<string, string>")
WHOLE = "all"


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def log(self) -> DataFrame:
        """One row per version, with the change that made it."""
        if not table_exists(self.spark, f"{self.path}/_log"):
            return self.spark.createDataFrame([], LOG)
        return self.spark.read.schema(LOG).json(f"{self.path}/_log")

    def _entry(self, version: int | None = None) -> Row | None:
        log = self.log()
        return (log if version is None else log.where(F.col("version") == version)).orderBy(F.desc("version")).first()

    def _rows(self, entry: Row, parts: Sequence[str] | None = None) -> DataFrame:
        columns = T._parse_datatype_json_string(entry["columns"])
        folders = [folder for part, folder in entry["parts"].items() if parts is None or part in parts]
        return self.spark.read.schema(columns).parquet(*folders) if folders else self.spark.createDataFrame([], columns)

    def read(self, version: int | None = None) -> DataFrame:
        """The newest version, or an earlier one."""
        entry = self._entry(version)
        if entry is None:
            raise FileNotFoundError(f"no version {version or ''} of {self.path}")
        return self._rows(entry)

    def exists(self) -> bool:
        return self._entry() is not None

    def has(self, change: str) -> bool:
        return not self.log().where(F.col("change") == change).isEmpty()

    def _record(self, before: Row | None, change: str, written: int, replaced: int, columns: str, parts: dict[str, str]) -> None:
        number = before["version"] + 1 if before else 1
        row = (number, change, dt.datetime.now(dt.timezone.utc), written, replaced, columns, parts)
        self.spark.createDataFrame([row], LOG).coalesce(1).write.mode("append").json(f"{self.path}/_log")

    def stage(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` and return them as read back; readers don't see them before ``publish``."""
        self._staged = f"{self.path}/{uuid.uuid4().hex}"
        rows.write.parquet(self._staged)
        return self.spark.read.schema(rows.schema).parquet(self._staged)

    def publish(self, staged: DataFrame, change: str = "replaced") -> None:
        """Make the rows that were staged last the whole new version."""
        self._record(self._entry(), change, staged.count(), 0, staged.schema.json(), {WHOLE: self._staged})

    def replace(self, rows: DataFrame, change: str = "replaced") -> DataFrame:
        """Write ``rows`` as the whole new version and return it as read back."""
        written = self.stage(rows)
        self.publish(written, change)
        return written

    def append(self, rows: DataFrame, change: str = "appended") -> int:
        """Add ``rows`` beside those of the version before, and return how many there were; none make no version."""
        before, written = self._entry(), self.stage(rows)
        count = written.count()
        if count or before is None:
            parts = dict(before["parts"]) if before else {}
            self._record(before, change, count, 0, rows.schema.json(), parts | {self._staged.rsplit("/", 1)[-1]: self._staged})
        return count

    def merge(self, rows: DataFrame, change: str, key: str, part: Column) -> bool:
        """Add ``rows``, each in place of an earlier row with its ``key``, and say whether anything was done.

        ``change`` names the delivery; one that the log holds already is not applied again. ``key`` is never null
        and unique in ``rows``. ``part`` computes a row's part from its columns, as short plain text; a row may move to
        another part. The table must have been written by merges alone.
        """
        if self.has(change):
            return False
        before, folder = self._entry(), f"{self.path}/{uuid.uuid4().hex}"
        part = F.coalesce(part, F.lit("none")).alias("_part")
        rows.write.parquet(f"{folder}-delivery")
        new = self.spark.read.schema(rows.schema).parquet(f"{folder}-delivery")
        parts = dict(before["parts"]) if before else {}
        replaced = {}
        if before:
            earlier = self._rows(before).join(new.select(key), key, "left_semi")
            replaced = {row["_part"]: row["count"] for row in earlier.groupBy(part).count().collect()}
        touched = sorted({row["_part"] for row in new.select(part).distinct().collect()} | set(replaced))
        merged = new
        if before:
            merged = self._rows(before, touched).join(new.select(key), key, "left_anti").unionByName(new)
        merged.withColumn("_part", part).hint("rebalance", "_part").write.partitionBy("_part").parquet(folder)
        for name in touched:
            parts.pop(name, None)
        columns = T.StructType([*rows.schema.fields, T.StructField("_part", T.StringType())])
        for row in self.spark.read.schema(columns).parquet(folder).select("_part").distinct().collect():
            parts[row["_part"]] = f"{folder}/_part={row['_part']}"
        self._record(before, change, new.count(), sum(replaced.values()), rows.schema.json(), parts)
        return True


def job_table(spark: SparkSession, folder: str, name: str) -> VersionedTable:
    """The table that a job over the raw tables in ``folder`` keeps under ``name`` in the session's shared folder."""
    return VersionedTable(spark, state_dir(spark, name, folder))
