"""Helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.session import work_dir


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the session's shared folder and read it back.

    Later steps then start from files that outlive any executor. Saving the totals of a grouping before
    they are joined back also lets Spark split the join's hot keys, which it can't within one stage.
    """
    path = work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(*columns: str) -> Column:
    """A 64-bit key of a row's content; identical rows share it, nulls are allowed."""
    return F.xxhash64(*columns)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of documents that no model here learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def schema_with(df: DataFrame, **added: T.DataType) -> T.StructType:
    """The schema of ``df`` followed by new nullable columns."""
    return T.StructType([*df.schema.fields, *(T.StructField(name, kind) for name, kind in added.items())])


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch] | pa.RecordBatch],
                schema: T.StructType | str) -> DataFrame:
    """Apply ``function`` to every Arrow batch of ``df``; it returns one batch or several."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = function(batch)
            if isinstance(out, pa.RecordBatch):
                yield out
            else:
                yield from out

    return df.mapInArrow(run, schema)
