"""Shared plumbing for the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.tables import SCHEMAS


def read_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A raw table read as a stream of its Parquet files, in file order, with the declared schema.

    The table's files are the ones named ``<name>.parquet*`` in the folder (a single file, or the
    parts an upstream writer drops next to it as new data arrives), and those in a folder of that name.
    All files that are new at a run's start form one batch: what a batch looks up is read once a run, not
    once a file.
    """
    return spark.readStream.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet*")


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable from the checkpoint)."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batches/batch_id={batch_id}"
