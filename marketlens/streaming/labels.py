"""One label per order from labelling replies as they stream in, in any order.

Each micro-batch is sanitised against what was sent, reduced to the earliest reply per order and written under
the batch id, so a replayed batch rewrites exactly what it wrote before. The label of an order is the earliest
of its written replies: one made later never changes it, whenever it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.reviews import earliest_replies, first_labels, sanitise_labels
from marketlens.session import state_dir
from marketlens.settings import DEFAULT
from marketlens.sources.tables import read_table
from marketlens.streaming.common import batch_folder, read_stream, run_until_caught_up


def label_replies_stream_merge(spark: SparkSession, folder: str, state_root: str | None = None) -> DataFrame:
    root = state_root or state_dir(spark, "labels_stream", folder)
    requests = read_table(spark, folder, "label_requests", check=False)
    stream = read_stream(spark, folder, "label_replies")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        earliest_replies(sanitise_labels(requests, batch, DEFAULT)).write.mode("overwrite").parquet(batch_folder(root, batch_id))

    run_until_caught_up(stream.writeStream.foreachBatch(write_batch), f"{root}/checkpoint")
    return first_labels(spark.read.parquet(f"{root}/batches"))
