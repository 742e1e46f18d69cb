"""Latest review per order kept up to date while reviews arrive as a stream.

The winner per order has the greatest answer time, null first, then the smallest review_id. Each batch writes
the winners among its own reviews under the batch id, and the table is the winner among those, so the result
does not depend on arrival order or batch sizes. No reviews are held in memory between batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.clean import clean_review_text
from marketlens.session import state_dir
from marketlens.streaming.common import batch_folder, read_stream, run_until_caught_up

REVIEW_COLUMNS = ("review_id", "review_score", "review_comment_title", "review_comment_message",
                  "review_creation_date", "review_answer_timestamp")


LATE_LIMIT = dt.datetime(9999, 12, 31)


def winner_key():
    ts = F.col("review_answer_timestamp")
    # Smaller key wins: null answer time first, then the latest time (smallest distance to a far
    # future instant, on local values), then the smallest id.
    return F.struct(ts.isNotNull(), F.timestamp_diff("MICROSECOND", ts, F.lit(LATE_LIMIT)), F.col("review_id"))


def latest_reviews(reviews: DataFrame) -> DataFrame:
    winners = reviews.groupBy("order_id").agg(F.min_by(F.struct(*REVIEW_COLUMNS), winner_key()).alias("r"))
    return winners.select("order_id", "r.*")


def reviews_stream_latest(spark: SparkSession, folder: str, state_root: str | None = None) -> DataFrame:
    root = state_root or state_dir(spark, "reviews_stream", folder)
    stream = clean_review_text(read_stream(spark, folder, "order_reviews"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        latest_reviews(batch).write.mode("overwrite").parquet(batch_folder(root, batch_id))

    run_until_caught_up(stream.writeStream.foreachBatch(write_batch), f"{root}/checkpoint")
    return latest_reviews(spark.read.parquet(f"{root}/batches"))
