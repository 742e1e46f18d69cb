"""Streaming jobs as runnable (spark, folder) entries."""

from marketlens.streaming.labels import label_replies_stream_merge
from marketlens.streaming.purchases import purchases_stream_daily
from marketlens.streaming.reviews import reviews_stream_latest

__all__ = ["label_replies_stream_merge", "purchases_stream_daily", "reviews_stream_latest"]
