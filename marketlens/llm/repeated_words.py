"""Removes every word that lies in a window of words which also starts earlier in the corpus.

A count-min sketch comes first: every window adds to a counter chosen by its anchor gram, partitions count
for themselves, and their sketches are merged. Equal windows share a counter, so its total can only be too
high. A second pass groups the windows whose total is above one exactly; no repeated window is lost. The
sketch has a fixed number of counters for each run of windows and is spread over tasks by ranges, so its width does
not depend on any machine's memory, and one row of counters is enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm import runs as r
from marketlens.llm import sketch
from marketlens.llm.common import saved

REMEMBERED_WORDS = 400_000


class WordHashes(dict):
    """A 64-bit hash of each word, kept for the next time."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = hashed = xxhash.xxh3_64_intdigest(word)
        return hashed


_hashes = WordHashes()


def words(text: str | None) -> np.ndarray:
    """Hashes of the words of a text; ASCII white space separates them."""
    found = (text or "").encode("utf-8").split()
    return np.fromiter(map(_hashes.__getitem__, found), np.uint64, len(found))


def single_windows(docs: DataFrame, runs: DataFrame, windows: r.Windows) -> DataFrame:
    """Every window of the given runs of ``docs`` (row, doc, text): key, a hash of its words, row, doc, first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part, found = batch.slice(start, 256), []
                for text, (first, size) in zip(part.column(2), r.structs(part.column(3))):
                    at = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
                    pieces, = r.gram_hashes(windows.symbols(text.as_py()), windows.piece)
                    found.append((windows.spans(pieces, at, np.ones_like(at)), at.astype(np.int32)))
                keys, places = (np.concatenate([f[i] for f in found]) for i in range(2))
                owners = [np.repeat(part.column(i).to_numpy(), [len(f[0]) for f in found]) for i in range(2)]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, (keys, *owners, places))), ["key", "row", "doc", "first"])

    wanted = runs.groupBy("row").agg(F.collect_list(F.struct("first", "size")).alias("wanted"))
    # Repeated rows have equal texts; one of them is enough.
    held = docs.select("row", "doc", "text").join(wanted.hint("shuffle_hash"), "row").dropDuplicates(["row"])
    return held.mapInArrow(run, "key long, row long, doc long, first int")


def removals(docs: DataFrame, length: int = 20, id: str = "doc_id", text: str = "text") -> DataFrame:
    """What is cut from each text that repeats ``length`` words found earlier: row, kept, n_removed.

    Earlier means a smaller id, or the same id and an earlier word; a null id comes last. ``kept`` is the
    other words, joined by one space; ``row`` is ``xxhash64(id, text)``. Texts that lose nothing are not
    returned. Repeated rows start at equal places, so neither is earlier than the other.
    """
    windows = r.Windows(words, length, 1 << max(0, (length // 2).bit_length() - 1))
    rows = r.keyed(docs, id, text)
    every = saved(r.text_runs(rows, windows), "runs")
    bits = sketch.width_bits(every.count())
    repeated = saved(sketch.repeated_counters(sketch.partition_sketches(every, "gram", bits)), "sketch")
    runs = saved(every.withColumn("cell", sketch.counter("gram", bits)).join(repeated, "cell").drop("cell"), "repeated-runs")

    distinct = saved(r.distinct_runs(runs), "distinct-runs")
    firsts = distinct.where("copies > 1").select("gram", "span", F.struct("doc", "first").alias("place"))
    later = runs.join(firsts, ["gram", "span"]).where(F.struct("doc", "first") > F.col("place")).select("row", "first", "size")
    # The first copy of a run can still hold windows that start earlier within another run.
    single = saved(single_windows(rows, distinct.where("kinds > 1"), windows), "single-windows")
    starts = single.groupBy("key").agg(F.count("*").alias("n"), F.min(F.struct("doc", "first")).alias("place")).where("n > 1")
    starts = saved(starts.select("key", "place"), "first-starts")
    again = single.join(starts, "key").where(F.struct("doc", "first") > F.col("place")).select("row", "first", F.lit(1).alias("size"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row, body, places in zip(batch.column(0), batch.column(1), r.structs(batch.column(2))):
                found = body.as_py().encode("utf-8").split()
                gone = r.covered(*places, length, len(found))
                kept = b" ".join(compress(found, (~gone).tolist()))
                out.append((row.as_py(), kept.decode("utf-8"), int(gone.sum())))
            yield pa.RecordBatch.from_arrays([pa.array([o[i] for o in out], kind) for i, kind in enumerate((pa.int64(), pa.string(), pa.int64()))],
                                             ["row", "kept", "n_removed"])

    held = rows.select("row", "text").join(r.listed(later.unionByName(again)).hint("shuffle_hash"), "row")
    return held.mapInArrow(cut, "row long, kept string, n_removed long")
