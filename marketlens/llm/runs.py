"""Repeated windows of long sequences, found without shuffling every window.

Every window of a sequence has an anchor: the position of its smallest hashed gram. Neighbouring windows
mostly share an anchor and form a run, so a text has far fewer runs than windows. Equal windows have equal
grams at equal places, so windows whose anchor gram occurs once need no further look, and each later step
splits what is left by more of its content. Only hashes and counts are grouped across documents; these are
summed before they are shuffled, so a passage that a third of all documents hold costs no task more.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import saved

SEED, FACTOR = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


@dataclass(frozen=True)
class Windows:
    """What counts as a window: the text's symbols, their number in a window and in a gram (a power of two)."""

    symbols: Callable[[str | None], np.ndarray]
    length: int
    gram: int

    @property
    def piece(self) -> int:
        """The largest power of two that fits into a window."""
        return 1 << self.length.bit_length() - 1

    def spans(self, pieces: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """A hash of all that ``sizes`` windows from ``first`` on cover, from hashes of pieces that overlap.

        The windows must have one anchor or be single, which limits how far they reach.
        """
        count = max(2, -(-(2 * self.length - self.gram) // self.piece))
        room = sizes + (self.length - 1 - self.piece)
        out = sizes.astype(np.uint64) * np.uint64(SEED)
        for i in range(count):
            out = out * np.uint64(FACTOR) + pieces[first + room * i // (count - 1)]
            out ^= out >> np.uint64(32)
        return out.view(np.int64)


def doubled(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of twice as many symbols from each position on, from those of ``size`` symbols."""
    h = hashes[:-size] * np.uint64(FACTOR + 2 * size) + hashes[size:]
    h ^= h >> np.uint64(29)
    return h


def gram_hashes(symbols: np.ndarray, *sizes: int) -> list[np.ndarray]:
    """Hashes of the symbols from each position on, for each of the ``sizes``: rising powers of two."""
    h = (symbols.astype(np.uint64) + np.uint64(1)) * np.uint64(SEED)
    h ^= h >> np.uint64(31)
    out, size = [], 1
    for wanted in sizes:
        while size < wanted:
            h, size = doubled(h, size), size * 2
        out.append(h * np.uint64(SEED))
    return out


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours, from running minima of blocks in both directions."""
    count = len(values) - width + 1
    blocks = np.append(values, np.full(-len(values) % width, np.iinfo(np.uint64).max, np.uint64)).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(ahead[:count], behind[width - 1:width - 1 + count])


def runs(symbols: np.ndarray, windows: Windows) -> tuple[np.ndarray, ...]:
    """Per run of windows with one anchor: first window, number of windows, anchor, and hashes of the anchor's
    gram and of all that the windows cover."""
    if len(symbols) < windows.length:
        empty = np.zeros(0, np.int64)
        return empty, empty, empty, empty, empty
    hashes, pieces = gram_hashes(symbols, windows.gram, windows.piece)
    bits = np.uint64(32)  # the same for every text: equal windows then have equal anchors, also where hashes tie
    placed = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
    least = sliding_min(placed, windows.length - windows.gram + 1)
    first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    sizes = np.diff(np.append(first, len(least)))
    anchor = (least[first] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    return first, sizes, anchor, hashes[anchor].view(np.int64), windows.spans(pieces, first, sizes)


def text_runs(docs: DataFrame, windows: Windows) -> DataFrame:
    """Runs of every text in ``docs`` (row, doc, text): row, doc, first, size, anchor, gram, span."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                found = [runs(windows.symbols(text.as_py()), windows) for text in part.column(2)]
                counts = [len(f[0]) for f in found]
                keys = [np.repeat(part.column(i).to_numpy(), counts) for i in range(2)]
                columns = keys + [np.concatenate([f[i] for f in found]) for i in range(5)]
                yield pa.RecordBatch.from_arrays([pa.array(c.astype(kind.to_pandas_dtype())) for c, kind in zip(columns, RUN.values())], list(RUN))

    return docs.select("row", "doc", "text").mapInArrow(run, spark_schema(RUN))


def structs(column: pa.ListArray) -> Iterator[tuple[np.ndarray, ...]]:
    """For each list of structs in ``column``, one array per field."""
    ends, fields = column.offsets.to_numpy(), [f.to_numpy(zero_copy_only=False) for f in column.values.flatten()]
    for start, end in zip(ends, ends[1:]):
        yield tuple(f[start:end] for f in fields)


RUN = {"row": pa.int64(), "doc": pa.int64(), "first": pa.int32(), "size": pa.int32(), "anchor": pa.int32(), "gram": pa.int64(),
       "span": pa.int64()}
CONTENT = {"gram": pa.int64(), "span": pa.int64(), "row": pa.int64(), "doc": pa.int64(), "first": pa.int32(), "size": pa.int32(),
           "anchor": pa.int32(), "copies": pa.int64(), "kinds": pa.int64(), "content": pa.binary()}
PART = {"gram": pa.int64(), "span": pa.int64(), "key": pa.int64(), "exact": pa.int64(), "at": pa.int32(), "size": pa.int32(),
        "copies": pa.int64(), "row": pa.int64(), "doc": pa.int64(), "first": pa.int32()}


def batch_of(rows: list[tuple], kinds: dict[str, pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ([] for _ in kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds.values())], list(kinds))


def spark_schema(kinds: dict[str, pa.DataType]) -> str:
    names = {pa.int64(): "long", pa.int32(): "int", pa.binary(): "binary"}
    return ", ".join(f"{name} {names[kind]}" for name, kind in kinds.items())


def distinct_runs(candidates: DataFrame) -> DataFrame:
    """One row per distinct run content: copies, the earliest place, and how many contents its gram has."""
    each = saved(candidates.groupBy("gram", "span").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc", "first", "row", "size", "anchor")).alias("place")), "run-kinds")
    kinds = saved(each.groupBy("gram").agg(F.count("*").alias("kinds")), "gram-kinds")
    return each.join(kinds, "gram").select("gram", "span", "copies", "place.*", "kinds")


def contents(texts: DataFrame, distinct: DataFrame, windows: Windows, name: str) -> DataFrame:
    """What each distinct run of a gram with several contents covers, cut from the text of its earliest place."""
    wanted = distinct.where("kinds > 1").groupBy("row").agg(
        F.collect_list(F.struct("gram", "span", "first", "size", "anchor", "copies", "kinds")).alias("wanted"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row, doc, text, found in zip(*(batch.column(i) for i in range(4))):
                symbols = windows.symbols(text.as_py())
                for r in found.as_py():
                    part = symbols[r["first"]:r["first"] + r["size"] + windows.length - 1].tobytes()
                    out.append((r["gram"], r["span"], row.as_py(), doc.as_py(), r["first"], r["size"], r["anchor"], r["copies"], r["kinds"], part))
                if len(out) > 20_000:
                    yield batch_of(out, CONTENT)
                    out = []
            yield batch_of(out, CONTENT)

    # Repeated rows have equal texts; one of them is enough.
    held = texts.select("row", "doc", "text").join(wanted.hint("shuffle_hash"), "row").dropDuplicates(["row"])
    return saved(held.mapInArrow(run, spark_schema(CONTENT)), name)


def parts(held: DataFrame, windows: Windows, block: int) -> DataFrame:
    """Runs cut into blocks of up to ``block`` windows, at places that depend on the anchor alone.

    ``key`` hashes what all windows of a whole block share, so equal windows are in blocks of equal keys;
    ``exact`` hashes all that the run's windows in the block cover. With a column ``todo``, only the runs'
    blocks that hold the windows listed there are cut.
    """
    length, chosen = windows.length, "todo" in held.columns
    width = windows.symbols("").itemsize

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for r in batch.to_pylist():
                data, middle = memoryview(r["content"]), r["anchor"] - r["first"]
                for low, high in [(t["at"], t["at"] + t["size"]) for t in r["todo"]] if chosen else [(0, r["size"])]:
                    at = low
                    while at < high:
                        # Window i lies middle - i before the anchor; blocks end where that is a multiple.
                        last = middle - (middle - at) // block * block
                        end = min(high, last + 1)
                        key = xxhash.xxh3_64_intdigest(data[last * width:(last - block + 1 + length) * width], block)
                        exact = xxhash.xxh3_64_intdigest(data[at * width:(end - 1 + length) * width], end - at) if block > 1 else key
                        out.append((r["gram"], r["span"], key - 2 ** 63, exact - 2 ** 63, at, end - at, r["copies"], r["row"], r["doc"], r["first"] + at))
                        at = end
                if len(out) > 100_000:
                    yield batch_of(out, PART)
                    out = []
            yield batch_of(out, PART)

    return held.mapInArrow(run, spark_schema(PART))


def covered(first: np.ndarray, size: np.ndarray, length: int, total: int) -> np.ndarray:
    """Which of ``total`` symbols are in any of the windows: ``size`` of them from each ``first`` on."""
    starts, ends = np.bincount(first, minlength=total + 1), np.bincount(first + size - 1 + length, minlength=total + 1)
    return np.cumsum(starts - ends)[:-1] > 0


def keyed(docs: DataFrame, id: str, text: str) -> DataFrame:
    """``docs`` as row (a key of id and text), doc (the id; null counts as the largest) and text."""
    return docs.select(F.xxhash64(id, text).alias("row"), F.coalesce(F.col(id).cast("long"), F.lit(2 ** 63 - 1)).alias("doc"),
                       F.col(text).alias("text"))


def listed(found: DataFrame) -> DataFrame:
    """Found windows (row, first, size) as one list per row."""
    return found.groupBy("row").agg(F.collect_list(F.struct("first", "size")).alias("found"))
