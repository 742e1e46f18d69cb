"""Removes every byte that lies in a long string which occurs more than once, in one document or several.

Suffixes are ordered by most-significant-digit passes, and only as deep as the shortest string that counts:
what is equal after the last pass are exactly the repeated windows. Only suffixes whose window shares its
anchor gram with another text's take part. Spark deals them out by that gram; each task then splits its groups
by eight bytes a pass and drops every suffix that is left alone. A gram with very many surroundings would be
too much for one task, so its windows are split and counted over all tasks instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm import runs as r
from marketlens.llm.common import saved

BLOCKS = (16, 1)
DIGIT = 8  # bytes that one pass compares
CROWDED = 4096  # runs of one gram from which its windows are counted over all tasks
CHUNK = 4 << 20  # bytes of text that a task orders at once, besides one gram's


def utf8(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8"), np.uint8)


def repeated_suffixes(data: np.ndarray, starts: np.ndarray, groups: np.ndarray, length: int) -> np.ndarray:
    """Those of ``starts`` from which on ``length`` bytes equal those of another start in the same group."""
    padded = np.append(data, np.zeros(DIGIT, np.uint8))
    digits = np.ndarray(len(data) + 1, ">u8", padded, strides=(1,))  # the eight bytes from each position on
    order = np.argsort(groups, kind="stable")
    starts, groups = with_partners(starts[order], groups[order])
    for depth in range(0, length, DIGIT):
        digit = digits[starts + depth].astype(np.uint64) >> np.uint64(8 * max(0, depth + DIGIT - length))
        heads = np.flatnonzero(np.diff(groups, prepend=-1))
        sizes = np.diff(np.append(heads, len(groups)))
        split = np.logical_or.reduceat(digit != np.repeat(digit[heads], sizes), heads) if len(heads) else np.zeros(0, bool)
        if split.any():
            at = np.flatnonzero(np.repeat(split, sizes))
            order = at[np.lexsort((digit[at], groups[at]))]
            starts[at], digit[at] = starts[order], digit[order]
            edges = np.append(True, (groups[1:] != groups[:-1]) | (digit[1:] != digit[:-1]))
            starts, groups = with_partners(starts, np.cumsum(edges))
    return starts


def with_partners(starts: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``starts`` and their ordered ``groups`` without groups of one."""
    same = groups[1:] == groups[:-1]
    kept = np.append(same, False) | np.append(False, same) if len(groups) else np.zeros(0, bool)
    return starts[kept], groups[kept]


def ordered_windows(held: DataFrame, length: int) -> DataFrame:
    """Windows (row, first, size) of the runs in ``held`` that occur in another of them, by ordering suffixes."""

    def found(runs: list[dict]) -> pa.RecordBatch:
        first, size, anchor, gram, row, copies = (np.array([run[k] for run in runs], np.int64) for k in (
            "first", "size", "anchor", "gram", "row", "copies"))
        at = np.cumsum([0, *(len(run["content"]) for run in runs[:-1])])
        number = np.repeat(np.arange(len(runs)), size)
        within = np.arange(len(number)) - np.repeat(np.cumsum(size) - size, size)
        # Equal windows have equal grams at equal places.
        groups = np.cumsum(np.diff(gram, prepend=gram[0]) != 0)[number] * length + (anchor - first)[number] - within
        data = np.frombuffer(b"".join(run["content"] for run in runs), np.uint8)
        starts = np.sort(repeated_suffixes(data, at[number] + within, groups, length))
        heads = np.flatnonzero(np.diff(starts, prepend=-2) != 1)
        run = np.searchsorted(at, starts[heads], side="right") - 1
        columns = [row[run], first[run] + starts[heads] - at[run], np.diff(np.append(heads, len(starts)))]
        # All places of runs with copies are known as repeated.
        return pa.RecordBatch.from_arrays([pa.array(c[copies[run] == 1]) for c in columns], ["row", "first", "size"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, total = [], 0
        for batch in batches:
            for run in batch.to_pylist():
                if total > CHUNK and run["gram"] != runs[-1]["gram"]:
                    yield found(runs)
                    runs, total = [], 0
                runs.append(run)
                total += len(run["content"])
        if runs:
            yield found(runs)

    dealt = held.select("gram", "row", "first", "size", "anchor", "copies", "content").repartition("gram").sortWithinPartitions("gram")
    return dealt.mapInArrow(run, "row long, first long, size long").select("row", F.col("first").cast("int"), F.col("size").cast("int"))


def counted_windows(held: DataFrame, windows: r.Windows) -> list[DataFrame]:
    """The same for grams with very many runs: hashes of blocks of windows, then of single ones, are counted."""
    found, open_runs = [], held
    for block in BLOCKS:
        parts = r.parts(open_runs, windows, block)
        digits = saved(parts.groupBy("gram", "key").agg(
            F.sum("copies").alias("total"), (F.min("exact") == F.max("exact")).alias("settled")).where("total > 1"), "shared-digits")
        met = saved(parts.join(digits, ["gram", "key"]).select("gram", "span", "row", "first", "at", "size", "copies", "settled"), "digits")
        found.append(met.where("settled and copies = 1").select("row", "first", "size"))
        todo = met.where("not settled").groupBy("gram", "span").agg(F.collect_list(F.struct("at", "size")).alias("todo"))
        open_runs = held.join(todo, ["gram", "span"])
    return found


def repeated_windows(texts: DataFrame, runs: DataFrame, windows: r.Windows, crowded: int = CROWDED) -> DataFrame:
    """All windows (row, first, size) of the candidate ``runs`` in ``texts`` that occur elsewhere too."""
    distinct = saved(r.distinct_runs(runs), "distinct-runs")
    copied = runs.join(distinct.where("copies > 1").select("gram", "span"), ["gram", "span"]).select("row", "first", "size")
    held = r.contents(texts, distinct, windows, "run-contents")
    ordered = saved(ordered_windows(held.where(F.col("kinds") <= crowded), windows.length), "ordered-windows")
    return reduce(DataFrame.unionByName, [copied, ordered, *counted_windows(held.where(F.col("kinds") > crowded), windows)])


def removals(docs: DataFrame, length: int = 400, id: str = "doc_id", text: str = "text", crowded: int = CROWDED) -> DataFrame:
    """What is cut from each text that shares a string of ``length`` bytes: row, kept (binary), removed.

    ``removed`` lists the maximal cut stretches as (start, end) in bytes, ``row`` is ``xxhash64(id, text)``.
    Texts that lose nothing are not returned; nor are null, empty and shorter ones. Repeated rows are
    each other's copies, and both go. ``crowded`` only decides how windows are found, not which.
    """
    windows = r.Windows(utf8, length, 1 << max(0, (length // 6).bit_length() - 1))
    rows = r.keyed(docs, id, text)
    every = saved(r.text_runs(rows, windows), "runs")
    grams = saved(every.groupBy("gram").count().where("count > 1").select("gram"), "repeated-grams")
    candidates = saved(every.join(grams, "gram").select(every.columns), "repeated-runs")
    found = r.listed(repeated_windows(rows, candidates, windows, crowded))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row, body, places in zip(batch.column(0), batch.column(1), r.structs(batch.column(2))):
                data = utf8(body.as_py())
                gone = r.covered(*places, length, len(data))
                edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
                out.append({"row": row.as_py(), "kept": data[~gone].tobytes(), "removed": [{"start": s, "end": e} for s, e in edges.tolist()]})
            yield pa.RecordBatch.from_pylist(out, schema)

    schema = pa.schema([("row", pa.int64()), ("kept", pa.binary()), ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])
    held = rows.select("row", "text").join(found.hint("shuffle_hash"), "row")
    return held.mapInArrow(cut, "row long, kept binary, removed array<struct<start:long,end:long>>")
