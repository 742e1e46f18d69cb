"""Joins near copies: texts whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

Texts with equal sets count as one. Of each set, MinHash signatures are cut into bands; the number of bands
follows from the rows in a band and the wanted recall. Sets that share a band are candidates, and only
these are compared, on their full shingle sets. Candidates that hang together are compared in blocks of
bounded size, each pair of blocks in one task that returns counts and a few links instead of all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import saved
from marketlens.llm.components import components
from marketlens.llm.repeated_words import words

SHINGLE, SIMILARITY, RECALL, BAND_ROWS = 5, 0.8, 0.9995, 5
BLOCK, SMALL = 1000, 400
MIX = np.uint64(0x9E3779B97F4A7C15)


def band_count(similarity: float, rows: int, recall: float) -> int:
    """Bands needed so that two sets this similar share one with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows))


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct shingles, in lower case; a shorter text is one shingle."""
    found = words((text or "").lower())
    if not len(found):
        return found
    size = min(SHINGLE, len(found))
    h = np.zeros(len(found) - size + 1, np.uint64)
    for i in range(size):
        h = (h ^ found[i:len(found) - size + 1 + i]) * MIX
        h ^= h >> np.uint64(32)
    return np.unique(h)


def signatures(rows: DataFrame, similarity: float, recall: float) -> DataFrame:
    """For each text (row, text): the hash of its shingle set and the hashes of its bands; null without words."""
    bands = band_count(similarity, BAND_ROWS, recall)
    rng = np.random.default_rng(11)
    factors = (rng.integers(1, 2 ** 31, bands * BAND_ROWS).astype(np.uint32) << np.uint32(1)) | np.uint32(1)
    shifts = rng.integers(0, 2 ** 32, bands * BAND_ROWS, dtype=np.uint64).astype(np.uint32)

    def sign(text: str | None) -> tuple[int | None, list[int] | None]:
        found = shingles(text)
        if not len(found):
            return None, None
        short = (found >> np.uint64(32)).astype(np.uint32)
        least = np.full(len(factors), 2 ** 32 - 1, np.uint32)
        for start in range(0, len(short), 4096):
            least = np.minimum(least, (short[start:start + 4096, None] * factors + shifts).min(axis=0))
        keys = np.arange(1, bands + 1, dtype=np.uint64) * MIX
        for column in least.reshape(bands, BAND_ROWS).T:
            keys = (keys ^ column) * MIX
            keys ^= keys >> np.uint64(29)
        return xxhash.xxh3_64_intdigest(found.tobytes()) - 2 ** 63, keys.view(np.int64).tolist()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sign(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([f[0] for f in found], pa.int64()),
                                              pa.array([f[1] for f in found], pa.list_(pa.int64()))], ["row", "set", "bands"])

    return rows.select("row", "text").mapInArrow(run, "row long, set long, bands array<long>")


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Number of shingles that each two of the sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.cumsum(count > 1) - 1
    shared = count[column] > 1
    owner, column = owner[shared], number[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column, width = owner[order], column[order], 4096
    out = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, [start, start + width])
        held = np.zeros((len(sets), min(width, int(column[-1]) + 1 - start)), np.float32)
        held[owner[low:high], column[low:high] - start] = 1
        out += held @ held.T
    return out


def compare(members: list[dict], similarity: float) -> list[tuple[int, int, int]]:
    """(set, links, linked set) for the members of one pair of blocks that have links.

    The linked sets join all that hang together here; within one block each pair counts for both members.
    """
    sets = [np.frombuffer(m["shingles"], np.uint64) for m in members]
    sizes, common = np.array([len(s) for s in sets]), overlaps(sets)
    linked = common >= similarity * (sizes[:, None] + sizes - common) - 1e-6
    block = np.array([m["own"] for m in members])
    if members[0]["left"] != members[0]["right"]:
        linked &= block[:, None] != block
    np.fill_diagonal(linked, False)
    leader = np.arange(len(members))
    for i in range(len(members)):
        near = np.flatnonzero(linked[i, :i])
        if len(near):
            joined = np.unique(np.append(leader[near], leader[i]))
            leader[np.isin(leader, joined)] = joined[0]
    return [(members[i]["set"], int(n), members[leader[i]]["set"]) for i, n in enumerate(linked.sum(axis=1)) if n]


def linked_sets(candidates: DataFrame, similarity: float) -> DataFrame:
    """Links among candidates (group, set, text): set, links, linked set; one row per set and task at most."""
    sizes = candidates.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([shingles(text.as_py()).tobytes() for text in batch.column(2)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], sets], ["group", "set", "shingles"])

    held = candidates.select("group", "set", "text").mapInArrow(cut, "group long, set long, shingles binary").join(sizes, "group")
    own = held.withColumn("own", F.expr("cast(pmod(xxhash64(set), blocks) as int)"))
    placed = own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "group", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"), "own", "set", "shingles")
    key = ["group", "left", "right"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        out = []
        for _, members in groupby(rows, lambda m: (m["group"], m["left"], m["right"])):
            out += compare(list(members), similarity)
            if len(out) > 10_000:
                yield batch_of(out)
                out = []
        yield batch_of(out)

    def batch_of(rows: list[tuple[int, int, int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(3)], ["set", "links", "linked"])

    return placed.repartition(*key).sortWithinPartitions(*key, "set").mapInArrow(run, "set long, links long, linked long")


def classes(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document row: row, the id, class_id, n_links, n_copies and is_first.

    Linked texts, directly or through others, form a class, named by its smallest id. ``n_links`` counts the
    different texts that a text is linked to, ``n_copies`` the rows with its shingle set, itself included;
    ``is_first`` marks the row that names the class.
    Texts without words are alone in their class. ``row`` is ``xxhash64(id, text)``.
    """
    rows = docs.select(F.col(id).alias("id"), F.xxhash64(id, text).alias("row"), F.col(text).alias("text"))
    signed = saved(signatures(rows, similarity, recall), "signatures")
    sets = saved(signed.where("set is not null").groupBy("set", "bands").agg(F.min("row").alias("row"), F.count("*").alias("n_copies")), "sets")
    banded = sets.select("set", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("set").alias("first"), F.max("set").alias("last")).where("first < last").select("band", "first")
    shared = saved(shared, "shared-bands")
    groups = components(banded.join(shared, "band").select(F.col("set").alias("a"), F.col("first").alias("b")))
    members = sets.join(groups.withColumnRenamed("node", "set"), "set").select("row", "set", F.col("component").alias("group"))
    texts = rows.select("row", "text").join(members.hint("shuffle_hash"), "row").dropDuplicates(["row"])
    links = saved(linked_sets(texts, similarity), "links")
    joined = components(links.select(F.col("set").alias("a"), F.col("linked").alias("b")))
    known = sets.select("set", "n_copies").join(links.groupBy("set").agg(F.sum("links").alias("n_links")), "set", "left").join(
        joined.withColumnRenamed("node", "set"), "set", "left").select("set", "n_copies", "n_links", F.coalesce("component", "set").alias("class"))
    every = rows.select("id", "row").join(signed.select("row", "set").distinct(), "row").join(known, "set", "left")
    every = saved(every, "members")
    place = F.struct(F.col("id").isNull().alias("unnamed"), F.col("id"), F.col("row"))
    least = saved(every.where("class is not null").groupBy("class").agg(F.min(place).alias("least")), "classes")
    alone = F.col("class").isNull()
    return every.join(least, "class", "left").select(
        "row", F.col("id").alias(id), F.when(alone, F.col("id")).otherwise(F.col("least.id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("n_copies", F.lit(1)).cast("long").alias("n_copies"),
        (alone | (F.col("row") == F.col("least.row"))).alias("is_first"))


def without_copies(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each class, that with the smallest id; texts without words all stay."""
    first = classes(docs, id=id, text=text).where("is_first").select(F.col("row").alias("_row"))
    keyed = docs.withColumn("_row", F.xxhash64(id, text))
    return keyed.join(first.distinct(), "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")
