"""Compresses vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are fitted by Lloyd's rounds over two trees. One tree holds the parts of a block of vectors, with
the bounds and the sum of each node; the other holds the codebook entries. Bounds on the distance between
two nodes rule out entries for all parts of a node at once. Where a single entry is left, the node's sum is
assigned whole; where several are left at a leaf, its parts are compared one by one. All arithmetic is in
integers, so results depend on neither the order of rows nor their partitions.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.common import saved

BLOCK, LEAF = 4096, 32


def boxes(points: np.ndarray, depth: int) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """A balanced tree over ``points``: their order in it, and per level the starts, lows and highs of its nodes.

    Each node is halved along its widest side.
    """
    order, starts = np.arange(len(points)), np.array([0])
    levels = []
    for level in range(depth + 1):
        ordered = points[order]
        low, high = np.minimum.reduceat(ordered, starts), np.maximum.reduceat(ordered, starts)
        levels.append((starts, low, high))
        if level < depth:
            sizes = np.diff(np.append(starts, len(points)))
            node = np.repeat(np.arange(len(starts)), sizes)
            widest = (high - low).argmax(axis=1)
            order = order[np.lexsort((ordered[np.arange(len(points)), widest[node]], node))]
            starts = np.stack([starts, starts + sizes // 2], axis=1).ravel()
    return order, levels


def tree_depth(size: int, leaf: int) -> int:
    """Levels below the root of a tree whose leaves hold from ``leaf`` to twice as many points, if there are enough."""
    return max(0, (size // leaf).bit_length() - 1)


def distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances; in floating point, which is faster, where no sum can lose a digit."""
    most = max(int(np.abs(points).max(initial=0)), int(np.abs(entries).max(initial=0)))
    kind = np.float64 if 4 * most * most * points.shape[1] < 2 ** 53 else np.int64
    a, b = points.astype(kind), entries.astype(kind)
    return ((a * a).sum(axis=1)[:, None] - 2 * a @ b.T + (b * b).sum(axis=1)).astype(np.int64)


class Entries:
    """A codebook as a tree. Of equal entries only the first can be the nearest by index, so the others are left out."""

    def __init__(self, entries: np.ndarray):
        _, first = np.unique(entries, axis=0, return_index=True)
        self.number = np.sort(first)
        order, self.levels = boxes(entries[self.number], tree_depth(len(first), 1))
        self.number = self.number[order]
        self.points = entries[self.number]
        starts = self.levels[-1][0]
        if len(starts) < len(self.points):  # the last leaves hold one or two entries
            self.levels.append((np.arange(len(self.points)), self.points, self.points))

    def assign(self, points: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]], sums: list[np.ndarray]):
        """Yield (places, entry, sum) for nodes assigned whole, then (places, entries, None) for single points.

        ``points`` stand in the order of their tree, ``levels`` and ``sums`` describe its nodes.
        """
        alive, at = np.ones((1, 1), bool), 0
        done = np.zeros(1, bool)
        for level, (starts, low, high) in enumerate(levels):
            ends = np.append(starts[1:], len(points))
            if level:
                alive, done = np.repeat(alive, 2, axis=0), np.repeat(done, 2)
            while True:
                entry_starts, entry_low, entry_high = self.levels[at]
                node, entry = np.nonzero(alive & ~done[:, None])
                gap = np.maximum(np.maximum(entry_low[entry] - high[node], low[node] - entry_high[entry]), 0)
                reach = np.maximum(entry_high[entry] - low[node], high[node] - entry_low[entry])
                nearest, furthest = (gap * gap).sum(axis=1), (reach * reach).sum(axis=1)
                bound = np.full(len(starts), np.iinfo(np.int64).max)
                np.minimum.at(bound, node, furthest)
                alive[node, entry] = nearest <= bound[node]
                # Both trees are read down together; at the leaves of the one, the other is read to its end.
                if at + 1 == len(self.levels) or (at > level + 2 and level + 1 < len(levels)):
                    break
                parent = np.searchsorted(entry_starts, self.levels[at + 1][0], side="right") - 1
                alive, at = alive[:, parent], at + 1
            if at + 1 == len(self.levels):
                for i in np.flatnonzero((alive.sum(axis=1) == 1) & ~done):
                    yield slice(starts[i], ends[i]), self.number[alive[i].argmax()], sums[level][i]
                    done[i] = True
        for i in np.flatnonzero(~done):
            near = np.flatnonzero(alive[i])
            near = near[np.argsort(self.number[near])]  # ties go to the lower index
            place = slice(starts[i], ends[i])
            yield place, self.number[near][distances(points[place], self.points[near]).argmin(axis=1)], None


def usable(vector: str, largest: float) -> Column:
    """Not null, and every component a number of at most ``largest`` in size."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) > largest))
    return F.coalesce(~bad, F.lit(False))


def _blocks(rows: DataFrame, vector: str, width: int, parts: int, factor: int) -> DataFrame:
    """Blocks of vectors: their other columns as ``rows`` and one tree for each part."""
    others = rows.drop(vector).schema
    names = others.names
    fields = T.StructType([T.StructField("rows", T.ArrayType(others)), T.StructField("trees", T.ArrayType(T.BinaryType()))])

    def matrix(column: pa.Array) -> np.ndarray:
        sizes = np.array([len(v) for v in column], np.int64)
        out = np.zeros((len(column), width))
        out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
        return np.floor(out * factor).astype(np.int64)

    def tree(points: np.ndarray) -> bytes:
        order, levels = boxes(points, tree_depth(len(points), LEAF))
        points = points[order]
        kind = np.result_type(*map(np.min_scalar_type, (points.min(), points.max(), -1)))
        sums = [np.add.reduceat(points, starts) for starts, _, _ in levels]
        small = [(starts, low.astype(kind), high.astype(kind)) for starts, low, high in levels]
        return pickle.dumps((order.astype(np.int32), points.astype(kind), small, sums), protocol=5)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                held = pa.StructArray.from_arrays([part.column(name) for name in names], names)
                trees = [tree(points) for points in np.split(matrix(part.column(vector)), parts, axis=1)]
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, len(held)], held), pa.array([trees], pa.list_(pa.binary()))], ["rows", "trees"])

    return rows.select(*names, vector).mapInArrow(run, fields)


def _planted(tree: bytes) -> tuple:
    """A stored tree with all figures as 64-bit integers."""
    order, points, levels, sums = pickle.loads(tree)
    return order, points.astype(np.int64), [(starts, low.astype(np.int64), high.astype(np.int64)) for starts, low, high in levels], sums


def _next_codebooks(blocks: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """One round: every entry becomes the floored mean of the parts nearest to it; unused entries stay."""
    shared = blocks.sparkSession.sparkContext.broadcast(codebooks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Entries(book) for book in shared.value]
        totals, counts = [np.zeros_like(book) for book in shared.value], [np.zeros(len(book), np.int64) for book in shared.value]
        for batch in batches:
            for trees in batch.column(0):
                for book, total, count, tree in zip(books, totals, counts, trees.as_py()):
                    _, points, levels, sums = _planted(tree)
                    for place, entry, whole in book.assign(points, levels, sums):
                        if whole is None:
                            np.add.at(total, entry, points[place])
                            np.add.at(count, entry, 1)
                        else:
                            total[entry] += whole
                            count[entry] += place.stop - place.start
        used = [(part, entry) for part, count in enumerate(counts) for entry in np.flatnonzero(count)]
        columns = [pa.array([u[0] for u in used], pa.int32()), pa.array([int(u[1]) for u in used], pa.int32()),
                   pa.array([int(counts[p][e]) for p, e in used], pa.int64()), pa.array([totals[p][e].tolist() for p, e in used], pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["part", "entry", "n", "total"])

    found = blocks.select("trees").mapInArrow(run, "part int, entry int, n long, total array<long>")
    width = codebooks[0].shape[1]
    means = found.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*(F.sum(F.col("total")[i]) for i in range(width))).alias("total"))
    out = [book.copy() for book in codebooks]
    for row in means.collect():  # no more rows than there are entries
        out[row["part"]][row["entry"]] = [total // row["n"] for total in row["total"]]
    return out


def _encoded(blocks: DataFrame, codebooks: list[np.ndarray], rows: T.StructType) -> DataFrame:
    shared = blocks.sparkSession.sparkContext.broadcast(codebooks)
    fields = T.StructType([*rows.fields, T.StructField("code", T.ArrayType(T.IntegerType())), T.StructField("error", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Entries(book) for book in shared.value if len(book)]
        for batch in batches:
            for held, trees in zip(*batch.columns):
                codes = np.zeros((len(held), len(books)), np.int32)
                errors = np.zeros(len(held), np.int64)
                for part, (book, tree) in enumerate(zip(books, trees.as_py())):
                    order, points, levels, sums = _planted(tree)
                    nearest = np.zeros(len(points), np.int32)
                    for place, entry, _ in book.assign(points, levels, sums):
                        nearest[place] = entry
                    codes[order, part] = nearest
                    errors[order] += ((points - shared.value[part][nearest]) ** 2).sum(axis=1)
                code = pa.ListArray.from_arrays(np.arange(len(held) + 1, dtype=np.int32) * len(books), pa.array(codes.ravel()))
                yield pa.RecordBatch.from_arrays([*held.values.flatten(), code, pa.array(errors)], fields.names)

    return blocks.mapInArrow(run, fields)


def compress(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, factor: int = 1024, id: str = "vec_id",
             vector: str = "embedding") -> tuple[DataFrame, list[np.ndarray]]:
    """``vectors`` without the vector but with its ``code`` and ``error``, and the codebook of each part.

    Components are scaled by ``factor`` and floored. ``code`` holds one entry number for each of ``parts`` equal
    parts, ``error`` the squared distance to the entries. Codebooks start as the vectors with the smallest ids, at most
    ``entries`` of them. Rows whose vector is null, or has a component that is null, not finite or too large for
    64-bit distances (about 130,000 with 64 components), are left out. Shorter vectors are filled up with zeros.
    Columns named code and error are replaced. A table without usable rows gives an empty one and no entries.
    """
    width = vectors.agg(F.max(F.size(vector))).first()[0] or 0
    width = parts * max(1, -(-width // parts))
    kept = vectors.drop("code", "error").where(usable(vector, (2 ** 60 / width) ** 0.5 / factor))
    first = kept.select(id, vector).orderBy(F.col(id).asc_nulls_last(), vector).limit(entries).collect()
    start = np.zeros((len(first), width), np.int64)
    for row, (_, values) in zip(start, first):
        row[:len(values)] = np.floor(np.array(values, np.float64) * factor)
    codebooks = np.split(start, parts, axis=1)
    blocks = saved(_blocks(kept, vector, width, parts, factor), "vector-blocks")
    for _ in range(rounds if len(first) else 0):
        codebooks = _next_codebooks(blocks, codebooks)
    return _encoded(blocks, codebooks, kept.drop(vector).schema), codebooks
