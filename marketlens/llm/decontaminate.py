"""Finds benchmark items that stand in documents, word for word or with a few words changed.

An item of n words may differ in a tenth of them. Cut into one piece more than that, at least one piece
must stand in the document unchanged, whatever the edits (the pigeonhole principle). All pieces are looked
up at once; around each hit, Myers' bit-parallel algorithm computes the edit distance in words. Case and
punctuation do not count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = re.compile(r"\w+")
ITEM_LETTERS = 8_000_000


def budget(words: int, share: float) -> int:
    return int(words * share)


def best_match(item: list[str], text: list[str], errors: int) -> tuple[int, int] | None:
    """Fewest word edits between ``item`` and any stretch of ``text``, and the end of the first such stretch.

    Bit i of the vectors says whether the distance grows or shrinks from item word i to the next.
    """
    size = len(item)
    full, last = (1 << size) - 1, 1 << (size - 1)
    at: dict[str, int] = {}
    for i, word in enumerate(item):
        at[word] = at.get(word, 0) | 1 << i
    grows, shrinks, distance, best = full, 0, size, None
    for end, word in enumerate(text, 1):
        same = at.get(word, 0)
        vertical = same | shrinks
        across = (((same & grows) + grows) ^ grows) | same
        up, down = shrinks | ~(across | grows) & full, grows & across
        distance += bool(up & last) - bool(down & last)
        up, down = up << 1 & full, down << 1 & full
        grows, shrinks = down | ~(vertical | up) & full, up & vertical
        if distance <= errors and (best is None or distance < best[0]):
            best = distance, end
    return best


class Finder:
    """Looks up the pieces of all items and verifies what surrounds their hits."""

    def __init__(self, items: tuple[tuple[int, str], ...], share: float):
        self.items = [(item, WORDS.findall(text.lower())) for item, text in items]
        self.share = share
        places: dict[str, list[tuple[int, int]]] = {}
        for number, (_, words) in enumerate(self.items):
            pieces = budget(len(words), share) + 1
            cuts = [i * len(words) // pieces for i in range(pieces + 1)] if words else []
            for start, end in zip(cuts, cuts[1:]):
                places.setdefault(f" {' '.join(words[start:end])} ", []).append((number, start))
        self.pieces = ahocorasick.Automaton()
        for piece, found in places.items():
            self.pieces.add_word(piece, (len(piece), found))
        self.pieces.make_automaton()

    def __call__(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """(item, edits, first word, end word) for each item in the text, at its closest place."""
        if not text or not len(self.pieces):
            return []
        joined = f" {' '.join(WORDS.findall(text.lower()))} "
        hits = [(end + 1 - size, found) for end, (size, found) in self.pieces.iter(joined)]
        if not hits:
            return []
        words, best, tried = joined.split(), {}, set()
        counted, spaces = 0, 0
        for start, found in sorted(hits, key=lambda hit: hit[0]):
            spaces += joined.count(" ", counted, start)
            counted = start
            for number, offset in found:
                item, own = self.items[number]
                errors = budget(len(own), self.share)
                begin = spaces - offset
                if best.get(number, (1,))[0] == 0 or (number, begin) in tried:
                    continue
                tried.add((number, begin))
                low = max(0, begin - errors)
                match = best_match(own, words[low:begin + len(own) + errors], errors)
                if match and (number not in best or match[0] < best[number][0]):
                    end = low + match[1]
                    back = best_match(own[::-1], words[low:end][::-1], match[0])
                    best[number] = match[0], end - (back[1] if back else len(own)), end
        return [(self.items[number][0], *found) for number, found in sorted(best.items())]


@lru_cache(maxsize=2)
def _finder(items: tuple[tuple[int, str], ...], share: float) -> Finder:
    return Finder(items, share)


def _blocks(benchmark: DataFrame) -> Iterator[tuple[tuple[int, str], ...]]:
    """The items in blocks of about ``ITEM_LETTERS`` letters, so that a worker can hold each block."""
    items = benchmark.where(F.col("text").isNotNull()).select("item_id", "text").distinct()
    letters = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + letters // ITEM_LETTERS
    for block in range(blocks):
        rows = items.where(F.expr(f"pmod(xxhash64(item_id, text), {blocks}) = {block}")).orderBy("item_id", "text").collect()
        yield tuple((row[0], row[1]) for row in rows)


def matches(docs: DataFrame, benchmark: DataFrame, share: float = 0.1, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document row and benchmark item in it: the key, item_id, edits, first_word, end_word.

    Each block of the benchmark is held against all documents. Null and empty texts and items match nothing.
    """
    kind = docs.schema[key].dataType.simpleString()

    def against(items: tuple[tuple[int, str], ...]) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = _finder(shared.value, share)
            for batch in batches:
                found = [(i, *match) for i, value in enumerate(batch.column(1)) for match in finder(value.as_py())]
                columns = [pa.array([f[i] for f in found], pa.int64()) for i in range(5)]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(columns[0]), *columns[1:]], [key, "item_id", "edits", "first_word", "end_word"])

        return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, item_id long, edits long, first_word long, end_word long")

    return reduce(DataFrame.unionByName, map(against, _blocks(benchmark)))


def without_leaks(docs: DataFrame, benchmark: DataFrame, share: float = 0.1, text: str = "text") -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item."""
    at = docs.columns.index(text)

    def without(rows: DataFrame, items: tuple[tuple[int, str], ...]) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = _finder(shared.value, share)
            for batch in batches:
                yield batch.filter(pa.array([not finder(value.as_py()) for value in batch.column(at)], pa.bool_()))

        return rows.mapInArrow(run, docs.schema)

    return reduce(without, _blocks(benchmark), docs)
