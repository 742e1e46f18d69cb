"""A count-min sketch of 64-bit keys, built by partition, merged by range, and never held whole anywhere.

The counters are cut into ranges of fixed width. Each partition counts its own keys and hands on its non-zero
counters, packed by range; a range's counters are then added up in one array. Counters stop at two, since all
that is asked is whether a key may have come more than once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RANGE_BITS = 24
BATCH_KEYS = 4_000_000


def width_bits(keys: int, room: int = 64) -> int:
    """Bits of a counter's number, for ``room`` counters per key: about one key in ``room`` is then overestimated."""
    return max(RANGE_BITS, (keys * room).bit_length())


def counter(key: str, bits: int) -> Column:
    """The number of the counter that ``key``, a well mixed hash, adds to."""
    return F.col(key).bitwiseAND(F.lit((1 << bits) - 1))


def partition_sketches(keys: DataFrame, key: str, bits: int, batch_keys: int = BATCH_KEYS) -> DataFrame:
    """Non-zero counters of each partition by range: their places within the range and their counts up to two."""

    def packed(parts: list[np.ndarray]) -> pa.RecordBatch:
        cells, counts = np.unique(np.concatenate(parts) & np.int64((1 << bits) - 1), return_counts=True)
        ranges, starts = np.unique(cells >> RANGE_BITS, return_index=True)
        places, counts = cells.astype(np.uint32) & np.uint32((1 << RANGE_BITS) - 1), np.minimum(counts, 2).astype(np.uint8)
        cut = [(p.tobytes(), c.tobytes()) for p, c in zip(np.split(places, starts[1:]), np.split(counts, starts[1:]))]
        return pa.RecordBatch.from_arrays([pa.array(ranges), *(pa.array([c[i] for c in cut], pa.binary()) for i in range(2))], ["range", "places", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            parts.append(batch.column(0).to_numpy())
            held += batch.num_rows
            if held >= batch_keys:
                yield packed(parts)
                parts, held = [], 0
        if held:
            yield packed(parts)

    return keys.select(key).mapInArrow(count, "range long, places binary, counts binary")


def repeated_counters(sketches: DataFrame) -> DataFrame:
    """Merge partition sketches and return the numbers of all counters above one, as ``cell``."""

    def above_one(number: int, totals: np.ndarray) -> Iterator[pa.RecordBatch]:
        cells = np.flatnonzero(totals > 1) + (number << RANGE_BITS)
        for start in range(0, len(cells), 100_000):
            yield pa.RecordBatch.from_arrays([pa.array(cells[start:start + 100_000])], ["cell"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, totals = None, np.zeros(1 << RANGE_BITS, np.uint8)
        for batch in batches:
            for number, places, counts in zip(*(batch.column(i) for i in range(3))):
                if number.as_py() != current:
                    if current is not None:
                        yield from above_one(current, totals)
                    current = number.as_py()
                    totals[:] = 0
                at = np.frombuffer(places.as_py(), np.uint32)
                totals[at] = np.minimum(totals[at] + np.frombuffer(counts.as_py(), np.uint8), 2)
        if current is not None:
            yield from above_one(current, totals)

    # Sorted by range, a task needs the counters of one range at a time.
    return sketches.repartition("range").sortWithinPartitions("range").mapInArrow(merge, "cell long")
