from collections import Counter

import numpy as np
import pytest

from marketlens.llm import sketch


@pytest.mark.parametrize("partitions, batch_keys", [(1, 10 ** 6), (7, 10 ** 6), (3, 500)])
def test_merged_totals_equal_a_plain_count(spark, partitions, batch_keys):
    draw = np.random.default_rng(4)
    keys = draw.integers(-2 ** 63, 2 ** 63, 4000).tolist()
    keys += keys[:300] + keys[:20] * 50
    bits = 26
    rows = spark.createDataFrame([(k,) for k in keys], "key long").repartition(partitions)
    got = [r.cell for r in sketch.repeated_counters(sketch.partition_sketches(rows, "key", bits, batch_keys)).collect()]
    totals = Counter(k % 2 ** bits for k in keys)
    assert sorted(got) == sorted(cell for cell, n in totals.items() if n > 1)
    # The numbers that queries compute for their rows are those of the sketch: no repeated key is lost.
    cells = {r.key: r.cell for r in rows.select("key", sketch.counter("key", bits).alias("cell")).collect()}
    assert {cells[k] for k, n in Counter(keys).items() if n > 1} <= set(got)


def test_no_keys(spark):
    empty = spark.createDataFrame([], "key long")
    assert sketch.repeated_counters(sketch.partition_sketches(empty, "key", sketch.width_bits(0))).count() == 0
