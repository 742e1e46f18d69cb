import math
import random
from collections import Counter

import pandas as pd

from marketlens.llm import nearest


def brute(rows, k):
    ok = {(i, tuple(math.floor(256 * x) for x in v)) for i, v, _ in rows
          if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q, a in ok:
        if q % 5 == 0:
            best = sorted({(-sum(x * y for x, y in zip(a, b)), i) for i, b in ok if i != q})[:k]
            out |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    return out


def test_equals_brute_force_with_ties_and_unusable_rows(spark):
    rng = random.Random(5)
    rows = [(i, [rng.gauss(c, 1) for c in (i % 3 * 4, 1, -2)], "x") for i in range(300)]
    rows += [(300 + i, [1.0, 2.0, 3.0], "x") for i in range(40)] + [rows[0], (None, [1.0, 1.0, 1.0], "x"), (500, None, "x"),
             (505, [1.0, None, 2.0], "x"), (510, [math.nan, 1.0, 1.0], "x"), (515, [math.inf, 1.0, 1.0], "x"), (520, [], "x")]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    rows = [(r.vec_id, r.embedding, "x") for r in frame.collect()]
    found = nearest.top_k(frame, frame.vec_id % 5 == 0)
    assert {tuple(r) for r in found.collect()} == brute(rows, 5)


def test_few_and_no_rows(spark):
    frame = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in nearest.top_k(frame, frame.vec_id == 0).collect()] == [(0, 1, 1, 256 * 512)]
    assert nearest.top_k(frame.limit(0), frame.vec_id == 0).count() == 0


def test_vectors_go_only_to_blocks_that_may_need_them(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK", 20)
    asked = pd.DataFrame({"cell": [0, 1, 2, 3], "size": [5, 10, 50, 8]})
    blocks = nearest.blocks_of(asked)
    assert blocks[0] == blocks[1] and blocks[2][1] == 3 and len({*blocks.values()}) == 3
    cells = pd.DataFrame({"cell": [7, 8], "size": [30, 10]})
    queries = spark.createDataFrame([(100 * cell + i, [1], int(cell)) for cell, size in asked.to_numpy().tolist() for i in range(size)], "id long, vector array<long>, cell int")
    data = spark.createDataFrame([(100 * cell + i, [1], int(cell)) for cell, size in cells.to_numpy().tolist() for i in range(size)], "id long, vector array<long>, cell int")
    visits, places = nearest.met(queries, data, [(0, 7), (1, 7), (2, 8)], asked, cells)
    copies = Counter(r.at for r in places.collect())
    assert copies == {7: 30, 8: 10 * 3}  # cell 7 goes to the block that cells 0 and 1 share, cell 8 to the three of cell 2
    met = visits.join(places.withColumnRenamed("id", "held"), ["block", "at", "slice"]).select("id", "held").collect()
    assert Counter((r.id // 100, r.held // 100) for r in met) == {(0, 7): 5 * 30, (1, 7): 10 * 30, (2, 8): 50 * 10}


def test_search_over_many_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK", 7)
    rng = random.Random(6)
    rows = [(i, [rng.gauss(c, 1) for c in (i % 4 * 9, i % 3 * 9)], "x") for i in range(400)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    assert {tuple(r) for r in nearest.top_k(frame, frame.vec_id % 5 == 0).collect()} == brute(rows, 5)
