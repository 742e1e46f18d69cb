import math

import numpy as np
import pytest

from marketlens.llm.codes import Entries, boxes, compress, tree_depth


def plain(rows, parts, entries, rounds, factor):
    """The same rounds by loops over all distances. rows: (id, vector), usable and of one width."""
    rows = sorted((i, [math.floor(factor * x) for x in v]) for i, v in rows)
    size = len(rows[0][1]) // parts
    cut = {i: [tuple(v[k * size:(k + 1) * size]) for k in range(parts)] for i, v in rows}
    books = [[cut[i][k] for i, _ in rows[:entries]] for k in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), j) for j, entry in enumerate(book))

    for _ in range(rounds):
        for k, book in enumerate(books):
            own = {}
            for i, _ in rows:
                own.setdefault(nearest(cut[i][k], book)[1], []).append(cut[i][k])
            books[k] = [tuple(sum(c) // len(own[j]) for c in zip(*own[j])) if j in own else entry for j, entry in enumerate(book)]
    out = {}
    for i, _ in rows:
        found = [nearest(cut[i][k], books[k]) for k in range(parts)]
        out[i] = ([j for _, j in found], sum(d for d, _ in found))
    return out, books


@pytest.mark.parametrize("count, spread, entries", [(700, 0.1, 16), (700, 3.0, 5), (40, 0.0, 8), (3, 1.0, 8)])
def test_codes_match_all_distances(spark, count, spread, entries):
    rng = np.random.default_rng(count)
    centres = rng.normal(0, 1, (6, 8))
    rows = [(i, (centres[rng.integers(6)] + rng.normal(0, spread, 8)).tolist()) for i in range(count)]
    rows += [(count + i, rows[0][1]) for i in range(count // 2)]  # a third of all rows are equal
    odd = [(9001, None), (9002, [None] * 8), (9003, [1.0] * 7 + [math.nan]), (-5, [math.inf] * 8), (9004, [1e30] * 8)]
    frame = spark.createDataFrame([(i, v, "old", i % 3) for i, v in rows + odd], "vec_id long, embedding array<double>, code string, label int")
    coded, books = compress(frame.repartition(3), entries=entries, factor=64)
    expected, expected_books = plain(rows, 4, entries, 4, 64)
    assert [[tuple(entry) for entry in book.tolist()] for book in books] == expected_books
    found = coded.collect()
    assert {r["vec_id"]: (r["code"], r["error"]) for r in found} == expected and len(found) == len(rows)
    assert coded.columns == ["vec_id", "label", "code", "error"]


def test_near_points_are_assigned_as_whole_nodes():
    rng = np.random.default_rng(3)
    centres = rng.integers(-1000, 1000, (20, 4))
    points = np.repeat(centres, 200, axis=0) + rng.integers(-3, 4, (4000, 4))
    order, levels = boxes(points, tree_depth(len(points), 32))
    points = points[order]
    sums = [np.add.reduceat(points, starts) for starts, _, _ in levels]
    found, whole = np.full(len(points), -1), 0
    for place, entry, total in Entries(centres).assign(points, levels, sums):
        assert (found[place] == -1).all()
        found[place] = entry
        if total is not None:
            whole += place.stop - place.start
            assert (total == points[place].sum(axis=0)).all()
    assert (found == ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)).all()
    assert whole > 2000


def test_tables_without_usable_rows(spark):
    frame = spark.createDataFrame([(1, None), (2, [math.nan])], "vec_id long, embedding array<float>")
    for rows in (frame, frame.limit(0)):
        coded, books = compress(rows)
        assert coded.collect() == [] and [len(book) for book in books] == [0] * 4
