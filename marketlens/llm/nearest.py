"""Exact top-k search by inner product over Voronoi cells.

Pivots split the space into cells. For every cell, a short summary is enough to bound the scores between
its queries and the vectors of any other cell: if query = pivot + e and vector = pivot' + f, the score
differs from the pivots' product by at most |pivot||f| + |e||pivot'| + |e||f|. The k-th best lower bound
of a cell's queries rules out every cell whose upper bound is smaller, and the queries go to the others
only. There, tasks of bounded size compare queries with vectors, and the best of all tasks are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

PIVOTS, MOST_PIVOTS, BLOCK = 32, 256, 4096  # pivots grow with the table between these bounds
CELL = "id long, vector array<long>, cell int, distance double"


def usable(vector: str) -> Column:
    """Neither null nor empty, and every component a finite number."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & (F.size(vector) > 0), F.lit(False))


def scaled(vector: str, factor: int) -> Column:
    return F.transform(vector, lambda x: F.floor(x.cast("double") * factor).cast("long"))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors are filled up with zeros."""
    if all(len(v) == width for v in vectors):
        return np.stack(vectors.to_numpy()).astype(np.int64)
    out = np.zeros((len(vectors), width), np.int64)
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return out


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products; in floating point, which is faster, where no sum can lose a digit."""
    if a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2.0 ** 53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def reachable(pivots: np.ndarray, queries: pd.DataFrame, cells: pd.DataFrame, k: int) -> list[tuple[int, int]]:
    """(query cell, vector cell) pairs that may hold one of the k best; the bounds lose none.

    queries: cell, radius. cells: cell, radius, near (the k smallest distances to the pivot, or all).
    """
    products, norms, pairs = pivots @ pivots.T, np.linalg.norm(pivots, axis=1), []
    for q in queries.itertuples():
        slack = lambda cell, distance: norms[q.cell] * distance + q.radius * norms[cell] + q.radius * distance
        lower = [products[q.cell, c.cell] - slack(c.cell, d) for c in cells.itertuples() for d in c.near]
        bound = sorted(lower)[-k] if len(lower) >= k else -np.inf
        margin = 1e-9 * (abs(bound) if np.isfinite(bound) else 0) + 1e-6
        pairs += [(q.cell, c.cell) for c in cells.itertuples()
                  if products[q.cell, c.cell] + slack(c.cell, c.radius) >= bound - margin]
    return pairs


def blocks_of(queries: pd.DataFrame) -> dict[int, tuple[int, int]]:
    """First block and number of blocks for each query cell: large cells are split, small ones share a block."""
    out, number, room = {}, 0, 0
    for cell, size in zip(queries["cell"], queries["size"]):
        if size > room:
            number, room = number + 1, BLOCK
        if size > BLOCK:
            out[int(cell)] = (number, int(-(-size // BLOCK)))
            number, room = number + out[int(cell)][1], 0
        else:
            out[int(cell)] = (number, 1)
            room -= size
    return out


def met(queries: DataFrame, data: DataFrame, pairs: list[tuple[int, int]], asked: pd.DataFrame, cells: pd.DataFrame) -> tuple[DataFrame, DataFrame]:
    """Queries and vectors, each copied to the tasks where they meet: a block of queries and a slice of a cell's vectors.

    A vector goes only to blocks with a query cell that may hold it among its best. The lists that decide this have at
    most one row for each pair of cells.
    """
    spark, blocks, slices = queries.sparkSession, blocks_of(asked), dict(zip(cells["cell"], -(-cells["size"] // BLOCK)))
    to_cells = spark.createDataFrame([(int(q), *blocks[q], int(c), int(slices[c])) for q, c in pairs], "cell int, first int, blocks int, at int, slices int")
    to_blocks = spark.createDataFrame(sorted({(int(c), int(slices[c]), *blocks[q]) for q, c in pairs}), "cell int, slices int, first int, blocks int")
    visits = queries.join(F.broadcast(to_cells), "cell").select(
        "id", "vector", F.expr("cast(first + pmod(xxhash64(id), blocks) as int)").alias("block"), "at", F.explode(F.expr("sequence(0, slices - 1)")).alias("slice"))
    places = data.join(F.broadcast(to_blocks), "cell").select(
        "id", "vector", F.explode(F.expr("sequence(first, first + blocks - 1)")).alias("block"), F.col("cell").alias("at"),
        F.expr("cast(pmod(xxhash64(id), slices) as int)").alias("slice"))
    return visits, places


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, id: str = "vec_id", vector: str = "embedding",
          factor: int = 256) -> DataFrame:
    """For each query row the ``k`` highest scores among rows with another id, ties to the smaller id.

    Components are scaled by ``factor`` and floored, so scores are exact integers. Rows whose id is null or
    whose vector is not usable take no part. Returns query_id, rank, the id and score.
    """
    rows = vectors.select(F.col(id).cast("long").alias("id"), F.col(vector).alias("_v"), F.coalesce(is_query, F.lit(False)).alias("query"))
    rows = rows.where(F.col("id").isNotNull() & usable("_v")).select("id", scaled("_v", factor).alias("vector"), "query").distinct()
    # Of equal vectors only the first k + 1 can be among anyone's k best: ties go to smaller ids.
    copies = Window.partitionBy("vector").orderBy("id")
    kept = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).select("id", "vector")
    width, count = rows.agg(F.coalesce(F.max(F.size("vector")), F.lit(1)), F.count("*")).first()
    pivots_wanted = min(MOST_PIVOTS, max(PIVOTS, count // BLOCK))
    first = rows.select("vector").distinct().orderBy(F.xxhash64("vector"), "vector").limit(pivots_wanted).collect()
    pivots = _matrix(pd.Series([row[0] for row in first]), width).astype(np.float64) if first else np.zeros((1, width))

    def assign(batches):
        for batch in batches:
            if len(batch):
                m = _matrix(batch["vector"], width).astype(np.float64)
                far = ((m ** 2).sum(1)[:, None] - 2 * m @ pivots.T + (pivots ** 2).sum(1)).argmin(1)
                yield batch.assign(cell=far.astype(np.int32), distance=np.linalg.norm(m - pivots[far], axis=1))

    data = kept.mapInPandas(assign, CELL)
    queries = rows.where("query").select("id", "vector").mapInPandas(assign, CELL)
    near = Window.partitionBy("cell").orderBy("distance", "id")
    nearest = data.select("cell", "distance", F.row_number().over(near).alias("place")).where(F.col("place") <= k + 1)
    summary = data.groupBy("cell").agg(F.max("distance").alias("radius"), F.count("*").alias("size"))
    cells = summary.join(nearest.groupBy("cell").agg(F.collect_list("distance").alias("near")), "cell").toPandas()
    asked = queries.groupBy("cell").agg(F.max("distance").alias("radius"), F.count("*").alias("size")).toPandas()

    # One of the k + 1 nearest may be the query itself, so the bound rests on k + 1 vectors.
    pairs = reachable(pivots, asked, cells, k + 1)
    visits, places = met(queries, data, pairs, asked, cells)
    key = ["block", "at", "slice"]

    def solve(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asking) and len(held):
            held = held.sort_values("id")
            ids, m = held["id"].to_numpy(), _matrix(held["vector"], width)
            for start in range(0, len(asking), 256):
                part = asking.iloc[start:start + 256]
                scores = _product(_matrix(part["vector"], width), m)
                for query, row in zip(part["id"], scores):
                    best = np.argsort(-row, kind="stable")[:k + 1]
                    best = best[ids[best] != query][:k]
                    out.append(pd.DataFrame({"query_id": query, "id": ids[best], "score": row[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "id": [], "score": []})

    found = visits.select("id", "vector", *key).groupBy(*key).cogroup(places.select("id", "vector", *key).groupBy(*key)).applyInPandas(
        solve, "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id), "score")
