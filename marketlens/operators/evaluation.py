"""Judges generated query results against expected ones, and sums the verdicts up."""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CENT = Decimal("0.01")
MONTH = re.compile(r"[0-9]{4}-(0[1-9]|1[0-2])")


def comparable(cell: dict | None) -> Decimal | str | None:
    """The value that matching cells share: a number to two decimals, else trimmed text, else null.

    A month stands for its first day.
    """
    if cell is None:
        return None
    if cell["number"] is not None:
        return cell["number"].quantize(CENT, ROUND_HALF_UP)
    if cell["text"] is None:
        return None
    text = cell["text"].strip()
    return f"{text}-01" if MONTH.fullmatch(text) else text


def can_pair(expected: list[Counter], generated: list[Counter]) -> bool:
    """Whether each expected row can have a generated row of its own that holds all of its cells.

    Equal rows are paired first, which never spoils another pairing. The others are matched along augmenting paths.
    """
    if len(expected) != len(generated):
        return False
    def key(row: Counter) -> frozenset:
        return frozenset(row.items())

    equal = Counter(map(key, expected)) & Counter(map(key, generated))

    def others(rows: list[Counter]) -> list[Counter]:
        left, out = equal.copy(), []
        for row in rows:
            if left[key(row)]:
                left[key(row)] -= 1
            else:
                out.append(row)
        return out

    expected, generated = others(expected), others(generated)
    holders: dict = {}
    for i, row in enumerate(generated):
        for cell in row:
            holders.setdefault(cell, []).append(i)
    covers = []
    for row in expected:
        among = min((holders.get(cell, []) for cell in row), key=len, default=range(len(generated)))
        covers.append([i for i in among if row <= generated[i]])
    owner: dict[int, int] = {}
    held: dict[int, int] = {}
    for first in range(len(expected)):
        came, queue, free = {}, deque([first]), None
        while queue and free is None:
            row = queue.popleft()
            for i in covers[row]:
                if i not in came:
                    came[i] = row
                    if i not in owner:
                        free = i
                        break
                    queue.append(owner[i])
        if free is None:
            return False
        while free is not None:  # hand the rows along the path on
            row = came[free]
            given_up = held.get(row)
            owner[free], held[row] = row, free
            free = given_up
    return True


def result_equivalence(answers: DataFrame) -> DataFrame:
    """run_id, entry_id, with_context and is_correct for each answer.

    An answer is correct if its query ran and returned as many rows as expected, each covering an expected row of its
    own. Extra cells and the order of rows and cells don't matter.
    """
    def rows(value: list | None) -> list[Counter] | None:
        return None if value is None else [Counter(map(comparable, row or [])) for row in value]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for error, expected, generated in zip(*(column.to_pylist() for column in batch.columns[3:])):
                found.append(error is None and generated is not None and can_pair(rows(expected), rows(generated)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(found, pa.bool_())], ["run_id", "entry_id", "with_context", "is_correct"])

    columns = answers.select("run_id", "entry_id", "with_context", "error", "expected_rows", "generated_rows")
    return columns.mapInArrow(run, "run_id long, entry_id long, with_context boolean, is_correct boolean")


def accuracy(judged: DataFrame, questions: DataFrame, *by: str) -> DataFrame:
    """Answers and share of correct ones per level, with and without retrieved context; level null is the total.

    ``judged`` comes from ``result_equivalence``, ``questions`` names the level of each entry_id. Further columns of ``judged``
    can be given to group by. ``context_gain_pct`` is how many percentage points context adds.
    """
    levels = questions.select("entry_id", F.coalesce("level", F.lit("unknown")).alias("level"))
    counts = judged.join(levels, "entry_id").groupBy(*by, "level").agg(*(
        F.count(F.when(asked & right, 1)).alias(f"{what}_{name}_context")
        for name, asked in (("with", F.col("with_context")), ("without", ~F.col("with_context")))
        for what, right in (("answers", F.lit(True)), ("correct", F.col("is_correct")))))
    sums = [c for c in counts.columns if c.startswith(("answers_", "correct_"))]
    total = counts.groupBy(*by).agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums)).withColumn("level", F.lit(None).cast("string"))
    both = counts.unionByName(total)
    share = {name: F.round(F.try_divide(100 * F.col(f"correct_{name}_context"), F.col(f"answers_{name}_context")), 1) for name in ("with", "without")}
    return both.select(*by, "level", *sums, *(share[name].alias(f"accuracy_{name}_context_pct") for name in share),
                       F.round(share["with"] - share["without"], 1).alias("context_gain_pct"))
