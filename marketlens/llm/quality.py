"""Rejects texts of poor quality by a short-circuit cascade of rules.

A text leaves the cascade at the first rule that it fails, so the order of the rules decides what the
cascade costs. Each rule is timed on a sample of documents, where it also shows how many it rejects; the
rules that reject most per second come first. The order never changes which texts are kept.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.common import row_key, schema_with

SYMBOLS = "#*$%&|<>"
CAPITAL = re.compile(r"[A-ZÀ-ÖØ-Þ]")
LETTER = re.compile(r"[^\W\d_]")
PLACES = 1_000_000


class Text:
    """What the rules measure in one text; each figure is worked out when it is first asked for."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def words(self) -> list[bytes]:
        """Runs of anything but space, tab, line feed, vertical tab, form feed and carriage return."""
        return self.text.encode("utf-8", "replace").split()

    @cached_property
    def lines(self) -> list[bytes]:
        """Lines that hold a word."""
        return [line for line in self.text.encode("utf-8", "replace").split(b"\n") if line.strip()]

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return sum(len(word.decode()) for word in self.words) if not self.text.isascii() else sum(map(len, self.words))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def line_bytes(self) -> int:
        return sum(map(len, self.lines))

    @cached_property
    def dup_line_bytes(self) -> int:
        """Bytes of lines that equal an earlier line."""
        return self.line_bytes - sum(map(len, set(self.lines)))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside windows of three words that the text holds more than once."""
        if self.n_words < 4:
            return 0
        numbers: dict[bytes, int] = {}
        word = np.array([numbers.setdefault(w, len(numbers)) for w in self.words])
        _, pair = np.unique(word[:-1] * len(numbers) + word[1:], return_inverse=True)
        _, window, count = np.unique(pair[:-1] * len(numbers) + word[2:], return_inverse=True, return_counts=True)
        repeated = count[window] > 1
        covered = np.zeros(self.n_words, bool)
        for i in range(3):
            covered[i:i + len(repeated)] |= repeated
        return int(covered.sum())

    @cached_property
    def n_letters(self) -> int:
        return len(LETTER.findall(self.text))

    @cached_property
    def n_capitals(self) -> int:
        return len(CAPITAL.findall(self.text))

    @cached_property
    def n_wordlike(self) -> int:
        """Words that hold a letter."""
        return sum(1 for word in self.text.split() if LETTER.search(word))


@dataclass(frozen=True)
class Rule:
    """A named reason to reject a text."""

    name: str
    fails: Callable[[Text], bool]


RULES = (
    Rule("few_words", lambda t: t.n_words < 50),
    Rule("repeated_windows", lambda t: 100 * t.n_repeat_words > 50 * t.n_words),
    Rule("repeated_lines", lambda t: 100 * t.dup_line_bytes > 30 * t.line_bytes),
    Rule("symbols", lambda t: 10 * t.n_symbols > t.n_words),
    Rule("word_length", lambda t: not 2 * t.n_words <= t.word_chars <= 15 * t.n_words),
    Rule("capitals", lambda t: 100 * t.n_capitals > 40 * t.n_letters),
    Rule("words_without_letters", lambda t: 100 * t.n_wordlike < 70 * len(t.text.split())),
)


def by_rejections_per_cost(docs: DataFrame, rules: Sequence[Rule] = RULES, measures: Sequence[str] = (), text: str = "text",
                           documents: int = 2000) -> list[Rule]:
    """``rules`` in the order in which the cascade should try them.

    A sample of about ``documents`` rows, chosen by the hash of their text, shows what share each rule rejects
    and what CPU time it takes. ``measures`` are figures that are worked out for every text anyway; rules
    don't pay for them. Ties, and rules that reject nothing, keep their given order. Works on an empty table.
    """
    share = int(documents / max(documents, docs.count()) * PLACES)
    sample = docs.where(F.pmod(row_key(text), F.lit(PLACES)) < share).select(F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rejected, spent = np.zeros(len(rules), np.int64), np.zeros(len(rules), np.int64)
        for batch in batches:
            for value in batch.column(0):
                for i, rule in enumerate(rules):
                    held = Text(value.as_py())
                    for name in measures:
                        getattr(held, name)
                    began = time.thread_time_ns()
                    rejected[i] += rule.fails(held)
                    spent[i] += time.thread_time_ns() - began
        yield pa.RecordBatch.from_arrays([pa.array(range(len(rules)), pa.int32()), pa.array(rejected), pa.array(spent)], ["rule", "rejected", "spent"])

    found = sample.mapInArrow(run, "rule int, rejected long, spent long").groupBy("rule").agg(
        F.sum("rejected").alias("rejected"), F.sum("spent").alias("spent")).collect()
    worth = {row["rule"]: row["rejected"] / max(1, row["spent"]) for row in found}
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: -worth.get(i, 0.0))]


def cascade(docs: DataFrame, rules: Sequence[Rule] = RULES, measures: Sequence[str] = (), text: str = "text") -> DataFrame:
    """``docs`` with ``rejected_by``, the first of ``rules`` that a text fails, and a column for each of ``measures``.

    ``rejected_by`` is null for texts that pass all rules. ``measures`` name integer figures of ``Text``. A null
    text counts as empty. Columns of these names are replaced; all rows stay.
    """
    kept = docs.drop("rejected_by", *measures)
    at = kept.columns.index(text)

    def judge(value: str | None) -> tuple:
        held = Text(value)
        figures = [getattr(held, name) for name in measures]
        return next((rule.name for rule in rules if rule.fails(held)), None), *figures

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string(), *(pa.int64() for _ in measures)]
        for batch in batches:
            found = [judge(value.as_py()) for value in batch.column(at)]
            added = [pa.array([f[i] for f in found], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "rejected_by", *measures])

    added = {"rejected_by": T.StringType()} | {name: T.LongType() for name in measures}
    return kept.mapInArrow(run, schema_with(kept, **added))
