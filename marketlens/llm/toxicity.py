"""Toxicity scores from a small convolutional network over words.

A word's embedding is the mean of table rows found by hashing the word and its letter groups, so unseen
forms of a word resemble it. Filters that span one, two and three words slide over the text, the strongest
response of each filter is kept, and a logistic layer turns these responses into a probability. Training
runs in numpy, inside tasks, on a bounded sample of labelled documents; the network then scores every
document in parallel. Whole texts are read, however long.

Where a yes or no is needed, each language has its own threshold, found on all labelled documents that the
training did not use. The scores themselves see nothing but the text.
"""

from __future__ import annotations

import pickle
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.common import schema_with

WORDS = re.compile(r"\w+")
BUCKETS, WIDTHS, GROUPS = 1 << 16, (1, 2, 3), (3, 4, 5, 6)
REMEMBERED_WORDS = 150_000
PLACES = 1_000_000
STEPS = 100  # steps of a score's log odds per unit, when scores are counted


def table_rows(word: str) -> list[int]:
    """Embedding rows of a word: its own and those of the letter groups in it, ends marked."""
    marked = f"<{word}>".encode("utf-16-le", "replace")  # two bytes a letter
    groups = [marked[i:i + 2 * n] for n in GROUPS for i in range(0, len(marked) - 2 * n + 1, 2)]
    return [hashed % BUCKETS for hashed in map(zlib.crc32, [marked, *groups])]


class Words:
    """Numbers for words as they come up, with their table rows; word 0 is the gap between texts."""

    def __init__(self):
        self.number: dict[str, int] = {}
        self.rows: list[np.ndarray] = [np.zeros(0, np.int32)]

    def of(self, text: str | None) -> np.ndarray:
        """The text's words behind a gap that keeps filters from reaching into the next text."""
        out, number = [], self.number
        for word in WORDS.findall((text or "").lower()):
            at = number.get(word)
            if at is None:
                at = number[word] = len(self.rows)
                self.rows.append(np.array(table_rows(word), np.int32))
            out.append(at)
        return np.array([0] * max(WIDTHS) + out, np.int32)


class Rows:
    """Table rows of many words in one array."""

    def __init__(self, rows: list[np.ndarray]):
        self.sizes = np.array([len(r) for r in rows])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.flat = np.concatenate(rows)

    def take(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows of the given words, one after another, and how many each has."""
        sizes = self.sizes[words]
        shift = np.repeat(self.starts[words] - (np.cumsum(sizes) - sizes), sizes)
        return self.flat[shift + np.arange(len(shift))], sizes


def means(table: np.ndarray, flat: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Mean of each word's table rows; a word without rows gets zeros."""
    out = np.zeros((len(sizes), table.shape[1]), np.float32)
    full = sizes > 0
    if full.any():
        starts = np.cumsum(sizes[full]) - sizes[full]
        out[full] = np.add.reduceat(table[flat], starts, axis=0) / sizes[full, None]
    return out


@dataclass
class Network:
    """Word table, filters by width as (width x size, filters), their biases and the logistic layer."""

    table: np.ndarray
    filters: list[np.ndarray]
    biases: list[np.ndarray]
    weights: np.ndarray
    offset: float
    default_threshold: float
    thresholds: dict[str, float] = field(default_factory=dict)
    checked: list[tuple[str, float, int, int]] = field(default_factory=list)  # language, score, toxic and clean texts
    sampled: int = 0  # rows whose place is lower were in the sample

    def responses(self, held: Rows) -> np.ndarray:
        """What each word adds to each filter at each offset, side by side."""
        size = self.table.shape[1]
        parts = [f[i:i + size] for f in self.filters for i in range(0, len(f), size)]
        filters, words = np.hstack(parts), np.arange(len(held.sizes))
        chunks = [words[i:i + 10_000] for i in range(0, len(words), 10_000)]
        return np.vstack([means(self.table, *held.take(chunk)) @ filters for chunk in chunks])

    def score(self, texts: list[np.ndarray], responses: np.ndarray) -> np.ndarray:
        flat = np.concatenate(texts)
        starts = np.cumsum([0, *map(len, texts[:-1])])
        best, at, n = [], 0, len(self.biases[0])
        for width, bias in zip(WIDTHS, self.biases):
            sums = responses[:, at:at + n][flat]
            for i in range(1, width):
                sums[:-i] += responses[:, at + i * n:at + (i + 1) * n][flat[i:]]
            at += width * n
            best.append(np.maximum(np.maximum.reduceat(sums, starts, axis=0) + bias, 0))
        return 1 / (1 + np.exp(-np.clip(np.hstack(best) @ self.weights + self.offset, -30, 30)))


class Scorer:
    """A network with the responses of the words met so far."""

    def __init__(self, network: Network):
        self.network, self.words = network, Words()
        self.responses = network.responses(Rows(self.words.rows))

    def __call__(self, texts: list[str | None]) -> np.ndarray:
        if len(self.words.rows) > REMEMBERED_WORDS:
            self.__init__(self.network)
        found, known = [self.words.of(text) for text in texts], len(self.responses)
        if len(self.words.rows) > known:
            self.responses = np.vstack([self.responses, self.network.responses(Rows(self.words.rows[known:]))])
        return self.network.score(found, self.responses)


def best_threshold(scores: np.ndarray, toxic: np.ndarray, clean: np.ndarray, fallback: float) -> float:
    """The score from which calling a text toxic gives the best F1; ``fallback`` if a class is missing.

    ``toxic`` and ``clean`` count the texts of each score.
    """
    if toxic.sum() < 5 or not clean.sum():
        return fallback
    levels, at = np.unique(-scores, return_inverse=True)
    hits = np.cumsum(np.bincount(at, toxic))
    f1 = 2 * hits / (hits + np.cumsum(np.bincount(at, clean)) + hits[-1])
    last = int(np.argmax(f1))
    below = -levels[last + 1] if last + 1 < len(levels) else 0.0
    return float((below - levels[last]) / 2)


def moved(score: np.ndarray | Column, by: float) -> np.ndarray | Column:
    """Scores, as numbers or a column, after ``by`` is added to the network's offset."""
    return score / (score + (1 - score) * float(np.exp(-by)))


def with_thresholds(network: Network, counts: list[tuple[str, float, int, int]]) -> Network:
    """The network with its offset and thresholds chosen from counts of toxic and clean texts by language and score.

    The offset is set so that the default threshold is the best cut over all languages together.
    """
    spoken, scores, toxic, clean = map(np.array, zip(*counts))
    threshold = network.default_threshold
    cut = np.clip(best_threshold(scores, toxic, clean, threshold), 1e-4, 1 - 1e-4)
    by = float(np.log(threshold / (1 - threshold)) - np.log(cut / (1 - cut)))
    scores = moved(scores, by)
    thresholds = {str(s): best_threshold(*(a[spoken == s] for a in (scores, toxic, clean)), threshold) for s in np.unique(spoken)}
    return replace(network, offset=network.offset + by, thresholds=thresholds,
                   checked=list(zip(spoken.tolist(), scores.tolist(), toxic.tolist(), clean.tolist())))


def committee(members: list[Network]) -> Network:
    """One network that holds all members side by side and averages their evidence, also on the texts set aside."""
    k, size = len(members), members[0].table.shape[1]
    filters = []
    for width, parts in zip(WIDTHS, zip(*(m.filters for m in members))):
        # Each member's filters see only its own part of a word's vector.
        wide = np.zeros((width, k, size, k, parts[0].shape[1]), np.float32)
        for i, part in enumerate(parts):
            wide[:, i, :, i] = part.reshape(width, size, -1)
        filters.append(wide.reshape(width * k * size, -1))
    weights = np.stack([m.weights.reshape(len(WIDTHS), -1) for m in members], axis=1).ravel() / k
    scores = np.clip([[text[1] for text in m.checked] for m in members], 1e-12, 1 - 1e-12)
    together = 1 / (1 + np.exp(-np.log(scores / (1 - scores)).mean(axis=0)))
    checked = [(lang, float(score), toxic, clean) for (lang, _, toxic, clean), score in zip(members[0].checked, together)]
    network = Network(np.hstack([m.table for m in members]), filters, [np.hstack(b) for b in zip(*(m.biases for m in members))],
                      weights, float(np.mean([m.offset for m in members])), members[0].default_threshold)
    return with_thresholds(network, checked) if checked else network


def train(texts: list[str | None], labels: list[int], languages: list[str | None], members: int = 2) -> Network:
    """Fit a committee of networks here, one after another, and choose first thresholds for it.

    One network trained on few texts misses signs that another finds, hence several with other first values.
    """
    return committee([train_member(texts, labels, languages, number) for number in range(members)])


def train_member(texts: list[str | None], labels: list[int], languages: list[str | None], number: int = 0, filters: int = 8,
                 size: int = 8, steps: int = 500, rate: float = 0.01, threshold: float = 0.3, seed: int = 7) -> Network:
    """Fit one network on 80 % of the texts; the rest, the same for each ``number``, choose the pass to keep.

    The scores of the texts set aside are returned in ``checked``. Without texts of both classes every text gets the
    share of toxic ones.
    """
    words = Words()
    found, y = [words.of(t) for t in texts], np.array(labels, np.float32)
    held = Rows(words.rows)
    order = np.random.default_rng(seed).permutation(len(found))
    rng = np.random.default_rng((seed, number))
    fitted, checked = order[len(order) // 5:], order[:len(order) // 5]
    share = float(np.clip(y.mean(), 1e-3, 1 - 1e-3)) if len(y) else 1e-3
    p = first_values(rng, filters, size, share)
    if not 0 < y[fitted].sum() < len(fitted) or not len(checked):
        constant = as_network(p, threshold)
        constant.weights[:] = 0
        return constant
    # The words of the texts set aside, numbered anew, so that checking them leaves the others out.
    used, local = np.unique(np.concatenate([found[i] for i in checked]), return_inverse=True)
    aside = np.split(local, np.cumsum([len(found[i]) for i in checked])[:-1])
    seen, told = Rows([words.rows[i] for i in used]), y[checked]

    moments = {k: (np.zeros_like(a), np.zeros_like(a)) for k, a in p.items()}
    best, least, step, batches = as_network(p, threshold), np.inf, 0, max(1, len(fitted) // 64)
    for _ in range(-(-steps // batches)):
        for part in np.array_split(rng.permutation(fitted), batches):
            step += 1
            for name, g in gradients(p, [found[i] for i in part], y[part], held).items():
                m, v = moments[name]
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p[name] -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        now = as_network(p, threshold)
        scores = np.clip(now.score(aside, now.responses(seen)), 1e-6, 1 - 1e-6)
        loss = -np.mean(np.where(told > 0, np.log(scores), np.log(1 - scores)))
        if loss < least:
            least = loss
            best = replace(now, checked=[(languages[i] or "", float(score), int(y[i]), int(1 - y[i])) for i, score in zip(checked, scores)])
    return best


def first_values(rng: np.random.Generator, filters: int, size: int, share: float) -> dict[str, np.ndarray]:
    """Random parameters of one network; its offset stands for the share of toxic texts."""
    p = {"table": rng.normal(0, 0.3, (BUCKETS, size)).astype(np.float32),
         "weights": rng.normal(0, 0.3, filters * len(WIDTHS)).astype(np.float32),
         "offset": np.array([np.log(share / (1 - share))], np.float32)}
    for w in WIDTHS:
        p[f"filter{w}"] = rng.normal(0, (2 / (w * size)) ** 0.5, (w * size, filters)).astype(np.float32)
        p[f"bias{w}"] = np.zeros(filters, np.float32)
    return p


def as_network(p: dict[str, np.ndarray], threshold: float) -> Network:
    return Network(p["table"].copy(), [p[f"filter{w}"].copy() for w in WIDTHS], [p[f"bias{w}"].copy() for w in WIDTHS],
                   p["weights"].copy(), float(p["offset"][0]), threshold)


def add_rows(table: np.ndarray, at: np.ndarray, rows: np.ndarray) -> None:
    """Add each of ``rows`` to the row of ``table`` that ``at`` names; numpy is fastest with single numbers."""
    size = table.shape[1]
    np.add.at(table.reshape(-1), (at[..., None] * size + np.arange(size)).ravel(), rows.ravel())


def gradients(p: dict[str, np.ndarray], texts: list[np.ndarray], y: np.ndarray, held: Rows) -> dict[str, np.ndarray]:
    """Gradients of the mean log loss; only the strongest window of each filter passes any back."""
    size, filters = p["table"].shape[1], len(p["bias1"])
    flat = np.concatenate(texts)
    starts = np.cumsum([0, *map(len, texts[:-1])])
    ends = np.append(starts[1:], len(flat))
    used, local = np.unique(flat, return_inverse=True)
    vectors = means(p["table"], *held.take(used))
    local = np.append(local, np.full(max(WIDTHS), np.searchsorted(used, 0)))
    seen, tops = [], []
    for w in WIDTHS:
        sums = sum((vectors @ p[f"filter{w}"][i * size:(i + 1) * size])[local[i:i + len(flat)]] for i in range(w))
        top = np.stack([start + sums[start:end].argmax(axis=0) for start, end in zip(starts, ends)])
        tops.append(top)
        seen.append(np.take_along_axis(sums, top, axis=0) + p[f"bias{w}"])
    raw = np.hstack(seen)
    active = np.maximum(raw, 0)
    error = (1 / (1 + np.exp(-np.clip(active @ p["weights"] + p["offset"], -30, 30))) - y) / len(y)
    out = {"weights": active.T @ error, "offset": np.array([error.sum()], np.float32)}
    back = error[:, None] * p["weights"] * (raw > 0)
    to_words = np.zeros_like(vectors)
    for k, w in enumerate(WIDTHS):
        g = back[:, k * filters:(k + 1) * filters]
        out[f"bias{w}"] = g.sum(axis=0)
        parts = []
        for i in range(w):
            at = local[tops[k] + i]
            parts.append(np.einsum("nf,nfd->df", g, vectors[at]))
            add_rows(to_words, at, g[:, :, None] * p[f"filter{w}"][i * size:(i + 1) * size].T)
        out[f"filter{w}"] = np.vstack(parts)
    out["table"] = np.zeros_like(p["table"])
    changed = np.flatnonzero(np.abs(to_words).sum(axis=1))
    flat, sizes = held.take(used[changed])
    add_rows(out["table"], flat, np.repeat((to_words[changed] / np.maximum(sizes, 1)[:, None]).astype(np.float32), sizes, axis=0))
    return out


def place(*columns: str) -> Column:
    """Where a row stands, from 0 to ``PLACES``, when a sample is taken; its content decides."""
    return F.pmod(F.xxhash64(*columns), F.lit(PLACES))


def fit(labelled: DataFrame, text: str = "text", label: str = "toxic", lang: str = "lang", documents: int = 5000,
        members: int = 2) -> Network:
    """Train on a sample of about ``documents`` labelled rows, or on all if there are fewer.

    The hash of a row without its label decides whether it is in the sample. Where labels were joined to texts,
    Spark can thus choose the texts before the join, and no other text is shuffled or leaves its executor. Each
    network is trained in a task of its own; only their parameters come back.
    """
    known = labelled.where(F.col(label).isNotNull() & F.col(text).isNotNull())
    sampled = int(documents / max(documents, known.count()) * PLACES)
    chosen = known.where(place(*labelled.drop(label).columns) < sampled)
    rows = chosen.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label"), F.col(lang).alias("lang"),
                         F.explode(F.sequence(F.lit(0), F.lit(members - 1))).alias("number"))

    def run(sample: pd.DataFrame) -> pd.DataFrame:
        number = int(sample["number"].iloc[0])
        ordered = sorted(zip(sample["text"], sample["label"], sample["lang"]), key=lambda row: (row[0], row[1], row[2] or ""))
        return pd.DataFrame({"number": [number], "network": [pickle.dumps(train_member(*map(list, zip(*ordered)), number=number))]})

    found = rows.repartitionByRange(members, "number").groupBy("number").applyInPandas(run, "number int, network binary").collect()
    networks = [pickle.loads(row["network"]) for row in sorted(found, key=lambda row: row["number"])]
    return replace(committee(networks) if networks else train([], [], []), sampled=sampled)


def calibrated(network: Network, scored: DataFrame, label: str = "toxic", lang: str = "lang", score_column: str = "toxicity") -> Network:
    """The network with thresholds that also rest on ``scored``: labelled rows outside the sample, with its scores.

    Spark counts them by language and fine step of the score, so any number of rows can take part. A network
    that gives all texts one score stays as it is.
    """
    if not network.weights.any():
        return network
    inside = F.greatest(F.least(F.col(score_column), F.lit(1 - 1e-9)), F.lit(1e-9))
    step = F.round(F.log(inside / (1 - inside)) * STEPS).cast("int")
    toxic = F.col(label).cast("int")
    counts = scored.groupBy(F.coalesce(lang, F.lit("")).alias("lang"), step.alias("step")).agg(
        F.sum(toxic).alias("toxic"), F.sum(1 - toxic).alias("clean"))
    more = [(row["lang"], float(1 / (1 + np.exp(-row["step"] / STEPS))), row["toxic"], row["clean"]) for row in counts.collect()]
    return with_thresholds(network, network.checked + more)


def score(docs: DataFrame, network: Network, text: str = "text", to: str = "toxicity") -> DataFrame:
    """``docs`` with the probability that each text is toxic; null and empty texts get that of no words."""
    kept = docs.drop(to)
    at = kept.columns.index(text)
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for batch in batches:
            for first in range(0, batch.num_rows, 128):
                part = batch.slice(first, 128)
                scores = pa.array(scorer([value.as_py() for value in part.column(at)]), pa.float64())
                yield pa.RecordBatch.from_arrays([*part.columns, scores], [*part.schema.names, to])

    return kept.mapInArrow(run, schema_with(kept, **{to: T.DoubleType()}))


def is_toxic(network: Network, lang: str = "lang", score_column: str = "toxicity") -> Column:
    """Whether a score reaches the threshold of the row's language; unknown languages use the common one."""
    limit = F.lit(network.default_threshold)
    for language, threshold in sorted(network.thresholds.items()):
        limit = F.when(F.coalesce(F.col(lang), F.lit("")) == language, F.lit(threshold)).otherwise(limit)
    return F.col(score_column) >= limit
