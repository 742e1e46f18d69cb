"""Groups spelling variants: words that differ by one letter inserted, deleted or replaced.

Of two such words one half is equal, so a search scheme of two searches finds all partners of a word: match
its left half exactly and extend to the right allowing one error, and the other way round. Both run on a
bidirectional FM-index, which keeps the rotations of the delimited vocabulary in order for either reading
direction; a match is an interval of ranks, and each further letter narrows it on one side or the other.

The vocabulary can outgrow one task. Words are therefore dealt out by their halves: a word goes to the
shards of its own halves to ask, and to those of all halves that could ask for it, to be found. A half that
very many words share is split further.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import saved

RUNS = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")  # of a-z and U+00C0 to U+00FF in UTF-8
COUNTED = 200_000  # different words that a task counts before it passes them on
STRIDE, ASKING = 32, 4096
SHARD_LETTERS, SHARD_WORDS = 300_000, 20_000


def runs(text: str | None) -> list[bytes]:
    """Runs of letters A-Z, a-z and U+00C0 to U+00FF in UTF-8; only A to Z become lower case."""
    return RUNS.findall((text or "").encode("utf-8", "replace").lower())


def vocabulary(docs: DataFrame, text: str = "text", least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """word and n for all words of ``docs`` that are long and frequent enough. Null texts hold no words."""

    def batch_of(counts: Counter) -> pa.RecordBatch:
        words = [(word.decode(), n) for word, n in counts.items()]
        words = [(word, n) for word, n in words if len(word) >= least_letters]
        return pa.RecordBatch.from_arrays([pa.array([w for w, _ in words], pa.string()), pa.array([n for _, n in words], pa.int64())], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for value in batch.column(0):
                counts.update(runs(value.as_py()))
                if len(counts) > COUNTED:
                    yield batch_of(counts)
                    counts.clear()
        yield batch_of(counts)

    found = docs.select(F.col(text).cast("string").alias("text")).mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


class Ranks:
    """The rotations of a text in order, for one reading direction; letter 0 delimits words."""

    def __init__(self, text: np.ndarray, letters: int):
        n, step = len(text), 1
        rank = text.astype(np.int64)
        while True:  # each pass orders by twice as many letters
            key = rank * (int(rank.max()) + 1) + np.roll(rank, -step)
            order = np.argsort(key, kind="stable")
            rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0)
            step *= 2
            if rank.max() == n - 1 or step > 2 * n:
                break
        number = np.cumsum(text == 0) - 1
        self.words = number[order]  # of the word that follows a rotation's first delimiter
        self.before = np.full(n + STRIDE - n % STRIDE, letters, np.uint8)
        self.before[:n] = text[order - 1]
        self.before = self.before.reshape(-1, STRIDE)
        blocks = np.repeat(np.arange(len(self.before)), STRIDE).reshape(self.before.shape)
        counts = np.bincount((blocks * (letters + 1) + self.before).ravel(), minlength=len(blocks) * (letters + 1))
        counts = counts.reshape(-1, letters + 1)[:, :letters]
        total = counts.sum(axis=0)
        self.marks = (np.cumsum(counts, axis=0) - counts + np.cumsum(total) - total).astype(np.int32)

    def put(self, at: np.ndarray, letter: np.ndarray) -> np.ndarray:
        """Where ranks ``at`` move when one letter each is put in front."""
        block, rest = at // STRIDE, at % STRIDE
        held = (self.before[block] == letter[:, None]) & (np.arange(STRIDE) < rest[:, None])
        return self.marks[block, letter] + held.sum(axis=1)

    def put_any(self, at: np.ndarray) -> np.ndarray:
        """Where ranks ``at`` move for every letter that can be put in front, one column each."""
        block, rest = at // STRIDE, at % STRIDE
        letters = self.marks.shape[1]
        row, column = np.nonzero(np.arange(STRIDE) < rest[:, None])
        counts = np.bincount(row * letters + self.before[block[row], column], minlength=len(at) * letters)
        return self.marks[block] + counts.reshape(len(at), letters)


class Index:
    """Finds the words that differ from a given word by one letter."""

    def __init__(self, words: list[str], alphabet: str):
        """``words`` are different ones, without letters outside ``alphabet``."""
        self.numbers = np.zeros(max(map(ord, alphabet), default=0) + 1, np.uint8)
        self.numbers[[ord(letter) for letter in alphabet]] = np.arange(1, len(alphabet) + 1)
        text = self.coded("\0" + "\0".join(words))
        self.size = len(text)
        self.forward = Ranks(text, len(alphabet) + 1)
        self.backward = Ranks(np.roll(text[::-1], 1), len(alphabet) + 1)
        self.backward.words = len(words) - 1 - self.backward.words

    def coded(self, text: str) -> np.ndarray:
        return self.numbers[np.frombuffer(text.encode("utf-32-le"), np.uint32)]

    def near(self, words: list[str], left: bool) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a place in ``words`` and a found word's number, with the error outside the exact half.

        ``left`` tells whether the left half is the exact one. ``words`` have one length. No pair comes twice.
        """
        codes = self.coded("".join(words)).reshape(len(words), -1)
        half = codes.shape[1] // 2
        if left:
            return self._search(self.forward, self.backward, codes[:, :half], codes[:, half:])
        return self._search(self.backward, self.forward, codes[:, half:][:, ::-1], codes[:, :half][:, ::-1])

    def _search(self, inner: Ranks, outer: Ranks, exact: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Match ``exact`` from its end to its start and the delimiter there, then turn and extend across ``rest``."""
        asked = np.arange(len(exact))
        low, turned, size = np.zeros(len(exact), np.int64), np.zeros(len(exact), np.int64), np.full(len(exact), self.size)
        for letter in [*exact.T[::-1], np.zeros(len(exact), np.uint8)]:
            start = inner.put_any(low)
            sizes = inner.put_any(low + size) - start
            row, letter = np.arange(len(asked)), letter[asked]
            # Read the other way, rotations that continue with a smaller letter stand before the match.
            turned = turned + (np.cumsum(sizes, axis=1) - sizes)[row, letter]
            low, size = start[row, letter], sizes[row, letter]
            found = size > 0
            asked, low, turned, size = asked[found], low[found], turned[found], size[found]

        sure = (asked, turned, turned + size)
        unsure = tuple(np.zeros(0, np.int64) for _ in range(3))  # matches that hold the error already
        for letter in [*rest.T, None]:
            who, low, high = sure
            lows, highs = outer.put_any(low), outer.put_any(high)
            row, any_letter = np.nonzero(highs[:, 1:] > lows[:, 1:])
            any_letter += 1
            added = (who[row], lows[row, any_letter], highs[row, any_letter])
            unsure = tuple(np.concatenate(pair) for pair in zip(unsure, added))  # a letter more
            wanted = np.zeros(len(exact), np.uint8) if letter is None else letter
            held = wanted[unsure[0]]
            unsure = (unsure[0], outer.put(unsure[1], held), outer.put(unsure[2], held))
            if letter is not None:
                other = any_letter != letter[added[0]]
                replaced = tuple(part[other] for part in added)
                unsure = tuple(np.concatenate(parts) for parts in zip(unsure, replaced, sure))  # another letter, or one less
                row = np.arange(len(who))
                sure = (who, lows[row, letter[who]], highs[row, letter[who]])
                sure = tuple(part[sure[2] > sure[1]] for part in sure)
            unsure = tuple(part[unsure[2] > unsure[1]] for part in unsure)
        pairs = np.unique(np.stack([unsure[0], outer.words[unsure[1]]]), axis=1)
        return pairs[0], pairs[1]


def near_words(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
    """For each asking word how many words it is near to here, and the most frequent of them.

    asking: word, is_left (its exact half), slice, slices. held: word, n. Of a half that is split into slices,
    only words of the asked slice count, so that no word is counted by two shards.
    """
    held = held.drop_duplicates("word").sort_values("word", ignore_index=True)
    words, n = held["word"].tolist(), held["n"].to_numpy()
    index = Index(words, "".join(sorted(set("".join(words)) | set("".join(asking["word"])))))
    hashes = np.array([zlib.crc32(word.encode()) for word in words])
    out = []
    for (length, left), group in asking.groupby([asking["word"].str.len(), "is_left"]):
        for start in range(0, len(group), ASKING):
            part = group.iloc[start:start + ASKING]
            asked = part["word"].tolist()
            who, found = index.near(asked, left)
            keep = np.ones(len(who), bool)
            if left:  # where both halves are equal, the other search has found the word
                keep = np.array([not words[f].endswith(asked[w][length // 2:]) for w, f in zip(who, found)], bool)
            slices, own = part["slices"].to_numpy()[who], part["slice"].to_numpy()[who]
            keep &= hashes[found] % slices == own
            who, found = who[keep], found[keep]
            order = np.lexsort((found, -n[found], who))
            first = np.flatnonzero(np.diff(who[order], prepend=-1))
            best = found[order][first]
            out.append(pd.DataFrame({"word": part["word"].to_numpy()[who[order][first]], "n_near": np.bincount(who, minlength=len(part))[who[order][first]],
                                     "form_n": n[best], "form": held["word"].to_numpy()[best]}))
    return pd.concat(out) if out else pd.DataFrame({"word": [], "n_near": [], "form_n": [], "form": []})


def dealt(words: DataFrame, shard_letters: int = SHARD_LETTERS, shard_words: int = SHARD_WORDS) -> DataFrame:
    """``words`` (word, n) by shard: once for each half that asks, and for each half that a near word may ask with."""
    letters = words.agg(F.sum(F.length("word"))).first()[0] or 0
    shards = 1 + 4 * letters // shard_letters

    def halves(size: str) -> str:
        return (f"array(struct(true as is_left, left(word, cast({size} div 2 as int)) as half), "
                f"struct(false as is_left, right(word, cast({size} - {size} div 2 as int)) as half))")

    asking = words.select("word", F.lit(None).cast("long").alias("n"), F.expr(f"inline({halves('length(word)')})"))
    held = words.select("word", "n", F.expr(f"inline(array_distinct(flatten(transform(sequence(length(word) - 1, length(word) + 1), size -> {halves('size')}))))"))
    # Only halves that more words share than a shard should hold are listed here.
    split = saved(held.groupBy("is_left", "half").agg(F.ceil(F.count("*") / shard_words).cast("int").alias("slices")).where("slices > 1"), "common-halves")
    placed = asking.union(held).join(split, ["is_left", "half"], "left").withColumn("slices", F.coalesce("slices", F.lit(1)))
    own = "array(cast(crc32(cast(word as binary)) % slices as int))"
    placed = placed.withColumn("slice", F.explode(F.expr(f"if(n is null, sequence(0, slices - 1), {own})")))
    return placed.select(F.expr(f"pmod(xxhash64(is_left, half, slice), {shards})").alias("shard"), "word", "n", "is_left", "slice", "slices")


def variants(words: DataFrame, ratio: int = 5, **sizes: int) -> DataFrame:
    """word, form, root, n, n_near and form_n for each row of ``words`` (word, n; no word twice).

    ``n_near`` counts the words near to it. ``form`` is the most frequent of these, the first in code-point order
    among ties, if it occurs at least ``ratio`` times as often as the word; ``form_n`` is its count. ``root`` is
    where the forms lead to, or the word itself. An empty table gives an empty one.
    """
    words = saved(words.select("word", "n"), "vocabulary")

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        asks = rows["n"].isna()
        if asks.all() or not asks.any():
            return pd.DataFrame({"word": [], "n_near": [], "form_n": [], "form": []})
        return near_words(rows[asks], rows.loc[~asks, ["word", "n"]].astype({"n": "int64"}))

    found = dealt(words, **sizes).groupBy("shard").applyInPandas(run, "word string, n_near long, form_n long, form string")
    best = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("rarity"), "form")).alias("best"))
    frequent = -F.col("best.rarity") >= ratio * F.col("n")
    known = saved(words.join(best, "word", "left").select(
        "word", F.when(frequent, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, -F.col("best.rarity")).alias("form_n")), "forms")
    roots = last_forms(known.where("form is not null").select("word", F.col("form").alias("root")))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def last_forms(links: DataFrame) -> DataFrame:
    """``links`` (word, root) followed to their ends; each pass doubles how far a link reaches.

    Forms are ever more frequent, so links don't run in circles, and few passes are needed.
    """
    links = saved(links, "links")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = saved(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "links")
        if links.where("moved").isEmpty():
            return links.select("word", "root")
        links = links.select("word", "root")
