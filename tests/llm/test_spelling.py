import random


import pytest

from marketlens.llm.spelling import variants, vocabulary


def near(a, b):
    """Whether one letter inserted, deleted or replaced turns a into b."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain(words, ratio=5):
    out = {}
    for word, n in words.items():
        found = [w for w in words if near(word, w)]
        best = min(found, key=lambda w: (-words[w], w), default=None)
        out[word] = [best if found and words[best] >= ratio * n else None, n, len(found)]
    rows = set()
    for word, (form, n, count) in out.items():
        root = word
        while out[root][0]:
            root = out[root][0]
        rows.add((word, form, root, n, count, words[form] if form else None))
    return rows


def made_up(seed, letters, count):
    """Short words over few letters, so that many are near each other."""
    rng = random.Random(seed)
    words = {"".join(rng.choice(letters) for _ in range(rng.randint(6, 9))) for _ in range(count)}
    return {word: rng.choice([5, 6, 30, 150, 800]) for word in sorted(words)}


@pytest.mark.parametrize("letters, count, sizes", [
    ("ab", 300, {}), ("abcé", 600, {"shard_letters": 3000}), ("aÿ", 300, {"shard_letters": 2000, "shard_words": 10}), ("abcdefgh", 1, {}),
])
def test_variants_match_all_pairs(spark, letters, count, sizes):
    words = made_up(count, letters, count) | {"a" * 3000: 5, "a" * 3001: 50}
    frame = spark.createDataFrame(list(words.items()), "word string, n long")
    assert {tuple(row) for row in variants(frame, **sizes).collect()} == plain(words)


def test_vocabulary_counts_whole_texts(spark):
    texts = ["Straße STRASSE straße-Übung übung\x00Übung", None, "", "×÷×÷×÷ " * 5, "naïve " * 4 + "naïveté " * 5, "abcdef " * 50_000, "abcdeF1"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "n int, text string, word string").repartition(3)
    assert {tuple(r) for r in vocabulary(docs).collect()} == {("×÷×÷×÷", 5), ("naïveté", 5), ("abcdef", 50_001)}
    few = {tuple(r) for r in vocabulary(docs, least_letters=5, least_count=1).collect()}
    assert few >= {("straße", 2), ("strasse", 1), ("Übung", 2), ("übung", 1), ("naïve", 4)}


def test_empty_table(spark):
    assert variants(spark.createDataFrame([], "word string, n long")).collect() == []


