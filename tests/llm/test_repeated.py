import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from marketlens.llm import queries, repeated_bytes, repeated_words


def corpus(seed):
    """Made-up texts with shared passages, copies, edits, periodic stretches and odd rows."""
    rng = random.Random(seed)
    line = lambda n: " ".join(rng.choice(["the", "of", "être", "and", f"w{rng.randint(0, 400)}"]) for _ in range(n))
    shared = [line(rng.randint(15, 150)) for _ in range(6)]
    texts = []
    for _ in range(60):
        parts = [rng.choice([line(rng.randint(1, 60)), rng.choice(shared), rng.choice(shared)[: rng.randint(50, 500)]]) for _ in range(4)]
        texts.append(rng.choice([" ", "\n", "  "]).join(parts))
    texts += texts[:5] + [t.replace("the", "THE", 1) for t in texts[:12]]
    texts += ["a" * 1500, "xy" * 300 + "a" * 450, "ab cd " * 200, "z " * 500, "", " \n", None, "short", "ab cd " * 30]
    return [(i, t, "x") for i, t in enumerate(texts)] + [(3, texts[3], "x")]


def digest(data):
    return hashlib.sha256(data).hexdigest()


def expected_bytes(rows, length):
    places = defaultdict(set)
    for n, (_, text, _) in enumerate(rows):
        data = (text or "").encode()
        for i in range(len(data) - length + 1):
            places[data[i:i + length]].add((n, i))
    gone = defaultdict(set)
    for found in places.values():
        if len(found) > 1:
            for n, i in found:
                gone[n].update(range(i, i + length))
    out = []
    for n, (doc_id, text, _) in enumerate(rows):
        data, cut = (text or "").encode(), gone[n]
        spans = sum(i - 1 not in cut for i in cut)
        out.append((doc_id, len(data), len(cut), spans, digest(bytes(b for i, b in enumerate(data) if i not in cut))))
    return sorted(out)


def expected_words(rows, length):
    first, split = {}, [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text, _ in rows]
    for (doc_id, _, _), words in zip(rows, split):
        for i in range(len(words) - length + 1):
            key = tuple(words[i:i + length])
            first[key] = min(first.get(key, (doc_id, i)), (doc_id, i))
    out = []
    for (doc_id, _, _), words in zip(rows, split):
        gone = {j for i in range(len(words) - length + 1) if first[tuple(words[i:i + length])] < (doc_id, i) for j in range(i, i + length)}
        out.append((doc_id, len(words), len(gone), digest(" ".join(w for i, w in enumerate(words) if i not in gone).encode())))
    return sorted(out)


@pytest.mark.parametrize("seed", [1, 2])
def test_equal_to_brute_force(spark, tmp_path, seed):
    rows = corpus(seed)
    spark.createDataFrame(rows, "doc_id long, text string, row string").write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted(map(tuple, queries.without_repeated_bytes(spark, str(tmp_path)).collect())) == expected_bytes(rows, 400)
    assert sorted(map(tuple, queries.without_repeated_words(spark, str(tmp_path)).collect())) == expected_words(rows, 20)


@pytest.mark.parametrize("length", [3, 8, 21])
def test_ordered_suffixes_equal_to_brute_force(length):
    rng = np.random.default_rng(length)
    for _ in range(30):
        data = rng.integers(0, 2, 300).astype(np.uint8)
        starts = np.sort(rng.choice(300 - length, 200, replace=False))
        groups = rng.integers(0, 3, 200)
        keys = [(g, data[s:s + length].tobytes()) for s, g in zip(starts, groups)]
        expected = [s for s, key in zip(starts, keys) if keys.count(key) > 1]
        assert sorted(repeated_bytes.repeated_suffixes(data, starts, groups, length)) == expected


@pytest.mark.parametrize("crowded", [0, 3])
def test_crowded_grams_give_the_same_result(spark, crowded):
    docs = spark.createDataFrame(corpus(3), "doc_id long, text string, row string").drop("row")
    cut = lambda **how: sorted(map(str, repeated_bytes.removals(docs, **how).collect()))
    assert cut(crowded=crowded) == cut()


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_bytes.removals(docs).count() == 0 == repeated_words.removals(docs).count()
