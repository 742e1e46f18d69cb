import random

from marketlens.llm import near_copies
from marketlens.llm.components import components


def sets_of(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_classes_and_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 20)
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(900)]
    texts = []
    for size in (1, 2, 3, 60, 9, 1, 1):
        base = [rng.choice(vocabulary) for _ in range(rng.randint(80, 200))]
        for _ in range(size):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    texts += [texts[0], texts[0].upper(), "one two", "one two", "one three", "", None, " ", None]
    rows = [(100 + i, t, "x") for i, t in enumerate(texts)] + [(100, texts[0], "x"), (None, "a lone text of six words", "x")]
    found = near_copies.classes(spark.createDataFrame(rows, "doc_id long, text string, row string")).collect()
    assert len(found) == len(rows)

    sets = {i: frozenset(sets_of(t)) for i, t, _ in rows}
    near = lambda a, b: len(a & b) >= 0.8 * len(a | b) - 1e-9
    distinct = {s for s in sets.values() if s}
    links = {s: [o for o in distinct if o != s and near(s, o)] for s in distinct}
    for r in found:
        s, seen = sets[r.doc_id], set()
        todo = [s] if s else []
        while todo:
            seen.add(at := todo.pop())
            todo += [o for o in links[at] if o not in seen]
        members = [i for i, o in sets.items() if o in seen and i is not None]
        assert r.class_id == (min(members) if members else r.doc_id)
        assert r.n_links == (len(links[s]) if s else 0)
        assert r.n_copies == (sum(frozenset(sets_of(t)) == s for _, t, _ in rows) if s else 1)


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 150)] + [(7, 7), (200, 201), (201, 202), (202, 200), (-5, 149)]
    found = dict(map(tuple, components(spark.createDataFrame(edges, "a long, b long")).collect()))
    expected = {i: 1 for i in range(1, 61)} | {i: -5 for i in [*range(100, 150), -5]} | {i: 200 for i in (200, 201, 202)}
    assert found == expected
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_no_documents(spark):
    assert near_copies.classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0
