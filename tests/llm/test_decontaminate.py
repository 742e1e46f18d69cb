import random

from marketlens.llm import decontaminate as d


def distance(item, text):
    """Fewest edits between item and any stretch of text, by the full table."""
    row = [0] * (len(text) + 1)
    for i, word in enumerate(item, 1):
        new = [i]
        for j, other in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (word != other)))
        row = new
    return min(row)


def test_bit_parallel_distance_equals_the_full_table():
    rng = random.Random(1)
    for _ in range(500):
        item = [rng.choice("abc") for _ in range(rng.randint(1, 80))]
        text = [rng.choice("abc") for _ in range(rng.randint(0, 90))]
        true = distance(item, text)
        found = d.best_match(item, text, len(item))
        if true < len(item):
            assert found[0] == true


def test_edited_items_are_found_and_others_not(spark):
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(3000)]
    items = [[rng.choice(vocabulary) for _ in range(rng.randint(10, 60))] for _ in range(30)]
    docs, expected = [], set()
    for i in range(120):
        text = [rng.choice(vocabulary) for _ in range(200)]
        if i % 3 == 0:
            item, edits = list(items[i % 30]), len(items[i % 30]) // 10 + (i % 2)
            for at in sorted(rng.sample(range(len(item)), edits), reverse=True):
                item[at:at + 1] = rng.choice([[], ["new"], ["new", item[at]]])
            text[50:50] = item
            if distance(items[i % 30], text) <= len(items[i % 30]) // 10:
                expected.add((i, i % 30))
        docs.append((i, ", ".join(text).upper(), "x"))
    docs += [(None, " ".join(items[0]), "x"), (500, None, "x"), (501, "", "x"), (502, "?!", "x")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(90, None), (91, ""), (92, "...")], "item_id long, text string")
    found = d.matches(frame, bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected | {(None, 0)}
    assert all(r.end_word - r.first_word >= 9 for r in found)
    assert d.matches(frame, bench.limit(0)).count() == 0 == d.matches(frame.limit(0), bench).count()
