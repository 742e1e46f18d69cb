import random
from decimal import Decimal
from itertools import permutations

from marketlens.operators.evaluation import accuracy, comparable, result_equivalence

ANSWER = ("run_id long, entry_id long, with_context boolean, error string, expected_rows array<array<struct<number decimal(18,4), text string>>>, "
          "generated_rows array<array<struct<number decimal(18,4), text string>>>")


def n(value):
    return (Decimal(value), None)


def t(value):
    return (None, value)


def verdicts(spark, pairs):
    rows = [(1, i, True, None, e, g) for i, (e, g) in enumerate(pairs)]
    found = result_equivalence(spark.createDataFrame(rows, ANSWER).repartition(2)).collect()
    return [r["is_correct"] for r in sorted(found, key=lambda r: r["entry_id"])]


def plain(expected, generated):
    """Try every pairing of rows, and of cells."""
    def match(a, b):
        a, b = (comparable(c and {"number": c[0], "text": c[1]}) for c in (a, b))
        return a == b

    def covers(g, e):
        return any(all(match(x, y) for x, y in zip(e, p)) for p in permutations(g, len(e)))

    return len(expected) == len(generated) and any(all(covers(g or [], e or []) for e, g in zip(expected, p)) for p in permutations(generated))


def test_rules_of_matching(spark):
    cases = [
        ([[n("1.005"), t("a")]], [[t(" a \n"), n("1.01"), t("extra")]], True),
        ([[n("-0.005")]], [[n("-0.01")]], True), ([[n("0.0049")]], [[n("-0.001")]], True), ([[n("1")]], [[t("1")]], False),
        ([[t("2018-01")]], [[t("2018-01-01")]], True), ([[t("2018-13")]], [[t("2018-13-01")]], False), ([[t("A")]], [[t("a")]], False),
        ([[t("x"), t("x")]], [[t("x"), t("y")]], False), ([[(None, None)]], [[None]], True), ([], [], True), ([], [[n(1)]], False),
        ([[n(1)], [n(1)]], [[n(1)], [n(2)]], False), ([None], [[n(1)]], True), ([[n(1)]], [None], False), ([[n(1)]], None, False),
        # The first row must leave the wide row to the second.
        ([[n(1)], [n(1), n(2)]], [[n(1), n(2), n(9)], [n(1), n(3)]], True),
    ]
    assert verdicts(spark, [c[:2] for c in cases]) == [c[2] for c in cases]
    failed = spark.createDataFrame([(1, 1, True, "syntax error", [[n(1)]], [[n(1)]])], ANSWER)
    assert [r["is_correct"] for r in result_equivalence(failed).collect()] == [False]


def test_matches_all_pairings(spark):
    rng = random.Random(4)
    pairs = []
    for _ in range(400):
        expected = [[n(rng.randint(1, 3)) for _ in range(rng.randint(0, 2))] for _ in range(rng.randint(1, 4))]
        generated = [row + [n(rng.randint(1, 3)) for _ in range(rng.randint(0, 2))] for row in expected]
        if rng.random() < 0.5:
            generated[0] = [n(rng.randint(1, 3)) for _ in range(3)]
        rng.shuffle(generated)
        pairs.append((expected, generated))
    assert verdicts(spark, pairs) == [plain(*pair) for pair in pairs]
    assert 50 < sum(plain(*pair) for pair in pairs) < 390


def test_large_results(spark):
    rows = [[n(i), t("all alike")] for i in range(3000)]
    assert verdicts(spark, [(rows, [[*row, n(-1)] for row in rows[::-1]]), (rows, [[*row, n(-1)] for row in rows[1:]] + [[n(0)]])]) == [True, False]


def test_accuracy_by_level_and_in_total(spark):
    judged = spark.createDataFrame([(1, 1, True, True), (1, 1, False, False), (1, 2, True, True), (1, 2, False, True), (1, 3, True, False), (2, 9, True, True)],
                                   "run_id long, entry_id long, with_context boolean, is_correct boolean")
    questions = spark.createDataFrame([(1, "easy"), (2, "easy"), (3, "hard"), (4, "hard")], "entry_id long, level string")
    found = {r["level"]: tuple(r)[1:] for r in accuracy(judged, questions).collect()}
    assert found == {"easy": (2, 2, 2, 1, 100.0, 50.0, 50.0), "hard": (1, 0, 0, 0, 0.0, None, None), None: (3, 2, 2, 1, 66.7, 50.0, 16.7)}
    assert [tuple(r) for r in accuracy(judged.limit(0), questions).collect()] == [(None, 0, 0, 0, 0, None, None, None)]
