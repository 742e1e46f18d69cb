import re

from marketlens.llm.quality import RULES, Rule, Text, by_rejections_per_cost, cascade

TEXTS = [
    None, "", " \t\n", "one", "a a a a a", "a b c\na b c\n\n \na b c", "x y z z # $ ö\x0bü\x1cé", "a b a b a b c",
    " ".join(f"word{i}" for i in range(80)), "# * $ % & | < > " * 20, "SHOUTED WORDS, NUMBER " * 30, "ab " * 30_000,
    "\n".join(["the same line"] * 30 + [f"other line {i}" for i in range(20)]),
]


def plain(text):
    """The figures by direct loops."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen: dict[tuple, list[int]] = {}
    for i, window in enumerate(windows):
        seen.setdefault(window, []).append(i)
    repeated = {i + k for places in seen.values() if len(places) > 1 for i in places for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(repeated)}


def test_measures_match_direct_loops():
    for text in TEXTS:
        held = Text(text)
        assert {name: getattr(held, name) for name in plain(text)} == plain(text), (text or "")[:40]


def test_cascade_keeps_what_passes_every_rule_in_any_order(spark):
    rows = [(i, text, "old") for i, text in enumerate(TEXTS)] + [(None, TEXTS[8], None)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, rejected_by string").repartition(3)
    measures = ("n_words", "n_repeat_words")
    for rules in (RULES, RULES[::-1]):
        found = cascade(docs, rules, measures).collect()
        assert len(found) == len(rows)
        for row in found:
            failed = [rule.name for rule in rules if rule.fails(Text(row["text"]))]
            assert row["rejected_by"] == (failed[0] if failed else None)
            assert {name: row[name] for name in measures} == {name: plain(row["text"])[name] for name in measures}
    passed = [row["doc_id"] for row in found if row["rejected_by"] is None]
    assert sorted(passed, key=str) == [8, None, None]


def test_order_follows_rejections_per_cost(spark):
    def slow(text):
        sum(range(20_000))
        return text.n_words > 5

    rules = [Rule("never", lambda t: False), Rule("slow", slow), Rule("quick", lambda t: len(t.text) > 5), Rule("rare", lambda t: t.text == "7 7 7 7 7 7")]
    docs = spark.createDataFrame([(i, f"{i} " * 5 + str(i)) for i in range(200)], "doc_id long, text string")
    assert [rule.name for rule in by_rejections_per_cost(docs, rules)][0] == "quick"
    assert [rule.name for rule in by_rejections_per_cost(docs, rules)][-1] == "never"
    assert by_rejections_per_cost(docs.limit(0), rules) == rules
    assert cascade(docs.limit(0), rules).count() == 0
