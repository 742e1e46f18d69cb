import random

import corpus_pipeline
from marketlens.llm import bpe, decontaminate, near_copies
from marketlens.llm.queries import vocabulary


def test_every_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    rng = random.Random(8)
    text = lambda n=60: " ".join(f"w{rng.randint(0, 5000)}" for _ in range(n))
    item, copied = text(30), text()
    # Insults and credentials made up for the test.
    clean = [(i, text(), "en", "s", None) for i in range(400)]
    toxic = [(1000 + i, f"{text(20)} zorgblat {text(20)}", "en", "s", None) for i in range(200)]
    others = [(2000, copied, "en", "s", None), (2001, copied + " more", None, "s", None), (2002, f"{text(20)} {item} {text(20)}", "en", None, None),
              (2003, "key token=abcdefgh12345678 end", "en", "s", 30), (2004, None, None, None, None), (2005, "", "en", "s", 0), (None, text(), "en", "s", 1)]
    docs = spark.createDataFrame(clean + toxic + others, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(r[0], 1, int(r[0] >= 1000)) for r in clean + toxic], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = {r.doc_id: r for r in bpe.decode(corpus_pipeline.run(spark, str(tmp_path)), vocabulary()).collect()}
    kept = {i for i in rows if i is not None and i < 1000}
    assert len(kept) >= 390 and sum(1000 <= (i or 0) < 2000 for i in rows) <= 10
    assert {i for i in rows if i is None or i >= 2000} == {2000, 2003, 2004, 2005, None}
    assert rows[2003].decoded == "key [secret] end"


def test_stages_take_empty_tables_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b c d e f", "x")] * 3 + [(2, None, "x")] * 2 + [(None, "a b c d e f", "x")], "doc_id long, text string, item_id string")
    assert sorted(r.doc_id for r in near_copies.without_copies(docs).collect()) == [1, 2]
    assert near_copies.without_copies(docs.limit(0)).count() == 0
    bench = spark.createDataFrame([(1, "b c d")], "item_id long, text string")
    assert [r.doc_id for r in decontaminate.without_leaks(docs, bench).collect()] == [2, 2]
