import os
from functools import partial

from pyspark.sql import functions as F

from marketlens.llm import language, queries, toxicity


def test_languages_of_held_out_documents(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = queries.document_languages(spark, folder).where("held_out").join(docs, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)


def test_language_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "123 !?", "x"), (3, "", "x"), (4, "the cat and the dog " * 5000, "x")], "doc_id long, text string, lang_pred string")
    known = {"en": b"the cat sat on the mat and the dog ran", "de": b"die Katze und der Hund sind im Haus"}
    assert {r.doc_id: r.lang_pred for r in language.identify(docs, known).collect()} == {1: "und", 2: "und", 3: "und", 4: "en"}
    assert {r.lang_pred for r in language.identify(docs, {}).collect()} == {"und"}
    assert language.sample_dictionaries(docs.limit(0).withColumn("lang", F.lit("a"))) == {}


def test_copies_take_one_place_in_a_language_sample(spark):
    docs = spark.createDataFrame([(f"é text {i % 10}", "xx") for i in range(100)], "text string, lang string")
    found = language.sample_dictionaries(docs, documents=4, size=400)["xx"].split(b"\n")
    assert len(set(found)) == 4 == len(found)


def test_network_learns_words_it_has_to_find(spark):
    # Insults made up for the test.
    texts = [f"some plain words number {i} of text you" + (" zorgblat" if i % 4 == 0 else "") for i in range(1200)]
    net = toxicity.train(texts, [int(i % 4 == 0) for i in range(1200)], ["en"] * 1200)
    docs = spark.createDataFrame([(1, "some ZORGBLAT words of text", "x"), (2, "some plain words of text", "x"), (3, None, "x"), (4, "", "x"),
                                  (5, "plain words " * 50_000 + "zorgblat", "x")], "doc_id long, text string, toxicity string")
    scores = {r.doc_id: r.toxicity for r in toxicity.score(docs, net).collect()}
    assert scores[1] >= 0.3 > scores[2] and scores[5] >= 0.3 and scores[3] == scores[4] < 0.3
    flagged = toxicity.score(docs.withColumn("lang", F.lit(None).cast("string")), net).where(toxicity.is_toxic(net))
    assert {r.doc_id for r in flagged.collect()} == {1, 5}


def test_network_without_labels_gives_one_score():
    for labels in ([], [0, 0, 0]):
        net = toxicity.train(["a", None, "c"][:len(labels)], labels, ["en"] * len(labels))
        assert len(set(toxicity.Scorer(net)(["a", "b c d", None]).tolist())) == 1


def test_thresholds_rest_on_all_labels_outside_the_training(spark, monkeypatch):
    # Insults made up for the test; the sample holds too few of the language xx for a threshold of its own.
    rows = [(i, f"some plain words number {i}" + (" zorgblat" if i % 4 == 0 else ""), "xx" if i % 50 == 0 else "en", int(i % 4 == 0)) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    monkeypatch.setattr(toxicity, "fit", partial(toxicity.fit, documents=400))
    scored, net = queries.with_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"), "doc_id", "lang")
    counted = sum(toxic + clean for _, _, toxic, clean in net.checked)
    assert counted > 1500 and net.thresholds["xx"] != net.default_threshold
    assert sum(r.flagged == (r.doc_id % 4 == 0) for r in scored.select("doc_id", toxicity.is_toxic(net).alias("flagged")).collect()) >= 2950


def test_language_with_low_scores_gets_a_low_threshold(spark):
    net = toxicity.train([f"word {i % 2}" for i in range(200)], [i % 2 for i in range(200)], ["en"] * 200)
    rows = [("en", 0.9, 1), ("en", 0.1, 0)] * 200 + [("xx", 0.05, 1), ("xx", 0.01, 0)] * 20
    scored = spark.createDataFrame(rows, "lang string, toxicity double, toxic int")
    after = toxicity.calibrated(net, scored)
    now = scored.withColumn("toxicity", toxicity.moved(F.col("toxicity"), after.offset - net.offset))
    assert now.where(toxicity.is_toxic(after) != (F.col("toxic") == 1)).count() == 0
    assert scored.where(toxicity.is_toxic(net) != (F.col("toxic") == 1)).count() == 20
