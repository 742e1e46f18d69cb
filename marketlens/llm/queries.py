"""Corpus jobs over whole tables: each takes (spark, folder) and returns one row per input row or query."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import bpe, codes, decontaminate, language, near_copies, nearest, quality, repeated_bytes, repeated_words, secrets, toxicity, warc
from marketlens.llm.common import held_out, read, saved
from marketlens.session import work_dir


def vocabulary(path: str | None = None) -> str:
    """Content of a vocabulary file; by default the 50k byte-level one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as counts and digests."""
    words = vocabulary()
    docs = read(spark, folder, "documents").select("doc_id", "text")
    coded = bpe.decode(bpe.encode(docs, words).drop("text"), words)
    return coded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from those that are not held out."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang", held_out().alias("held_out"))
    dictionaries = language.sample_dictionaries(docs.where(~F.col("held_out")))
    found = language.identify(docs.drop("lang"), dictionaries)
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"), "lang_accepted")


def with_toxicity(docs: DataFrame, labels: DataFrame, *columns: str) -> tuple[DataFrame, toxicity.Network]:
    """``columns`` of ``docs`` with ``toxicity``, the probability that a text is toxic, and the network that gave it.

    The network is trained on a sample of the labelled documents that are not held out; all others of them
    choose its thresholds. Each text is scored once, and only scores are joined to labels.
    """
    known = labels.where(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    content = ("doc_id", "text", "lang")
    first = toxicity.fit(docs.where(~held_out()).select(*content).join(known, "doc_id"))
    unseen = ~held_out() & F.col("text").isNotNull() & (toxicity.place(*content) >= first.sampled)
    scored = toxicity.score(docs.withColumn("_unseen", unseen), first)
    scored = saved(scored.select(*dict.fromkeys([*columns, "doc_id", "lang", "_unseen", "toxicity"])), "toxicity")
    network = toxicity.calibrated(first, scored.where("_unseen").select("doc_id", "lang", "toxicity").join(known, "doc_id"))
    score = toxicity.moved(F.col("toxicity"), network.offset - first.offset)
    return scored.withColumn("toxicity", score).select(*dict.fromkeys([*columns, "toxicity"])), network


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic."""
    scored, _ = with_toxicity(read(spark, folder, "documents"), read(spark, folder, "labels"), "doc_id")
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, as counts by kind and as spans, scanned with a new ledger."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = secrets.scan(docs, work_dir(spark, "secret-ledger"))
    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    base = ("assign", "access", "hex")
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base]
    return found.select("doc_id", *counts, F.sha2(secrets.spans_text(of(*base)), 256).alias("base_sha256"),
                        secrets.spans_text(F.col("spans")).alias("spans"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, with the number of changed words and where they stand."""
    return decontaminate.matches(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best partners of every fiftieth embedding among all embeddings."""
    return nearest.top_k(read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives and read back."""
    archives = work_dir(spark, "archives")
    warc.write_archives(read(spark, folder, "pages"), archives)
    return warc.read_archives(spark, archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the bytes of strings of 400 bytes that occur more than once, as counts and a digest."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    cut = repeated_bytes.removals(docs).dropDuplicates(["row"]).select(
        "row", F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept"))
    text = F.coalesce("text", F.lit(""))
    all_docs = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("whole"))
    return all_docs.join(cut, "row", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("kept", "whole").alias("kept_sha256"))


def without_repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the words of 20-word windows that start earlier in the corpus, as counts and a digest."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    cut = repeated_words.removals(docs).dropDuplicates(["row"]).select("row", "n_removed", F.sha2("kept", 256).alias("kept"))
    spaced = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    all_docs = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), spaced.alias("words")).select(
        "doc_id", "row", F.sha2("words", 256).alias("whole"),
        F.when(F.col("words") == "", 0).otherwise(F.length("words") - F.length(F.replace("words", F.lit(" "))) + 1).cast("long").alias("n_words"))
    return all_docs.join(cut, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("kept", "whole").alias("kept_sha256"))


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near copies of every document, with its number of links to other texts and of equal ones."""
    return near_copies.classes(read(spark, folder, "documents")).drop("row", "is_first")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality figures of every document and whether it passes all quality rules."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    judged = quality.cascade(docs, quality.by_rejections_per_cost(docs, measures=measures), measures)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", *measures, failed.alias("base_failed"), (~failed & F.col("rejected_by").isNull()).alias("kept"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all usable embeddings with their errors, also summed by label, and a digest of the codebooks."""
    coded, codebooks = codes.compress(read(spark, folder, "embeddings").select("vec_id", "label", "embedding"))
    coded = saved(coded, "vector-codes")
    by_label = saved(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors").withColumnRenamed("label", "of")
    numbers = ",".join(str(value) for book in codebooks for value in book.ravel().tolist())
    digits = F.transform("code", lambda entry: F.lpad(F.lower(F.hex(entry)), 2, "0"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.array_join(digits, "").alias("code"), "error", "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"))
