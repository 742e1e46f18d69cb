"""Knowledge-base retrieval set: page sections, unit vectors and exact top-k per kind.

The knowledge base is a fixed-size table (it does not grow with the order data), so the
document vectors are gathered into one broadcast row and every question is scored against
them with array higher-order functions, in double precision.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def doc_sections(kb: DataFrame) -> DataFrame:
    pages = kb.where(F.col("kind") == "page")
    parts = pages.select("entry_id", F.posexplode(F.split("body", "\n## ")).alias("pos", "part")).where("pos > 0")
    first_nl = F.instr("part", "\n")
    title = F.when(first_nl > 0, F.substring("part", 1, first_nl - 1)).otherwise(F.col("part"))
    rest = F.when(first_nl > 0, F.expr("substring(part, instr(part, '\n') + 1)")).otherwise(F.lit(""))
    ws = r"^[\s]+|[\s]+$"
    out = parts.select("entry_id", F.col("pos").cast("int").alias("section_no"),
                       F.regexp_replace(title, ws, "").alias("title"), F.regexp_replace(rest, ws, "").alias("body"))
    return out.withColumn("text", F.concat("title", F.lit(": "), "body"))


def _norm(v: Column) -> Column:
    return F.sqrt(F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0),
                       lambda acc, x: acc + x)


def knowledge_index_build(kb: DataFrame) -> DataFrame:
    docs = kb.where(F.col("kind").isin("definition", "table", "example") & F.col("embedding").isNotNull())
    norm = _norm(F.col("embedding"))
    docs = docs.withColumn("_n", norm).where(F.col("_n") > 0)
    text = F.when(F.col("kind") == "example", F.col("body")).otherwise(F.concat("title", F.lit(": "), "body"))
    return docs.select(
        "entry_id", "kind", "title", text.alias("text"),
        F.when(F.col("kind") == "example", F.col("sql_text")).alias("sql_text"),
        F.transform("embedding", lambda x: F.round(x.cast("double") / F.col("_n"), 6)).alias("unit_vector"))


DEFAULT_QUOTAS = {"definition": 4, "table": 4, "example": 4}


def topk_per_kind(kb: DataFrame, quotas: dict | None = None) -> DataFrame:
    """The nearest documents of each kind for every question; questions with a null or zero vector are left out."""
    quotas = quotas or DEFAULT_QUOTAS
    index = knowledge_index_build(kb).select("entry_id")
    docs = kb.join(index, "entry_id").select("entry_id", "kind", "embedding")
    bundle = docs.agg(F.collect_list(F.struct("entry_id", "kind", "embedding")).alias("docs"))
    q = kb.where((F.col("kind") == "question") & F.col("embedding").isNotNull() & (_norm(F.col("embedding")) > 0)).select(
        F.col("entry_id").alias("question_id"), F.col("embedding").alias("qv"))
    j = q.withColumn("_k", F.lit(1)).join(F.broadcast(bundle.withColumn("_k", F.lit(1))), "_k")
    qn = _norm(F.col("qv"))
    scored = F.transform("docs", lambda d: F.struct(
        (-(_dot(F.col("qv"), d["embedding"]) / (qn * _norm(d["embedding"])))).alias("neg"),
        d["entry_id"].alias("entry_id"), d["kind"].alias("kind")))
    j = j.select("question_id", scored.alias("s"))
    kept = []
    for kind, k in quotas.items():
        kept.append(F.slice(F.array_sort(F.filter("s", lambda x: x["kind"] == F.lit(kind))), 1, k))
    rows = j.select("question_id", F.explode(F.flatten(F.array(*kept))).alias("x")).select(
        "question_id", "x.entry_id", "x.kind", (-F.col("x.neg")).alias("_score"))
    return rows.select(
        "question_id", "entry_id", "kind", F.round("_score", 4).alias("score"),
        F.row_number().over(Window.partitionBy("question_id", "kind").orderBy(F.col("_score").desc(), "entry_id")
                            ).cast("int").alias("kind_rank"),
        F.row_number().over(Window.partitionBy("question_id").orderBy(F.col("_score").desc(), "entry_id")
                            ).cast("int").alias("overall_rank"))
