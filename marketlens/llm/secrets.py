"""Secret scans that read each text once per rule version, however many paths and runs hold it.

Texts are addressed by content. A ledger table records for every text which rule versions have scanned it
and what they found; a scan looks only at texts, or rule versions of a text, that the ledger lacks, appends
them to it, and joins the findings back to every path that holds the text. All of it is DataFrame
operations, so it runs without Python on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``shortest`` characters are findings."""

    kind: str
    version: int
    pattern: str
    group: int = 0
    shortest: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


# A key reaches to its END line or, where that is missing, as far as its headers and base64 lines go. Line breaks
# may be escaped or lost. Repeats are possessive: Java's regular expressions then take texts of any length.
_BREAK = r"""(?:[\s>"']|\\[nr])*+"""
_KEY_LINES = (rf"(?:{_BREAK}[A-Za-z-]++:\x20?[^\s\\]*+)*+(?:{_BREAK}[A-Za-z0-9+/]{{16,}}+=*+)++"
              rf"""(?:{_BREAK}[A-Za-z0-9+/]++(?:=++|(?=[\r\n"'\\]|\z)))?+""")
PRIVATE_KEY = (r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"
               rf"(?:(?>[\s\S]*?-----)END [A-Z ]{{0,40}}PRIVATE KEY-----|{_KEY_LINES})?+")

RULES = (
    Rule("assign", 1, r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", 1, r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", 1, r"(?<![0-9a-f])[0-9a-f]{32,}"),
    Rule("private_key", 2, PRIVATE_KEY),
    Rule("github", 1, r"gh[opsur]_[A-Za-z0-9]{36,}"),
)
SPANS = "array<struct<start:int,rank:int,end:int,kind:string,rule:string>>"
LEDGER = f"blob string, scanned array<string>, spans {SPANS}"


def _spans(text: Column, rule: Rule, rank: int) -> Column:
    """Leftmost non-overlapping matches as (start, rank, end, kind, rule), in code points, end exclusive.

    A match starts behind all that was matched before it and the text between those matches.
    """
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    told = F.regexp_extract_all(text, pattern, F.lit(rule.group))
    between = F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(found))
    matches = F.arrays_zip(between.alias("between"), found.alias("found"), told.alias("told"))

    def step(state: Column, match: Column) -> Column:
        start = state["at"] + F.length(match["between"])
        end = start + F.length(match["found"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"),
                        F.lit(rule.name).alias("rule"))
        more = F.when(F.length(match["told"]) >= rule.shortest, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), more.cast(SPANS).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans")).cast(f"struct<at:int,spans:{SPANS}>")
    return F.when(text.rlike(rule.pattern), F.aggregate(matches, start, step)["spans"]).otherwise(F.array().cast(SPANS))


def scan(docs: DataFrame, ledger: str, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with ``spans``: what the rules find in each text, by start, then in the order of the rules.

    ``ledger`` is the folder of the ledger table; a new one is started if it is empty. Null texts count as
    empty. A column already named ``spans`` is replaced.
    """
    spark = docs.sparkSession
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger)
    known = spark.read.schema(LEDGER).parquet(ledger)
    body = F.coalesce(F.col(text), F.lit(""))
    blob = F.sha2(body, 256)
    texts = docs.select(blob.alias("blob"), body.alias("body")).groupBy("blob").agg(F.first("body").alias("body"))
    done = known.groupBy("blob").agg(F.flatten(F.collect_set("scanned")).alias("done"))
    wanted = F.array(*(F.lit(rule.name) for rule in rules))
    missing = texts.join(done, "blob", "left").withColumn(
        "scanned", F.array_except(wanted, F.coalesce("done", F.array().cast("array<string>")))).where(F.size("scanned") > 0)
    nothing = F.array().cast(SPANS)
    spans = F.concat(*(F.when(F.array_contains("scanned", rule.name), _spans(F.col("body"), rule, rank)).otherwise(nothing)
                       for rank, rule in enumerate(rules)))
    missing.select("blob", "scanned", spans.alias("spans")).write.mode("append").parquet(ledger)

    current = F.filter("spans", lambda span: span["rule"].isin([rule.name for rule in rules]))
    found = spark.read.schema(LEDGER).parquet(ledger).select("blob", current.alias("spans")).where(F.size("spans") > 0)
    found = found.groupBy("blob").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("spans")))).alias("spans"))
    paths = docs.drop("spans").withColumn("_blob", blob)
    joined = paths.join(found.withColumnRenamed("blob", "_found"), F.col("_blob") == F.col("_found"), "left")
    return joined.withColumn("spans", F.coalesce("spans", nothing)).drop("_blob", "_found")


def spans_text(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """The text with every stretch that spans cover replaced by ``mask``; overlapping spans count as one."""
    kind = "struct<at:int,out:array<string>>"

    def step(state: Column, span: Column) -> Column:
        between = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        more = F.when(span["start"] >= state["at"], F.concat(state["out"], F.array(between, F.lit(mask)))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), more.alias("out")).cast(kind)

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out")).cast(kind)

    def finish(state: Column) -> Column:
        return F.concat(F.array_join(state["out"], ""), F.substring(text, state["at"] + 1, F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, finish)).otherwise(text)
