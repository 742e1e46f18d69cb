"""Language identification by compression: a text is in the language whose sample helps most to compress it.

For each language, a bounded sample of labelled documents serves as a raw-content dictionary of the
Zstandard compressor. A text is cut into chunks, each chunk is compressed once per dictionary, and the
smallest total names the language. Chunks keep a long text from becoming its own best dictionary. If the
runner-up is nearly as small, the guess is marked as not accepted.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from marketlens.llm.common import map_batches, schema_with

UNKNOWN, PLACES = "und", 1 << 40


def sample_dictionaries(docs: DataFrame, text: str = "text", lang: str = "lang", documents: int = 400,
                        size: int = 100_000) -> dict[str, bytes]:
    """Dictionary content per language from at most ``documents`` different texts of each, ``size`` bytes in all.

    Every text gives an equal share, its beginning; texts that begin alike count as one. The shares with the
    smallest hashes are taken, so the choice depends on neither order nor partitions. How many different ones a
    language has is estimated first, and only those whose hash is small enough to be chosen are sorted. Rows
    without a language or a text are left out.
    """
    share = size // documents
    rows = docs.where(F.col(lang).isNotNull() & (F.length(text) > 0)).select(
        F.col(lang).alias("lang"), F.substring(F.col(text).cast("binary"), 1, share).alias("part"))
    rows = rows.withColumn("order", F.pmod(F.xxhash64("part"), F.lit(PLACES)))
    different = {row["lang"]: row["n"] for row in rows.groupBy("lang").agg(F.approx_count_distinct("order").alias("n")).collect()}
    if not different:
        return {}
    # Twice as many as needed pass on average, so that chance and the estimate's error leave enough.
    limits = F.create_map(*(F.lit(value) for language, n in different.items() for value in (language, int(min(1.0, 2 * documents / n) * PLACES))))
    few = rows.where(F.col("order") < limits[F.col("lang")]).distinct()
    by_hash = Window.partitionBy("lang").orderBy("order", "part")
    chosen = few.withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= documents)
    parts: dict[str, list[bytes]] = {}
    for row in chosen.orderBy("lang", "place").collect():
        parts.setdefault(row["lang"], []).append(bytes(row["part"]))
    return {language: b"\n".join(found) for language, found in parts.items()}


@lru_cache(maxsize=2)
def _compressors(samples: tuple[tuple[str, bytes], ...], level: int) -> list[zstandard.ZstdCompressor]:
    made = []
    for _, content in samples:
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(level=level)
        made.append(zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False))
    return made


def identify(docs: DataFrame, dictionaries: dict[str, bytes], text: str = "text", margin: float = 0.02,
             chunk: int = 2048, level: int = 6) -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score`` and ``lang_accepted``; columns of these names are replaced.

    ``lang_score`` grows from 0 to 1 with the share by which the best total undercuts the second; the guess
    is accepted from ``margin`` on. A text that is null or has no letter, and every text where no language
    is known, gets 'und', score 0 and is not accepted. Ties go to the language that sorts first.
    """
    samples = tuple(sorted(dictionaries.items()))
    names = [name for name, _ in samples]
    kept = docs.drop("lang_pred", "lang_score", "lang_accepted")
    at = kept.columns.index(text)
    shared = docs.sparkSession.sparkContext.broadcast(samples)

    def guess(value: str | None, tools: list[zstandard.ZstdCompressor]) -> tuple[str, float, bool]:
        if not value or not names or not any(map(str.isalpha, value)):
            return UNKNOWN, 0.0, False
        data = value.encode("utf-8", "replace")
        pieces = [data[i:i + chunk] for i in range(0, len(data), chunk)]
        sizes = sorted((sum(len(tool.compress(piece)) for piece in pieces), name) for tool, name in zip(tools, names))
        if len(sizes) == 1:
            return sizes[0][1], 1.0, True
        gain = 1 - sizes[0][0] / sizes[1][0]
        return sizes[0][1], min(1.0, gain / (5 * margin)), gain >= margin

    def add(batch: pa.RecordBatch):
        tools = _compressors(shared.value, level)
        found = [guess(value.as_py(), tools) for value in batch.column(at)]
        columns = [pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.string(), pa.float64(), pa.bool_()))]
        return pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "lang_pred", "lang_score", "lang_accepted"])

    return map_batches(kept, add, schema_with(kept, lang_pred=T.StringType(), lang_score=T.DoubleType(), lang_accepted=T.BooleanType()))
