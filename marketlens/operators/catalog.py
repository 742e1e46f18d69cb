"""Small result and catalog helpers: capped results, rounded JSON records, schema listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RESULT_CAP = 500


def capped_result(df: DataFrame, cap: int = RESULT_CAP) -> DataFrame:
    """At most ``cap`` rows of an interactive answer (the cap is the feature: answers stay small)."""
    return df.limit(cap)


def rounded_records(df: DataFrame, limit: int = 12) -> DataFrame:
    """First rows of a small result as JSON records, numbers rounded to 2 dp, the rest as text."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.NumericType,)):
            cols.append(F.round(F.col(f.name).cast("double"), 2).alias(f.name))
        else:
            cols.append(F.col(f.name).cast("string").alias(f.name))
    return df.limit(limit).select(F.to_json(F.struct(*cols)).alias("record"))


def schema_listing(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One line per table: ``name(col type, ...)``, from the DataFrames' schemas (no data read)."""
    rows = [(name, f"{name}({', '.join(f'{c} {t}' for c, t in df.dtypes)})") for name, df in sorted(tables.items())]
    return spark.createDataFrame(rows, "table_name string, listing string")
