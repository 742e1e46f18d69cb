"""Declared schemas of the raw marketplace tables and a schema-checked reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _I, _L, _TS = T.StringType(), T.IntegerType(), T.LongType(), T.TimestampNTZType()
_M = T.DecimalType(10, 2)
_F = T.FloatType()
# Rows of a query result, each a list of cells that hold a number, a text or neither.
_CELLS = T.ArrayType(T.ArrayType(T.StructType([T.StructField("number", T.DecimalType(18, 4)), T.StructField("text", _S)])))


def _schema(*cols) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "purchases": _schema(
        ("order_id", _S), ("customer_id", _S), ("order_status", _S),
        ("order_purchase_timestamp", _TS), ("order_approved_at", _TS),
        ("order_delivered_carrier_date", _TS), ("order_delivered_customer_date", _TS),
        ("order_estimated_delivery_date", _TS)),
    "order_items": _schema(
        ("order_id", _S), ("order_item_id", _I), ("product_id", _S), ("seller_id", _S),
        ("shipping_limit_date", _TS), ("price", _M), ("freight_value", _M)),
    "order_payments": _schema(
        ("order_id", _S), ("payment_sequential", _I), ("payment_type", _S),
        ("payment_installments", _I), ("payment_value", _M)),
    "order_reviews": _schema(
        ("review_id", _S), ("order_id", _S), ("review_score", _I), ("review_comment_title", _S),
        ("review_comment_message", _S), ("review_creation_date", _TS),
        ("review_answer_timestamp", _TS)),
    "buyers": _schema(
        ("customer_id", _S), ("customer_unique_id", _S), ("customer_zip_code_prefix", _S),
        ("customer_city", _S), ("customer_state", _S)),
    "sellers": _schema(
        ("seller_id", _S), ("seller_zip_code_prefix", _S), ("seller_city", _S), ("seller_state", _S)),
    "products": _schema(
        ("product_id", _S), ("product_category_name", _S), ("product_name_lenght", _I),
        ("product_description_lenght", _I), ("product_photos_qty", _I), ("product_weight_g", _M),
        ("product_length_cm", _M), ("product_height_cm", _M), ("product_width_cm", _M)),
    "category_translation": _schema(
        ("product_category_name", _S), ("product_category_name_english", _S)),
    "label_requests": _schema(("batch_id", _L), ("order_id", _S), ("sent_at", _TS)),
    "label_replies": _schema(
        ("batch_id", _L), ("order_id", _S), ("theme", _S), ("sentiment", _S),
        ("english_summary", _S), ("replied_at", _TS)),
    "hand_labels": _schema(("order_id", _S), ("review_score", _I), ("human_theme", _S)),
    "kb_entries": _schema(
        ("entry_id", _L), ("kind", _S), ("title", _S), ("body", _S), ("sql_text", _S),
        ("level", _S), ("embedding", T.ArrayType(_F, True))),
    "assistant_answers": _schema(
        ("run_id", _L), ("entry_id", _L), ("with_context", T.BooleanType()), ("error", _S),
        ("expected_rows", _CELLS), ("generated_rows", _CELLS)),
}

# The eight order tables of the raw layer, in load order.
RAW_TABLES = (
    "purchases", "order_items", "order_payments", "order_reviews",
    "buyers", "sellers", "products", "category_translation",
)

# Declared keys: primary keys and the never-null columns of the source schema.
PRIMARY_KEYS = {
    "purchases": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "order_reviews": ("review_id", "order_id"),
    "buyers": ("customer_id",),
    "sellers": ("seller_id",),
    "products": ("product_id",),
    "category_translation": ("product_category_name",),
}


class SchemaMismatch(ValueError):
    """A source table's columns or types differ from the declared schema."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, check: bool = True) -> DataFrame:
    """Read one table with its declared schema; fail when the file's schema differs."""
    declared = SCHEMAS[name]
    path = table_path(folder, name)
    if check:
        found = spark.read.parquet(path).schema
        got = [(f.name, f.dataType.simpleString()) for f in found.fields]
        want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
        if got != want:
            raise SchemaMismatch(f"{name}: expected {want}, found {got}")
    return spark.read.schema(declared).parquet(path)


def read_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A raw table exported as CSV: header row, declared schema, empty fields as null, quoted
    fields may span lines (review comments contain line breaks)."""
    return (spark.read.schema(SCHEMAS[name]).option("header", True).option("multiLine", True)
            .option("escape", '"').option("nullValue", "").option("mode", "FAILFAST").csv(path))


def csv_row_count(spark: SparkSession, path: str, name: str) -> int:
    """Logical rows of a CSV export (a quoted multi-line comment is one row, not several lines)."""
    return read_csv(spark, path, name).count()
