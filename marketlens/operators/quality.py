"""Data-quality checks on the raw tables: report only, nothing is changed or removed.

Checks on one table are fused into a single aggregation pass and turned into rows with
``explode(array(struct ...))``; checks that need another table pre-aggregate the child side per
key before joining, so a hot key (one seller holds a tenth of all items) is combined map-side
instead of landing on one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import normal_city, pct
from marketlens.operators.clean import distinct_items, distinct_orders, distinct_payments, distinct_reviews
from marketlens.sources.tables import PRIMARY_KEYS, RAW_TABLES


def _rows(agg: DataFrame, specs: list[tuple], names: tuple[str, ...]) -> DataFrame:
    """Turn a one-row aggregate into rows: specs are tuples of literal values and one column name."""
    structs = []
    for spec in specs:
        fields = []
        for name, value in zip(names, spec):
            if isinstance(value, Column):
                fields.append(value.alias(name))
            else:
                fields.append(F.lit(value).alias(name))
        structs.append(F.struct(*fields))
    return agg.select(F.explode(F.array(*structs)).alias("x")).select("x.*")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DQ_CHECKS = (
    (1, "review ids on more than one row"),
    (2, "orders with more than one review"),
    (3, "orders without items"),
    (4, "orders without payment"),
    (5, "orders without review"),
    (6, "products without category"),
    (7, "categories missing from the lookup"),
    (8, "delivered orders without delivery time"),
    (9, "undelivered orders with delivery time"),
    (10, "delivery before purchase"),
    (11, "delivery before carrier"),
    (12, "carrier before purchase"),
    (13, "items with price <= 0"),
    (14, "items with freight < 0"),
    (15, "payments with value <= 0"),
    (16, "payments with zero installments"),
    (17, "payments of type not_defined"),
    (18, "orders whose paid total differs from item total by more than 0.05"),
    (19, "reviews with score outside 1..5"),
)


def data_quality_report(raw) -> DataFrame:
    """Nineteen checks; order-level checks count distinct order_id of the order table."""
    orders = distinct_orders(raw("purchases"))
    items = distinct_items(raw("order_items")).withColumn(
        "item_total", F.col("price") + F.col("freight_value"))
    payments = distinct_payments(raw("order_payments"))
    reviews = distinct_reviews(raw("order_reviews"))

    item_sum = items.groupBy("order_id").agg(F.sum("item_total").alias("item_sum"), F.count(F.lit(1)).alias("item_rows"))
    pay_sum = payments.groupBy("order_id").agg(F.sum("payment_value").alias("pay_sum"),
                                               F.count(F.lit(1)).alias("pay_rows"))
    rev_n = reviews.groupBy("order_id").agg(F.count(F.lit(1)).alias("review_rows"))
    per_order = orders.join(item_sum, "order_id", "left").join(pay_sum, "order_id", "left").join(
        rev_n, "order_id", "left")
    ts = F.col("order_purchase_timestamp")
    delivered_at = F.col("order_delivered_customer_date")
    carrier = F.col("order_delivered_carrier_date")
    delivered = F.col("order_status") == "delivered"
    o = per_order.agg(
        F.count(F.when(F.col("review_rows") > 1, 1)).alias("c2"),
        F.count(F.when(F.col("item_rows").isNull(), 1)).alias("c3"),
        F.count(F.when(F.col("pay_rows").isNull(), 1)).alias("c4"),
        F.count(F.when(F.col("review_rows").isNull(), 1)).alias("c5"),
        F.count(F.when(delivered & delivered_at.isNull(), 1)).alias("c8"),
        F.count(F.when(~delivered & delivered_at.isNotNull(), 1)).alias("c9"),
        F.count(F.when(delivered_at < ts, 1)).alias("c10"),
        F.count(F.when(delivered_at < carrier, 1)).alias("c11"),
        F.count(F.when(carrier < ts, 1)).alias("c12"),
        F.count(F.when(F.abs(F.col("pay_sum") - F.col("item_sum")) > F.lit(0.05).cast("decimal(4,2)"), 1)
                ).alias("c18"),
    )
    r = reviews.agg(
        F.count(F.when((F.col("review_score") < 1) | (F.col("review_score") > 5), 1)).alias("c19"))
    r1 = reviews.groupBy("review_id").count().agg(F.count(F.when(F.col("count") > 1, 1)).alias("c1"))
    it = items.agg(F.count(F.when(F.col("price") <= 0, 1)).alias("c13"),
                   F.count(F.when(F.col("freight_value") < 0, 1)).alias("c14"))
    pa = payments.agg(F.count(F.when(F.col("payment_value") <= 0, 1)).alias("c15"),
                      F.count(F.when(F.col("payment_installments") == 0, 1)).alias("c16"),
                      F.count(F.when(F.col("payment_type") == "not_defined", 1)).alias("c17"))
    products = raw("products")
    known = raw("category_translation").select("product_category_name", F.lit(True).alias("_k"))
    pr = products.agg(F.count(F.when(F.col("product_category_name").isNull(), 1)).alias("c6"))
    c7 = (products.select("product_category_name").where(F.col("product_category_name").isNotNull())
          .distinct().join(known, "product_category_name", "left").agg(
              F.count(F.when(F.col("_k").isNull(), 1)).alias("c7")))
    names = dict(DQ_CHECKS)

    def part(agg: DataFrame, nos) -> DataFrame:
        return _rows(agg, [(n, names[n], F.col(f"c{n}").cast("bigint")) for n in nos],
                     ("check_no", "check_name", "issues"))

    out = _union([part(r1, [1]), part(o, [2, 3, 4, 5, 8, 9, 10, 11, 12, 18]), part(pr, [6]),
                  part(c7, [7]), part(it, [13, 14]), part(pa, [15, 16, 17]), part(r, [19])])
    return out.withColumn("check_no", F.col("check_no").cast("int")).withColumn(
        "flag", F.col("issues") > 0)


def null_profile(raw) -> DataFrame:
    parts = []
    for t in RAW_TABLES:
        df = raw(t)
        agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"n_{c}") for c in df.columns])
        parts.append(_rows(agg, [(t, c, F.col("_rows"), F.col(f"n_{c}")) for c in df.columns],
                           ("table_name", "column_name", "rows", "nulls")))
    return _union(parts).withColumn("null_pct", pct("nulls", "rows"))


def key_uniqueness(raw) -> DataFrame:
    """Primary-key check: repeated key values, split into exact copies and conflicting rows.

    Per key, the smallest and largest whole row are kept (a partial aggregate, so no group is
    ever collected); a key is conflicting when they differ.
    """
    parts = []
    for t in RAW_TABLES:
        df = raw(t)
        keys = list(PRIMARY_KEYS[t])
        row = F.struct(*[F.col(c) for c in df.columns])
        per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.min(row).alias("lo"),
                                         F.max(row).alias("hi"))
        any_null = None
        for k in keys:
            cond = F.col(k).isNull()
            any_null = cond if any_null is None else (any_null | cond)
        agg = per_key.agg(
            F.sum("n").alias("rows"),
            F.count(F.lit(1)).alias("distinct_keys"),
            F.count(F.when(F.col("n") > 1, 1)).alias("repeated_keys"),
            F.count(F.when((F.col("n") > 1) & (F.col("lo") != F.col("hi")), 1)).alias("conflicting_keys"),
            F.coalesce(F.sum(F.when(any_null, F.col("n"))), F.lit(0)).alias("null_keys"),
        )
        parts.append(agg.select(
            F.lit(t).alias("table_name"), F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
            F.col("distinct_keys").cast("bigint"), F.col("repeated_keys").cast("bigint"),
            (F.coalesce(F.col("rows"), F.lit(0)) - F.col("distinct_keys")).cast("bigint").alias("extra_rows"),
            F.col("conflicting_keys").cast("bigint"), F.col("null_keys").cast("bigint")))
    return _union(parts)


RELATIONS = (
    ("purchases.customer_id -> buyers", "purchases", "customer_id", "buyers", "customer_id"),
    ("order_items.order_id -> purchases", "order_items", "order_id", "purchases", "order_id"),
    ("order_items.product_id -> products", "order_items", "product_id", "products", "product_id"),
    ("order_items.seller_id -> sellers", "order_items", "seller_id", "sellers", "seller_id"),
    ("order_payments.order_id -> purchases", "order_payments", "order_id", "purchases", "order_id"),
    ("order_reviews.order_id -> purchases", "order_reviews", "order_id", "purchases", "order_id"),
)


def referential_orphans(raw) -> DataFrame:
    """Foreign-key check; child rows are counted per key before the join (hot keys stay cheap)."""
    parts = []
    for name, child, ck, parent, pk in RELATIONS:
        per_key = raw(child).where(F.col(ck).isNotNull()).groupBy(F.col(ck).alias("_k")).agg(
            F.count(F.lit(1)).alias("n"))
        parents = raw(parent).select(F.col(pk).alias("_k")).distinct()
        flagged = per_key.join(parents.withColumn("_p", F.lit(True)), "_k", "left")
        parts.append(flagged.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("child_rows"),
            F.coalesce(F.sum(F.when(F.col("_p").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias(
                "orphan_rows"),
            F.count(F.when(F.col("_p").isNull(), 1)).cast("bigint").alias("orphan_keys"),
        ).select(F.lit(name).alias("relation"), "child_rows", "orphan_rows", "orphan_keys"))
    return _union(parts)


ID_COLUMNS = ("order_id", "customer_id", "customer_unique_id", "product_id", "seller_id", "review_id")


def _limit_of(column: str) -> int | None:
    if column in ID_COLUMNS:
        return 32
    if column.endswith("zip_code_prefix"):
        return 5
    if column.endswith("_state"):
        return 2
    return None


def string_length_violations(raw) -> DataFrame:
    parts = []
    for t in ("purchases", "order_items", "order_payments", "order_reviews", "buyers", "sellers", "products"):
        df = raw(t)
        cols = [(c, _limit_of(c)) for c in df.columns if _limit_of(c)]
        agg = df.agg(*[F.count(F.when(F.char_length(c) > n, 1)).alias(f"l_{c}") for c, n in cols])
        parts.append(_rows(agg, [(t, c, n, F.col(f"l_{c}").cast("bigint")) for c, n in cols],
                           ("table_name", "column_name", "limit_chars", "too_long")))
    return _union(parts).withColumn("limit_chars", F.col("limit_chars").cast("int"))


NOT_NULL = {
    "buyers": ("customer_id", "customer_unique_id"),
    "purchases": ("order_id", "customer_id", "order_status", "order_purchase_timestamp"),
    "order_items": ("order_id", "order_item_id", "product_id", "seller_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "order_reviews": ("review_id", "order_id"),
    "category_translation": ("product_category_name", "product_category_name_english"),
    "sellers": ("seller_id",),
    "products": ("product_id",),
}


def not_null_violations(raw) -> DataFrame:
    parts = []
    for t, cols in NOT_NULL.items():
        agg = raw(t).agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(f"n_{c}") for c in cols])
        parts.append(_rows(agg, [(t, c, F.col(f"n_{c}").cast("bigint")) for c in cols],
                           ("table_name", "column_name", "nulls")))
    return _union(parts).withColumn("passed", F.col("nulls") == 0)


def status_share(raw) -> DataFrame:
    orders = distinct_orders(raw("purchases"))
    g = orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("orders"))
    from pyspark.sql import Window

    return g.withColumn("percent", pct("orders", F.sum("orders").over(Window.partitionBy())))


def date_coverage(raw) -> DataFrame:
    from pyspark.sql import Window

    orders = distinct_orders(raw("purchases"))
    g = orders.groupBy(F.date_format("order_purchase_timestamp", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.min("order_purchase_timestamp").alias("lo"),
        F.max("order_purchase_timestamp").alias("hi"))
    w = Window.partitionBy()
    return g.select("month", "orders", F.min("lo").over(w).alias("first_order"),
                    F.max("hi").over(w).alias("last_order"))


def entity_counts(raw) -> DataFrame:
    b = raw("buyers").agg(F.count(F.lit(1)).alias("customer_ids"),
                          F.countDistinct("customer_unique_id").alias("unique_people"))
    r = distinct_reviews(raw("order_reviews")).agg(
        F.count("review_comment_message").alias("reviews_with_text"))
    # Two one-row aggregates side by side, joined on a constant key.
    return b.withColumn("_k", F.lit(1)).join(r.withColumn("_k", F.lit(1)), "_k").drop("_k")


def payment_item_mismatch(raw) -> DataFrame:
    items = distinct_items(raw("order_items"))
    payments = distinct_payments(raw("order_payments"))
    it = items.groupBy("order_id").agg(
        F.sum(F.col("price") + F.col("freight_value")).cast("decimal(18,2)").alias("item_total"))
    pa = payments.groupBy("order_id").agg(F.sum("payment_value").cast("decimal(18,2)").alias("paid_total"))
    j = it.join(pa, "order_id")
    return j.select("order_id", "item_total", "paid_total",
                    (F.col("paid_total") - F.col("item_total")).cast("decimal(18,2)").alias("difference")
                    ).where(F.abs(F.col("difference")) > F.lit(0.05).cast("decimal(4,2)"))


def city_name_variants(raw) -> DataFrame:
    """Same state, same folded name, several raw spellings; folding runs on distinct values only."""
    cities = raw("buyers").select(F.col("customer_state").alias("state"), F.col("customer_city").alias("city")
                                  ).unionByName(
        raw("sellers").select(F.col("seller_state").alias("state"), F.col("seller_city").alias("city")))
    per_spelling = cities.where(F.col("city").isNotNull()).groupBy("state", "city").agg(
        F.count(F.lit(1)).alias("n"))
    folded = per_spelling.withColumn("normal_city", normal_city("city"))
    return folded.groupBy("state", "normal_city").agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("n").cast("bigint").alias("rows")
    ).where("spellings > 1")


def monthly_crosscheck(mart, raw) -> DataFrame:
    """Monthly orders and revenue from the KPI view against a recomputation from raw rows."""
    from marketlens.operators.kpi import kpi_monthly

    s = mart.settings
    view = kpi_monthly(mart).select("year_month", F.col("orders").alias("orders_mart"),
                                    F.col("revenue").alias("revenue_mart"))
    orders = raw("purchases").where((F.col("order_purchase_timestamp") >= F.lit(s.window_start))
                                    & (F.col("order_purchase_timestamp") < F.lit(s.window_end)))
    by_month = orders.select("order_id", "order_status",
                             F.date_format("order_purchase_timestamp", "yyyy-MM").alias("year_month")
                             ).distinct()
    o = by_month.groupBy("year_month").agg(F.countDistinct("order_id").alias("orders_raw"))
    items = raw("order_items").select("order_id", "order_item_id", "price", "freight_value").distinct()
    delivered = by_month.where(F.col("order_status") == "delivered").select("order_id", "year_month").distinct()
    rv = items.join(delivered, "order_id").groupBy("year_month").agg(
        F.sum(F.col("price") + F.col("freight_value")).cast("decimal(18,2)").alias("revenue_raw"))
    rawside = o.join(rv, "year_month", "left").withColumn(
        "revenue_raw", F.coalesce("revenue_raw", F.lit(0).cast("decimal(18,2)")))
    j = view.join(rawside, "year_month", "full")
    return j.select(
        "year_month", "orders_mart", "orders_raw", "revenue_mart", "revenue_raw",
        F.coalesce(F.col("orders_mart") == F.col("orders_raw"), F.lit(False)).alias("orders_match"),
        F.coalesce(F.abs(F.col("revenue_mart") - F.col("revenue_raw")) < F.lit(0.01).cast("decimal(4,2)"),
                   F.lit(False)).alias("revenue_match"),
    )
