"""Six sales marts, one stored table per subject, each answering three reports.

An entity mart is its dimension left-joined to the entity's aggregated facts, so
entities without sales stay with zero totals.  Group totals (category, country,
city) are computed as small aggregates and joined back with NULL-safe keys rather
than as windows over the whole entity table, which would put one hot group in one
task.  Rank columns come from a left join to the bounded top-k results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.measures import ratio, totals
from salesmart.plans import reports
from salesmart.plans.star import Star

def zero_long() -> F.Column:
    return F.lit(0).cast("bigint")


def _with_totals(dim: DataFrame, key: str, totals: DataFrame) -> DataFrame:
    return dim.join(totals, key, "left").withColumns(
        {
            "sales_count": F.coalesce("sales_count", zero_long()),
            "units": F.coalesce("units", zero_long()),
            "revenue": F.coalesce("revenue", F.lit(0.0)),
        }
    )


def _group_revenue(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("revenue").alias(name))


def _join_null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    return left.join(r, cond, "left").drop(*[f"_r_{k}" for k in keys])


def _rank_of(top: DataFrame, key: str, name: str) -> DataFrame:
    return top.select(key, F.col("rank").alias(name))


def mart_products(star: Star) -> DataFrame:
    dim = star.products.select(
        "product_id",
        F.col("name").alias("product_name"),
        F.col("category").alias("product_category"),
        F.col("rating").alias("product_rating"),
        F.col("reviews").alias("product_reviews"),
    )
    base = _with_totals(dim, "product_id", reports.entity_totals(star, "sale_product_id", "product_id"))
    by_category = _group_revenue(base, ["product_category"], "category_revenue")
    ranked = base.join(_rank_of(reports.top_products(star), "product_id", "top_rank"), "product_id", "left")
    return _join_null_safe(ranked, by_category, ["product_category"]).select(
        "product_id",
        "product_name",
        "product_category",
        "sales_count",
        "units",
        "revenue",
        "category_revenue",
        "product_rating",
        "product_reviews",
        "top_rank",
    )


def mart_customers(star: Star) -> DataFrame:
    dim = star.customers.select(
        "customer_id", "first_name", "last_name", F.col("country").alias("customer_country")
    )
    base = _with_totals(
        dim, "customer_id", reports.entity_totals(star, "sale_customer_id", "customer_id")
    )
    by_country = dim.groupBy("customer_country").agg(
        F.count(F.lit(1)).cast("bigint").alias("country_customers")
    )
    ranked = base.join(
        _rank_of(reports.top_customers(star), "customer_id", "top_rank"), "customer_id", "left"
    )
    return (
        _join_null_safe(ranked, by_country, ["customer_country"])
        .withColumn(
            "avg_check",
            F.when(F.col("sales_count") > 0, ratio("revenue", "sales_count")),
        )
        .select(
            "customer_id",
            "first_name",
            "last_name",
            "customer_country",
            "sales_count",
            "units",
            "revenue",
            "avg_check",
            "country_customers",
            "top_rank",
        )
    )


def mart_time(star: Star) -> DataFrame:
    monthly = reports.with_period_changes(reports.monthly_totals(star))
    return monthly.select(
        "year",
        "month",
        "sales_count",
        "units",
        "revenue",
        F.sum("revenue").over(Window.partitionBy("year")).alias("year_revenue"),
        "mom_change",
        "yoy_change",
        ratio("revenue", "sales_count").alias("avg_order_value"),
        ratio("units", "sales_count").alias("avg_order_units"),
    )


def mart_stores(star: Star) -> DataFrame:
    dim = star.stores.select(
        "store_id",
        "store_name",
        F.col("city").alias("store_city"),
        F.col("country").alias("store_country"),
    )
    base = _with_totals(dim, "store_id", reports.entity_totals(star, "sale_store_id", "store_id"))
    by_city = _group_revenue(base, ["store_country", "store_city"], "city_revenue")
    by_country = _group_revenue(base, ["store_country"], "country_revenue")
    ranked = base.join(_rank_of(reports.top_stores(star), "store_id", "top_rank"), "store_id", "left")
    joined = _join_null_safe(ranked, by_city, ["store_country", "store_city"])
    joined = _join_null_safe(joined, by_country, ["store_country"])
    return joined.withColumn(
        "avg_check", F.when(F.col("sales_count") > 0, ratio("revenue", "sales_count"))
    ).select(
        "store_id",
        "store_name",
        "store_city",
        "store_country",
        "sales_count",
        "units",
        "revenue",
        "avg_check",
        "city_revenue",
        "country_revenue",
        "top_rank",
    )


def mart_sellers(star: Star) -> DataFrame:
    """Seller performance: totals, average check, distinct customers served and
    the revenue of the seller's country, one row per seller (sellers without
    sales keep zero totals).

    The facts are read once and grouped by (seller, customer); the seller's totals
    and its distinct customers both roll up from those groups.  A seller holding
    a large share of the sales is thus spread over its customers rather than
    gathered into one task.
    """
    dim = star.sellers.select(
        "seller_id",
        F.col("first_name").alias("seller_first_name"),
        F.col("last_name").alias("seller_last_name"),
        F.col("country").alias("seller_country"),
    )
    pairs = (
        star.fact_rows("sale_seller_id", "sale_customer_id")
        .groupBy(F.col("sale_seller_id").alias("seller_id"), "sale_customer_id")
        .agg(*totals())
    )
    per_seller = pairs.groupBy("seller_id").agg(
        F.sum("sales_count").cast("bigint").alias("sales_count"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").alias("revenue"),
        F.count(F.lit(1)).alias("customers_served"),
    )
    joined = _with_totals(dim, "seller_id", per_seller).withColumn(
        "customers_served", F.coalesce("customers_served", zero_long())
    )
    by_country = _group_revenue(joined, ["seller_country"], "country_revenue")
    joined = _join_null_safe(joined, by_country, ["seller_country"])
    return joined.withColumn(
        "avg_check", F.when(F.col("sales_count") > 0, ratio("revenue", "sales_count"))
    ).select(
        "seller_id",
        "seller_first_name",
        "seller_last_name",
        "seller_country",
        "sales_count",
        "units",
        "revenue",
        "avg_check",
        "customers_served",
        "country_revenue",
    )


def mart_suppliers(star: Star) -> DataFrame:
    dim = star.suppliers.select(
        "supplier_id", "supplier_name", F.col("country").alias("supplier_country")
    )
    base = _with_totals(
        dim, "supplier_id", reports.entity_totals(star, "sale_supplier_id", "supplier_id")
    )
    priced = base.join(reports.supplier_goods_price(star), "supplier_id", "left").withColumn(
        "products", F.coalesce("products", zero_long())
    )
    by_country = _group_revenue(base, ["supplier_country"], "country_revenue")
    ranked = priced.join(
        _rank_of(reports.top_suppliers(star), "supplier_id", "top_rank"), "supplier_id", "left"
    )
    return _join_null_safe(ranked, by_country, ["supplier_country"]).select(
        "supplier_id",
        "supplier_name",
        "supplier_country",
        "sales_count",
        "units",
        "revenue",
        "products",
        "avg_price",
        "country_revenue",
        "top_rank",
    )


def mart_quality(star: Star) -> DataFrame:
    sold = star.aggregate(
        ["sale_product_id"], [F.sum("sale_quantity").cast("bigint").alias("units")]
    ).withColumnRenamed("sale_product_id", "product_id")
    extremes = reports.rating_extremes(star)
    best = extremes.where(F.col("side") == "highest").select("product_id", F.col("rank").alias("best_rank"))
    worst = extremes.where(F.col("side") == "lowest").select("product_id", F.col("rank").alias("worst_rank"))
    reviewed = _rank_of(reports.most_reviewed(star), "product_id", "reviews_rank")
    correlation = reports.rating_sales_correlation(star).select("correlation").scalar()
    return (
        star.products.select(
            "product_id",
            F.col("name").alias("product_name"),
            F.col("rating").alias("product_rating"),
            F.col("reviews").alias("product_reviews"),
        )
        .join(sold, "product_id", "left")
        .withColumn("units", F.coalesce("units", zero_long()))
        .join(best, "product_id", "left")
        .join(worst, "product_id", "left")
        .join(reviewed, "product_id", "left")
        .withColumn("correlation", correlation)
        .select(
            "product_id",
            "product_name",
            "product_rating",
            "product_reviews",
            "units",
            "best_rank",
            "worst_rank",
            "reviews_rank",
            "correlation",
        )
    )


MARTS = {
    "mart_products": mart_products,
    "mart_customers": mart_customers,
    "mart_time": mart_time,
    "mart_stores": mart_stores,
    "mart_suppliers": mart_suppliers,
    "mart_quality": mart_quality,
}

# Key columns of each mart, in storage order.
MART_KEYS: dict[str, tuple[str, ...]] = {
    "mart_products": ("product_id",),
    "mart_customers": ("customer_id",),
    "mart_time": ("year", "month"),
    "mart_stores": ("store_id",),
    "mart_suppliers": ("supplier_id",),
    "mart_quality": ("product_id",),
}
