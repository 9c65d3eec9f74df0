"""The eighteen sales reports, read from the star.

Attributes are the latest known ones (type-1 dimensions).  Every report aggregates
the fact by entity first, so the heavy work is a map-side combined aggregation, and
only the per-entity totals meet the dimension tables.  One fact row is one check or
order: there is no order id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import month_index
from salesmart.functions.measures import change, pearson, ratio, revenue, totals
from salesmart.operators.topk import top_k
from salesmart.plans.star import Star


def entity_totals(star: Star, fact_key: str, key_as: str, zero_when_empty: bool = True) -> DataFrame:
    """sales_count, units and revenue of each entity that has facts."""
    return star.aggregate([fact_key], totals(zero_when_empty)).withColumnRenamed(fact_key, key_as)


def monthly_totals(star: Star) -> DataFrame:
    return star.fact_rows("sale_date").groupBy(
        F.year("sale_date").cast("int").alias("year"), F.month("sale_date").cast("int").alias("month")
    ).agg(*totals())


# ---------------------------------------------------------------- products


def top_products(star: Star, k: int = 10) -> DataFrame:
    best = top_k(entity_totals(star, "sale_product_id", "product_id"), "units", k, "product_id")
    names = star.products.select("product_id", F.col("name").alias("product_name"))
    return best.join(names, "product_id", "left").select(
        "rank", "product_id", "product_name", "units", "revenue"
    )


def category_revenue(star: Star) -> DataFrame:
    per_product = entity_totals(star, "sale_product_id", "product_id")
    categories = star.products.select("product_id", F.col("category").alias("product_category"))
    return (
        per_product.join(categories, "product_id")
        .groupBy("product_category")
        .agg(
            F.sum("sales_count").cast("bigint").alias("sales_count"),
            F.sum("units").cast("bigint").alias("units"),
            F.sum("revenue").alias("revenue"),
        )
    )


def pet_type_revenue(star: Star) -> DataFrame:
    """Sales, units and revenue by the customer's pet type and pet category.

    Facts are totalled per customer first (map-side combined), and only those
    per-customer totals meet the customer dimension, so no fact row is joined.
    NULL pet types and categories form their own groups.
    """
    per_customer = entity_totals(star, "sale_customer_id", "customer_id")
    pets = star.customers.select("customer_id", F.col("pet_type").alias("customer_pet_type"), "pet_category")
    return (
        per_customer.join(pets, "customer_id")
        .groupBy("customer_pet_type", "pet_category")
        .agg(
            F.sum("sales_count").cast("bigint").alias("sales_count"),
            F.sum("units").cast("bigint").alias("units"),
            F.sum("revenue").alias("revenue"),
        )
    )


def customer_cohorts(star: Star) -> DataFrame:
    """Customers by the month of their first purchase (their cohort), and how
    many of each cohort buy in each later month.

    Facts shrink to distinct (customer, month) pairs first, combined on the map
    side, so a customer with many sales costs one row per active month.  The
    first month per customer is an ordinary aggregate over those pairs, and the
    cohort sizes (one row per cohort month) are joined back to give each
    month's share of the cohort still buying.
    """
    active = (
        star.fact_rows("sale_customer_id", "sale_date")
        .select(F.col("sale_customer_id").alias("customer_id"), F.trunc("sale_date", "month").alias("month"))
        .distinct()
    )
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    per_offset = (
        active.join(first, "customer_id")
        .groupBy("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    sizes = per_offset.where(F.col("months_since") == 0).select(
        "cohort_month", F.col("customers").alias("cohort_customers")
    )
    return per_offset.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "customers",
        "cohort_customers",
        ratio("customers", "cohort_customers").alias("share"),
    )


def product_ratings(star: Star) -> DataFrame:
    return star.products.select(
        "product_id",
        F.col("rating").cast("double").alias("avg_rating"),
        F.col("reviews").cast("bigint").alias("reviews"),
    )


def product_ratings_by_name(star: Star) -> DataFrame:
    return star.products.groupBy(F.col("name").alias("product_name")).agg(
        F.count(F.lit(1)).cast("bigint").alias("products"),
        F.avg(F.col("rating").cast("double")).alias("avg_rating"),
        F.coalesce(F.sum("reviews"), F.lit(0)).cast("bigint").alias("reviews"),
    )


# ---------------------------------------------------------------- customers


def top_customers(star: Star, k: int = 10) -> DataFrame:
    per_customer = entity_totals(star, "sale_customer_id", "customer_id", zero_when_empty=False)
    best = top_k(per_customer, "revenue", k, "customer_id")
    names = star.customers.select("customer_id", "first_name", "last_name")
    return best.join(names, "customer_id", "left").select(
        "rank", "customer_id", "first_name", "last_name", "revenue"
    )


def customers_by_country(star: Star) -> DataFrame:
    counts = star.customers.groupBy(F.col("country").alias("customer_country")).agg(
        F.count(F.lit(1)).cast("bigint").alias("customers")
    )
    everyone = star.customers.agg(F.count(F.lit(1))).scalar()
    return counts.withColumn("share", ratio("customers", everyone))


def customer_avg_check(star: Star) -> DataFrame:
    per_customer = entity_totals(star, "sale_customer_id", "customer_id", zero_when_empty=False)
    return per_customer.select(
        "customer_id", "sales_count", "revenue", ratio("revenue", "sales_count").alias("avg_check")
    )


def customer_lifetime(star: Star) -> DataFrame:
    """Per customer: first and last purchase, active months and what an active month brings.

    Facts shrink to one row per customer and month first, so the months need no
    distinct count over the facts.
    """
    per_month = (
        star.fact_rows("sale_customer_id", "sale_date")
        .groupBy(F.col("sale_customer_id").alias("customer_id"), F.trunc("sale_date", "month").alias("_month"))
        .agg(F.min("sale_date").alias("_first"), F.max("sale_date").alias("_last"), *totals())
    )
    return per_month.groupBy("customer_id").agg(
        F.min("_first").alias("first_purchase"),
        F.max("_last").alias("last_purchase"),
        F.count(F.lit(1)).cast("bigint").alias("active_months"),
        F.sum("sales_count").cast("bigint").alias("sales_count"),
        F.sum("revenue").alias("revenue"),
    ).select(
        "*",
        ratio("sales_count", "active_months").alias("purchase_frequency"),
        ratio("revenue", "active_months").alias("revenue_per_active_month"),
    )


# ---------------------------------------------------------------- time


def sales_trends(star: Star) -> DataFrame:
    dated = star.fact_rows("sale_date").select(
        F.year("sale_date").cast("int").alias("year"),
        F.month("sale_date").cast("int").alias("month"),
        "sale_quantity",
        "sale_total_price",
    )
    grouped = dated.groupingSets([["year", "month"], ["year"]], "year", "month").agg(
        *totals(), F.grouping("month").alias("_month_rolled")
    )
    return grouped.select(
        F.when(F.col("_month_rolled") == 1, F.lit("year")).otherwise(F.lit("month")).alias("level"),
        "year",
        "month",
        "sales_count",
        "units",
        "revenue",
    )


def with_period_changes(monthly: DataFrame) -> DataFrame:
    """Add revenue of the calendar month before and of the same month a year before.

    Range frames on a month index find calendar neighbours, so a gap in the months
    gives NULL instead of shifting to an older month (which ``lag`` would do).  The
    input has one row per month, a table bounded by the calendar.
    """
    by_month = Window.orderBy("_mi")
    return (
        monthly.withColumn("_mi", month_index())
        .withColumn("prev_month_revenue", F.sum("revenue").over(by_month.rangeBetween(-1, -1)))
        .withColumn("prev_year_revenue", F.sum("revenue").over(by_month.rangeBetween(-12, -12)))
        .withColumn("mom_change", change("revenue", "prev_month_revenue"))
        .withColumn("yoy_change", change("revenue", "prev_year_revenue"))
        .drop("_mi")
    )


def period_comparison(star: Star) -> DataFrame:
    return with_period_changes(monthly_totals(star)).select(
        "year",
        "month",
        "revenue",
        "prev_month_revenue",
        "prev_year_revenue",
        "mom_change",
        "yoy_change",
    )


def monthly_order_size(star: Star) -> DataFrame:
    return monthly_totals(star).select(
        "year",
        "month",
        "sales_count",
        ratio("revenue", "sales_count").alias("avg_order_value"),
        ratio("units", "sales_count").alias("avg_order_units"),
    )


# ---------------------------------------------------------------- stores


def top_stores(star: Star, k: int = 5) -> DataFrame:
    per_store = entity_totals(star, "sale_store_id", "store_id", zero_when_empty=False)
    best = top_k(per_store, "revenue", k, "store_id")
    return best.join(star.stores.select("store_id", "store_name"), "store_id", "left").select(
        "rank", "store_id", "store_name", "revenue"
    )


def sales_by_location(star: Star) -> DataFrame:
    per_store = entity_totals(star, "sale_store_id", "store_id")
    located = per_store.join(
        star.stores.select(
            "store_id", F.col("country").alias("store_country"), F.col("city").alias("store_city")
        ),
        "store_id",
    )
    grouped = located.groupingSets(
        [["store_country", "store_city"], ["store_country"]], "store_country", "store_city"
    ).agg(
        F.sum("sales_count").cast("bigint").alias("sales_count"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").alias("revenue"),
        F.grouping("store_city").alias("_city_rolled"),
    )
    return grouped.select(
        F.when(F.col("_city_rolled") == 1, F.lit("country")).otherwise(F.lit("city")).alias("level"),
        "store_country",
        "store_city",
        "sales_count",
        "units",
        "revenue",
    )


def store_avg_check(star: Star) -> DataFrame:
    per_store = entity_totals(star, "sale_store_id", "store_id", zero_when_empty=False)
    return per_store.join(star.stores.select("store_id", "store_name"), "store_id", "left").select(
        "store_id",
        "store_name",
        "sales_count",
        "revenue",
        ratio("revenue", "sales_count").alias("avg_check"),
    )


def store_category_mix(star: Star) -> DataFrame:
    """What each store sells: totals per product category and their share of the store's revenue.

    The share's window runs over one row per category of a store, not over facts.
    """
    sold = star.aggregate(["sale_store_id", "sale_product_id"], totals())
    categories = star.products.select(
        F.col("product_id").alias("sale_product_id"), F.col("category").alias("product_category")
    )
    mix = (
        sold.join(categories, "sale_product_id")
        .groupBy(F.col("sale_store_id").alias("store_id"), "product_category")
        .agg(
            F.sum("sales_count").cast("bigint").alias("sales_count"),
            F.sum("units").cast("bigint").alias("units"),
            F.sum("revenue").alias("revenue"),
        )
        .withColumn("_store_revenue", F.sum("revenue").over(Window.partitionBy("store_id")))
    )
    return mix.join(star.stores.select("store_id", "store_name"), "store_id", "left").select(
        "store_id",
        "store_name",
        "product_category",
        "sales_count",
        "units",
        "revenue",
        ratio("revenue", "_store_revenue").alias("revenue_share"),
    )


# ---------------------------------------------------------------- suppliers


def top_suppliers(star: Star, k: int = 5) -> DataFrame:
    per_supplier = entity_totals(star, "sale_supplier_id", "supplier_id", zero_when_empty=False)
    best = top_k(per_supplier, "revenue", k, "supplier_id")
    return best.join(
        star.suppliers.select("supplier_id", "supplier_name"), "supplier_id", "left"
    ).select("rank", "supplier_id", "supplier_name", "revenue")


def supplier_goods_price(star: Star) -> DataFrame:
    """Per supplier with facts: distinct products sold and their mean latest price."""
    goods = star.aggregate(["sale_supplier_id", "sale_product_id"], [F.count(F.lit(1)).alias("_n")]).select(
        F.col("sale_supplier_id").alias("supplier_id"), F.col("sale_product_id").alias("product_id")
    )
    priced = goods.join(star.products.select("product_id", "price"), "product_id", "left")
    return priced.groupBy("supplier_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("products"),
        F.avg(F.col("price").cast("double")).alias("avg_price"),
    )


def supplier_avg_price(star: Star) -> DataFrame:
    return supplier_goods_price(star).join(
        star.suppliers.select("supplier_id", "supplier_name"), "supplier_id", "left"
    ).select("supplier_id", "supplier_name", "products", "avg_price")


def sales_by_supplier_country(star: Star) -> DataFrame:
    per_supplier = entity_totals(star, "sale_supplier_id", "supplier_id")
    located = per_supplier.join(
        star.suppliers.select("supplier_id", F.col("country").alias("supplier_country")),
        "supplier_id",
    )
    by_country = located.groupBy("supplier_country").agg(
        F.sum("sales_count").cast("bigint").alias("sales_count"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").alias("revenue"),
    )
    everything = star.fact_rows().agg(revenue()).scalar()
    return by_country.withColumn("revenue_share", ratio("revenue", everything))


# ---------------------------------------------------------------- quality


def rating_extremes(star: Star, k: int = 10) -> DataFrame:
    rated = star.products.where(F.col("rating").isNotNull()).select(
        "product_id", F.col("rating").alias("product_rating")
    )
    highest = top_k(rated, "product_rating", k, "product_id").withColumn("side", F.lit("highest"))
    lowest = top_k(rated, "product_rating", k, "product_id", ascending=True).withColumn(
        "side", F.lit("lowest")
    )
    return highest.unionByName(lowest).select("side", "rank", "product_id", "product_rating")


def rating_points(star: Star) -> DataFrame:
    """One point per rated product: rating and units sold (0 when unsold)."""
    sold = star.aggregate(["sale_product_id"], [F.sum("sale_quantity").alias("_units")]).withColumnRenamed(
        "sale_product_id", "product_id"
    )
    return (
        star.products.where(F.col("rating").isNotNull())
        .select("product_id", F.col("rating").cast("double").alias("x"))
        .join(sold, "product_id", "left")
        .select("product_id", "x", F.coalesce("_units", F.lit(0)).cast("double").alias("y"))
    )


def rating_sales_correlation(star: Star) -> DataFrame:
    return rating_points(star).agg(
        F.count(F.lit(1)).cast("bigint").alias("products"), pearson("x", "y")
    )


def most_reviewed(star: Star, k: int = 10) -> DataFrame:
    reviewed = star.products.where(F.col("reviews").isNotNull()).select(
        "product_id", F.col("name").alias("product_name"), F.col("reviews").alias("product_reviews")
    )
    return top_k(reviewed, "product_reviews", k, "product_id").select(
        "rank", "product_id", "product_name", "product_reviews"
    )


# ---------------------------------------------------------------- planning


def stock_outlook(star: Star, days: int = 90) -> DataFrame:
    """How long each product's stock lasts, and what will be left of it at its expiry date.

    Sales speed is the daily average over the ``days`` up to the newest sale.  NULL stock,
    expiry date or price makes the figures that need it NULL.
    """
    sold = star.fact_rows("sale_product_id", "sale_date")
    today = sold.agg(F.max("sale_date").alias("day")).scalar()
    recent = sold.where(F.date_diff(today, "sale_date") < days)
    speed = recent.groupBy(F.col("sale_product_id").alias("product_id")).agg(
        (F.coalesce(F.sum("sale_quantity"), F.lit(0)) / float(days)).alias("daily_units")
    )
    figures = star.products.join(speed, "product_id", "left").select(
        "product_id",
        F.col("name").alias("product_name"),
        F.col("quantity").alias("stock"),
        F.coalesce("daily_units", F.lit(0.0)).alias("daily_units"),
        F.date_diff("expiry_date", today).alias("days_to_expiry"),
        F.col("price").cast("double").alias("_price"),
    )
    left = F.col("stock") - F.col("daily_units") * F.when(F.col("days_to_expiry") < 0, 0).otherwise(F.col("days_to_expiry"))
    return figures.withColumn("unsold_at_expiry", F.when(left < 0, 0.0).otherwise(left)).select(
        "product_id",
        "product_name",
        "stock",
        "daily_units",
        ratio("stock", "daily_units").alias("days_of_cover"),
        "days_to_expiry",
        "unsold_at_expiry",
        (F.col("unsold_at_expiry") * F.col("_price")).alias("unsold_value"),
    )


def revenue_drivers(star: Star) -> DataFrame:
    """Each category's change in yearly revenue, split into volume, price, new and dropped products.

    Only sales with units and a total count.  Every product's year is paired with the next
    by counting it twice, as the later year and as the earlier one of the year after, so
    one grouping replaces a join of the years.
    """
    sold = star.fact_rows("sale_product_id", "sale_date").where("sale_quantity > 0 AND sale_total_price IS NOT NULL")
    yearly = sold.groupBy(F.col("sale_product_id").alias("product_id"), F.year("sale_date").alias("year")).agg(
        F.sum("sale_quantity").alias("u"), F.sum(F.col("sale_total_price").cast("double")).alias("r")
    )
    sides = F.array(
        F.struct(F.col("year").alias("year"), F.lit(1).alias("later")), F.struct((F.col("year") + 1).alias("year"), F.lit(0).alias("later"))
    )
    paired = (
        yearly.select("product_id", "u", "r", F.inline(sides))
        .groupBy("product_id", "year")
        .agg(*[F.sum(F.when(F.col("later") == side, F.col(c))).alias(f"{c}{side}") for side in (0, 1) for c in ("u", "r")])
    )
    # years (one row each) in which some product was sold, and in the year before as well
    complete = paired.groupBy("year").agg(F.count("u0").alias("n0"), F.count("u1").alias("n1")).where("n0 > 0 AND n1 > 0")
    categories = star.products.select("product_id", F.col("category").alias("product_category"))
    rows = paired.join(F.broadcast(complete.select("year")), "year").join(categories, "product_id")
    total = lambda value: F.coalesce(F.sum(value), F.lit(0.0))
    before_price, after_price = F.col("r0") / F.col("u0"), F.col("r1") / F.col("u1")
    return rows.groupBy("year", "product_category").agg(
        total("r0").alias("revenue_before"),
        total("r1").alias("revenue_after"),
        total((F.col("u1") - F.col("u0")) * before_price).alias("volume_effect"),
        total((after_price - before_price) * F.col("u1")).alias("price_effect"),
        total(F.when(F.col("u0").isNull(), F.col("r1"))).alias("new_products"),
        total(F.when(F.col("u1").isNull(), -F.col("r0"))).alias("dropped_products"),
    )


def seasonality(star: Star) -> DataFrame:
    """How far each calendar month lies above or below a category's average month.

    A category has a row for every calendar month with sales of any category, its own or
    not; revenue is averaged over the years in which that month had sales.
    """
    monthly = star.fact_rows("sale_product_id", "sale_date").groupBy(
        F.col("sale_product_id").alias("product_id"), F.year("sale_date").alias("year"), F.month("sale_date").alias("month")
    ).agg(revenue())
    years = monthly.groupBy("month").agg(F.count_distinct("year").alias("years"))  # twelve rows at most
    categories = star.products.select("product_id", F.col("category").alias("product_category"))
    by_month = F.array(*[F.coalesce(F.sum(F.when(F.col("month") == m, F.col("revenue"))), F.lit(0.0)) for m in range(1, 13)])
    grid = (
        monthly.join(categories, "product_id")
        .groupBy("product_category")
        .agg(by_month.alias("months"))
        .select("product_category", F.posexplode("months").alias("month", "revenue"))
        .withColumn("month", F.col("month") + 1)
    )
    averages = grid.join(F.broadcast(years), "month").withColumn("avg_revenue", F.col("revenue") / F.col("years"))
    usual = F.avg("avg_revenue").over(Window.partitionBy("product_category"))
    return averages.select(
        "product_category", "month", "years", "avg_revenue", ratio(F.col("avg_revenue"), usual).alias("seasonal_index")
    )


def late_revenue(star: Star) -> DataFrame:
    """How complete each month's revenue was when first reported, by how many months late sales were loaded.

    Reads when each staging row was loaded, so ``star`` must be planned over staging rows.
    """
    month_number = lambda day: F.year(day) * 12 + F.month(day)
    loaded = star.accepted.groupBy(
        F.year("sale_date").alias("year"),
        F.month("sale_date").alias("month"),
        (month_number("loaded_at") - month_number("sale_date")).alias("months_late"),
    ).agg(F.count(F.lit(1)).alias("sales_count"), revenue())
    # a month has one row per month of loading, so windows over it stay small
    of_month = Window.partitionBy("year", "month")
    so_far = F.sum("revenue").over(of_month.orderBy("months_late"))
    return loaded.withColumn("revenue_so_far", so_far).withColumn(
        "completeness", ratio("revenue_so_far", F.sum("revenue").over(of_month))
    )
