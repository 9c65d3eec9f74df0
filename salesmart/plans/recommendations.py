"""Product recommendations from what customers with similar purchases buy.

Customers are sorted into taste groups: a customer belongs to the group whose members
are likeliest to buy what the customer bought, and what a group buys follows from its
members.  Both steps alternate.  A product's score in a group is the smoothed chance that
a purchase of the group is of this product.

Every group ranks all products once.  A customer who bought m products finds k new ones
among the first k + m of the group's ranking, so the work grows with the purchases, not
with customers times products.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.keys import dense_ids_within
from salesmart.workspace import shared_root

# So many places of each group's ranking are broadcast; later ones are joined by shuffle.
RANKING_HEAD = 500


def group_shares(bought: DataFrame, members: DataFrame, groups: int) -> DataFrame:
    """Per product, an array with its share of each group's purchases.

    Shares are drawn towards the product's share of all purchases, with as much weight as
    an average group has, so small groups don't overrate chance purchases.
    """
    counts = [F.count_if(F.col("taste") == g).alias(f"n{g}") for g in range(groups)]
    products = bought.join(members.hint("rebalance"), "customer_id").groupBy("product_id").agg(F.count(F.lit(1)).alias("n"), *counts)
    stored = products.checkpoint()
    totals = stored.agg(F.sum("n"), *[F.sum(f"n{g}") for g in range(groups)]).first()
    everything = float(totals[0] or 1)
    weight = everything / groups
    shares = [
        (F.col(f"n{g}") + F.col("n") / everything * weight) / (float(totals[g + 1] or 0) + weight) for g in range(groups)
    ]
    return stored.select("product_id", F.array(*shares).alias("shares"))


def taste_groups(bought: DataFrame, groups: int = 8, rounds: int = 5) -> tuple[DataFrame, DataFrame]:
    """The taste group of every customer, and what each group buys (see ``group_shares``).

    ``bought`` holds each (customer_id, product_id) once.  Stops after ``rounds``, or as
    soon as no customer changes groups.
    """
    shared_root(bought.sparkSession)
    members = bought.select("customer_id").distinct().withColumn(
        "taste", F.pmod(F.xxhash64("customer_id"), F.lit(groups)).cast("int")
    ).checkpoint()
    shares = group_shares(bought, members, groups)
    for _ in range(rounds):
        met = bought.join(shares.hint("rebalance"), "product_id")
        fits = F.array(*[F.struct(F.sum(F.ln(F.col("shares")[g])).alias("fit"), F.lit(-g).alias("less")) for g in range(groups)])
        best = met.groupBy("customer_id").agg((-F.array_max(fits)["less"]).alias("taste"))
        moved = best.join(members.withColumnRenamed("taste", "before"), "customer_id").checkpoint()
        members = moved.select("customer_id", "taste")
        shares = group_shares(bought, members, groups)
        if moved.where("taste != before").isEmpty():
            break
    return members, shares


def recommend(bought: DataFrame, k: int = 10) -> DataFrame:
    """``k`` products that each customer has not bought, or all that are left if fewer.

    ``bought`` holds each (customer_id, product_id) once.  Returns customer_id, rank (from
    1), product_id and score, the higher the better; ties go to the smaller product_id.
    """
    members, shares = taste_groups(bought)
    long = shares.select("product_id", F.posexplode("shares").alias("taste", "score")).withColumn("_less", -F.col("score"))
    ranking = dense_ids_within(long, "taste", ["_less", "product_id"], "place").drop("_less").checkpoint()
    products = shares.count()
    depth = F.least(F.count(F.lit(1)) + k, F.lit(products))
    places = (
        bought.groupBy("customer_id")
        .agg(depth.alias("depth"))
        .join(members, "customer_id")
        .select("customer_id", "taste", F.explode(F.sequence(F.lit(1), F.col("depth"))).alias("place"))
    )
    head = places.where(F.col("place") <= RANKING_HEAD).join(
        F.broadcast(ranking.where(F.col("place") <= RANKING_HEAD)), ["taste", "place"]
    )
    tail = places.where(F.col("place") > RANKING_HEAD).join(
        ranking.where(F.col("place") > RANKING_HEAD).hint("rebalance"), ["taste", "place"]
    )
    new = head.unionByName(tail).join(bought, ["customer_id", "product_id"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy("place"))
    return new.withColumn("rank", rank).where(F.col("rank") <= k).select("customer_id", "rank", "product_id", "score")


def last_new_purchases(sales: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """(customer_id, product_id) of each customer's last sale, if it was the first of that product."""
    pairs = sales.groupBy("customer_id", "product_id").agg(
        F.count(F.lit(1)).alias("times"), F.max(F.struct(*order_by)).alias("last")
    )
    newest = pairs.groupBy("customer_id").agg(F.max(F.struct("last", "product_id", "times")).alias("newest"))
    return newest.where(F.col("newest.times") == 1).select("customer_id", F.col("newest.product_id").alias("product_id"))


def hit_rate(sales: DataFrame, order_by: Sequence[str], k: int = 10) -> DataFrame:
    """How often ``recommend`` finds purchases that were hidden from it, in one row.

    Hides the purchases of ``last_new_purchases``.  ``random_rate`` is the hit rate to
    expect from ``k`` products drawn at random from those a customer has not bought.
    """
    shared_root(sales.sparkSession)
    hidden = last_new_purchases(sales, order_by).checkpoint()
    seen = (
        sales.select("customer_id", "product_id").distinct().join(hidden, ["customer_id", "product_id"], "left_anti").checkpoint()
    )
    products = seen.select("product_id").distinct().count()
    tested = hidden.join(seen.groupBy("customer_id").agg(F.count(F.lit(1)).alias("owned")), "customer_id")
    found = recommend(seen, k).select("customer_id", "product_id", F.lit(1).alias("hit"))
    chance = F.least(F.try_divide(F.lit(float(k)), F.lit(products) - F.col("owned")), F.lit(1.0))
    return tested.join(found, ["customer_id", "product_id"], "left").agg(
        F.count(F.lit(1)).alias("tested"),
        F.count("hit").alias("hits"),
        F.avg(F.coalesce("hit", F.lit(0))).alias("hit_rate"),
        F.avg(F.coalesce(chance, F.lit(1.0))).alias("random_rate"),
    )
