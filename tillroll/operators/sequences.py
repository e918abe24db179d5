"""What customers buy one after another: frequent product sequences, and how products lead on to others."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ranking import ranked_within_groups
from tillroll.storage import written_table

DAMPING = 0.85
STEPS_AT_ONCE = 4


def _frequent(follows: DataFrame, least: int) -> DataFrame:
    """Sequences that at least ``least`` customers follow; ``follows`` has one row per sequence and customer."""
    return written_table(follows.groupBy("codes").agg(F.count(F.lit(1)).alias("customers")).filter(F.col("customers") >= least))


def purchase_sequences(purchases: DataFrame, share: float = 0.02, fewest: int = 8) -> DataFrame:
    """Product sequences that many customers buy in this order, each product on a later date than the one before.

    Sequences grow by one product at a time. For every customer only the earliest day on which a
    sequence can be complete is kept, as every continuation from a later day is also one from there.
    A longer sequence is tried only if it is frequent without its first product, too. Returns
    sequence, length and customers for those that ``share`` of all customers, and at least ``fewest``, follow.
    """
    days = written_table(purchases.filter(F.col("invoice_date").isNotNull()).select("customer_id", "stock_code", "invoice_date").distinct())
    everyone = days.select("customer_id").distinct().count()
    least = max(fewest, math.ceil(round(share * everyone, 9)))
    # All days on which a customer bought a product: no more than the calendar has.
    bought = days.groupBy("customer_id", "stock_code").agg(F.sort_array(F.collect_list("invoice_date")).alias("days"))
    first = bought.select(F.array("stock_code").alias("codes"), "customer_id", F.col("days")[0].alias("until"))
    frequent = _frequent(first, least)
    # Of these joins, only the frequent sequences may be sent to all tasks, not what the customers bought.
    follows = written_table(first.join(frequent.select("codes"), "codes", "left_semi"))
    bought = written_table(bought.join(frequent.select(F.col("codes")[0].alias("stock_code")), "stock_code", "left_semi"))
    found = frequent.filter("false")
    while not frequent.isEmpty():
        steps = follows
        if len(frequent.first().codes) > 1:
            rest = F.slice("codes", 2, F.size("codes") - 1)
            start, end = F.slice("codes", 1, F.size("codes") - 1), F.element_at("codes", -1)
            tried = frequent.select("codes", rest.alias("shared")).join(frequent.select(start.alias("shared"), end.alias("stock_code")), "shared")
            steps = follows.hint("merge").join(tried.select("codes", "stock_code"), "codes")
        keys = ["customer_id"] + (["stock_code"] if "stock_code" in steps.columns else [])
        # Both sides grow with the customers, so neither is sent to all tasks.
        later = steps.join(bought.hint("merge"), keys).withColumn("until", F.get(F.filter("days", lambda d: d > F.col("until")), F.lit(0))).filter("until IS NOT NULL")
        longer = written_table(later.select(F.concat("codes", F.array("stock_code")).alias("codes"), "customer_id", "until"))
        frequent = _frequent(longer, least)
        follows = written_table(longer.join(frequent.select("codes"), "codes", "left_semi"))
        found = found.unionByName(frequent)
    return found.select(F.array_join("codes", " > ").alias("sequence"), F.size("codes").alias("length"), "customers")


def _next_order_weights(purchases: DataFrame) -> DataFrame:
    """(earlier, later, weight): how often a product was in an order and another in the customer's next one."""
    lines = purchases.filter(F.col("invoice_id").isNotNull() & F.col("invoice_ts").isNotNull())
    held = written_table(lines.groupBy("customer_id", "invoice_id", "stock_code").agg(F.min("invoice_ts").alias("ts")))
    orders = held.groupBy("customer_id", "invoice_id").agg(F.min("ts").alias("ts"))
    # Positions are found without gathering a large account's orders in one task.
    placed = written_table(ranked_within_groups(orders, ["customer_id"], [F.col("ts").asc(), F.col("invoice_id").asc()], position_col="place").select("customer_id", "invoice_id", "place"))
    products = written_table(held.join(placed, ["customer_id", "invoice_id"]).select("customer_id", "place", "stock_code"))
    after = products.select("customer_id", (F.col("place") - 1).alias("place"), F.col("stock_code").alias("later"))
    pairs = products.withColumnRenamed("stock_code", "earlier").join(after, ["customer_id", "place"]).filter("earlier <> later")
    return pairs.groupBy("earlier", "later").agg(F.count(F.lit(1)).alias("weight"))


def product_influence_rank(purchases: DataFrame, precision: float = 1e-4) -> DataFrame:
    """How strongly buying each product leads on to other influential products in the next order.

    A product receives influence from what customers bought in the order after it, as pages do
    from links. A product that follows no other gives its influence to all alike. Steps are
    repeated until no product's influence can still change by more than ``precision`` of itself.
    Returns stock_code and influence, which add up to 1.
    """
    codes = written_table(purchases.filter(F.col("invoice_id").isNotNull() & F.col("invoice_ts").isNotNull()).select("stock_code").distinct())
    n = codes.count()
    weights = written_table(_next_order_weights(purchases))
    given = weights.groupBy("later").agg(F.sum("weight").alias("given"))
    shares = written_table(weights.join(given, "later").select("later", F.col("earlier").alias("stock_code"), (F.col("weight") / F.col("given")).alias("share")))
    nodes = written_table(codes.join(given.select(F.col("later").alias("stock_code"), F.lit(True).alias("gives")), "stock_code", "left"))

    def step(now: DataFrame) -> DataFrame:
        received = shares.join(now.select(F.col("stock_code").alias("later"), "influence"), "later").groupBy("stock_code").agg(F.sum(F.col("influence") * F.col("share")).alias("received"))
        # What isn't given on by links goes to all alike.
        kept = now.agg(F.coalesce(F.sum(F.when(F.col("gives").isNull(), F.col("influence"))), F.lit(0.0)).alias("spread"))
        base = F.lit((1 - DAMPING) / n) + DAMPING / n * F.col("spread")
        return nodes.join(received, "stock_code", "left").join(F.broadcast(kept)).select("stock_code", "gives", (base + DAMPING * F.coalesce("received", F.lit(0.0))).alias("influence"))

    now, moved = nodes.withColumn("influence", F.lit(1.0 / max(n, 1))), 1.0
    # After a change by some part, later changes add up to no more than this multiple of it.
    rest = DAMPING**STEPS_AT_ONCE / (1 - DAMPING**STEPS_AT_ONCE)
    while n and moved * rest > precision:
        before = now.select("stock_code", F.col("influence").alias("before"))
        for _ in range(STEPS_AT_ONCE):
            now = step(now)
        now = written_table(now)
        moved = now.join(before, "stock_code").agg(F.max(F.abs(F.col("influence") / F.col("before") - 1))).first()[0]
    return now.select("stock_code", "influence")
