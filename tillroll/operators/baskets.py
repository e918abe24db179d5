"""Market-basket analysis: co-purchase counts, association rules, basket sizes,
and next-basket recommendations.

A basket is the set of distinct stock codes of one purchase invoice. Pair
counts need every pair of codes inside a basket; only codes that are
themselves in at least ``min_invoices`` baskets can reach that support, so
rarer codes are dropped first. Pairs are produced by a self-join on the
invoice and summed partially in the same task before any shuffle, so the
exchange carries distinct pairs per task, never the raw pair list. A basket
holds at most one row per product, so its pairs are bounded by the product
range, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import month_start
from tillroll.operators.partitions import dealt
from tillroll.storage import written_table

ROWS_PER_TASK = 250_000  # a task also holds the counts of all pairs in its baskets, many times as many
HISTORY_PER_TASK = 100_000  # products bought by customers; each leads to dozens of others


def baskets(purchases: DataFrame) -> DataFrame:
    """Distinct (invoice_id, stock_code) of purchase lines with an invoice.

    Shuffled once, by invoice: duplicates go, baskets are counted and pairs are joined on
    that partitioning, and all readers of one plan share the shuffle.
    """
    lines = purchases.filter(F.col("invoice_id").isNotNull() & F.col("stock_code").isNotNull())
    return dealt(lines.select("invoice_id", "stock_code"), "invoice_id", rows_per_task=ROWS_PER_TASK).distinct()


def item_support(basket_items: DataFrame) -> DataFrame:
    """Baskets holding each code."""
    return basket_items.groupBy("stock_code").agg(F.count(F.lit(1)).alias("baskets"))


def pair_counts(basket_items: DataFrame, min_invoices: int) -> DataFrame:
    """Baskets holding both codes of each unordered pair (code_a < code_b), at least ``min_invoices``.

    Codes that reach the support on their own get dense integer ids in the
    order of the code strings (a small dictionary: one row per product), so
    the pair join and the pair counts hash integers instead of strings.
    """
    frequent = item_support(basket_items).filter(F.col("baskets") >= min_invoices).select("stock_code")
    # One row per frequent product; a single ordered pass numbers them.
    codes = frequent.withColumn("code_id", F.row_number().over(Window.orderBy("stock_code")).cast("int"))
    kept = basket_items.join(F.broadcast(codes), "stock_code").select("invoice_id", "code_id")
    a = kept.select("invoice_id", F.col("code_id").alias("id_a"))
    b = kept.select("invoice_id", F.col("code_id").alias("id_b"))
    counted = (
        a.join(b, "invoice_id")
        .filter(F.col("id_a") < F.col("id_b"))
        .groupBy("id_a", "id_b")
        .agg(F.count(F.lit(1)).alias("invoices"))
        .filter(F.col("invoices") >= min_invoices)
    )
    names_a = codes.select(F.col("code_id").alias("id_a"), F.col("stock_code").alias("code_a"))
    names_b = codes.select(F.col("code_id").alias("id_b"), F.col("stock_code").alias("code_b"))
    return (
        counted.join(F.broadcast(names_a), "id_a")
        .join(F.broadcast(names_b), "id_b")
        .select("code_a", "code_b", "invoices")
    )


def basket_pair_counts(purchases: DataFrame, min_invoices: int = 20) -> DataFrame:
    """Purchase invoices holding each pair of different products, for pairs in at least ``min_invoices``."""
    return pair_counts(baskets(purchases), min_invoices)


def association_rules(purchases: DataFrame, min_invoices: int = 20, min_confidence: float = 0.3) -> DataFrame:
    """Rules antecedent -> consequent with support, confidence and lift."""
    items = baskets(purchases)
    pairs = pair_counts(items, min_invoices)
    support = item_support(items)
    n_baskets = items.agg(F.count_distinct("invoice_id").alias("n"))
    directed = pairs.select(
        F.col("code_a").alias("antecedent"), F.col("code_b").alias("consequent"), F.col("invoices").alias("pair_count")
    ).unionByName(
        pairs.select(
            F.col("code_b").alias("antecedent"), F.col("code_a").alias("consequent"), F.col("invoices").alias("pair_count")
        )
    )
    ante = support.select(F.col("stock_code").alias("antecedent"), F.col("baskets").alias("ante_baskets"))
    cons = support.select(F.col("stock_code").alias("consequent"), F.col("baskets").alias("cons_baskets"))
    rules = (
        directed.join(ante, "antecedent")
        .join(cons, "consequent")
        .crossJoin(F.broadcast(n_baskets))  # one row: the basket count
    )
    n = F.col("n").cast("double")
    confidence = F.col("pair_count").cast("double") / F.col("ante_baskets").cast("double")
    return rules.select(
        "antecedent",
        "consequent",
        F.col("pair_count").cast("bigint").alias("pair_count"),
        (F.col("pair_count").cast("double") / n).alias("support"),
        confidence.alias("confidence"),
        (confidence / (F.col("cons_baskets").cast("double") / n)).alias("lift"),
    ).filter(F.col("confidence") >= min_confidence)


def basket_size_monthly(purchases: DataFrame) -> DataFrame:
    """Per month of the invoice: invoices, mean lines, units and value, and the largest value."""
    invoices = (
        purchases.filter(F.col("invoice_id").isNotNull() & F.col("invoice_date").isNotNull())
        .groupBy("invoice_id")
        .agg(
            F.min("invoice_date").alias("first_date"),
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").alias("units"),
            F.sum("line_revenue").alias("value"),
        )
    )
    return invoices.groupBy(month_start(F.col("first_date")).alias("month_start")).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.avg(F.col("lines").cast("double")).alias("avg_lines"),
        F.avg(F.col("units").cast("double")).alias("avg_units"),
        F.avg(F.col("value").cast("double")).alias("avg_value"),
        F.max("value").cast("decimal(28,2)").alias("max_value"),
    )


def next_basket_recommendation(
    purchases: DataFrame,
    k: int = 10,
    min_invoices: int = 20,
    min_confidence: float = 0.1,
    affinity_weight: float = 5.0,
) -> DataFrame:
    """Top ``k`` products each customer is likely to buy next, with a score.

    A product's score for a customer is its popularity (share of all baskets
    holding it) raised by the customer's co-purchase affinity: the sum over
    the customer's past products h of the share of the customer's invoices
    holding h times the confidence of h -> product. Candidates are the
    products co-purchased with the customer's history plus the ``k`` most
    popular products overall, so every customer gets ``k`` recommendations.
    A rule h -> product needs ``min_invoices`` baskets with both and a confidence of
    ``min_confidence``. The confidences of h sum to the mean number of other products in
    its baskets, so h has at most that number / ``min_confidence`` rules, whatever
    the number of baskets.
    """
    items = baskets(purchases)
    n_baskets = items.agg(F.count_distinct("invoice_id").alias("n"))
    products = written_table(
        item_support(items)
        .crossJoin(F.broadcast(n_baskets))  # one row: the basket count
        # One row per product, numbered from 1 in the order of the codes.
        .select("stock_code", "baskets", (F.col("baskets") / F.col("n")).alias("pop"), F.row_number().over(Window.orderBy("stock_code")).alias("no"))
    )
    top = products.orderBy(F.desc("pop"), F.asc("no")).limit(k)
    pairs = pair_counts(items, min_invoices)
    rules = (
        pairs.select(F.col("code_a").alias("h"), F.col("code_b").alias("c"), "invoices")
        .unionByName(pairs.select(F.col("code_b").alias("h"), F.col("code_a").alias("c"), "invoices"))
        .join(products.select(F.col("stock_code").alias("h"), F.col("no").alias("bought"), "baskets"), "h")
        .withColumn("confidence", F.col("invoices") / F.col("baskets"))
        .filter(F.col("confidence") >= min_confidence)
        .join(products.select(F.col("stock_code").alias("c"), "no"), "c")
        .select("bought", "no", "confidence")
    )
    # The most popular products follow from product 0, which is in every customer's history.
    rules = written_table(rules.unionByName(top.select(F.lit(0).alias("bought"), "no", F.lit(0.0).alias("confidence"))))
    lines = purchases.filter(F.col("invoice_id").isNotNull())
    per_item = (
        lines.groupBy("customer_id", "stock_code", "invoice_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("customer_id", "stock_code")
        .agg(F.count(F.lit(1)).alias("item_invoices"))
    )
    per_customer = lines.groupBy("customer_id").agg(F.count_distinct("invoice_id").alias("customer_invoices"))
    history = (
        per_item.join(per_customer, "customer_id")
        .join(products, "stock_code")
        .select("customer_id", F.col("no").alias("bought"), (F.col("item_invoices") / F.col("customer_invoices")).alias("weight"))
        .unionByName(per_customer.select("customer_id", F.lit(0).alias("bought"), F.lit(0.0).alias("weight")))
    )
    # A customer's history leads to many times as many products. They are summed and ranked where the history is.
    history = dealt(written_table(history), "customer_id", rows_per_task=HISTORY_PER_TASK)
    candidates = history.join(rules, "bought").groupBy("customer_id", "no").agg(F.sum(F.col("weight") * F.col("confidence")).alias("affinity"))
    score = F.col("pop") * (F.lit(1.0) + F.lit(affinity_weight) * F.col("affinity"))
    # The k most popular products reach their popularity at least, so whatever is below all of these isn't among the best k.
    least = top.agg(F.min("pop")).first()[0]
    scores = candidates.join(products.select("no", "stock_code", "pop"), "no").withColumn("score", score).filter(F.col("score") >= F.lit(least))
    w = Window.partitionBy("customer_id").orderBy(F.col("score").desc(), F.col("stock_code").asc())
    return (
        scores.withColumn("rec_rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rec_rank") <= k)
        .select("customer_id", "rec_rank", "stock_code", "score")
    )
