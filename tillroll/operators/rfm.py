"""Customer metrics, RFM scores and segments (the customer dimension).

Per-customer metrics are a two-level aggregation: first per (customer,
invoice), which turns the distinct invoice count into a plain count, then per
customer. Both levels aggregate partially before their shuffle, so a customer
holding a large share of all lines costs no single task more than its share.
Scores are exact global quintiles computed by the distributed ranking.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll import config
from tillroll.functions.calendar import date_lit
from tillroll.functions.exact import round_ratio
from tillroll.operators.ranking import Ordering, exact_ntiles
from tillroll.schemas import CUSTOMER_AGGREGATE_COLUMNS, DIM_CUSTOMER_COLUMNS
from tillroll.storage import reliable_checkpoint

Rule = tuple[int, str, int | None, int | None, int | None, int | None, int | None, int | None]

RFM_ORDERINGS = {
    "r_score": Ordering("recency_days", descending=True, nulls_first=True),
    "f_score": Ordering("total_orders"),
    "m_score": Ordering("total_revenue"),
}


def greatest_value(df: DataFrame, keys: Sequence[str], value: str, alias: str) -> DataFrame:
    """The greatest string ``value`` per ``keys`` (NULLs ignored).

    A MAX over strings cannot use hash aggregation and would sort every input
    row; the distinct (keys, value) pairs are hash-aggregated first, so only
    those few pairs are sorted.
    """
    pairs = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    return pairs.groupBy(*keys).agg(F.max(value).alias(alias))


def customer_invoice_totals(purchases: DataFrame) -> DataFrame:
    """Purchases summed per (customer, invoice): the first aggregation level (numeric only)."""
    return purchases.groupBy("customer_id", "invoice_id").agg(
        F.min("invoice_date").alias("first_date"),
        F.max("invoice_date").alias("last_date"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum("line_revenue").alias("revenue"),
    )


def merged_invoice_totals(totals: DataFrame) -> DataFrame:
    """(customer, invoice) totals that may hold a pair several times, with one row per pair."""
    return totals.groupBy("customer_id", "invoice_id").agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("lines").alias("lines"),
        F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"),
    )


def _derived_metrics(totals: DataFrame, as_of: Column, *keep: str) -> DataFrame:
    """Customer totals in the columns of the customer metrics: mean line, recency and tenure added."""
    return totals.select(
        *keep,
        "customer_id",
        "primary_country",
        F.col("first_date").alias("first_purchase_date"),
        F.col("last_date").alias("last_purchase_date"),
        F.col("orders").alias("total_orders"),
        F.col("units").cast("bigint").alias("total_units"),
        F.col("revenue").cast("decimal(28,2)").alias("total_revenue"),
        round_ratio(F.col("revenue").cast("decimal(28,2)"), F.col("lines"), 2, precision=18).alias("avg_line_value"),
        F.datediff(as_of, F.col("last_date")).cast("int").alias("recency_days"),
        F.datediff(F.col("last_date"), F.col("first_date")).cast("int").alias("tenure_days"),
    )


def metrics_from_invoices(invoices: DataFrame, countries: DataFrame, as_of: Column) -> DataFrame:
    """Per-customer metrics from (customer, invoice) totals and each customer's greatest country."""
    totals = invoices.groupBy("customer_id").agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.count("invoice_id").alias("orders"),
        F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"),
        F.sum("lines").alias("lines"),
    )
    return _derived_metrics(totals.join(countries, "customer_id", "left"), as_of).select(*CUSTOMER_AGGREGATE_COLUMNS)


def customer_aggregates(purchases: DataFrame, as_of: dt.date | str = config.AS_OF) -> DataFrame:
    """Per customer: country, first and last purchase, orders, units, revenue, mean line, recency, tenure.

    The country is the greatest string, not the most frequent. Recency is
    counted to ``as_of`` and is negative for later purchases. Lines are read once and
    summed per invoice and country; only these sums are sorted for the greatest country.
    """
    invoices = purchases.groupBy("customer_id", "invoice_id", "country").agg(
        F.min("invoice_date").alias("first_date"),
        F.max("invoice_date").alias("last_date"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum("line_revenue").alias("revenue"),
    )
    totals = invoices.groupBy("customer_id").agg(
        F.max("country").alias("primary_country"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.count_distinct("invoice_id").alias("orders"),
        F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"),
        F.sum("lines").alias("lines"),
    )
    return _derived_metrics(totals, date_lit(as_of)).select(*CUSTOMER_AGGREGATE_COLUMNS)


def rfm_scores(
    customers: DataFrame,
    tiles: int = config.RFM_TILES,
    group_cols: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Add exact, repeatable quintile scores r, f and m (5 = best) to customer metrics.

    Recency sorts descending with NULL first, frequency and revenue ascending,
    ties broken by customer id; scores are per group when ``group_cols`` is set.
    """
    # The metrics feed both the ranking and the final join: materialise them once.
    customers = reliable_checkpoint(customers)
    scores = exact_ntiles(
        customers,
        "customer_id",
        RFM_ORDERINGS,
        tiles,
        group_cols=group_cols,
        num_partitions=num_partitions,
    )
    keys = [*group_cols, "customer_id"]
    scored = scores.select(*[F.col(c).alias(f"_k_{c}") for c in keys], "r_score", "f_score", "m_score", "_group_size")
    # Customer ids of purchases are never NULL; group values (a country) may be.
    cond = [customers["customer_id"] == scored["_k_customer_id"]] + [
        customers[c].eqNullSafe(scored[f"_k_{c}"]) for c in group_cols
    ]
    return customers.join(scored, cond, "inner").drop(*[f"_k_{c}" for c in keys])


def rules_from_table(rules: DataFrame) -> list[Rule]:
    """Read the small segment-rules table into ordered rule tuples."""
    rows = rules.orderBy("rule_no").collect()
    return [
        (r.rule_no, r.segment_label, r.r_min, r.r_max, r.f_min, r.f_max, r.m_min, r.m_max) for r in rows
    ]


def segment_label(r: Column, f: Column, m: Column, rules: Sequence[Rule] = config.SEGMENT_RULES) -> Column:
    """Label of the first rule (by rule number) whose bounds all hold; NULL if none."""
    expr = None
    for rule in sorted(rules, key=lambda x: x[0]):
        _, label, r_min, r_max, f_min, f_max, m_min, m_max = rule
        cond = F.lit(True)
        for col, lo, hi in ((r, r_min, r_max), (f, f_min, f_max), (m, m_min, m_max)):
            if lo is not None:
                cond = cond & (col >= F.lit(lo))
            if hi is not None:
                cond = cond & (col <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr if expr is not None else F.lit(None).cast("string")


def segment_rule_no(r: Column, f: Column, m: Column, rules: Sequence[Rule] = config.SEGMENT_RULES) -> Column:
    """Number of the first rule whose bounds all hold; NULL if none."""
    expr = None
    for rule in sorted(rules, key=lambda x: x[0]):
        rule_no, _, r_min, r_max, f_min, f_max, m_min, m_max = rule
        cond = F.lit(True)
        for col, lo, hi in ((r, r_min, r_max), (f, f_min, f_max), (m, m_min, m_max)):
            if lo is not None:
                cond = cond & (col >= F.lit(lo))
            if hi is not None:
                cond = cond & (col <= F.lit(hi))
        expr = F.when(cond, F.lit(rule_no)) if expr is None else expr.when(cond, F.lit(rule_no))
    return (expr if expr is not None else F.lit(None)).cast("int")


def label_customers(scored: DataFrame, rules: Sequence[Rule] = config.SEGMENT_RULES) -> DataFrame:
    """Add score total, three-digit code and segment label to scored customers."""
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    return scored.withColumn("rfm_total", (r + f + m).cast("int")).withColumn(
        "rfm_code", F.concat(r.cast("string"), f.cast("string"), m.cast("string"))
    ).withColumn("segment_label", segment_label(r, f, m, rules))


def dim_customer(
    purchases: DataFrame,
    as_of: dt.date | str = config.AS_OF,
    rules: Sequence[Rule] = config.SEGMENT_RULES,
    num_partitions: int | None = None,
) -> DataFrame:
    """The customer dimension: metrics, RFM scores, total, code and segment."""
    scored = rfm_scores(customer_aggregates(purchases, as_of), num_partitions=num_partitions)
    return label_customers(scored, rules).select(*DIM_CUSTOMER_COLUMNS)


def dim_customer_from_aggregates(
    aggregates: DataFrame, rules: Sequence[Rule] = config.SEGMENT_RULES
) -> DataFrame:
    """Score and label customer metrics computed elsewhere (e.g. refreshed incrementally)."""
    return label_customers(rfm_scores(aggregates), rules).select(*DIM_CUSTOMER_COLUMNS)


def snapshot_dim_customers(
    purchases: DataFrame,
    snapshot_dates: Sequence[dt.date],
    rules: Sequence[Rule] = config.SEGMENT_RULES,
) -> DataFrame:
    """The customer dimension as of each of ``snapshot_dates``, with column ``snapshot_date``.

    Each snapshot uses only lines dated on or before it and ranks its own
    customers. Lines are summed into the first snapshot that sees them; running
    sums over a customer's few snapshots then give the metrics of each, and a
    snapshot without new lines takes those of the one before.
    """
    dates = sorted(set(snapshot_dates))

    def first_snapshot(day: Column) -> Column:
        # Plain comparisons stay in generated code; a search in an array would not.
        return F.least(date_lit(dates[-1]), *[F.when(day <= date_lit(d), date_lit(d)) for d in dates])

    dated = purchases.filter(
        F.col("invoice_date").isNotNull() & (F.col("invoice_date") <= date_lit(max(snapshot_dates)))
    )
    invoices = dated.groupBy("customer_id", "invoice_id", first_snapshot(F.col("invoice_date")).alias("since")).agg(
        F.min("invoice_date").alias("first_date"),
        F.max("invoice_date").alias("last_date"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum("line_revenue").alias("revenue"),
    )
    # An invoice dated on both sides of a snapshot is one order, counted where it starts.
    starts = F.col("since") == F.min("since").over(Window.partitionBy("customer_id", "invoice_id"))
    added = invoices.withColumn("starts", starts & F.col("invoice_id").isNotNull()).groupBy("customer_id", "since").agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.count(F.when(F.col("starts"), F.lit(1))).alias("orders"),
        F.sum("lines").alias("lines"),
        F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"),
    )
    countries = (
        dated.filter(F.col("country").isNotNull())
        .groupBy("customer_id", "country")
        .agg(F.min("invoice_date").alias("day"))
        .groupBy("customer_id", first_snapshot(F.col("day")).alias("since"))
        .agg(F.max("country").alias("country"))
    )
    in_order = Window.partitionBy("customer_id").orderBy("since")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = added.join(countries, ["customer_id", "since"], "left").select(
        "customer_id",
        "since",
        F.lead("since").over(in_order).alias("until"),
        F.max("country").over(so_far).alias("primary_country"),
        F.min("first_date").over(so_far).alias("first_date"),
        F.max("last_date").over(so_far).alias("last_date"),
        *[F.sum(c).over(so_far).alias(c) for c in ("orders", "lines", "units", "revenue")],
    )
    holds = F.filter(F.array(*[date_lit(d) for d in dates]), lambda d: (d >= F.col("since")) & (F.col("until").isNull() | (d < F.col("until"))))
    metrics = _derived_metrics(running.withColumn("snapshot_date", F.explode(holds)), F.col("snapshot_date"), "snapshot_date")
    scored = rfm_scores(metrics, group_cols=("snapshot_date",))
    return label_customers(scored, rules).select("snapshot_date", *DIM_CUSTOMER_COLUMNS)
