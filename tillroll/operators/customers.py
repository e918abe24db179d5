"""Customer behaviour reports: cohorts, gaps, netting, profiles, samples, shares.

Customers grow with the data and one account can hold a large share of all
lines, so nothing here runs a window over all lines of one customer: lines
are first reduced to a grain bounded by the calendar (customer x month or
customer x day) or ranked with the distributed ranking.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll import config
from tillroll.functions.calendar import date_lit, month_start
from tillroll.functions.exact import pct
from tillroll.operators.ranking import ranked_within_groups, top_k_per_group
from tillroll.operators.rfm import rfm_scores, snapshot_dim_customers
from tillroll.operators.staging import is_purchase, is_return_or_cancellation


def _month_index(col):
    return F.year(col) * F.lit(12) + F.month(col)


def customer_months(purchases: DataFrame) -> DataFrame:
    """Revenue per (customer, month) of dated purchase lines, with the customer's first month.

    The window runs over a customer's months, never over their lines.
    """
    months = (
        purchases.filter(F.col("invoice_date").isNotNull())
        .groupBy("customer_id", month_start(F.col("invoice_date")).alias("month_start"))
        .agg(F.sum("line_revenue").alias("revenue"))
    )
    return months.withColumn("first_month", F.min("month_start").over(Window.partitionBy("customer_id")))


def customer_cohort_retention(purchases: DataFrame) -> DataFrame:
    """Active customers and revenue of each first-purchase-month cohort in each later month."""
    cells = (
        customer_months(purchases)
        .groupBy(
            F.col("first_month").alias("cohort_month"),
            (_month_index(F.col("month_start")) - _month_index(F.col("first_month"))).cast("int").alias("months_since"),
        )
        .agg(
            F.count(F.lit(1)).alias("active_customers"),
            F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        )
    )
    # The whole cohort is active in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return cells.withColumn("cohort_size", size).select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        "revenue",
        pct(F.col("active_customers"), F.col("cohort_size")).alias("retention_pct"),
    )


def new_vs_returning_monthly(purchases: DataFrame) -> DataFrame:
    """Per month, first-time and returning buying customers and their revenue."""
    is_new = F.col("month_start") == F.col("first_month")
    return customer_months(purchases).groupBy("month_start").agg(
        F.count(F.when(is_new, F.lit(1))).alias("new_customers"),
        F.count(F.when(~is_new, F.lit(1))).alias("returning_customers"),
        F.coalesce(F.sum(F.when(is_new, F.col("revenue"))), F.lit(0)).cast("decimal(28,2)").alias("new_revenue"),
        F.coalesce(F.sum(F.when(~is_new, F.col("revenue"))), F.lit(0)).cast("decimal(28,2)").alias(
            "returning_revenue"
        ),
    )


def customer_order_gaps(purchases: DataFrame) -> DataFrame:
    """Mean and longest gap in days between a repeat customer's orders.

    The mean of consecutive gaps telescopes to span / (orders - 1). The
    longest gap only depends on the distinct order days, so the ordered
    window runs over (customer, day) rows, at most one per calendar day.
    """
    orders = (
        purchases.filter(F.col("invoice_id").isNotNull() & F.col("invoice_date").isNotNull())
        .groupBy("customer_id", "invoice_id")
        .agg(F.min("invoice_date").alias("order_date"))
    )
    days = orders.groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("customer_id").orderBy("order_date")
    gaps = days.withColumn("gap", F.datediff(F.col("order_date"), F.lag("order_date").over(w)))
    per_customer = gaps.groupBy("customer_id").agg(
        F.sum("n").alias("orders"),
        F.max("gap").alias("max_gap"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )
    span = F.datediff(F.col("last_order"), F.col("first_order"))
    return per_customer.filter(F.col("orders") >= 2).select(
        "customer_id",
        F.col("orders").cast("bigint").alias("orders"),
        (span.cast("double") / (F.col("orders") - F.lit(1)).cast("double")).alias("mean_gap_days"),
        F.coalesce(F.col("max_gap"), F.lit(0)).cast("int").alias("max_gap_days"),
        span.cast("int").alias("span_days"),
    )


def net_revenue_by_customer(stg: DataFrame) -> DataFrame:
    """Gross purchases netted against signed returns per identified customer, from the staged lines."""
    returned = is_return_or_cancellation()
    agg = stg.filter(is_purchase() | returned).groupBy("customer_id").agg(
        F.coalesce(F.sum(F.when(~returned, F.col("line_revenue"))), F.lit(0)).cast("decimal(28,2)").alias("gross_revenue"),
        F.coalesce(F.sum(F.when(returned, F.col("line_revenue"))), F.lit(0)).cast("decimal(28,2)").alias("returns_value"),
        F.count(F.when(returned, F.lit(1))).alias("return_lines"),
    )
    return agg.select(
        "customer_id",
        "gross_revenue",
        "returns_value",
        (F.col("gross_revenue") + F.col("returns_value")).cast("decimal(28,2)").alias("net_revenue"),
        "return_lines",
    )


def customer_profile_wide(dim_customer: DataFrame, stg: DataFrame) -> DataFrame:
    """One wide row per scored customer: segment, gross and returned value, favourite product, breadth.

    The staged lines are summed per (customer, product, country) once; every measure
    comes from those sums. A customer's country list is bounded by the countries.
    """
    bought = is_purchase()
    cells = stg.filter(bought | is_return_or_cancellation()).groupBy("customer_id", "stock_code", "country").agg(
        F.sum(F.when(bought, F.col("quantity"))).alias("units"),
        F.sum(F.when(~bought, F.col("line_revenue"))).alias("returned"),
    )
    was_bought = F.col("units").isNotNull()
    per_product = cells.groupBy("customer_id", "stock_code").agg(
        F.sum("units").alias("units"),
        F.sum("returned").alias("returned"),
        F.collect_set(F.when(was_bought, F.col("country"))).alias("countries"),
    )
    measures = per_product.groupBy("customer_id").agg(
        F.sum("returned").alias("returns_value"),
        F.count("units").alias("distinct_products"),
        # Most units first, then the smallest code: the minimum of (-units, code).
        F.min(F.when(was_bought, F.struct((-F.col("units")).alias("neg_units"), F.col("stock_code")))).alias("favourite"),
        F.size(F.array_distinct(F.flatten(F.collect_set("countries")))).alias("line_countries"),
    )
    return (
        dim_customer.select("customer_id", "segment_label", "total_revenue")
        .join(measures, "customer_id", "left")
        .select(
            "customer_id",
            "segment_label",
            "total_revenue",
            F.coalesce(F.col("returns_value"), F.lit(0)).cast("decimal(28,2)").alias("returns_value"),
            F.coalesce(F.col("distinct_products"), F.lit(0)).cast("bigint").alias("distinct_products"),
            F.col("favourite.stock_code").alias("favourite_stock_code"),
            F.coalesce(F.col("line_countries"), F.lit(0)).cast("bigint").alias("line_countries"),
        )
    )


def first_purchase_products(purchases: DataFrame) -> DataFrame:
    """Products in customers' first orders: buyers, units and revenue."""
    lines = purchases.filter(F.col("invoice_id").isNotNull() & F.col("invoice_ts").isNotNull())
    orders = lines.groupBy("customer_id", "invoice_id").agg(F.min("invoice_ts").alias("order_ts"))
    firsts = orders.groupBy("customer_id").agg(
        F.min(F.struct("order_ts", "invoice_id")).alias("_first")
    ).select("customer_id", F.col("_first.invoice_id").alias("invoice_id"))
    first_lines = lines.join(firsts, ["customer_id", "invoice_id"], "left_semi")
    return first_lines.groupBy("stock_code").agg(
        F.count_distinct("customer_id").alias("first_order_customers"),
        F.sum("quantity").cast("bigint").alias("first_order_units"),
        F.sum("line_revenue").cast("decimal(28,2)").alias("first_order_revenue"),
    )


def pareto_customer_share(dim_customer: DataFrame, top_pcts: Sequence[int] = (1, 5, 10, 20, 50)) -> DataFrame:
    """Share of revenue brought by the top 1, 5, 10, 20 and 50 percent of customers.

    Customers are ranked by the distributed ranking; one aggregation then sums
    the revenue of every top slice at once.
    """
    ranked = ranked_within_groups(
        dim_customer.select("customer_id", "total_revenue"),
        [],
        [F.col("total_revenue").desc(), F.col("customer_id").asc()],
    )
    n = F.col("_group_size")

    def top_k(p: int):
        return F.ceil(n * F.lit(p) / F.lit(100)).cast("bigint")

    sums = ranked.agg(
        F.max(n).alias("_n"),
        F.sum("total_revenue").alias("_all"),
        *[F.sum(F.when(F.col("_position") < top_k(p), F.col("total_revenue"))).alias(f"_r{p}") for p in top_pcts],
    )
    stack = ", ".join(f"{p}, _r{p}" for p in top_pcts)
    long = sums.select("_n", "_all", F.expr(f"stack({len(top_pcts)}, {stack}) AS (top_pct, top_revenue)"))
    top_customers = F.ceil(F.coalesce(F.col("_n"), F.lit(0)) * F.col("top_pct") / F.lit(100)).cast("bigint")
    revenue = F.coalesce(F.col("top_revenue"), F.lit(0)).cast("decimal(28,2)")
    return long.select(
        F.col("top_pct").cast("int").alias("top_pct"),
        top_customers.alias("top_customers"),
        revenue.alias("top_revenue"),
        pct(revenue, F.col("_all"), part_scale=2, whole_scale=2).alias("revenue_share_pct"),
    )


def stratified_customer_sample(dim_customer: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Exactly ceil(fraction x s) customers of each segment of s, chosen by a seeded hash.

    The hash of (seed, customer id) is a uniformly random order within each
    segment, so every customer is equally likely and a seed repeats its sample.
    """
    keyed = dim_customer.select(
        "customer_id", "segment_label", "total_revenue", F.xxhash64(F.lit(seed), F.col("customer_id")).alias("_key")
    )
    ranked = ranked_within_groups(
        keyed, ["segment_label"], [F.col("_key").asc(), F.col("customer_id").asc()]
    )
    take = F.ceil(F.col("_group_size") * F.lit(fraction))
    return ranked.filter(F.col("_position") < take).select("customer_id", "segment_label", "total_revenue")


def top_customers_by_country(dim_customer: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-revenue customers of each primary country, with their segment."""
    top = top_k_per_group(
        dim_customer,
        ["primary_country"],
        [F.col("total_revenue").desc(), F.col("customer_id").asc()],
        k,
        "customer_rank",
        salt_col="customer_id",
    )
    return top.select("primary_country", "customer_rank", "customer_id", "total_revenue", "total_orders", "segment_label")


def rfm_scores_by_country(aggregates: DataFrame) -> DataFrame:
    """RFM quintiles computed separately within each primary country."""
    scored = rfm_scores(aggregates, group_cols=("primary_country",))
    return scored.select(
        "customer_id",
        "primary_country",
        "r_score",
        "f_score",
        "m_score",
        F.col("_group_size").cast("bigint").alias("country_customers"),
    )


def segment_migration(
    purchases: DataFrame,
    from_date: dt.date = dt.date(2010, 12, 9),
    to_date: dt.date = config.AS_OF,
) -> DataFrame:
    """Customers moving between segments from one snapshot to the next."""
    snaps = snapshot_dim_customers(purchases, [from_date, to_date])
    per_customer = snaps.groupBy("customer_id").agg(
        F.max(F.when(F.col("snapshot_date") == F.lit(from_date), F.col("segment_label"))).alias("from_segment"),
        F.max(F.when(F.col("snapshot_date") == F.lit(to_date), F.col("segment_label"))).alias("to_segment"),
    )
    return per_customer.groupBy("from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers"))


def month_end_dates(first: dt.date, last: dt.date) -> list[dt.date]:
    """Last day of every month from the month of ``first`` to that of ``last``."""
    out = []
    y, m = first.year, first.month
    while (y, m) <= (last.year, last.month):
        ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
        out.append(dt.date(ny, nm, 1) - dt.timedelta(days=1))
        y, m = ny, nm
    return out


def usual_snapshot_dates() -> list[dt.date]:
    """The month ends for which customers are segmented, and the date of the latest segments."""
    return month_end_dates(dt.date(2009, 12, 31), dt.date(2011, 11, 30)) + [config.AS_OF]


def monthly_rfm_snapshots(purchases: DataFrame, dates: Sequence[dt.date] | None = None) -> DataFrame:
    """Segment sizes and revenue at every month end (and the final date), each snapshot ranked on its own."""
    snaps = snapshot_dim_customers(purchases, dates or usual_snapshot_dates())
    return snaps.groupBy("snapshot_date", "segment_label").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("total_revenue").cast("decimal(28,2)").alias("revenue"),
    )


def segment_return_rates(dim_customer: DataFrame, stg: DataFrame) -> DataFrame:
    """Gross purchases, returns and the return rate of each current segment.

    Customers are netted first (one row each), then joined to their segment;
    customers with only returns have no segment and form the NULL group.
    """
    netted = net_revenue_by_customer(stg)
    segments = dim_customer.select("customer_id", "segment_label")
    per = netted.join(segments, "customer_id", "left").groupBy("segment_label").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("gross_revenue").cast("decimal(28,2)").alias("gross_revenue"),
        F.sum("returns_value").cast("decimal(28,2)").alias("returns_value"),
        F.sum("return_lines").cast("bigint").alias("return_lines"),
    )
    return per.select(
        "segment_label",
        "customers",
        "gross_revenue",
        "returns_value",
        "return_lines",
        pct(-F.col("returns_value"), F.col("gross_revenue"), precision=12, part_scale=2, whole_scale=2).alias(
            "return_rate_pct"
        ),
    )


def reorder_survival_curve(purchases: DataFrame, as_of: dt.date = config.AS_OF) -> DataFrame:
    """Share of customers who haven't ordered again after so many days (Kaplan-Meier estimate).

    A customer's wait runs from the first order day to the next. One who hasn't ordered again
    counts as waiting up to ``as_of``, and no longer. There is one row for each length of a wait
    that ended, so the running totals go over no more rows than the calendar has days.
    """
    dated = purchases.filter(F.col("invoice_date") <= date_lit(as_of))
    first_two = F.slice(F.sort_array(F.collect_set("invoice_date")), 1, 2)
    days = dated.groupBy("customer_id").agg(first_two.alias("d")).select(F.col("d")[0].alias("first"), F.get("d", F.lit(1)).alias("again"))
    waits = days.select(F.datediff(F.coalesce("again", date_lit(as_of)), "first").alias("days"), F.col("again").isNotNull().alias("ended"))
    per_day = waits.groupBy("days").agg(F.count(F.lit(1)).alias("waits"), F.count_if("ended").alias("reordered"))
    at_least = Window.orderBy(F.col("days").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    up_to = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = per_day.withColumn("at_risk", F.sum("waits").over(at_least)).filter("reordered > 0")
    return at_risk.select("days", "at_risk", "reordered", F.product(1 - F.col("reordered") / F.col("at_risk")).over(up_to).alias("survival"))
