"""Customer activity over time: active customers, cohorts and lifecycle
segments.

Lifecycle segments are set at an as-of month m0 over a window of four
months, m0 and the three before it (m1 to m3). A customer bought in a month
when the summed quantity of their priced lines there is above 0. Labels,
first match: ``new_customer`` (bought in m0, which is also the month of
their first order), ``revived_customer`` (bought in m0 and in none of m1 to
m3), ``recurring_customer`` (bought in two or more window months),
``recent_customer`` (bought in one) and ``churned_customer`` otherwise.

Instead of a grid of every customer by every month, the per-customer work
is four conditional sums over that customer's months, so each customer
costs a few rows whatever the length of the history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_analytics.functions import bounded_broadcast, month_start
from retail_analytics.session import materialize
from retail_analytics.functions.dates import as_date

SEGMENTS = ["new_customer", "revived_customer", "recurring_customer", "recent_customer",
            "churned_customer"]
WINDOW_MONTHS = 4


def _month(value) -> dt.date:
    d = dt.date.fromisoformat(value) if isinstance(value, str) else value
    return d.replace(day=1)


def _add_months(d: dt.date, k: int) -> dt.date:
    total = d.year * 12 + d.month - 1 + k
    return dt.date(total // 12, total % 12 + 1, 1)


def segment_label(b0: Column, b1: Column, b2: Column, b3: Column, first_in_m0: Column) -> Column:
    """Lifecycle label from four bought flags (m0 to m3) and whether the first
    order falls in m0."""
    n = sum(F.when(b, 1).otherwise(0) for b in (b0, b1, b2, b3))
    return (F.when(b0 & first_in_m0, F.lit("new_customer"))
            .when(b0 & ~b1 & ~b2 & ~b3, F.lit("revived_customer"))
            .when(n >= 2, F.lit("recurring_customer"))
            .when(n == 1, F.lit("recent_customer"))
            .otherwise(F.lit("churned_customer")))


def known_customers(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Rows of ``df`` whose customer_id is in ``customers``."""
    return df.join(customers.select("customer_id"), "customer_id", "left_semi")


def active_months(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct (customer_id, ymd) of lines whose customer is known. Lines are
    reduced to distinct customer-months before the customer join."""
    months = lines.select("customer_id", month_start(F.col("order_date")).alias("ymd")).distinct()
    return known_customers(months, customers)


def monthly_active_customers(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct known buying customers per month."""
    return active_months(lines, customers).groupBy("ymd").agg(F.count(F.lit(1)).alias("num_unique_customers"))


def first_purchases(lines: DataFrame) -> DataFrame:
    """First order date and its month per customer id on the lines."""
    return (lines.groupBy("customer_id").agg(F.min("order_date").alias("first_buy_date"))
            .withColumn("reg_date", month_start(F.col("first_buy_date"))))


def cohort_analysis(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Active customers by first-purchase month (``reg_date``) and activity
    month, with whole months elapsed; month 0 holds the cohort size."""
    active = active_months(lines, customers)
    first = active.groupBy("customer_id").agg(F.min("ymd").alias("reg_date"))
    cells = active.join(first, "customer_id").groupBy("reg_date", "ymd").agg(
        F.count(F.lit(1)).alias("num_active_customers"))
    return cells.withColumn("passed_month", F.months_between("ymd", "reg_date").cast("int"))


def cohort_retention_rates(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of each cohort active in each later month."""
    cells = cohort_analysis(lines, customers)
    sizes = cells.where(F.col("passed_month") == 0).select("reg_date", F.col("num_active_customers").alias("cohort_size"))
    return (cells.join(sizes, "reg_date")
            .withColumn("retention_rate", (F.col("num_active_customers") / F.col("cohort_size")).cast("double")))


def customer_monthly_sales(sales: DataFrame) -> DataFrame:
    """Profit, revenue and units per customer and month."""
    return sales.groupBy("ymd", "customer_id").agg(F.sum("profit").alias("total_profit"),
                                                   F.sum("revenue").alias("total_revenue"),
                                                   F.sum("quantity").alias("total_quantity"))


def new_vs_returning_revenue(lines: DataFrame, sales: DataFrame) -> DataFrame:
    """Monthly revenue of customers in their first buying month against that
    of customers who bought before; the first month comes from all lines."""
    first = first_purchases(lines).select("customer_id", "reg_date")
    per_customer = sales.groupBy("customer_id", "ymd").agg(F.sum("revenue").alias("revenue"))
    tagged = per_customer.join(first, "customer_id").withColumn("_new", F.col("ymd") == F.col("reg_date"))
    return tagged.groupBy("ymd").agg(
        F.coalesce(F.sum(F.when(F.col("_new"), F.col("revenue"))), F.lit(0)).alias("new_revenue"),
        F.coalesce(F.sum(F.when(~F.col("_new"), F.col("revenue"))), F.lit(0)).alias("returning_revenue"),
        F.count(F.when(F.col("_new"), 1)).alias("new_customers"),
        F.count(F.when(~F.col("_new"), 1)).alias("returning_customers"))


def window_totals(sales: DataFrame, as_of_month) -> DataFrame:
    """Per customer with priced lines in the window ending at ``as_of_month``:
    quantity per window month (``q0`` for m0 to ``q3``), and window profit,
    revenue and quantity."""
    m0 = _month(as_of_month)
    months = [_add_months(m0, -k) for k in range(WINDOW_MONTHS)]
    in_window = sales.where((F.col("order_date") >= as_date(months[-1]))
                            & (F.col("order_date") < as_date(_add_months(m0, 1))))
    per_month = in_window.groupBy("customer_id", "ymd").agg(
        F.sum("quantity").alias("_q"), F.sum("profit").alias("_p"), F.sum("revenue").alias("_r"))
    return per_month.groupBy("customer_id").agg(
        *[F.sum(F.when(F.col("ymd") == as_date(m), F.col("_q"))).alias(f"q{k}") for k, m in enumerate(months)],
        F.sum("_p").alias("total_profit"), F.sum("_r").alias("total_revenue"),
        F.sum("_q").alias("total_quantity"))


def _bought(k: int) -> Column:
    return F.coalesce(F.col(f"q{k}") > 0, F.lit(False))


def customer_activity(sales: DataFrame, customers: DataFrame, as_of_month) -> DataFrame:
    """Every known customer by each of the four window months: that month's
    quantity (0 if none), window totals (null without window lines) and the
    bought flags of the month and of the three before it (0 before the
    window)."""
    m0 = _month(as_of_month)
    totals = window_totals(sales, m0)
    grid = customers.select("customer_id").join(totals, "customer_id", "left")
    rows = []
    for k in range(WINDOW_MONTHS):
        flags = [F.when(_bought(k + j), 1).otherwise(0) if k + j < WINDOW_MONTHS else F.lit(0)
                 for j in range(WINDOW_MONTHS)]
        rows.append(F.struct(as_date(_add_months(m0, -k)).alias("ymd"),
                             F.coalesce(F.col(f"q{k}"), F.lit(0)).cast("bigint").alias("quantity"),
                             flags[0].alias("bought_this_month_flag"), flags[1].alias("bought_1_month_flag"),
                             flags[2].alias("bought_2_month_flag"), flags[3].alias("bought_3_month_flag")))
    return grid.select("customer_id", "total_profit", "total_quantity", F.inline(F.array(*rows)))


def customer_segments(lines: DataFrame, sales: DataFrame, customers: DataFrame, as_of_month) -> DataFrame:
    """Lifecycle label of every known customer with a line at any time, with
    profit, revenue and units over the window (null without window lines)."""
    m0 = _month(as_of_month)
    first = known_customers(first_purchases(lines), customers)
    seg = first.join(window_totals(sales, m0), "customer_id", "left")
    label = segment_label(_bought(0), _bought(1), _bought(2), _bought(3),
                          F.col("reg_date") == as_date(m0))
    return seg.withColumn("customer_type", label).select(
        "customer_id", "total_profit", "total_revenue", "total_quantity", "customer_type")


def churn_analysis(segments: DataFrame) -> DataFrame:
    """Window profit and customer count per lifecycle segment."""
    return segments.groupBy("customer_type").agg(F.sum("total_profit").alias("total_profit"),
                                                 F.count(F.lit(1)).alias("num_customers"))


def segment_revenue_share(segments: DataFrame) -> DataFrame:
    """Customers, window revenue and revenue share per segment; the share
    window holds at most five rows."""
    agg = segments.groupBy("customer_type").agg(
        F.count(F.lit(1)).alias("num_customers"),
        F.coalesce(F.sum("total_revenue"), F.lit(0)).alias("total_revenue"))
    total = F.sum("total_revenue").over(Window.partitionBy())
    return agg.withColumn("revenue_share", F.when(total == 0, F.lit(None)).otherwise(
        F.col("total_revenue").cast("double") / total.cast("double")))


def segment_spend_tiers(segments: DataFrame, lifetime: DataFrame, q1, q3) -> DataFrame:
    """Customers per (segment, spend tier): ``none`` without lifetime revenue,
    ``low`` below ``q1``, ``high`` above ``q3``, else ``mid``. ``q1`` and
    ``q3`` are plain values; a null bound never applies."""
    joined = segments.select("customer_id", "customer_type").join(lifetime, "customer_id", "left")
    rev = F.col("total_revenue")
    tier = F.when(rev.isNull(), F.lit("none"))
    if q1 is not None:
        tier = tier.when(rev < F.lit(q1), F.lit("low"))
    if q3 is not None:
        tier = tier.when(rev > F.lit(q3), F.lit("high"))
    return (joined.withColumn("spend_tier", tier.otherwise(F.lit("mid")))
            .groupBy("customer_type", "spend_tier").agg(F.count(F.lit(1)).alias("num_customers")))


def _month_grid(spark, start: dt.date, end: dt.date) -> DataFrame:
    return spark.range(1).select(F.explode(F.sequence(as_date(start), as_date(end),
                                                      F.expr("INTERVAL 1 MONTH"))).alias("m0"))


def customer_months(lines: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per known customer and month with any line: units and profit
    of the month's priced lines (null without any). Lines are left-joined to
    broadcast product prices and aggregated once, so first purchases and
    buying flags come from the same pass."""
    prices = bounded_broadcast(products.select("product_id", "unit_cost_usd", "unit_price_usd"))
    has_price = F.col("unit_price_usd").isNotNull()
    profit = (F.col("unit_price_usd") - F.col("unit_cost_usd")) * F.col("quantity")
    per_month = (lines.join(prices, "product_id", "left")
                 .groupBy("customer_id", month_start(F.col("order_date")).alias("ymd"))
                 .agg(F.sum(F.when(has_price, F.col("quantity"))).alias("_q"),
                      F.sum(F.when(has_price, profit)).alias("_p"),
                      F.count(F.when(has_price, 1)).alias("_priced")))
    return known_customers(per_month, customers)


def monthly_labels(lines: DataFrame, products: DataFrame, customers: DataFrame, start, end) -> tuple[DataFrame, DataFrame]:
    """Point-in-time labels for every as-of month from ``start`` to ``end``.

    Returns ``(labelled, first)``. ``labelled`` has one row per (customer,
    m0) where the customer has priced lines in m0's window, with the label,
    window profit and first order month (``reg_date``); every other customer
    with a line up to m0 is churned there with no window profit. ``first``
    is the known customers' first order month.

    A customer-month fans out to the four as-of months whose window holds
    it, so the work is linear in customer-months.
    """
    m_start, m_end = _month(start), _month(end)
    # Customer-months and first months are each read twice: written once
    # (when the session has a checkpoint folder) instead of recomputed.
    per_month = materialize(customer_months(lines, products, customers))
    first = materialize(per_month.groupBy("customer_id").agg(F.min("ymd").alias("reg_date")))
    fan = per_month.where(F.col("_priced") > 0).select("customer_id", "_q", "_p", F.posexplode(F.array(
        *[F.add_months("ymd", k) for k in range(WINDOW_MONTHS)])).alias("_k", "m0"))
    fan = fan.where((F.col("m0") >= as_date(m_start)) & (F.col("m0") <= as_date(m_end)))
    flags = fan.groupBy("customer_id", "m0").agg(
        *[F.max(F.when(F.col("_k") == k, F.col("_q") > 0)).alias(f"_b{k}") for k in range(WINDOW_MONTHS)],
        F.sum("_p").alias("total_profit"))
    labelled = flags.join(first, "customer_id").withColumn("customer_type", segment_label(
        *[F.coalesce(F.col(f"_b{k}"), F.lit(False)) for k in range(WINDOW_MONTHS)],
        F.col("reg_date") == F.col("m0")))
    return labelled.select("customer_id", "m0", "customer_type", "total_profit", "reg_date"), first


def _known_by_month(first: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per as-of month: customers whose first order is up to that month
    (``eligible``) and in that very month (``joined``)."""
    spark = first.sparkSession
    by_month = first.groupBy(F.col("reg_date").alias("m0")).agg(F.count(F.lit(1)).alias("_new"))
    grid = _month_grid(spark, _add_months(start, -1), end).select("m0", F.lit(0).cast("bigint").alias("_new"))
    # Months before the grid are folded into its first month so that the
    # running count starts from every earlier customer.
    first_grid = as_date(_add_months(start, -1))
    folded = by_month.select(F.greatest(F.col("m0"), first_grid).alias("m0"), "_new")
    counts = folded.unionByName(grid).groupBy("m0").agg(F.sum("_new").alias("joined"))
    running = Window.orderBy("m0").rowsBetween(Window.unboundedPreceding, 0)
    # One row per calendar month: a single-partition window is right here.
    return (counts.withColumn("eligible", F.sum("joined").over(running))
            .where(F.col("m0") <= as_date(end)))


def _signed(m0, from_type, to_type, n):
    return F.struct(m0.alias("m0"), from_type.alias("from_type"), to_type.alias("to_type"),
                    F.lit(n).cast("bigint").alias("num_customers"))


def churn_segments_by_month(lines: DataFrame, products: DataFrame, customers: DataFrame, start, end) -> DataFrame:
    """Segment sizes and window profit at every as-of month in a range, each
    month seeing only lines dated up to its last day.

    Customers without a label at a month are churned there; their count is
    the month's known customers less its labelled ones. Each labelled row
    adds one to its segment and takes one from the churned count, and the
    known customers per month add the rest, so the labels are read once and
    summed in one partially aggregated pass.
    """
    m_start, m_end = _month(start), _month(end)
    labelled, first = monthly_labels(lines, products, customers, m_start, m_end)
    churned = F.lit("churned_customer")
    signed = labelled.select(F.inline(F.array(
        F.struct(F.col("m0"), F.col("customer_type"), F.col("total_profit").alias("_profit"),
                 F.lit(1).cast("bigint").alias("num_customers")),
        F.struct(F.col("m0"), churned.alias("customer_type"),
                 F.lit(None).cast(labelled.schema["total_profit"].dataType).alias("_profit"),
                 F.lit(-1).cast("bigint").alias("num_customers")))))
    quiet = (_known_by_month(first, m_start, m_end).where(F.col("m0") >= as_date(m_start))
             .select("m0", churned.alias("customer_type"),
                     F.lit(None).cast(labelled.schema["total_profit"].dataType).alias("_profit"),
                     F.col("eligible").alias("num_customers")))
    combined = signed.unionByName(quiet).groupBy("m0", "customer_type").agg(
        F.sum("_profit").alias("total_profit"), F.sum("num_customers").alias("num_customers"))
    return combined.where(F.col("num_customers") > 0).withColumnRenamed("m0", "as_of_month")


def segment_transitions(lines: DataFrame, products: DataFrame, customers: DataFrame, start, end) -> DataFrame:
    """Customers moving from each label at the previous month to each label at
    an as-of month, for as-of months from the month after ``start`` to
    ``end``; ``none`` marks customers without a line by the previous month.

    One ordered pass per customer over their labelled months: the label a
    month earlier comes from the previous row when it is that month, and a
    label with no label the next month turns churned there. Customers with
    no label in either month are churned to churned (first order before the
    previous month) or none to churned (first order in the month); those
    counts are the month's known customers less the ones already counted,
    so every labelled row also takes one from the matching count. All of it
    is summed in one partially aggregated pass, with no self-join.
    """
    m_start, m_end = _month(start), _month(end)
    labelled, first = monthly_labels(lines, products, customers, m_start, m_end)
    w = Window.partitionBy("customer_id").orderBy("m0")
    seq = labelled.select("m0", "customer_type", "reg_date", F.lag("m0").over(w).alias("_pm"),
                          F.lag("customer_type").over(w).alias("_pt"), F.lead("m0").over(w).alias("_nm"))
    churned, none = F.lit("churned_customer"), F.lit("none")
    m0, nxt = F.col("m0"), F.add_months("m0", 1)
    came_from = (F.when(F.col("_pm") == F.add_months("m0", -1), F.col("_pt"))
                 .when(F.col("reg_date") < m0, churned).otherwise(none))
    unseen = F.when(F.col("reg_date") < m0, churned).otherwise(none)
    # The month after a label, when the customer has no label then.
    left = F.when(F.col("_nm").isNull() | (F.col("_nm") != nxt), nxt)
    events = seq.select(F.inline(F.array(
        _signed(m0, came_from, F.col("customer_type"), 1),
        _signed(m0, unseen, churned, -1),
        _signed(left, F.col("customer_type"), churned, 1),
        _signed(left, churned, churned, -1))))
    m_first = as_date(_add_months(m_start, 1))
    events = events.where((F.col("m0") >= m_first) & (F.col("m0") <= as_date(m_end)))
    known = _known_by_month(first, m_start, m_end).where(F.col("m0") >= m_first)
    stay = known.select("m0", churned.alias("from_type"), churned.alias("to_type"),
                        (F.col("eligible") - F.col("joined")).alias("num_customers"))
    arrive = known.select("m0", none.alias("from_type"), churned.alias("to_type"),
                          F.col("joined").alias("num_customers"))
    combined = events.unionByName(stay).unionByName(arrive).groupBy("m0", "from_type", "to_type").agg(
        F.sum("num_customers").alias("num_customers"))
    return combined.where(F.col("num_customers") > 0).withColumnRenamed("m0", "as_of_month")


def customer_purchase_streaks(sales: DataFrame, customers: DataFrame, as_of_month) -> DataFrame:
    """Runs of consecutive buying months per known customer up to
    ``as_of_month``: buying months, the longest run, the run ending at
    ``as_of_month`` (0 if they did not buy then) and whether it is at least
    four months long."""
    m0 = _month(as_of_month)
    upto = sales.where(F.col("order_date") < as_date(_add_months(m0, 1)))
    bought = (known_customers(upto.groupBy("customer_id", "ymd").agg(F.sum("quantity").alias("_q")), customers)
              .where(F.col("_q") > 0)
              .withColumn("_idx", F.year("ymd") * 12 + F.month("ymd")))
    # Consecutive months share idx - row_number; the window per customer
    # holds at most one row per calendar month.
    w = Window.partitionBy("customer_id").orderBy("_idx")
    runs = (bought.withColumn("_run", F.col("_idx") - F.row_number().over(w))
            .groupBy("customer_id", "_run").agg(F.count(F.lit(1)).alias("_len"), F.max("_idx").alias("_last")))
    m0_idx = m0.year * 12 + m0.month
    return runs.groupBy("customer_id").agg(
        F.sum("_len").alias("active_months"),
        F.max("_len").cast("int").alias("longest_streak"),
        F.coalesce(F.max(F.when(F.col("_last") == m0_idx, F.col("_len"))), F.lit(0)).cast("int").alias("current_streak"),
    ).withColumn("is_continuous", F.col("current_streak") >= 4)
