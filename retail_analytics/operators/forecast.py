"""Forward-looking views: segment projections, profit trends and churn
propensity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_analytics.functions import bounded_broadcast
from retail_analytics.functions.dates import as_date
from retail_analytics.operators.retention import _add_months, _month, known_customers
from retail_analytics.session import materialize

FORECAST_STEPS = 6
CHURN_MONTHS = 4  # months without a purchase that make a customer churned
CHURN_FEATURES = ["idle", "bought_months", "tenure", "rate", "last_year"]


def segment_forecast(transitions: DataFrame, as_of_month, steps: int = FORECAST_STEPS) -> DataFrame:
    """Segment sizes projected ``steps`` months ahead by repeatedly applying
    the latest month-to-month transition shares (a Markov chain).

    Step 0 is the label distribution at ``as_of_month`` (the transitions'
    target counts, new arrivals included). Shares come from the same
    month's transitions out of labelled customers; a label with no outgoing
    transitions keeps its customers. Spark reduces the full history to at
    most 6 x 5 transition counts; only that bounded matrix reaches the
    driver, where the six matrix steps are applied.
    """
    spark = transitions.sparkSession
    at = transitions.where(F.col("as_of_month") == as_date(_month(as_of_month)))
    counts = at.groupBy("from_type", "to_type").agg(F.sum("num_customers").alias("n")).collect()
    start: dict[str, float] = {}
    moves: dict[str, dict[str, float]] = {}
    for row in counts:
        start[row["to_type"]] = start.get(row["to_type"], 0.0) + float(row["n"])
        if row["from_type"] != "none":
            moves.setdefault(row["from_type"], {})[row["to_type"]] = float(row["n"])
    labels = sorted(set(start) | set(moves) | {b for out in moves.values() for b in out})
    shares = {a: {b: n / sum(out.values()) for b, n in out.items()} for a, out in moves.items()}
    current = {label: start.get(label, 0.0) for label in labels}
    rows = [(0, label, current[label]) for label in labels]
    for step in range(1, steps + 1):
        nxt = {label: 0.0 for label in labels}
        for a, size in current.items():
            for b, p in shares.get(a, {a: 1.0}).items():
                nxt[b] += size * p
        current = nxt
        rows.extend((step, label, current[label]) for label in labels)
    return spark.createDataFrame(rows, "step int, customer_type string, projected_customers double")


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def _number(month: dt.date) -> int:
    return month.year * 12 + month.month - 1


def _first_day(number: Column) -> Column:
    return F.make_date((number / 12).cast("int"), number % 12 + 1, F.lit(1))


def category_months(sales: DataFrame) -> DataFrame:
    """Profit and last order date per category and month number, written once:
    the small table that forecasts are made from."""
    return materialize(sales.groupBy("category", _month_number(F.col("order_date")).alias("n"))
                       .agg(F.sum("profit").alias("profit"), F.max("order_date").alias("last_day")))


def _seasonal_forecast(months: DataFrame, start: int, horizon: int) -> DataFrame:
    """Forecast profit and its expected error per category for the ``horizon``
    months from month number ``start`` on, using only the months before it.

    Total profit is the mean of the last three months, each divided by the
    seasonal index of its calendar month, times the index of the month ahead;
    a category gets its share of the last year's profit. The index is a
    month's mean ratio to the twelve months before it, 1 where the history is
    too short. The expected error is the root mean square of the errors that
    the same rule makes, as many months ahead, in the last two years.
    """
    past = months.where(F.col("n") < start)
    ahead = months.sparkSession.range(start, start + horizon).select(F.col("id").cast("int").alias("n"),
                                                                     F.lit(None).cast("double").alias("total"))
    totals = past.groupBy("n").agg(F.sum("profit").cast("double").alias("total")).unionByName(ahead)
    by_month = Window.orderBy("n")  # one row a month
    year_before = by_month.rangeBetween(-12, -1)
    ratio = F.when(F.count("total").over(year_before) == 12, F.try_divide("total", F.avg("total").over(year_before)))
    same_month = Window.partitionBy(F.col("n") % 12)
    season = F.coalesce(F.avg("ratio").over(same_month), F.lit(1.0))
    # The index that a past month is forecast with leaves out its own ratio, which was not known then.
    others = F.count("ratio").over(same_month) - F.col("ratio").isNotNull().cast("int")
    before = F.coalesce(F.try_divide(F.sum("ratio").over(same_month) - F.coalesce("ratio", F.lit(0.0)), others), F.lit(1.0))
    totals = (totals.withColumn("ratio", ratio).withColumn("season", season).withColumn("season_before", before)
              .withColumn("level", F.try_divide("total", "season")))
    expected = [F.struct(F.lit(h).alias("h"), (F.col("season_before") * F.avg("level").over(by_month.rangeBetween(-h - 2, -h))).alias("total"))
                for h in range(1, horizon + 1)]
    totals = totals.select("n", F.array(*expected).alias("expected")).select("n", F.inline("expected"))

    recent = F.coalesce(F.sum(F.when(F.col("n") >= start - 12, F.col("profit"))), F.lit(0)).cast("double")
    shares = past.groupBy("category").agg(recent.alias("recent"))
    shares = shares.withColumn("share", F.coalesce(F.try_divide("recent", F.sum("recent").over(Window.partitionBy())), F.lit(0.0)))
    grid = shares.select("category", "share", F.explode(F.sequence(F.lit(start - 24), F.lit(start + horizon - 1))).alias("n"))
    known = past.select("category", "n", F.col("profit").cast("double").alias("profit"))
    rows = grid.join(totals, "n").join(known, ["category", "n"], "left")
    forecast = F.col("share") * F.coalesce("total", F.lit(0.0))
    error = F.when((F.col("n") < start) & F.col("total").isNotNull(), F.coalesce("profit", F.lit(0.0)) - forecast)
    return rows.groupBy("category", "h").agg(
        F.max(F.when(F.col("n") == start + F.col("h") - 1, forecast)).alias("forecast_profit"),
        F.coalesce(F.sqrt(F.avg(error * error)), F.lit(0.0)).alias("expected_error"))


def monthly_profit_forecast(sales: DataFrame, horizon: int = FORECAST_STEPS, z: float = 1.96) -> DataFrame:
    """Seasonal forecast of monthly profit per category for the ``horizon``
    months after the last full one, with an interval of ``z`` expected errors.

    A last month whose orders stop before its end is left out of the fit and
    forecast itself.
    """
    months = category_months(sales)
    last = months.agg(F.max("last_day")).first()[0]
    start = _number(last + dt.timedelta(days=1)) if last else 0
    made = _seasonal_forecast(months, start, horizon)
    margin = F.lit(z) * F.col("expected_error")
    return made.select("category", _first_day(F.col("h") + (start - 1)).alias("ymd"), F.col("h").alias("horizon"), "forecast_profit",
                       (F.col("forecast_profit") - margin).alias("lower_bound"),
                       (F.col("forecast_profit") + margin).alias("upper_bound"))


def profit_forecast_backtest(sales: DataFrame, first_month, horizon: int = FORECAST_STEPS) -> DataFrame:
    """The forecast made from the months before ``first_month`` beside what
    came, and beside the profit of the same month a year earlier."""
    start = _number(_month(first_month))
    months = category_months(sales)
    made = _seasonal_forecast(months, start, horizon).withColumn("n", F.col("h") + (start - 1))
    actual = months.select("category", "n", F.col("profit").alias("actual"))
    year_ago = months.select("category", (F.col("n") + 12).alias("n"), F.col("profit").alias("year_ago"))
    rows = made.join(actual, ["category", "n"], "left").join(year_ago, ["category", "n"], "left")
    return rows.select("category", _first_day(F.col("n")).alias("month"),
                       F.coalesce("actual", F.lit(0)).alias("actual_profit"),
                       F.coalesce("year_ago", F.lit(0)).alias("last_year_profit"), "forecast_profit",
                       (F.col("forecast_profit") - F.coalesce("actual", F.lit(0)).cast("double")).alias("forecast_error"))


def _churn_rows(lines: DataFrame, products: DataFrame, customers: DataFrame, month: int, train_months: int) -> DataFrame:
    """One row per known customer and month ``at``, from ``train_months``
    before month number ``month`` up to it, from the first order on.

    ``safe`` customers bought too recently to be churned in the next month;
    ``label`` is 1 if the customer did not buy in it. A customer's history is
    one row with the list of months they bought in.
    """
    known = bounded_broadcast(products.select("product_id", F.lit(True).alias("known")))
    n = _month_number(F.col("order_date"))
    per_month = (lines.where(n <= month).join(known, "product_id", "left").groupBy("customer_id", n.alias("n"))
                 .agg(F.sum(F.when(F.col("known"), F.col("quantity"))).alias("units")))
    history = known_customers(per_month, customers).groupBy("customer_id").agg(
        F.min("n").alias("first"), F.collect_list(F.when(F.col("units") > 0, F.col("n"))).alias("bought"))
    first = F.greatest(F.col("first"), F.lit(month - train_months))
    rows = history.select("*", F.explode(F.sequence(first, F.lit(month))).alias("at"))
    rows = rows.withColumn("past", F.filter("bought", lambda m: m <= F.col("at")))
    last, tenure = F.array_max("past"), F.col("at") - F.col("first") + 1
    return rows.select(
        "customer_id", "at", F.coalesce(last > F.col("at") - (CHURN_MONTHS - 1), F.lit(False)).alias("safe"),
        (~F.array_contains("bought", F.col("at") + 1)).cast("double").alias("label"),
        F.log1p(F.col("at") - F.coalesce(last, F.col("first"))).alias("idle"), F.log1p(F.size("past")).alias("bought_months"),
        F.log1p(tenure).alias("tenure"), (F.size("past") / tenure).alias("rate"),
        F.size(F.filter("past", lambda m: m > F.col("at") - 12)).cast("double").alias("last_year"))


def _fit_churn(examples: DataFrame):
    from pyspark.ml.classification import LogisticRegression

    return LogisticRegression(maxIter=50, regParam=0.001, weightCol="weight").fit(examples)


def churn_scores(lines: DataFrame, products: DataFrame, customers: DataFrame, as_of_month,
                 train_months: int = 12, held_out: bool = False) -> DataFrame:
    """Each known customer's chance of being churned in the month after
    ``as_of_month``: of having bought in none of the four months up to it.

    Customers who bought in the last three months cannot be, and get 0. For
    the others a logistic regression learns from the ``train_months`` months
    before who stayed away one month more. Equal feature values are counted
    first, so the table it learns from is bounded by the length of the
    history, not by the number of customers. Lines after ``as_of_month`` are
    not used. With no one to learn from, the chance is 1.

    With ``held_out``, column ``held_out_auc`` tells how well a model of the
    months before the last known one ranks the customers of that month (null
    where it cannot be told).
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    month = _number(_month(as_of_month))
    rows = materialize(_churn_rows(lines, products, customers, month, train_months))
    assemble = VectorAssembler(inputCols=CHURN_FEATURES, outputCol="features").transform
    examples = (rows.where((F.col("at") < month) & ~F.col("safe")).groupBy("at", "label", *CHURN_FEATURES)
                .agg(F.count(F.lit(1)).cast("double").alias("weight")))
    examples = materialize(assemble(examples.orderBy("at", "label", *CHURN_FEATURES)))
    now = rows.where(F.col("at") == month)
    if examples.isEmpty():
        scored = now.withColumn("chance", F.lit(1.0))
    else:
        chance = F.round(F.element_at(vector_to_array("probability"), -1), 6)
        scored = _fit_churn(examples).transform(assemble(now)).withColumn("chance", chance)
    scored = scored.select("customer_id", F.when(F.col("safe"), 0.0).otherwise(F.col("chance")).alias("churn_probability"))
    if not held_out:
        return scored
    before, last = examples.where(F.col("at") < month - 1), examples.where(F.col("at") == month - 1)
    told = before.select("label").distinct().count() == 2 == last.select("label").distinct().count()
    auc = BinaryClassificationEvaluator(weightCol="weight").evaluate(_fit_churn(before).transform(last)) if told else None
    return scored.withColumn("held_out_auc", F.lit(auc).cast("double"))
