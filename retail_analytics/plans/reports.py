"""Named reports: each reads the raw tables of a location and returns one
DataFrame with a fixed, typed set of columns.

Every function takes ``(spark, location)``; ``location`` is a folder with
one Parquet dataset per raw table (or a catalog database). Parameters that
the reports fix (dates, thresholds) are module constants and keyword
arguments, never read from the clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from retail_analytics.functions import conform
from retail_analytics.operators import approx as AP
from retail_analytics.operators import baskets as B
from retail_analytics.operators import calendar as CAL
from retail_analytics.operators import currency as CUR
from retail_analytics.operators import customers as C
from retail_analytics.operators import forecast as FC
from retail_analytics.operators import journeys as J
from retail_analytics.operators import lines as L
from retail_analytics.operators import products as P
from retail_analytics.operators import quality as Q
from retail_analytics.operators import ranks as RK
from retail_analytics.operators import recommend as RC
from retail_analytics.operators import retention as RT
from retail_analytics.operators import sales as S
from retail_analytics.operators import value as V
from retail_analytics.schemas import RAW_TABLES
from retail_analytics.session import materialize
from retail_analytics.sources import load_tables, read_table

# Defaults of the retail analyses: the churn reports' as-of month, the
# demographics' reference day, the years of the fixed pivot and the range
# of the customer purchase summary by period.
AS_OF_MONTH = dt.date(2021, 2, 1)
AS_OF_DAY = dt.date(2021, 2, 28)
PIVOT_YEARS = [2016, 2017, 2018, 2019, 2020, 2021]
PERIOD = (dt.date(2020, 1, 1), dt.date(2020, 12, 31))
HISTORY_START = dt.date(2016, 4, 1)
LAST_FULL_MONTH = dt.date(2021, 1, 1)
CHURN_SCORE_MONTH = dt.date(2020, 12, 1)
VALUE_MONTH = dt.date(2020, 7, 1)
BACKTEST_MONTH = dt.date(2020, 8, 1)

# Output columns of each report, with their types.
SALES_LINES_COLUMNS = (
    "order_id bigint, line_item int, order_date date, customer_id bigint, store_id bigint, "
    "product_id bigint, quantity int, currency_code string, product_name string, category string, "
    "subcategory string, ymd date, unit_profit decimal(38,2), profit decimal(38,2), revenue decimal(38,2)")
MONTHLY_PROFIT_COLUMNS = "year int, month int, total_profit decimal(38,2)"
SALES_OVERVIEW_COLUMNS = (
    "ymd date, product_name string, country string, state string, category string, subcategory string, "
    "total_profit decimal(38,2), total_revenue decimal(38,2), total_orders bigint")
PRODUCT_MARGINS_COLUMNS = (
    "product_name string, margin double, total_profit decimal(38,2), total_revenue decimal(38,2), "
    "total_orders bigint")
GROWTH_COLUMNS = "month date, cumulative_profit decimal(38,2), growth_mom bigint"
MONTHLY_GROWTH_COLUMNS = "month date, total_profit decimal(38,2), growth_pct double"
YOY_COLUMNS = ("year int, month int, total_profit decimal(38,2), prior_year_profit decimal(38,2), "
               "yoy_pct double")
STORE_MONTHLY_COLUMNS = (
    "store_id bigint, ymd date, country string, state string, square_meters int, "
    "total_profit decimal(38,2), total_revenue decimal(38,2), total_quantity bigint, total_orders bigint")
ONLINE_SHARE_COLUMNS = ("ymd date, online_revenue decimal(38,2), store_revenue decimal(38,2), "
                        "online_share double")
CATEGORY_SHARE_COLUMNS = ("ymd date, category string, total_revenue decimal(38,2), "
                          "total_profit decimal(38,2), revenue_share double")
LEAD_TIME_COLUMNS = ("ymd date, channel string, num_lines bigint, avg_days double, max_days int, "
                     "num_inconsistent bigint")
BASKET_COLUMNS = "num_lines int, num_orders bigint, avg_units double, max_units bigint"


def _read(spark: SparkSession, location: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, location, n) for n in names]


def current_lines(spark: SparkSession, location: str) -> DataFrame:
    """Current version of every order line of a location."""
    return L.latest_lines(read_table(spark, location, "order_lines"))


def priced(spark: SparkSession, location: str) -> DataFrame:
    """Current order lines of a location joined to their products."""
    order_lines, products = _read(spark, location, "order_lines", "products")
    return L.sales_lines(order_lines, products)


def sales_lines(spark: SparkSession, location: str) -> DataFrame:
    """Every current order line with its product, month, profit and revenue."""
    return conform(priced(spark, location), SALES_LINES_COLUMNS)


def monthly_profit(spark: SparkSession, location: str) -> DataFrame:
    """Total profit per calendar year and month with sales."""
    return conform(S.monthly_profit(priced(spark, location)), MONTHLY_PROFIT_COLUMNS)


def sales_overview(spark: SparkSession, location: str) -> DataFrame:
    """The dashboard mart: profit, revenue and orders by month, product and
    store location."""
    products, stores = _read(spark, location, "products", "stores")
    return conform(S.sales_overview(current_lines(spark, location), products, stores), SALES_OVERVIEW_COLUMNS)


def product_margins(spark: SparkSession, location: str) -> DataFrame:
    """Margin, profit, revenue and orders per product name."""
    return conform(S.product_margins(priced(spark, location)), PRODUCT_MARGINS_COLUMNS)


def cumulative_profit_growth(spark: SparkSession, location: str) -> DataFrame:
    """Running monthly profit and its month-on-month growth."""
    return conform(S.cumulative_profit_growth(priced(spark, location)), GROWTH_COLUMNS)


def high_growth_months(spark: SparkSession, location: str, min_growth_pct: int = 10) -> DataFrame:
    """Months whose running profit grew by at least ``min_growth_pct`` percent."""
    return conform(S.high_growth_months(priced(spark, location), min_growth_pct), GROWTH_COLUMNS)


def monthly_profit_growth(spark: SparkSession, location: str) -> DataFrame:
    """Growth of each month's own profit over the previous month with sales."""
    return conform(S.monthly_profit_growth(priced(spark, location)), MONTHLY_GROWTH_COLUMNS)


def year_over_year_profit(spark: SparkSession, location: str) -> DataFrame:
    """Monthly profit against the same month a year earlier."""
    return conform(S.year_over_year_profit(priced(spark, location)), YOY_COLUMNS)


def store_monthly_sales(spark: SparkSession, location: str) -> DataFrame:
    """Profit, revenue, units and orders per store and month."""
    stores = read_table(spark, location, "stores")
    return conform(S.store_monthly_sales(priced(spark, location), stores), STORE_MONTHLY_COLUMNS)


def online_share_by_month(spark: SparkSession, location: str) -> DataFrame:
    """Online and in-store revenue per month with the online share."""
    return conform(S.online_share_by_month(priced(spark, location)), ONLINE_SHARE_COLUMNS)


def category_monthly_share(spark: SparkSession, location: str) -> DataFrame:
    """Revenue, profit and revenue share per category and month."""
    return conform(S.category_monthly_share(priced(spark, location)), CATEGORY_SHARE_COLUMNS)


def delivery_lead_times(spark: SparkSession, location: str) -> DataFrame:
    """Order-to-delivery days per order month and channel."""
    return conform(S.delivery_lead_times(current_lines(spark, location)), LEAD_TIME_COLUMNS)


def basket_size_distribution(spark: SparkSession, location: str) -> DataFrame:
    """Number of orders per basket size, with units per order."""
    return conform(S.basket_size_distribution(current_lines(spark, location)), BASKET_COLUMNS)


PAIRS_COLUMNS = ("subcategory_1 string, subcategory_2 string, num_appearances_together bigint, "
                 "rank_pair int")
TOP_PRODUCTS_COLUMNS = "category string, country string, product_name string, product_rank int"
LOCAL_PROFIT_COLUMNS = (
    "order_id bigint, line_item int, order_date date, customer_id bigint, store_id bigint, "
    "product_id bigint, quantity int, profit decimal(38,2), currency string, exchange_rate decimal(10,4), "
    "profit_local decimal(38,6)")
STORE_EFFICIENCY_COLUMNS = (
    "store_id bigint, country string, state string, square_meters int, "
    "total_profit_local_currency decimal(38,0), profit_per_square_meter decimal(38,0), rank_store int")
MONTHLY_LOCAL_COLUMNS = ("ymd date, currency string, total_profit_usd decimal(38,2), "
                         "total_profit_local decimal(38,6), num_lines bigint")
FX_GAPS_COLUMNS = "order_date date, currency string, num_lines bigint"
COUNTRY_LOCAL_COLUMNS = ("ymd date, country string, currency string, revenue_usd decimal(38,2), "
                         "revenue_local decimal(38,6), num_lines bigint")
DEMOGRAPHICS_COLUMNS = "age_group string, gender string, country string, state string, num_users bigint"
PURCHASE_SUMMARY_COLUMNS = (
    "customer_id bigint, name string, city string, state string, country string, total_orders bigint, "
    "total_quantity bigint, first_order_date date, last_delivery_date date")
AGE_BAND_COLUMNS = ("age_group string, gender string, num_buyers bigint, total_revenue decimal(38,2), "
                    "total_profit decimal(38,2)")
LIFETIME_COLUMNS = (
    "customer_id bigint, name string, country string, first_buy_date date, total_orders bigint, "
    "total_quantity bigint, total_revenue decimal(38,2), total_profit decimal(38,2), spend_rank bigint")
SPEND_RANKING_COLUMNS = "customer_id bigint, total_revenue decimal(38,2), order_num bigint, total_count bigint"
PERCENTILE_COLUMNS = "q1 decimal(38,2), q3 decimal(38,2)"
MAC_COLUMNS = "ymd date, num_unique_customers bigint"
FIRST_PURCHASE_COLUMNS = "customer_id bigint, first_buy_date date, reg_date date"
COHORT_COLUMNS = "reg_date date, ymd date, num_active_customers bigint, passed_month int"
RETENTION_COLUMNS = ("reg_date date, passed_month int, cohort_size bigint, num_active_customers bigint, "
                     "retention_rate double")
CUSTOMER_MONTHLY_COLUMNS = ("ymd date, customer_id bigint, total_profit decimal(38,2), "
                            "total_revenue decimal(38,2), total_quantity bigint")
NEW_RETURNING_COLUMNS = ("ymd date, new_revenue decimal(38,2), returning_revenue decimal(38,2), "
                         "new_customers bigint, returning_customers bigint")
ACTIVITY_COLUMNS = (
    "ymd date, customer_id bigint, total_profit decimal(38,2), total_quantity bigint, quantity bigint, "
    "bought_this_month_flag int, bought_1_month_flag int, bought_2_month_flag int, bought_3_month_flag int")
SEGMENTS_COLUMNS = "customer_id bigint, total_profit decimal(38,2), total_quantity bigint, customer_type string"
CHURN_COLUMNS = "customer_type string, total_profit decimal(38,2), num_customers bigint"
SEGMENT_SHARE_COLUMNS = ("customer_type string, num_customers bigint, total_revenue decimal(38,2), "
                         "revenue_share double")
SPEND_TIER_COLUMNS = "customer_type string, spend_tier string, num_customers bigint"
CHURN_HISTORY_COLUMNS = "as_of_month date, customer_type string, total_profit decimal(38,2), num_customers bigint"
TRANSITION_COLUMNS = "as_of_month date, from_type string, to_type string, num_customers bigint"
FORECAST_COLUMNS = "step int, customer_type string, projected_customers double"
STREAK_COLUMNS = ("customer_id bigint, active_months bigint, longest_streak int, current_streak int, "
                  "is_continuous boolean")
CALENDAR_COLUMNS = ("ymd date, day int, is_weekend boolean, month int, month_name string, week int, "
                    "weekday int, weekday_name string, year int")
CALENDAR_RANGE_COLUMNS = ("ymd date, year int, month int, day int, week int, weekday int, "
                          "month_name string, weekday_name string, is_weekend boolean")
PROFILE_COLUMNS = "table_name string, row_count bigint, min_date date, max_date date"
NULL_REPORT_COLUMNS = ("table_name string, column_name string, data_type string, row_count bigint, "
                       "null_count bigint")
KEY_REPORT_COLUMNS = ("table_name string, row_count bigint, distinct_keys bigint, repeated_keys bigint, "
                      "exact_repeat_rows bigint")
ORPHAN_COLUMNS = "reference string, ymd date, num_lines bigint, num_ids bigint"
LATE_COLUMNS = ("ingest_month date, num_rows bigint, num_late bigint, max_lag_days int, "
                "oldest_order_date date")
RESTATEMENT_COLUMNS = ("month date, report_month date, total_profit decimal(38,2), num_lines bigint, "
                       "restated_by decimal(38,2)")
RESTATED_COLUMNS = ("order_id bigint, line_item int, num_versions bigint, first_ingested_at timestamp, "
                    "last_ingested_at timestamp, first_quantity int, last_quantity int")
CODE_REPORT_COLUMNS = "currency_code string, normalized_code string, num_lines bigint, has_rates boolean"
PRICE_ANOMALY_COLUMNS = ("product_id bigint, product_name string, unit_cost_usd decimal(12,2), "
                         "unit_price_usd decimal(12,2), issue string, num_lines bigint, units bigint")
CUSTOMER_ANOMALY_COLUMNS = "customer_id bigint, issue string, value string"
LINE_COLUMNS = ("order_id bigint, line_item int, order_date date, delivery_date date, customer_id bigint, "
                "store_id bigint, product_id bigint, quantity int, currency_code string, ingested_at timestamp")
QUARANTINE_COLUMNS = LINE_COLUMNS + ", reason string"
APPROX_MAC_COLUMNS = "ymd date, approx_unique_customers bigint"
APPROX_OVERVIEW_COLUMNS = (
    "ymd date, product_name string, country string, state string, category string, subcategory string, "
    "total_profit decimal(38,2), total_revenue decimal(38,2), approx_orders bigint")
SAMPLE_COLUMNS = (
    "order_id bigint, line_item int, order_date date, customer_id bigint, store_id bigint, product_id bigint, "
    "quantity int, product_name string, category string, subcategory string, ymd date, "
    "profit decimal(38,2), revenue decimal(38,2)")
HEAVY_PRODUCT_COLUMNS = "product_id bigint, product_name string, approx_units bigint"
PROFIT_FORECAST_COLUMNS = ("category string, ymd date, horizon int, forecast_profit double, "
                           "lower_bound double, upper_bound double")
BACKTEST_COLUMNS = ("category string, month date, actual_profit decimal(38,2), last_year_profit decimal(38,2), "
                    "forecast_profit double, forecast_error double")
CHURN_SCORE_COLUMNS = "customer_id bigint, churn_probability double"
PROPENSITY_COLUMNS = "customer_id bigint, churn_probability double, held_out_auc double"

SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20_210_201


def subcategory_pairs_lines(spark: SparkSession, location: str) -> DataFrame:
    """Ordered subcategory pairs over pairs of lines of one order, ranked."""
    return conform(P.subcategory_pairs_lines(priced(spark, location)), PAIRS_COLUMNS)


def subcategory_pairs_orders(spark: SparkSession, location: str) -> DataFrame:
    """Unordered subcategory pairs by the number of orders holding both."""
    return conform(P.subcategory_pairs_orders(priced(spark, location)), PAIRS_COLUMNS)


def top_products_by_country(spark: SparkSession, location: str, k: int = 2) -> DataFrame:
    """The k most profitable products per customer country."""
    customers, products = _read(spark, location, "customers", "products")
    return conform(P.top_products_by_country(priced(spark, location), customers, products, k),
                   TOP_PRODUCTS_COLUMNS)


def _local_profit(spark, location, fx_on):
    rates = read_table(spark, location, "fx_rates")
    return conform(CUR.local_currency_profit(priced(spark, location), rates, fx_on), LOCAL_PROFIT_COLUMNS)


def local_currency_profit_date(spark: SparkSession, location: str) -> DataFrame:
    """Line profit converted at every rate of the order date (date-only match)."""
    return _local_profit(spark, location, "date")


def local_currency_profit_date_currency(spark: SparkSession, location: str) -> DataFrame:
    """Line profit converted at the order date's rate of the line's currency."""
    return _local_profit(spark, location, "date_currency")


def _store_efficiency(spark, location, fx_on, n=10):
    stores, rates = _read(spark, location, "stores", "fx_rates")
    return conform(CUR.store_efficiency(priced(spark, location), stores, rates, fx_on, n),
                   STORE_EFFICIENCY_COLUMNS)


def store_efficiency_date(spark: SparkSession, location: str) -> DataFrame:
    """Top ten stores by converted profit per square metre (date-only match)."""
    return _store_efficiency(spark, location, "date")


def store_efficiency_date_currency(spark: SparkSession, location: str) -> DataFrame:
    """Top ten stores by converted profit per square metre (date and currency)."""
    return _store_efficiency(spark, location, "date_currency")


def _top_local(spark, location, fx_on, k=2):
    customers, products, rates = _read(spark, location, "customers", "products", "fx_rates")
    return conform(CUR.top_products_local_currency(priced(spark, location), customers, products, rates, fx_on, k),
                   TOP_PRODUCTS_COLUMNS)


def top_products_local_currency_date(spark: SparkSession, location: str) -> DataFrame:
    """Top products per country over lines matched to rates on date only."""
    return _top_local(spark, location, "date")


def top_products_local_currency_date_currency(spark: SparkSession, location: str) -> DataFrame:
    """Top products per country by profit converted at each line's own rate."""
    return _top_local(spark, location, "date_currency")


def monthly_profit_local_currency(spark: SparkSession, location: str) -> DataFrame:
    """Monthly profit per paying currency, in USD and converted."""
    rates = read_table(spark, location, "fx_rates")
    return conform(CUR.monthly_profit_local_currency(priced(spark, location), rates), MONTHLY_LOCAL_COLUMNS)


def fx_rate_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Order dates and currencies in use that have no exchange rate."""
    rates = read_table(spark, location, "fx_rates")
    return conform(CUR.fx_rate_gaps(current_lines(spark, location), rates), FX_GAPS_COLUMNS)


def country_monthly_revenue_local(spark: SparkSession, location: str) -> DataFrame:
    """Monthly revenue per customer country and paying currency."""
    customers, rates = _read(spark, location, "customers", "fx_rates")
    return conform(CUR.country_monthly_revenue_local(priced(spark, location), customers, rates),
                   COUNTRY_LOCAL_COLUMNS)


def customer_demographics(spark: SparkSession, location: str, as_of=AS_OF_DAY) -> DataFrame:
    """Customers by age band, gender, country and state."""
    return conform(C.customer_demographics(read_table(spark, location, "customers"), as_of), DEMOGRAPHICS_COLUMNS)


def customer_purchase_summary(spark: SparkSession, location: str) -> DataFrame:
    """Orders, units, first order and last delivery per buying customer."""
    customers = read_table(spark, location, "customers")
    return conform(C.customer_purchase_summary(current_lines(spark, location), customers),
                   PURCHASE_SUMMARY_COLUMNS)


def customer_purchase_summary_period(spark: SparkSession, location: str, start=PERIOD[0],
                                     end=PERIOD[1]) -> DataFrame:
    """The purchase summary over orders placed in a date range."""
    customers = read_table(spark, location, "customers")
    return conform(C.customer_purchase_summary(current_lines(spark, location), customers, start, end),
                   PURCHASE_SUMMARY_COLUMNS)


def age_band_revenue(spark: SparkSession, location: str, as_of=AS_OF_DAY) -> DataFrame:
    """Lifetime revenue, profit and buyers per age band and gender."""
    customers = read_table(spark, location, "customers")
    return conform(C.age_band_revenue(priced(spark, location), customers, as_of), AGE_BAND_COLUMNS)


def customer_lifetime_summary(spark: SparkSession, location: str) -> DataFrame:
    """One profile row per buying customer with the spend position."""
    customers, products = _read(spark, location, "customers", "products")
    return conform(C.customer_lifetime_summary(current_lines(spark, location), products, customers),
                   LIFETIME_COLUMNS)


def customer_spend_ranking(spark: SparkSession, location: str) -> DataFrame:
    """Lifetime revenue per customer with its exact position and the count."""
    return conform(C.customer_spend_ranking(priced(spark, location)), SPEND_RANKING_COLUMNS)


def spend_percentiles(spark: SparkSession, location: str, lower=0.01, upper=0.99) -> DataFrame:
    """Lifetime revenue at two floor-rule percentile positions."""
    return conform(C.spend_percentiles(priced(spark, location), lower, upper), PERCENTILE_COLUMNS)


def orders_by_year(spark: SparkSession, location: str, years=None) -> DataFrame:
    """Distinct orders per customer country, one column per given year."""
    customers = read_table(spark, location, "customers")
    years = list(years or PIVOT_YEARS)
    out = S.orders_by_year(current_lines(spark, location), customers, years)
    return conform(out, "country string, " + ", ".join(f"num_orders_{y} bigint" for y in years))


def orders_by_year_dynamic(spark: SparkSession, location: str) -> DataFrame:
    """Distinct orders per customer country, one column per year found."""
    out = S.orders_by_every_year(current_lines(spark, location), read_table(spark, location, "customers"))
    return conform(out, "country string" + "".join(f", {c} bigint" for c in out.columns[1:]))


def monthly_active_customers(spark: SparkSession, location: str) -> DataFrame:
    """Distinct known buying customers per month."""
    customers = read_table(spark, location, "customers")
    return conform(RT.monthly_active_customers(current_lines(spark, location), customers), MAC_COLUMNS)


def first_purchases(spark: SparkSession, location: str) -> DataFrame:
    """First order date and cohort month per customer id on the lines."""
    return conform(RT.first_purchases(current_lines(spark, location)), FIRST_PURCHASE_COLUMNS)


def cohort_analysis(spark: SparkSession, location: str) -> DataFrame:
    """Active customers by cohort month and activity month."""
    customers = read_table(spark, location, "customers")
    return conform(RT.cohort_analysis(current_lines(spark, location), customers), COHORT_COLUMNS)


def cohort_retention_rates(spark: SparkSession, location: str) -> DataFrame:
    """Share of each cohort active in each later month."""
    customers = read_table(spark, location, "customers")
    return conform(RT.cohort_retention_rates(current_lines(spark, location), customers), RETENTION_COLUMNS)


def customer_monthly_sales(spark: SparkSession, location: str) -> DataFrame:
    """Profit, revenue and units per customer and month."""
    return conform(RT.customer_monthly_sales(priced(spark, location)), CUSTOMER_MONTHLY_COLUMNS)


def new_vs_returning_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Monthly revenue of first-month customers against returning ones."""
    lines = current_lines(spark, location)
    products = read_table(spark, location, "products")
    return conform(RT.new_vs_returning_revenue(lines, L.priced_lines(lines, products)), NEW_RETURNING_COLUMNS)


def customer_activity(spark: SparkSession, location: str, as_of_month=AS_OF_MONTH) -> DataFrame:
    """Gap-filled four-month activity grid of every customer."""
    customers = read_table(spark, location, "customers")
    return conform(RT.customer_activity(priced(spark, location), customers, as_of_month), ACTIVITY_COLUMNS)


def _segments(spark, location, as_of_month):
    customers, products = _read(spark, location, "customers", "products")
    lines = current_lines(spark, location)
    sales = L.priced_lines(lines, products)
    return RT.customer_segments(lines, sales, customers, as_of_month), sales


def customer_segments(spark: SparkSession, location: str, as_of_month=AS_OF_MONTH) -> DataFrame:
    """Lifecycle label of every known customer at the as-of month."""
    return conform(_segments(spark, location, as_of_month)[0], SEGMENTS_COLUMNS)


def churn_analysis(spark: SparkSession, location: str, as_of_month=AS_OF_MONTH) -> DataFrame:
    """Window profit and customers per lifecycle segment."""
    return conform(RT.churn_analysis(_segments(spark, location, as_of_month)[0]), CHURN_COLUMNS)


def segment_revenue_share(spark: SparkSession, location: str, as_of_month=AS_OF_MONTH) -> DataFrame:
    """Customers, window revenue and revenue share per segment."""
    return conform(RT.segment_revenue_share(_segments(spark, location, as_of_month)[0]), SEGMENT_SHARE_COLUMNS)


def segment_spend_tiers(spark: SparkSession, location: str, as_of_month=AS_OF_MONTH) -> DataFrame:
    """Segments crossed with lifetime spend tiers cut at the 1st and 99th
    spend percentiles (computed first; two values reach the driver)."""
    segments, sales = _segments(spark, location, as_of_month)
    lifetime = materialize(C.customer_revenue(sales))  # one row a customer, used twice
    bounds = C.spend_percentiles(lifetime.withColumnRenamed("total_revenue", "revenue")).first()
    return conform(RT.segment_spend_tiers(segments, lifetime, bounds["q1"], bounds["q3"]), SPEND_TIER_COLUMNS)


def _history(spark, location, fn, start, end):
    customers, products = _read(spark, location, "customers", "products")
    return fn(current_lines(spark, location), products, customers, start, end)


def churn_segments_by_month(spark: SparkSession, location: str, start=HISTORY_START,
                            end=AS_OF_MONTH) -> DataFrame:
    """Point-in-time segment sizes and profit for every month in a range."""
    return conform(_history(spark, location, RT.churn_segments_by_month, start, end), CHURN_HISTORY_COLUMNS)


def segment_transitions(spark: SparkSession, location: str, start=HISTORY_START, end=AS_OF_MONTH) -> DataFrame:
    """Customers moving between segments from one month to the next."""
    return conform(_history(spark, location, RT.segment_transitions, start, end), TRANSITION_COLUMNS)


def segment_forecast(spark: SparkSession, location: str, as_of_month=AS_OF_MONTH) -> DataFrame:
    """Segment sizes projected six months ahead from the latest transitions."""
    prev = (as_of_month.replace(day=1) - dt.timedelta(days=1)).replace(day=1)
    transitions = _history(spark, location, RT.segment_transitions, prev, as_of_month)
    return conform(FC.segment_forecast(transitions, as_of_month), FORECAST_COLUMNS)


def customer_purchase_streaks(spark: SparkSession, location: str, as_of_month=AS_OF_MONTH) -> DataFrame:
    """Longest and current runs of consecutive buying months per customer."""
    customers = read_table(spark, location, "customers")
    return conform(RT.customer_purchase_streaks(priced(spark, location), customers, as_of_month), STREAK_COLUMNS)


def calendar_from_sales(spark: SparkSession, location: str) -> DataFrame:
    """Daily calendar from the first to the last order date."""
    return conform(CAL.calendar_from_sales(current_lines(spark, location)), CALENDAR_COLUMNS)


def _raw(spark, location, declared=True):
    return {name: read_table(spark, location, name, declared) for name in RAW_TABLES}


def table_profile(spark: SparkSession, location: str) -> DataFrame:
    """Row count and date range of each raw table."""
    return conform(Q.table_profile(_raw(spark, location)), PROFILE_COLUMNS)


def raw_null_report(spark: SparkSession, location: str) -> DataFrame:
    """Rows and nulls per column of each raw table; fails on a schema mismatch."""
    from retail_analytics.sources import validate_schema
    tables = {name: validate_schema(df, name) for name, df in _raw(spark, location, declared=False).items()}
    return conform(Q.raw_null_report(tables), NULL_REPORT_COLUMNS)


def key_uniqueness_report(spark: SparkSession, location: str) -> DataFrame:
    """Natural key checks of each raw table."""
    return conform(Q.key_uniqueness_report(_raw(spark, location)), KEY_REPORT_COLUMNS)


def orphan_reference_report(spark: SparkSession, location: str) -> DataFrame:
    """Lines referring to missing customers, products or stores."""
    customers, products, stores = _read(spark, location, "customers", "products", "stores")
    return conform(Q.orphan_reference_report(current_lines(spark, location), customers, products, stores),
                   ORPHAN_COLUMNS)


def late_arrivals_report(spark: SparkSession, location: str) -> DataFrame:
    """Late-arriving rows per ingestion month."""
    return conform(Q.late_arrivals_report(read_table(spark, location, "order_lines")), LATE_COLUMNS)


def restated_lines_report(spark: SparkSession, location: str) -> DataFrame:
    """Lines exported in several versions, with first and last quantity."""
    return conform(Q.restated_lines_report(read_table(spark, location, "order_lines")), RESTATED_COLUMNS)


def profit_restatement_report(spark: SparkSession, location: str) -> DataFrame:
    """Profit of closed months as known at each later month's end."""
    return conform(Q.profit_restatement_report(*_read(spark, location, "order_lines", "products")), RESTATEMENT_COLUMNS)


def currency_code_report(spark: SparkSession, location: str) -> DataFrame:
    """Stored currency codes, their normal form and rate coverage."""
    rates = read_table(spark, location, "fx_rates")
    return conform(Q.currency_code_report(current_lines(spark, location), rates), CODE_REPORT_COLUMNS)


def product_price_anomalies(spark: SparkSession, location: str) -> DataFrame:
    """Zero-priced, below-cost and name-sharing products with their sales."""
    products = read_table(spark, location, "products")
    return conform(Q.product_price_anomalies(products, current_lines(spark, location)), PRICE_ANOMALY_COLUMNS)


def customer_record_anomalies(spark: SparkSession, location: str, as_of=AS_OF_DAY) -> DataFrame:
    """Customer records with missing or odd values."""
    return conform(Q.customer_record_anomalies(read_table(spark, location, "customers"), as_of),
                   CUSTOMER_ANOMALY_COLUMNS)


def _rejections(spark, location):
    customers, products, stores = _read(spark, location, "customers", "products", "stores")
    return Q.line_rejections(current_lines(spark, location), customers, products, stores)


def quarantine_order_lines(spark: SparkSession, location: str) -> DataFrame:
    """Current line versions that break a validation rule, with the rule."""
    return conform(Q.quarantined_lines(_rejections(spark, location)), QUARANTINE_COLUMNS)


def clean_order_lines(spark: SparkSession, location: str) -> DataFrame:
    """Current line versions that pass validation, codes normalised."""
    return conform(Q.clean_lines(_rejections(spark, location)), LINE_COLUMNS)


def approx_monthly_active_customers(spark: SparkSession, location: str) -> DataFrame:
    """Estimated distinct buying customers per month."""
    customers = read_table(spark, location, "customers")
    return conform(AP.approx_monthly_active_customers(current_lines(spark, location), customers),
                   APPROX_MAC_COLUMNS)


def approx_spend_percentiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimated 1st and 99th percentile of lifetime revenue."""
    return conform(AP.approx_spend_percentiles(priced(spark, location)), PERCENTILE_COLUMNS)


def approx_sales_overview_orders(spark: SparkSession, location: str) -> DataFrame:
    """The dashboard mart with estimated distinct orders."""
    stores = read_table(spark, location, "stores")
    return conform(AP.approx_sales_overview(priced(spark, location), stores), APPROX_OVERVIEW_COLUMNS)


def sampled_sales_lines(spark: SparkSession, location: str, fraction: float = SAMPLE_FRACTION,
                        seed: int = SAMPLE_SEED) -> DataFrame:
    """A reproducible Bernoulli sample of priced lines; the sample filter runs
    on the raw rows, before the latest-version step."""
    order_lines, products = _read(spark, location, "order_lines", "products")
    sample = order_lines.where(AP.line_sample_filter(fraction, seed))
    return conform(L.sales_lines(sample, products), SAMPLE_COLUMNS)


def approx_top_products_by_units(spark: SparkSession, location: str) -> DataFrame:
    """Products selling at least one percent of all units."""
    products = read_table(spark, location, "products")
    return conform(AP.approx_top_products_by_units(current_lines(spark, location), products),
                   HEAVY_PRODUCT_COLUMNS)


def monthly_profit_forecast(spark: SparkSession, location: str) -> DataFrame:
    """Seasonal six-month profit forecast per category with intervals."""
    return conform(FC.monthly_profit_forecast(priced(spark, location)), PROFIT_FORECAST_COLUMNS)


def monthly_profit_forecast_backtest(spark: SparkSession, location: str, first_month=BACKTEST_MONTH) -> DataFrame:
    """Errors of the profit forecast on six held-out months, beside last year's profit."""
    return conform(FC.profit_forecast_backtest(priced(spark, location), first_month), BACKTEST_COLUMNS)


def customer_churn_scores(spark: SparkSession, location: str, as_of_month=CHURN_SCORE_MONTH) -> DataFrame:
    """Chance of being churned next month per customer who has ordered by then."""
    products, customers = _read(spark, location, "products", "customers")
    return conform(FC.churn_scores(current_lines(spark, location), products, customers, as_of_month), CHURN_SCORE_COLUMNS)


def churn_propensity_model(spark: SparkSession, location: str, as_of_month=LAST_FULL_MONTH) -> DataFrame:
    """Chance of being churned next month per current customer, with the
    model's quality on a held-out month."""
    products, customers = _read(spark, location, "products", "customers")
    scores = FC.churn_scores(current_lines(spark, location), products, customers, as_of_month, held_out=True)
    return conform(scores, PROPENSITY_COLUMNS)


RULE_COLUMNS = ("antecedent string, consequent bigint, num_orders bigint, support double, confidence double, "
                "lift double")
SEQUENCE_COLUMNS = "sequence string, num_steps int, num_customers bigint, support double, continuation double"
WAIT_COLUMNS = "purchase_number int, days int, num_waiting bigint, num_returned bigint, share_waiting double"
RANK_ACTIVITY_COLUMNS = ("month date, spend_rank string, gender string, country string, num_customers bigint, "
                         "num_active bigint, active_rate double, num_rank_ups bigint")
LAST_RATE_COLUMNS = ("order_id bigint, line_item int, order_date date, currency string, profit decimal(38,2), "
                     "rate_date date, exchange_rate decimal(10,4), profit_local decimal(38,6)")


def product_association_rules(spark: SparkSession, location: str, min_support: float = 0.00005) -> DataFrame:
    """Which products, alone or together, make another one in the same order more likely."""
    return conform(B.association_rules(priced(spark, location), min_support), RULE_COLUMNS)


def purchase_sequences(spark: SparkSession, location: str, min_share: float = 0.05) -> DataFrame:
    """Product subcategories that customers buy one after another."""
    return conform(J.purchase_sequences(priced(spark, location), min_share), SEQUENCE_COLUMNS)


def time_to_next_purchase(spark: SparkSession, location: str) -> DataFrame:
    """How long customers wait before they buy again after each purchase."""
    return conform(J.time_to_next_purchase(current_lines(spark, location)), WAIT_COLUMNS)


def rank_activity_report(spark: SparkSession, location: str) -> DataFrame:
    """Customers, buyers and rises in spend rank per month, rank, gender and country."""
    products, customers = _read(spark, location, "products", "customers")
    return conform(RK.rank_activity(current_lines(spark, location), products, customers), RANK_ACTIVITY_COLUMNS)


def profit_last_known_rate(spark: SparkSession, location: str) -> DataFrame:
    """Line profit converted at the last exchange rate known on the order date."""
    order_lines, rates = _read(spark, location, "order_lines", "fx_rates")
    last_day = order_lines.agg(F.max("order_date")).first()[0]
    return conform(CUR.profit_last_known_rate(priced(spark, location), rates, last_day), LAST_RATE_COLUMNS)


RECOMMENDATION_COLUMNS = "customer_id bigint, product_rank int, product_id bigint, score double"


def product_recommendations(spark: SparkSession, location: str, k: int = 10) -> DataFrame:
    """Ten products for each customer that they haven't bought, but buyers of the same products have."""
    return conform(RC.recommend_products(priced(spark, location), k), RECOMMENDATION_COLUMNS)


VALUE_COLUMNS = "customer_id bigint, expected_revenue double"


def customer_value_forecast(spark: SparkSession, location: str, as_of_month: dt.date = VALUE_MONTH) -> DataFrame:
    """The revenue that each customer is expected to bring in the six months after ``as_of_month``."""
    products, customers = _read(spark, location, "products", "customers")
    return conform(V.customer_value(current_lines(spark, location), products, customers, as_of_month), VALUE_COLUMNS)
