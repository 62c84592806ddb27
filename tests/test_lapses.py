"""Customers who stopped ordering are reported once, whatever arrives when."""

from __future__ import annotations

import tempfile

from retail_analytics.schemas import ORDER_LINES
from retail_analytics.streaming import lapses
from tests.test_streaming import _row

# Made-up lines in order of arrival: (order, day, time of export, customer).
ARRIVALS = [
    [_row(1, "2020-01-31", "2020-02-01", 1), _row(2, "2020-02-10", "2020-02-11", 2), _row(3, "2020-01-05", "2020-02-11", 3)],
    [_row(4, "2020-05-01", "2020-05-02", 4)],  # customers 1 and 3 have lapsed by now, on the last days of April and on 5 April
    [_row(5, "2020-03-01", "2020-05-03", 3), _row(6, "2020-05-20", "2020-05-21", 1)],  # a late line undoes 3's lapse; 1 comes back
    [_row(4, "2020-05-01", "2020-06-01", 5), _row(7, "2020-09-01", "2020-09-02", 6)],  # order 4 was customer 5's
]
EXPECTED = {(1, "2020-01-31", "2020-04-30", "2020-05-20"), (1, "2020-05-20", "2020-08-20", None), (2, "2020-02-10", "2020-05-10", None),
            (3, "2020-03-01", "2020-06-01", None), (5, "2020-05-01", "2020-08-01", None)}


def test_alerts_come_once_over_restarts_and_late_lines(spark):
    source, root = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    alerts = []
    for rows in ARRIVALS:
        spark.createDataFrame(rows, ORDER_LINES).coalesce(1).write.mode("append").parquet(source)
        found = lapses.stream_lapsed_customers(spark, "", root, source=source)
        given = {(r.customer_id, str(r.last_order_date)) for r in spark.read.parquet(f"{root}/lapse_alerts").collect()}
        alerts.append(given)
    assert {(r.customer_id, str(r.last_order_date), str(r.lapse_date), r.return_date and str(r.return_date)) for r in found.collect()} == EXPECTED
    assert alerts[0] == set()
    assert alerts[1] == {(1, "2020-01-31"), (3, "2020-01-05")}
    assert alerts[2] == alerts[1] | {(2, "2020-02-10")}
    assert alerts[3] == {(c, d) for c, d, _, _ in EXPECTED} | {(3, "2020-01-05")}
    assert spark.read.parquet(f"{root}/lapse_alerts").count() == len(alerts[3])
    again = lapses.stream_lapsed_customers(spark, "", root, source=source)
    assert again.count() == len(EXPECTED) and spark.read.parquet(f"{root}/lapse_alerts").count() == len(alerts[3])
