"""CSV exports: header checks, nulls, blanks, quoting and line ends."""

from __future__ import annotations

import os
import tempfile

import pytest

from retail_analytics.sources import read_retail_csv, write_retail_csv


def _write(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="run-")
    path = os.path.join(folder, "stores.csv")
    with open(path, "wb") as fh:
        fh.write(text.encode("utf-8"))
    return path


def test_reads_export_format(spark):
    # Made-up store rows in the export's layout: CRLF, accents, a quoted
    # comma, a trailing blank and an empty area on the last line without a
    # final newline.
    text = ("StoreKey,Country,State,Square Meters,Open Date\r\n"
            "1,Österreich,\"Wien, Stadt\",245,2008-01-01\r\n"
            "2,France,Paris ,0,2010-05-07\r\n"
            "0,Online,Online,,2009-12-23")
    rows = {r.store_id: r for r in read_retail_csv(spark, _write(text), "stores").collect()}
    assert rows[1].country == "Österreich" and rows[1].state == "Wien, Stadt"
    assert rows[2].state == "Paris " and rows[2].square_meters == 0
    assert rows[0].square_meters is None and rows[0].open_date.isoformat() == "2009-12-23"


def test_rejects_wrong_header(spark):
    text = "StoreKey,Country,Region,Square Meters,Open Date\r\n1,A,B,1,2008-01-01"
    with pytest.raises(Exception):
        read_retail_csv(spark, _write(text), "stores").collect()


def test_round_trip(spark, small_location):
    df = spark.read.parquet(f"{small_location}/customers.parquet")
    folder = os.path.join(tempfile.mkdtemp(prefix="run-"), "customers")
    write_retail_csv(df, folder, "customers")
    back = read_retail_csv(spark, folder, "customers")
    assert back.schema == df.schema
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
