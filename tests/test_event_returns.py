"""Returns after strong divergence weeks, on made-up prices."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.compare import plan_of
from tonefield.operators.saydo import divergence_events_car


def test_events_are_worked_out_once_for_all_horizons(spark):
    start = dt.date(2024, 1, 2)
    prices = spark.createDataFrame([(ticker, start + dt.timedelta(days=i), 100.0 + step * i) for ticker, step in (("A", 2), ("B", 0)) for i in range(12)],
                                   "ticker string, trade_date date, close double")
    weeks = spark.range(1, 3).selectExpr("id AS cik", "DATE'2024-01-02' AS week_start", "IF(id = 1, 3.0D, 1.0D) AS divergence")
    companies = spark.createDataFrame([("A", 1), ("B", 2)], "ticker string, cik long")
    found = divergence_events_car(weeks, companies, prices, horizons=(1, 2, 20))
    assert "Range" not in plan_of(found)
    (row,) = found.collect()
    assert (row.cik, row.ret_20, row.car_20) == (1, None, None)
    assert (row.ret_1, row.car_1) == pytest.approx((2 / 114, 1 / 114))
    assert (row.ret_2, row.car_2) == pytest.approx((4 / 114, 2 / 114))
