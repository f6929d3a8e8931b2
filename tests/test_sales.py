"""Demand forecasts and the replaceable clean table, on small invented rows."""

import datetime as dt
from tablewash.operators.sales import forecast_demand, products_bought_together


def test_forecast_weighs_recent_weeks_more(spark):
    monday = dt.date(2023, 1, 2)
    day = lambda week: str(monday + dt.timedelta(weeks=week, days=week % 7))
    # Made-up sales over 40 whole weeks: steady, growing at the end, every other week, and only in the week that isn't over.
    sales = [("steady", day(w), 7) for w in range(40)] + [("late", day(w), 10 if w >= 30 else 1) for w in range(40)]
    sales += [("gaps", day(w), 4) for w in range(1, 40, 2)] + [("new", day(40), 99), ("steady", day(40), 99)]
    found = forecast_demand(spark.createDataFrame(sales, "product string, order_date string, quantity int"), weeks=2).collect()
    units = {r.product: (r.units, r.spread) for r in found}
    assert units["steady"] == (7.0, 0.0) and 5.5 < units["late"][0] < 10 and 1.9 < units["gaps"][0] < 2.2 and "new" not in units
    assert {r.week for r in found} == {monday + dt.timedelta(weeks=41), monday + dt.timedelta(weeks=42)}
    plain = sum((10 if w >= 30 else 1) * 0.5 ** ((39 - w) / 8) for w in range(40)) / sum(0.5 ** (k / 8) for k in range(40))
    assert abs(units["late"][0] - plain) < 0.006


def test_forecast_and_pairs_of_nothing(spark):
    none = spark.createDataFrame([], "order_id string, product string, order_date string, quantity int")
    assert forecast_demand(none).count() == 0 and products_bought_together(none).count() == 0
