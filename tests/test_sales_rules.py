"""The sales report's matching rules on hand-built histories, and its arithmetic on the sample report."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tidemark.operators import sales
from tidemark.sources.tables import PRODUCT_CATALOG, PRODUCT_NAMES, TRANSACTIONS

D = dt.date.fromisoformat
LOADED = dt.datetime(2024, 1, 1)


def tx(order_id, email, kind, items, day):
    n = None if items is None else len(items)
    return (order_id, email, kind, items, n, 10.0, f"{day} 10:00:00", D(day), LOADED)


# One product (p1) at price 10.0; each history exercises one matching rule.
EDGE_ROWS = [
    tx(1, "a", "purchase", ["p1", "p1"], "2020-03-05"),
    tx(2, "b", "purchase", ["p1"], "2020-03-10"),
    tx(3, "b", "purchase", ["p1"], "2020-04-02"),
    tx(4, "b", "return", ["p1"], "2020-05-01"),
    tx(5, "c", "return", ["p1", "p1"], "2020-05-07"),
    tx(6, "d", "purchase", ["p1"], "2020-02-29"),
    tx(7, "d", "return", ["p1"], "2020-05-20"),
    tx(8, "e", "return", ["p1"], "2020-06-01"),
    tx(9, "e", "purchase", ["p1"], "2020-06-15"),
    tx(10, "f", "purchase", ["p1"], "2020-08-03"),
    tx(11, "f", "return", ["p1"], "2020-08-03"),
    tx(12, None, "purchase", ["p1"], "2020-09-01"),
    tx(13, None, "return", ["p1"], "2020-09-02"),
    tx(14, "g", "exchange", ["p1"], "2020-10-01"),
    tx(15, "h", "purchase", ["p1"], "2023-03-31"),
    tx(16, "h", "purchase", ["p1"], "2023-04-01"),
    # An empty basket, a NULL basket and another product change nothing.
    tx(17, "i", "purchase", [], "2020-03-06"),
    tx(18, "i", "purchase", None, "2020-03-06"),
    tx(19, "a", "return", ["p2"], "2020-03-07"),
]

EXPECTED = [
    (2020, 3, 2, 20.0, None),
    (2020, 4, 0, 0.0, "-200.0"),
    (2020, 5, -2, -20.0, "200.0"),
    (2020, 6, -1, -10.0, "-67.0"),
    (2020, 8, 0, 0.0, "-200.0"),
    (2020, 9, 0, 0.0, None),
    (2023, 3, 1, 10.0, "200.0"),
]


@pytest.fixture()
def edge(spark):
    transactions = spark.createDataFrame(EDGE_ROWS, TRANSACTIONS)
    names = spark.createDataFrame([("p1", "Mug"), ("p2", "Cap")], PRODUCT_NAMES)
    catalog = spark.createDataFrame(
        [("p1", 10.0, "USD", D("2020-01-01")), ("p1", None, "USD", D("2024-01-01")), ("p2", 4.0, "USD", D("2020-01-01"))],
        PRODUCT_CATALOG,
    )
    return transactions, names, catalog


def test_edge_case_report(edge):
    report = sales.mom_sales_report(*edge, "Mug", "2020-03-01", "2023-03-31")
    rows = [tuple(r) for r in report.orderBy("transaction_year", "transaction_month").collect()]
    assert rows == EXPECTED


def test_unknown_name_gives_empty_report(edge):
    report = sales.mom_sales_report(*edge, "mug", "2020-03-01", "2023-03-31")
    assert report.count() == 0
    assert report.columns == ["transaction_year", "transaction_month", "total_items_sold", "total_sale",
                              "percentage_difference"]


def test_all_products_equals_one_at_a_time(edge):
    transactions, names, catalog = edge
    together = sales.mom_sales_report_all_products(transactions, names, catalog, "2020-03-01", "2023-03-31")
    for name in ("Mug", "Cap"):
        alone = sales.mom_sales_report(transactions, names, catalog, name, "2020-03-01", "2023-03-31")
        mine = together.where(F.col("product_name") == name).drop("product_name", "product_id")
        assert sorted(map(tuple, mine.collect()), key=str) == sorted(map(tuple, alone.collect()), key=str)


def test_window_form_equals_per_unit_ledger_on_random_histories(spark):
    rng = random.Random(7)
    emails = ["a", "b", "c", None]
    rows = []
    for i in range(400):
        day = D("2020-03-01") + dt.timedelta(days=rng.randrange(120))
        basket = [rng.choice(["p1", "p2", "p3"]) for _ in range(rng.randrange(1, 4))]
        rows.append(tx(i, rng.choice(emails), rng.choice(["purchase", "return"]), basket, day.isoformat()))
    units = sales.sale_units(spark.createDataFrame(rows, TRANSACTIONS), "2020-03-01", "2020-06-30")
    by_window = sales.monthly_net_units(sales.ledger_entries(units))
    by_units = sales.monthly_net_units(sales.signed_unit_ledger(units))
    assert sorted(map(tuple, by_window.collect()), key=str) == sorted(map(tuple, by_units.collect()), key=str)


# Net units of the 37 months of the published sample report (March 2020 to
# March 2023), priced at 17.68 per unit.
SAMPLE_UNITS = [9, 6, 15, 13, 7, 6, 5, 17, 7, 14,
                7, 8, 10, 9, 11, 14, 11, 15, 13, 13, 15, 12,
                11, 9, 9, 11, 16, 12, 13, 6, 6, 8, 11, 12,
                8, 9, 7]


def test_sample_report_arithmetic(spark):
    months = [(2020 + (2 + i) // 12, (2 + i) % 12 + 1) for i in range(len(SAMPLE_UNITS))]
    monthly = spark.createDataFrame(
        [("p", y, m, n, 17.68) for (y, m), n in zip(months, SAMPLE_UNITS)],
        "product_id string, transaction_year int, transaction_month int, total_items_sold bigint, price double",
    )
    out = {
        (r.transaction_year, r.transaction_month): r
        for r in sales.with_month_over_month(monthly, ["product_id"]).collect()
    }
    assert sum(SAMPLE_UNITS) == 385
    assert out[(2020, 3)].percentage_difference is None
    assert out[(2020, 4)].percentage_difference == "-40.0"
    assert out[(2020, 6)].percentage_difference == "-14.000000000000002"
    assert out[(2020, 10)].percentage_difference == "109.00000000000001"
    assert out[(2021, 10)].percentage_difference == "0.0"
    assert out[(2022, 6)].percentage_difference == "-28.999999999999996"
    assert all(r.total_sale == round(r.total_items_sold * 17.68, 2) for r in out.values())


def test_report_plan_has_no_python_or_cartesian_step(spark):
    from oracle import data_dir
    from tidemark.plans.sales import mom_sales_report

    plan = mom_sales_report(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert plan.count("FileScan parquet") == 2
