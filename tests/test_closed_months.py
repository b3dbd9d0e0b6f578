"""Restated months over a few made-up transaction lines with answers worked out by hand."""

import datetime as dt

from martforge.operators import online_feed

JAN, FEB = dt.date(2024, 1, 20), dt.date(2024, 2, 10)


def test_late_and_corrected_transactions_are_told_apart(spark):
    rows = [
        ("x/OL_20240121.psv", 2, 1, JAN, 1000, "EUR"),
        ("x/OL_20240205.psv", 2, 2, JAN, 500, "EUR"),  # on the closing day
        ("x/OL_20240206.psv", 2, 3, JAN, 70, "EUR"),  # late
        ("x/OL_20240206.psv", 3, 1, JAN, 900, "EUR"),  # a correction after the close
        ("x/OL_20240121.psv", 3, 4, JAN, 40, None),
        ("x/OL_20240301.psv", 2, 4, FEB, 40, None),  # moved to another month
        ("x/OL_20240301.psv", 2, 4, FEB, 40, None),  # sent again
        ("x/OL.psv", 2, 5, JAN, 8, "GBP"),  # no date in the name
    ]
    lines = spark.createDataFrame(
        [(file, no, None, txn, None, day, cents, currency, None) for file, no, txn, day, cents, currency in rows],
        "file_name string, line_no int, reason string, txn_id long, consumer_id long, txn_date date, amount_cents long, "
        "currency string, line string",
    )
    got = {tuple(r) for r in online_feed.restate_closed_months(lines).collect()}
    jan, feb = JAN.replace(day=1), FEB.replace(day=1)
    assert got == {
        (jan, "EUR", 1500, 1, 70, -100, 1470), (jan, None, 40, 0, 0, -40, 0), (feb, None, 40, 0, 0, 0, 40),
        (jan, "GBP", 0, 1, 8, 0, 8),
    }
