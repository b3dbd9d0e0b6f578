from martforge.operators import online_feed

HEADER = "txn_id|consumer_id|txn_date|amount|currency|order_ref"


def lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_first_failing_reason_and_typing(spark):
    f = "outbound/OL_TXN_20240102_000.psv"
    df = lines(spark, [
        (f, 1, HEADER),
        (f, 2, "1| 42 |2024-01-01| 2,5 |eur|r"),
        (f, 3, "2|-1|2024/01/01|-3.10|GBP|r"),
        (f, 4, "3|0|2024-02-31|1|EUR|r"),
        (f, 5, "x4|1|2024-01-01|1|EUR|r"),
        (f, 6, "5|1|2024-01-01|N/A|EUR|r"),
        (f, 7, "6|1|2024-01-01"),
        (f, 8, "1234567890123456789|1|2024-01-01|1|EUR|r"),
    ])
    got = {r.line_no: r for r in online_feed.validate(df).collect()}
    assert got[2].reason is None and got[2].consumer_id == 42 and got[2].amount_cents == 250 and got[2].currency == "EUR"
    assert got[3].reason is None and got[3].consumer_id is None and got[3].amount_cents == -310
    assert got[4].reason == "txn_date"
    assert got[5].reason == "txn_id"
    assert got[6].reason == "amount"
    assert got[7].reason == "field_count" and got[7].txn_id is None
    assert got[8].reason == "txn_id"


def test_dedupe_keeps_latest_file_then_line(spark):
    a, b, r = "outbound/OL_TXN_20240102_000.psv", "outbound/OL_TXN_20240105_000.psv", "outbound/OL_TXN_20240102_000_resend.psv"
    df = lines(spark, [
        (a, 1, HEADER), (a, 2, "1|5|2024-01-01|1.00|EUR|r"), (a, 3, "1|5|2024-01-01|1.50|EUR|r"),
        (r, 1, HEADER), (r, 2, "1|5|2024-01-01|1.00|EUR|r"), (r, 3, "1|5|2024-01-01|1.50|EUR|r"),
        (b, 1, HEADER), (b, 2, "1|5|2024-01-01|9.99|EUR|r"), (b, 3, "2|5|2024-01-04|2.00|EUR|r"),
        (a, 4, "3|5|2024-01-01|3.00|EUR|r"), (r, 4, "3|5|2024-01-01|3.00|EUR|r"),
    ])
    got = {r.txn_id: r.amount_cents for r in online_feed.dedupe(online_feed.validate(df)).collect()}
    assert got == {1: 999, 2: 200, 3: 300}
