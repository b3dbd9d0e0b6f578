"""The quote-aware pipe parser against a plain Python parser of the same rules."""

from martforge.sources.drop_folder import read_lines
from martforge.sources.pipe_text import parse_lines, scan_files

HEADER = "txn_id|consumer_id|txn_date|amount|currency|order_ref"
LINES = [
    ("a.psv", 1, HEADER + "\r"),
    ("a.psv", 2, '1|00123| 2024-01-01 |5.00|eur|"WEB-1|GIFT"\r'),
    ("a.psv", 3, '2||2024-01-02|"1,5"|GBP|"he said ""hi"""'),
    ("a.psv", 4, "3|7|2024-01-03"),
    ("a.psv", 5, "4|8|2024-01-04|1|EUR|x|extra|more"),
    ("a.psv", 6, ""),
    ("a.psv", 7, "#### junk"),
    ("a.psv", 8, "TRAILER|4"),
    ("a.psv", 9, '5|9|2024-01-05|1|EUR|WEB "a|b"'),
    ("a.psv", 10, '6|9|2024-01-06|1|EUR| "a|b"|extra'),
    ("a.psv", 11, '7|9|2024-01-07|1|EUR|"never closed|x'),
    ("a.psv", 12, "8|9|2024-01-08|1|EUR|x\r\r"),
    ("b.psv", 1, HEADER + "|promo_code"),
    ("b.psv", 2, '5|9|2024-02-01|2.50|EUR|""|P1'),
    ("b.psv", 3, "6|9|2024-02-02|2.50|EUR|r|"),
]


def split_reference(line):
    """Plain character loop: split at bars outside quotes."""
    fields, cur, quoted = [], "", False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        if ch == "|" and not quoted:
            fields.append(cur)
            cur = ""
        else:
            cur += ch
    fields.append(cur)
    out = []
    for f in fields:
        if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
            f = f[1:-1].replace('""', '"')
        out.append(f or None)
    return out


def expected_rows():
    headers = {f: split_reference(l.removesuffix("\r")) for f, n, l in LINES if n == 1}
    cols = ["txn_id", "consumer_id", "txn_date", "amount", "currency", "order_ref", "promo_code"]
    rows = []
    for f, n, l in LINES:
        t = l[:-1] if l.endswith("\r") else l
        if n == 1 or t == "" or t.startswith("####") or t.startswith("TRAILER|"):
            continue
        vals = split_reference(t)
        named = dict(zip(headers[f], vals))
        rows.append((f, n, *[named.get(c) if c in headers[f] else None for c in cols]))
    return sorted(rows)


def test_parse_matches_reference(spark):
    lines = spark.createDataFrame(LINES, "file_name string, line_no int, line string")
    got = sorted(tuple(r) for r in parse_lines(lines).collect())
    assert got == expected_rows()


def test_quoted_bar_and_doubled_quotes(spark):
    lines = spark.createDataFrame(LINES, "file_name string, line_no int, line string")
    rows = {(r.file_name, r.line_no): r for r in parse_lines(lines).collect()}
    assert rows[("a.psv", 2)].order_ref == "WEB-1|GIFT"
    assert rows[("a.psv", 2)].consumer_id == "00123"
    assert rows[("a.psv", 2)].txn_date == " 2024-01-01 "
    assert rows[("a.psv", 3)].order_ref == 'he said "hi"'
    assert rows[("a.psv", 3)].consumer_id is None
    assert rows[("a.psv", 4)].amount is None
    assert rows[("a.psv", 5)].order_ref == "x"
    assert rows[("b.psv", 2)].order_ref is None
    assert rows[("a.psv", 2)].promo_code is None and rows[("b.psv", 2)].promo_code == "P1"


def test_scan_counts_and_trailer(spark):
    lines = spark.createDataFrame(LINES, "file_name string, line_no int, line string")
    scan = {r.file_name: r for r in scan_files(lines).collect()}
    assert scan["a.psv"].n_lines == 12 and scan["a.psv"].n_data_lines == 8
    assert scan["a.psv"].trailer_count == 4 and scan["a.psv"].header == HEADER
    assert scan["b.psv"].trailer_count is None and scan["b.psv"].n_columns == 7


def test_lines_of_large_files_are_numbered_and_parsed_where_they_are_read(spark, tmp_path):
    (tmp_path / "OL_TXN_20240107_001.psv").write_text("txn_id|amount\n5|1.50\n6|2.00\n")
    small = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the files were too large to broadcast
    try:
        parsed = parse_lines(read_lines(spark, str(tmp_path)))
        assert "SortMergeJoin" not in parsed._jdf.queryExecution().executedPlan().toString()
        assert sorted((r.line_no, r.txn_id, r.amount) for r in parsed.collect()) == [(2, "5", "1.50"), (3, "6", "2.00")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", small)
