import datetime as dt
from martforge.sources.drop_folder import read_lines


def test_lines_keep_their_numbers_when_files_are_read_in_splits(spark, tmp_path):
    (tmp_path / "drop").mkdir()
    want = {}
    for name, n in (("a.psv", 5_000), ("b.psv", 1), ("c.psv", 700)):
        lines = [f"{name} {i}" + "x" * (i % 50) + "\r" * (i % 2) for i in range(n)]
        (tmp_path / "drop" / name).write_bytes("".join(line + "\n" for line in lines).encode())
        want |= {(f"drop/{name}", i + 1): line for i, line in enumerate(lines)}
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        got = {(r.file_name, r.line_no): r.line for r in read_lines(spark, f"{tmp_path}/drop").collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == want


def event(event_id, source, status="Failed"):
    at = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    return (event_id, "2024-01-01T00:00", "job", source, 0, status, at, f"error {event_id}")
