import pytest

from martforge.plans import drop_files
from martforge.plans.staging import online_rows
from martforge.sources.staged import read_snapshot

HEADER = "txn_id|consumer_id|txn_date|amount|currency|order_ref"


def folder(spark, files):
    rows = [(name, i, line) for name, lines in files.items() for i, line in enumerate([HEADER, *lines], 1)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_only_new_and_changed_files_are_parsed(spark, tmp_path, monkeypatch):
    root, parsed = str(tmp_path), []
    monkeypatch.setattr(drop_files, "online_rows", lambda lines: (parsed.append({r[0] for r in lines.select("file_name").collect()}), online_rows(lines))[1])
    evening = {"a.psv": ["1|1|2024-01-01|1|EUR|x"], "b.psv": ["2|1|2024-01-01|1|EUR|"], "gone.psv": ["3|1|2024-01-01|1|EUR|"]}
    first = drop_files.stage_changed_files(folder(spark, evening), root, "2024-01-01")
    assert {tuple(r) for r in first.collect()} == {("a.psv", "new", 1), ("b.psv", "new", 1), ("gone.psv", "new", 1)}
    morning = folder(spark, {"a.psv": evening["a.psv"], "b.psv": ["2|1|2024-01-01|1|EUR| "], "c.psv": [], "d.psv": ["4|||||", "5|||||"]})
    with monkeypatch.context() as broken, pytest.raises(OSError):
        broken.setattr(drop_files, "write_snapshot", lambda *args: (_ for _ in ()).throw(OSError("stopped for the test")))
        drop_files.stage_changed_files(morning, root, "2024-01-02")
    second = drop_files.stage_changed_files(morning, root, "2024-01-02")
    assert {tuple(r) for r in second.collect()} == {("a.psv", "unchanged", 1), ("b.psv", "changed", 1), ("c.psv", "new", 0), ("d.psv", "new", 2)}
    assert parsed[0] == set(evening) and parsed[1] == parsed[2] == {"b.psv", "c.psv", "d.psv"}
    staged = read_snapshot(spark, root, "OL").drop("ins_ts", "extra").collect()
    assert sorted(staged, key=str) == sorted(online_rows(morning).drop("extra").collect(), key=str)
