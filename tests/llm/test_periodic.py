import random

from martforge.llm.periodic import collapse_periodic_runs, periodic_runs
from tests.llm.rows import SCHEMA, documents, words


def runs_by_comparison(text):
    """Every run of a list of words, found by comparing each word with the one a period later."""
    found = {}
    for period in range(1, len(text) // 4 + 1):
        start = 0
        while start < len(text) - period:
            end = start
            while end < len(text) - period and text[end] == text[end + period]:
                end += 1
            length = end - start + period
            if length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda run: (run[0], run[2]))


def test_runs_equal_those_found_by_comparison():
    chance = random.Random(5)
    for _ in range(1500):
        text = []
        while len(text) < chance.choice([5, 12, 40, 90]):
            text += chance.choices([b"a", b"b", b"c"][: chance.choice([1, 2, 3])], k=chance.randint(1, 6)) * chance.choice([1, 1, 2, 4, 7])
        assert periodic_runs(text) == runs_by_comparison(text)


def test_documents_keep_the_first_period_of_each_run(spark):
    rows = documents() + [(900, "la " * 9 + "end", None, "b", 1, "r"), (900, "la " * 9 + "end", None, "b", 1, "r"), (None, "x", None, "b", 1, "r")]
    got = collapse_periodic_runs(spark.createDataFrame(rows, SCHEMA)).collect()
    want = []
    for doc_id, text, *_ in rows:
        found = words(text)
        runs = runs_by_comparison(found)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        most = max(runs, key=lambda run: (run[1] / run[2], -run[0], -run[2]), default=(None,) * 3)
        milli = most[1] * 1000 // most[2] if runs else None
        want.append((doc_id, runs, len(runs), *most, milli, " ".join(w for i, w in enumerate(found) if i not in dropped)))
    key = lambda row: (row[0] is None, row)
    assert sorted(((r.doc_id, [tuple(run) for run in r.runs], *r[2:]) for r in got), key=key) == sorted(want, key=key)


def test_no_documents_give_no_rows(spark):
    assert collapse_periodic_runs(spark.createDataFrame([], SCHEMA)).count() == 0
