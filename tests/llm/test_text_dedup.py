import hashlib

import numpy as np
import pyarrow as pa
import pytest

from martforge.llm import batches, passages, sharing, substrings, suffixes, templates
from martforge.llm.arrays import TextBatch
from martforge.llm.covers import BYTE_COVER, WORD_COVER, Cover
from tests.llm.rows import SCHEMA, by_id, documents, words


@pytest.fixture(params=[200, 1 << 22])
def block_bytes(request, monkeypatch):
    """Many small blocks and buckets, or a single one of each."""
    monkeypatch.setattr(sharing, "BLOCK_BYTES", request.param * 10)
    monkeypatch.setattr(sharing, "BUCKET_BYTES", request.param * 20)


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def test_passages_match_a_scan_of_all_windows(spark, block_bytes):
    rows, seen, expected = documents(), {}, {}
    for doc_id, text, *_ in sorted(rows, key=lambda row: row[0]):
        own = words(text)
        removed = set()
        for i in range(len(own) - 12):
            if seen.setdefault(tuple(own[i : i + 13]), doc_id) < doc_id:
                removed |= set(range(i, i + 13))
        kept = " ".join(word for i, word in enumerate(own) if i not in removed)
        expected[doc_id] = len(own), len(removed), sha256(kept.encode())
    got = by_id(passages.remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)))
    assert {i: (row.n_words, row.n_removed, row.kept_sha256) for i, row in got.items()} == expected
    assert sum(removed for _, removed, _ in expected.values()) > 100


def test_substrings_match_a_scan_of_all_starts(spark, block_bytes):
    rows, seen, expected = documents(), set(), {}
    for doc_id, text, *_ in sorted(rows, key=lambda row: row[0]):
        data = (text or "").encode()
        removed = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                removed[i : i + 100] = b"\1" * 100
            seen.add(data[i : i + 100])
        spans = sum(b and not a for a, b in zip(b"\0" + removed, removed))
        kept = bytes(value for value, gone in zip(data, removed) if not gone)
        expected[doc_id] = len(data), sum(removed), spans, sha256(kept)
    got = by_id(substrings.remove_repeated_substrings(spark.createDataFrame(rows, SCHEMA), texts=True))
    assert {i: (row.n_bytes, row.n_removed, row.n_spans, row.kept_sha256) for i, row in got.items()} == expected
    assert sum(removed for _, removed, _, _ in expected.values()) > 1000


def test_rows_that_share_an_id_or_have_none_keep_one_copy(spark, block_bytes):
    text, other = (" ".join(f"{name}{i * i}" for i in range(90)) for name in "ab")
    rows = [(1, text), (5, "short"), (5, text), (5, text[50:]), (7, other), (7, other), (None, "x"), (None, text), (None, None)]
    rows += [(None, f"{i} {other[::-1]}") for i in range(4)]
    got = substrings.remove_repeated_substrings(spark.createDataFrame(rows, "doc_id int, text string"), texts=True).collect()
    kept = lambda doc_id: sorted(row.kept_text for row in got if row.doc_id == doc_id)
    assert len(got) == len(rows)
    assert kept(1) == [text] and kept(5) == ["", "", "short"] and kept(7) == ["", other]
    without = kept(None)
    assert without[:2] == ["", ""] and "x" in without
    assert sum(other[::-1] in rest for rest in without) == 1


def test_sections_of_a_long_text_give_each_suffix_the_same_anchor(monkeypatch):
    batch = TextBatch([row[1] for row in documents()])

    def anchors():
        first, end, found = substrings._stretches(batch, batch.byte_sums())
        return {place: anchor for a, b, anchor in zip(first, end, found) for place in range(a, b)}

    whole = anchors()
    assert len(whole) == sum(max(0, size - substrings.LENGTH + 1) for size in batch.sizes)
    for section in (1, 130, 5000):
        monkeypatch.setattr(substrings, "SECTION", section)
        assert anchors() == whole


def test_rows_with_one_id_follow_each_other_over_several_portions(monkeypatch):
    monkeypatch.setattr(batches.portions, "__defaults__", (8,))
    block = pa.table({"doc_id": [4, 4, 2, 4, 4], "text": ["bbbbbb", "aaaaaa", "c", "dd", None]})
    placed = [
        (int(i), int(size), int(place)) for ids, batch, before in substrings._placed_portions(block)
        for i, size, place in zip(ids, batch.sizes, before)
    ]
    assert placed == [(2, 1, 0), (4, 6, 0), (4, 6, 7), (4, 2, 14), (4, 0, 17)]


def test_suffixes_with_long_ties_are_found_in_small_buckets(monkeypatch):
    for seed in range(8):
        chance = np.random.default_rng(seed)
        monkeypatch.setattr(suffixes, "BUCKET_SUFFIXES", int(chance.integers(5, 300)))
        base = chance.integers(97, 97 + chance.integers(1, 4), 400).astype(np.uint8)
        data = np.concatenate([base[a : a + 200] for a in chance.integers(0, 250, 6)])
        positions = np.flatnonzero(chance.random(len(data) - 100) < 0.8)
        strings = [data[p : p + 100].tobytes() for p in positions]
        expected = [string in strings[:i] for i, string in enumerate(strings)]
        assert suffixes.repeats_of_earlier(data, positions, 100).tolist() == expected


def test_any_two_alignments_share_a_cover_position():
    for cover in (WORD_COVER, BYTE_COVER):
        i, j = np.indices((cover.period, cover.period))
        assert (cover.holds(i + cover.shift) & cover.holds(j + cover.shift)).all()
    with pytest.raises(ValueError):
        Cover(13, (0, 1, 2))


def test_lines_with_variable_fields_stay_only_where_they_came_first(spark, block_bytes):
    # Made-up log lines around text of each document's own.
    own = [" ".join(f"w{i * 31 + k * 7}" for k in range(9)) for i in range(12)]
    rows = [(i, f"{text}\nUser u{'abcdefghijkl'[i]} logged in from host h{i * 5} at noon today\nbye", None, "", 0, "") for i, text in enumerate(own)]
    rows += [(50, None, None, "", 0, ""), (51, "", None, "", 0, ""), (52, own[3], None, "", 0, "")]
    lines = templates.drop_recurring_lines(spark.createDataFrame(rows, SCHEMA), min_same=0.6, texts=True)
    # The leading words differ, so no leaf has them all; only the short line recurs.
    assert {row.doc_id: row.n_dropped for row in lines.collect()} == {row[0]: int(0 < row[0] < 12) for row in rows}
    rows = [(row[0], (row[1] or "").replace("User u", "User logged on as u"), *row[2:]) for row in rows]
    got = by_id(templates.drop_recurring_lines(spark.createDataFrame(rows, SCHEMA), texts=True))
    assert got[0].kept_text == rows[0][1] and got[0].n_lines == 3
    assert all(got[i].kept_text == own[i] and got[i].n_dropped == 2 for i in range(1, 12))
    assert got[50].kept_text == got[51].kept_text == "" and got[52].kept_text == own[3]


def test_short_lines_recur_as_a_whole(spark, block_bytes):
    rows = [(i, f"Home\nAbout us\nup to the top\n{i}\nprice {i} EUR") for i in range(10)] + [(20, "Home page\nAbout")]
    got = by_id(templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id int, text string"), texts=True))
    assert got[0].kept_text == rows[0][1] and got[20].kept_text == rows[10][1]
    assert all(got[i].kept_text == f"{i}\nprice {i} EUR" for i in range(1, 10))


def test_a_list_in_one_document_is_no_recurring_template(spark, block_bytes):
    letters = "abcdefghijkl"
    item = lambda letter: f"Item of the list called {letter} in short"
    rows = [(1, "\n".join(map(item, letters))), (2, item("z")), *((i, f"{item(i)} x") for i in range(3, 13))]
    got = by_id(templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id int, text string")))
    assert {i for i, row in got.items() if row.n_dropped} == set(range(4, 13))


def test_crowded_leaves_have_the_same_templates(monkeypatch):
    chance = np.random.default_rng(5)
    for n_words in (5, 6, 10, 17):
        codes = chance.integers(0, 6, (600, n_words)).astype(np.uint16)
        codes[:, : templates.LEADING] = 1
        # One template whose fourth word is always another.
        codes[:200, 3:] = 9
        codes[:200, 3] = np.arange(100, 300)
        weights = chance.integers(1, 9, 600)
        monkeypatch.setattr(templates, "LEAF_LINES", 1000)
        whole = templates._templates(codes, weights, 0.7)
        monkeypatch.setattr(templates, "LEAF_LINES", 20)
        crowded = templates._templates(codes, weights, 0.7)
        assert len(set(zip(whole, crowded))) == len(set(whole)) == len(set(crowded))
        assert len(set(crowded[:200])) == 1


def test_empty_tables_give_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for operator in (passages.remove_repeated_passages, substrings.remove_repeated_substrings, templates.drop_recurring_lines):
        assert operator(empty).count() == 0
