"""The stages from raw documents to packed sequences, over made-up documents."""

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

SCHEMA = "doc_id bigint, text string, source string, n_chars int, same_id string, new_length int, unwanted_id int, old int"


@pytest.fixture(scope="module")
def stages(spark):
    """The documents after each stage, by the stage's name."""
    chance = random.Random(8)
    vocabulary = [f"{chance.choice(['ra', 'mi', 'to', 'zu'])}{i}" for i in range(900)]
    passage = " ".join(chance.choices(vocabulary, k=60))
    texts = {i: " ".join(chance.choices(vocabulary, k=300)) for i in range(1, 41)}
    texts |= {i: f"{texts[i]}\nPage {i} of the daily letter to all readers\n" for i in range(10, 30)}
    texts |= {31: f"{texts[31]} {passage}", 32: f"{passage} {texts[32]}", 50: texts[5], 51: texts[6] + " more", 52: "too short", 53: None, 54: ""}
    rows = [(i, text, "host", len(text or ""), "x", 1, 2, 3) for i, text in texts.items()]
    rows += [(None, "also short", "host", 10, "x", 1, 2, 3), (None, " ".join(chance.choices(vocabulary, k=200)), "host", 9, "x", 1, 2, 3)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "").cache()
        found[name] = docs
    return found


def texts(docs):
    return {row.doc_id: row.text for row in docs.collect()}


def test_all_stages_but_the_last_keep_the_columns(stages):
    assert all(stages[name].dtypes == stages["input"].dtypes for name, _ in corpus_pipeline.STAGES[:-1])
    assert stages["packing"].columns[:3] == ["doc_id", "piece", "start"]


def test_each_stage_removes_what_it_should_and_nothing_else(stages):
    before, good = texts(stages["input"]), texts(stages["quality_rules"])
    assert before.keys() - good.keys() == {52, 53, 54}
    assert sorted(len(r.text.split()) for r in stages["quality_rules"].where("doc_id IS NULL").collect()) == [200]
    lines = texts(stages["line_dedup"])
    assert lines.keys() == good.keys()
    assert {i for i in lines if lines[i] != good[i]} == set(range(11, 30))
    assert all("daily letter" not in lines[i] for i in range(11, 30))
    assert lines.keys() - texts(stages["near_duplicates"]).keys() == {50, 51}
    rest = texts(stages["substring_dedup"])
    assert {i for i in rest if rest[i] != lines[i]} == {32} and len(rest[32]) < len(lines[32]) - 200
    assert all(row.n_chars == len(row.text) for row in stages["substring_dedup"].collect())
    assert {row.doc_id for row in stages["packing"].collect()} == rest.keys()


def test_no_documents(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        assert docs.count() == 0
