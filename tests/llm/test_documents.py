import hashlib
import os
import re
import textwrap
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martforge.llm import chat, fingerprints, licences, near_duplicates, packing, pieces, quality
from tests.llm.rows import SCHEMA, by_id, documents, words


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_snapshots_of_growing_conversations_collapse(spark):
    # Made-up chat turns.
    talk = [(0, "user", "hi"), (1, "assistant", "hello"), (2, "user", None), (3, None, "bye")]
    logged = {1: talk[:1], 2: talk[:2], 3: talk, 4: talk, 5: [(0, "user", "hi"), (1, "assistant", "no")], 6: talk[1:]}
    rows = [(conv, *turn, "x") for conv, turns in logged.items() for turn in turns] + [(3, *talk[1], "x"), (None, 0, "user", "hi", "x")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, position string")
    got = {row.conv_id: row for row in chat.maximal_conversations(turns).collect()}
    assert {conv: (row.n_turns, row.n_copies) for conv, row in got.items()} == {3: (4, 2), 5: (2, 1), 6: (3, 1)}
    assert got[5].text == "<|user|>\nhi\n<|end|>\n<|assistant|>\nno\n<|end|>\n"
    assert chat.maximal_conversations(turns.limit(0)).count() == 0


def test_counts_match_plain_python(spark):
    rows = documents()
    got = by_id(quality.judge_documents(spark.createDataFrame(rows, SCHEMA)))
    for doc_id, text, *_ in rows:
        own, text = words(text), text or ""
        runs = Counter(zip(own, own[1:], own[2:]))
        repeated = {i + k for i in range(len(own) - 2) if runs[tuple(own[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if words(line)]
        row = got[doc_id]
        assert (row.n_words, row.word_chars, row.n_symbols) == (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(own) < 50 or 100 * len(repeated) > 50 * len(own))
        assert row.kept == (not row.base_failed)


def test_documents_of_boilerplate_are_depleted_but_copies_are_not(spark):
    menu = " ".join(f"menu{i}" for i in range(60))
    letters = str.maketrans("0123456789", "abcdefghij")  # lines that differ in digits alone are the same
    body = lambda i: "\n".join(" ".join(f"t{i}x{line}y{k}" for k in range(12)) for line in range(6)).translate(letters)
    rows = [(i, f"{menu}\n{body(i)}", "site") for i in range(30)] + [(100, f"{menu}\nonly this", "site")]
    rows += [(200 + i, body(999), "site") for i in range(40)]
    got = by_id(quality.judge_documents(spark.createDataFrame(rows, "doc_id int, text string, source string")))
    assert [i for i, row in got.items() if not row.kept] == [100]


def test_pages_that_share_a_whole_menu_are_depleted(spark):
    menu = [" ".join(f"{a}{b}" for b in "abcdefgh") for a in "klmnopqrstuvwxyzabcd"]
    name = lambda i: "own" + "".join("abcdefghij"[int(digit)] for digit in str(i))
    rows = [(i, "\n".join([*menu, name(i)]), "site") for i in range(300)]
    # Copies of one article outnumber the pages, and still count as one document.
    rows += [(1000 + i, "\n".join(" ".join(f"{a}{b}x" for b in "abcdefgh") for a in "ghijklmnop"), "site") for i in range(3000)]
    got = by_id(quality.judge_documents(spark.createDataFrame(rows, "doc_id int, text string, source string")))
    assert {i for i, row in got.items() if not row.kept} == set(range(300))


def test_links_match_the_similarity_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE", 4)
    base = [f"w{i}" for i in range(60)]
    edited = [" ".join(base[:k] + [f"new{k}"] + base[k + 1 :]) for k in range(0, 60, 5)]
    rows = documents() + [(5000 + i, text, None, "", 0, "") for i, text in enumerate([*edited, edited[3], " ".join(base)])]
    sets = {}
    for doc_id, text, *_ in rows:
        own = words(text)
        size = min(5, len(own))
        sets[doc_id] = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
    links, classes = Counter(), {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links.update((a, b))
            low, high = sorted((classes[a], classes[b]))
            classes = {i: low if label == high else label for i, label in classes.items()}
    got = by_id(near_duplicates.link_documents(spark.createDataFrame(rows, SCHEMA)))
    assert {i: (row.class_id, row.n_links) for i, row in got.items()} == {i: (classes[i], links[i]) for i in sets}


def test_pages_with_a_common_template_are_compared_band_by_band(spark):
    """A chain of 3 bands of 40 documents each, and a group of copies that share all bands."""
    chain = [(i, band, 100 * band + i // 40 + band) for i in range(120) for band in range(3)]
    copies = [(i, band, -band - 1) for i in range(200, 230) for band in range(3)]
    bands = spark.createDataFrame(chain + copies, "doc_id bigint, band_no int, band bigint")
    groups = spark.createDataFrame([(i, 0) for i in range(120)] + [(i, 200) for i in range(200, 230)], "doc_id bigint, component bigint")
    places = near_duplicates.compared_together(bands.where("doc_id >= 200 OR band_no = doc_id % 3"), groups).collect()
    assert {(r.place, r.band_no) for r in places if r.doc_id >= 200} == {(200, -1)}
    met = Counter((r.place, r.band_no) for r in places if r.doc_id < 200)
    assert all(band_no >= 0 for _, band_no in met) and sum(n * n for n in met.values()) < 120 * 120 / 4


def test_links_are_the_same_band_by_band(spark, monkeypatch):
    """Documents that share part of their text with the next ones, so that they form long chains."""
    chance = Random(3)
    text = [f"w{i}" for i in range(3000)]
    rows = [(i, " ".join(text[i * 12 : i * 12 + 120]), None, "", 0, "") for i in range(200)]
    rows += [(500 + i, " ".join(w if chance.random() > 0.01 else "x" for w in text[i * 12 : i * 12 + 120]), None, "", 0, "") for i in range(0, 200, 3)]
    rows += [rows[0], rows[3]]
    sets = {doc_id: {tuple(words(text)[i : i + 5]) for i in range(116)} for doc_id, text, *_ in rows}
    links = Counter()
    for a, b in combinations(sets, 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links.update((a, b))
    monkeypatch.setattr(near_duplicates, "TILE", 7)
    got = by_id(near_duplicates.link_documents(spark.createDataFrame(rows, SCHEMA)))
    assert {i: row.n_links for i, row in got.items()} == {i: links[i] for i in sets}


def test_sequences_are_full_and_without_gaps(spark):

    rows = documents()
    placed = packing.pack_documents(spark.createDataFrame(rows, SCHEMA), tokenizer("byte_bpe_50k.tiktoken"), capacity=200).toPandas()
    encoder = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    sizes = {row[0]: len(encoder.encode(row[1] or "", add_special_tokens=False).ids) + 1 for row in rows}
    assert placed.groupby("doc_id").length.sum().to_dict() == sizes
    placed = placed.sort_values(["sequence_id", "offset"])
    assert (placed.groupby("sequence_id").length.cumsum() - placed.length == placed.offset).all()
    used = placed.groupby("sequence_id").length.sum()
    assert used.max() <= 200 and len(used) <= -(-sum(sizes.values()) // 200) + 1
    assert packing.cut_points(2500, 1024) == [0, 452, 1476, 2500] and packing.cut_points(2048, 1024) == [0, 1024, 2048]


def test_local_search_empties_a_sequence():
    sizes = [6, 5, 5, 4, 4, 3, 3]  # best-fit alone needs four sequences of 10
    packed = packing.pack(sizes, 10)
    assert len(packed) == 3 and sorted(sum(packed, [])) == list(range(7))
    assert all(sum(sizes[i] for i in items) <= 10 for items in packed)


def test_fingerprints_tell_versions_from_strangers(spark):
    rows = documents()
    got = by_id(fingerprints.fingerprint_documents(spark.createDataFrame(rows, SCHEMA)))
    ordered = sorted(((row[0], row[1] or "") for row in rows), reverse=True)
    prints = {}
    for (doc_id, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        row = got[doc_id]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert prints.setdefault(text, row.fingerprint) == row.fingerprint
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
    texts = ["a. b. c. d", "a. b. x. d", "", "a. b. c. d"]
    paragraphs = fingerprints.Paragraphs(texts)
    pairs = np.array([(0, 1), (0, 2), (0, 3), (2, 2)])
    assert fingerprints.likeness(paragraphs, paragraphs, pairs).tolist() == [0.75, 0.0, 1.0, 1.0]


def test_best_segmentations_come_in_order_and_decode_to_the_text(spark):
    model_path = tokenizer("piece_bpe_32k.model")
    rows = documents(n=20) + [(9001, "中文 😀 ok\u0001", None, "", 0, "")]
    frame = spark.createDataFrame(rows, SCHEMA)
    encoded = pieces.encode_documents(frame, model_path)
    got = by_id(encoded)
    decoded = by_id(pieces.decode_documents(encoded, model_path))
    model = pieces.load_model(model_path)
    for doc_id, text, *_ in rows:
        assert decoded[doc_id].text == (text or "")
        if text and len(text) < 400:
            whole = pieces.best_segmentations(model, ((" " + text).replace(" ", pieces.SPACE),), 3)
            assert got[doc_id].scores == [score for score, _ in whole]
    # Each further segmentation is another one, has the stated score and decodes to the text too.
    value = {i: score for i, score in model.pieces.values()}
    for doc_id, text, *_ in rows:
        row = got[doc_id]
        ways = [row.ids, *row.other_ids]
        assert len(ways) == len(set(map(tuple, ways))) == len(row.scores) and list(map(len, ways)) == row.n_pieces
        bounds = np.cumsum([0, *map(len, ways)])
        assert model.decode(np.array(sum(ways, []), dtype=int), bounds) == [text or ""] * len(ways)
        if all(i in value for i in row.ids):
            assert [sum(value[i] for i in ids) for ids in ways] == row.scores
    assert sum(len(got[row[0]].other_ids) == 2 for row in rows) > 15
    # All ways to cut a short word, by force.
    word = pieces.SPACE + "thing"
    ways = []
    for cuts in range(1 << (len(word) - 1)):
        parts = re.sub(r"(.)", lambda m: m[1] + ("|" if cuts >> m.start() & 1 and m.end() < len(word) else ""), word).split("|")
        if all(part in model.pieces for part in parts):
            ways.append(sum(model.pieces[part][1] for part in parts))
    assert [score for score, _ in pieces.best_segmentations(model, (word,), 5)] == sorted(ways, reverse=True)[:5]


def test_held_out_notices_are_recognised(spark):
    # Notices with other wording than those trained on, among text without a licence.
    held_out = {
        1: ("This library is released under the MIT license", "MIT"),
        2: ("This file is licensed under the Apache License, Version 2.0", "Apache-2.0"),
        3: ("Licensed under the GNU General Public License, version 3", "GPL"),
        4: ("This text is licensed under CC BY-NC 4.0.", "CC-BY-NC"),
        5: ("He was licensed to drive under the bridge", None),
        6: (None, None),
        7: ("", None),
    }
    plain = documents(n=40)
    rows = [(i, f"Some words first.\n{text}" if text else text, None, "", 0, "") for i, (text, _) in held_out.items()]
    rows += [(100 + row[0], *row[1:]) for row in plain]
    got = by_id(licences.scan_licences(spark.createDataFrame(rows, SCHEMA)))
    assert {i: got[i].family for i in held_out} == {i: family for i, (_, family) in held_out.items()}
    assert all(got[100 + row[0]].family is None for row in plain)


def test_licence_cues_are_whole_words(spark):
    texts = spark.createDataFrame([("The committee admits a limit.",), ("Under MIT, v4.",), ("Route 44",), (None,)], "text string")
    held = texts.select(licences.has_word(F.col("text"), ["mit", "4"]), licences.has_word(F.col("text"), []))
    assert [tuple(row) for row in held.collect()] == [(False, False), (True, False), (False, False), (None, False)]


def test_licence_cues_leave_out_a_common_word_if_rare_ones_suffice():
    weights = {"MIT": {"mit": 6.5, "granted": 0.5, "hereby": 0.5}}
    common = {"mit": 0.006}
    assert licences.LicenceModel(weights, {"MIT": -5.0}, 2.0, common).cues() == ["granted", "hereby"]
    # Here the common word is enough for a match, so that no set of cues can do without it.
    assert "mit" in licences.LicenceModel(weights, {"MIT": -4.0}, 2.0, common).cues()


# The opening words of usual licence texts, as they stand in files.
STANDARD_NOTICES = {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
    "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software.",
    "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
    "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice.",
    "GPL": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
    "License as published by the Free Software Foundation, either version 3 of the License, or any later version.",
}
ABOUT_LICENCES = [
    "We explain how the MIT license differs from the GPL.",
    "This code is not licensed under the MIT license.",
    "Permission is granted by the teacher, and the general public may come free of charge.",
    "The Apache License is longer than the BSD License.",
]


def test_standard_notices_are_recognised_and_texts_about_licences_are_not(spark):
    texts = {}
    for family, notice in STANDARD_NOTICES.items():
        texts[f"{family} as one line"] = (f"Copyright 2020 A. Writer\n\n{notice}", family)
        wrapped = "\n".join(textwrap.fill(part, 72) for part in notice.split("\n\n"))
        texts[f"{family} wrapped"] = (f"Some words first.\n\n{wrapped}", family)
    texts["with a pointer"] = ("Copyright (c) A. Writer. Licensed under the MIT license. See the LICENSE file for details.", "MIT")
    texts |= {text: (text, None) for text in ABOUT_LICENCES}
    rows = [(i, text, None, "", 0, "") for i, (text, _) in enumerate(texts.values())]
    rows += [(100 + row[0], *row[1:]) for row in documents(n=40)]
    got = by_id(licences.scan_licences(spark.createDataFrame(rows, SCHEMA)))
    found = {name: got[i].family for i, name in enumerate(texts)}
    assert {name: None if family == "unknown" else family for name, family in found.items()} == {
        name: family for name, (_, family) in texts.items()
    }


def test_ids_equal_those_of_the_vocabularys_own_tokeniser():
    reference = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    encoder = packing.load_encoder(tokenizer("byte_bpe_50k.tiktoken"))
    for text in ["a<|endoftext|>b", "<|endoftext|><|endoftext|>", "<|endoftext", "  x\n\n é 12", *[row[1] or "" for row in documents()]]:
        assert encoder.encode(text, allowed_special="all") == reference.encode(text, add_special_tokens=False).ids
