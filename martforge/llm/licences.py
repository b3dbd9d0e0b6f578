"""Licence scan: find statements that put a text under a licence, and name its family.

A statement goes on over line breaks until a full stop or an empty line, as notices are often
wrapped. A sparse logistic regression over words and word pairs is trained on the usual notices of
each family, against statements about licences and other text. Its threshold is set on held-out
statements, so that text which only resembles a notice is reported as unknown. A prediction is
confirmed if the statement also holds most of one of the family's notices, word after word.

Everything runs as DataFrame operations, training included.
"""

from __future__ import annotations

import math
import re

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.tables import read_table

UNKNOWN = "unknown"

# Usual notices by licence family, as authors put them into files and pages.
NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT license.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction.",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Released under the Apache License 2.0.",
        "This project is licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
        "with the License.",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "Released under the GNU General Public License.",
        "Licensed under the GNU GPL version 2 or later.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation.",
    ],
    "BSD": [
        "Released under the BSD License.",
        "Licensed under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met.",
    ],
    "MPL": [
        "Released under the Mozilla Public License, version 2.0.",
        "Licensed under the MPL 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "CC-BY": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Released under the Creative Commons Attribution license.",
    ],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Released under the Creative Commons Attribution NonCommercial license.",
    ],
}
# Sentences about permits and rights that put nothing under a licence.
OTHER_TEXT = [
    "A driving license is required to rent a car.",
    "The restaurant was licensed to sell wine.",
    "The public library is free and open to any person.",
    "Version 2.0 of the program was released in May.",
    "The terms of the contract are subject to change.",
    "The general was released under strict conditions.",
    "You may not use this door.",
    "All rights reserved.",
]


UNDER = re.compile(r"(?:licensed|released) under (?:the )?(.*?)\.?$", re.IGNORECASE)
ABOUT = [
    "How the {} differs from the {}.",
    "The {} is shorter than the {}.",
    "Many projects moved from the {} to the {} last year.",
    "This is not released under the {} but sold.",
    "Nothing here is licensed under the {} or the {}.",
]


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda word: word != "")


def has_word(text: Column, words: list[str]) -> Column:
    """Whether a text holds any of the words as a whole; "mit" is no part of "committee"."""
    if not words:
        return F.lit(False)
    return F.lower(text).rlike(f"(?<![a-z0-9])(?:{'|'.join(words)})(?![a-z0-9])")


def _features(words: Column) -> Column:
    """The different words and pairs of neighbouring words."""
    return F.array_distinct(F.concat(words, _pairs(words)))


def _pairs(words: Column) -> Column:
    follow = F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0)))
    return F.filter(F.zip_with(words, follow, lambda a, b: F.concat(a, F.lit(" "), b)), lambda pair: pair.isNotNull())


def _plain_pairs(notice: str) -> list[str]:
    """The different pairs of neighbouring words of a notice, as `_pairs` has them for a column."""
    words = re.findall("[a-z0-9]+", notice.lower())
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def _texts_about_licences() -> list[str]:
    """Statements that name licences like a notice does, but put nothing under them."""
    short = [(family, notice) for family, notices in NOTICES.items() for notice in notices if UNDER.search(notice)]
    denied = [f"This file is not {UNDER.search(notice)[0].lower()}" for _, notice in short]
    names = {family: UNDER.search(notice)[1] for family, notice in short}
    others = [*names.values()][1:] + [*names.values()][:1]
    return denied + [text.format(*pair) for pair in zip(names.values(), others) for text in ABOUT]


def _paragraphs(documents: DataFrame) -> DataFrame:
    """The statements of each document, numbered from 0."""
    return documents.select("doc_id", F.posexplode(F.split("text", r"(?<=[.!?])\s+|\n\s*\n")).alias("paragraph", "content"))


class LicenceModel:
    """Weights of each family's features over the unknown class, and the threshold of a match."""

    def __init__(
        self, weights: dict[str, dict[str, float]], offsets: dict[str, float], least: float, found_in: dict[str, float]
    ):
        self.weights = weights
        self.offsets = offsets
        self.least = least
        self.found_in = found_in  # share of other paragraphs that hold a word

    def cues(self) -> list[str]:
        """Words of which a paragraph needs at least one to reach the threshold in any family.

        All features without such a word together, found at once, still leave it below. Words
        that are rare in other text come first, and of equally rare ones those that weigh most. A
        common one, as "mit" is in German, is only taken if all rarer ones don't suffice.
        """
        cues: set[str] = set()
        for family, weights in self.weights.items():
            open_ = {feature: weight for feature, weight in weights.items() if weight > 0}
            while True:
                open_ = {feature: weight for feature, weight in open_.items() if not cues & set(feature.split())}
                if not open_ or self.offsets[family] + sum(open_.values()) < self.least:
                    break
                gain: dict[str, float] = {}
                for feature, weight in open_.items():
                    for word in feature.split():
                        gain[word] = gain.get(word, 0.0) + weight
                # Shares below one in a thousand are too uncertain in a sample to tell apart.
                cues.add(min(sorted(gain), key=lambda word: (int(1000 * self.found_in.get(word, 0.0)), -gain[word])))
        return sorted(cues)


def train_licence_model(
    documents: DataFrame, sample_documents: int = 300, false_share: float = 0.001, least_probability: float = 0.9
) -> LicenceModel:
    """Train on the notices, on texts about licences, and on at most `sample_documents` documents, chosen by a hash.

    Half of the sampled paragraphs are held out. The threshold lies above the scores of all but
    `false_share` of them, and never below `least_probability`. Sampled paragraphs that mention a
    licence have no known label and are left out.
    """
    spark = documents.sparkSession
    families = sorted(NOTICES)
    notices = [(float(number), text) for number, family in enumerate(families, 1) for text in NOTICES[family]]
    labelled = spark.createDataFrame(notices + [(0.0, text) for text in OTHER_TEXT + _texts_about_licences()], "label double, content string")
    sample = (
        _paragraphs(documents.where("text IS NOT NULL").orderBy(F.xxhash64("doc_id")).limit(sample_documents))
        .where(~F.lower("content").rlike("licen[cs]e|copyright|permission"))
        .select(F.lit(0.0).alias("label"), "content", (F.xxhash64("content") % 2 == 0).alias("held"))
    ).cache()
    rows = labelled.union(sample.where("NOT held").select("label", "content"))
    rows = rows.select("label", _features(_words(F.col("content"))).alias("features"))
    # Notices are few, so each class counts alike in all.
    weighted = rows.withColumn(
        "weight", F.lit(100.0) / F.count(F.lit(1)).over(Window.partitionBy("label"))
    )
    vectorizer = CountVectorizer(inputCol="features", outputCol="vector", binary=True, minDF=1.0, vocabSize=1 << 14)
    # The vocabulary holds what is said of licences; other text is known by the lack of it.
    counter = vectorizer.fit(labelled.select(_features(_words(F.col("content"))).alias("features")))
    fitted = LogisticRegression(
        featuresCol="vector", weightCol="weight", family="multinomial", elasticNetParam=0.5, regParam=0.002, maxIter=60,
        standardization=False,
    ).fit(counter.transform(weighted))
    matrix, intercept = fitted.coefficientMatrix.toArray(), fitted.interceptVector.toArray()
    weights, offsets = {}, {}
    for number, family in enumerate(families, 1):
        margin = matrix[number] - matrix[0]
        weights[family] = {word: float(value) for word, value in zip(counter.vocabulary, margin) if value}
        offsets[family] = float(intercept[number] - intercept[0])
    words = sorted({word for own in weights.values() for feature in own for word in feature.split()})
    held_words = F.array_intersect(_words(F.col("content")), F.array(*map(F.lit, words)))
    n_sampled = sample.count() or 1
    found_in = {row[0]: row[1] / n_sampled for row in sample.select(F.explode(held_words)).groupBy("col").count().collect()}
    model = LicenceModel(weights, offsets, -math.inf, found_in)
    held = sample.where("held").select("content", F.lit(0).alias("doc_id"), F.monotonically_increasing_id().alias("paragraph"))
    highest = _scored(held, model).agg(F.percentile("score", 1 - false_share)).first()[0]
    sample.unpersist()
    least = math.log(least_probability / (1 - least_probability))
    return LicenceModel(weights, offsets, max(least, highest or least), found_in)


def _scored(paragraphs: DataFrame, model: LicenceModel) -> DataFrame:
    """The family with the highest log odds against the unknown class for each paragraph."""
    spark = paragraphs.sparkSession
    table = spark.createDataFrame(
        [(feature, family, weight) for family, own in model.weights.items() for feature, weight in own.items()],
        "feature string, family string, weight double",
    )
    offsets = F.create_map(*[F.lit(x) for pair in model.offsets.items() for x in pair])
    # What a statement has in common with any notice is all that its confirmation needs of the text.
    noticed = sorted({pair for notices in NOTICES.values() for notice in notices for pair in _plain_pairs(notice)})
    held = F.array_distinct(F.filter(_pairs(_words(F.col("content"))), lambda pair: pair.isin(noticed)))
    # In one select with the explode, it would be worked out anew for every feature.
    compared = paragraphs.select("doc_id", "paragraph", "content", held.alias("held"))
    found = compared.select("doc_id", "paragraph", "held", F.explode(_features(_words(F.col("content")))).alias("feature"))
    # The weights are bounded by the vocabulary of the notices.
    return (
        found.join(F.broadcast(table), "feature")
        .groupBy("doc_id", "paragraph", "held", "family")
        .agg(F.sum("weight").alias("score"))
        .withColumn("score", F.col("score") + offsets[F.col("family")])
        .groupBy("doc_id", "paragraph", "held")
        .agg(F.max_by("family", F.struct("score", "family")).alias("family"), F.max("score").alias("score"))
    )


def scan_licences(documents: DataFrame, model: LicenceModel | None = None, min_shared: float = 0.7) -> DataFrame:
    """Name the licence family of each document.

    Takes `doc_id, text`; other columns are ignored. Without a model, one is trained on the
    given documents. Returns one row for each input row that has an id: `doc_id`, `family`,
    `probability` of the family against the unknown class, `shared` (share of the
    family's closest notice that the statement holds, in pairs of neighbouring words) and
    `paragraph`, the statement's number from 0. If a document has
    several notices, the most probable one counts. The family is `unknown` where a likely
    notice holds less than `min_shared` of every template, and NULL where no statement
    looks like a notice; a NULL or empty text has none. Repeated rows give one row, an empty
    table none.
    """
    documents = documents.select("doc_id", "text").where("doc_id IS NOT NULL")
    model = model or train_licence_model(documents)
    cues = model.cues()
    likely = _scored(_paragraphs(documents.where(has_word(F.col("text"), cues))).where(has_word(F.col("content"), cues)), model)
    shared = []
    for family, notices in NOTICES.items():
        for notice in notices:
            template = _plain_pairs(notice)
            common = F.size(F.array_intersect("held", F.array(*map(F.lit, template)))) / len(template)
            shared.append(F.when(F.col("family") == family, common).otherwise(0.0))
    best = (
        likely.where(F.col("score") >= model.least)
        .withColumn("shared", F.greatest(*shared))
        .groupBy("doc_id")
        .agg(F.max(F.struct("score", "shared", "family", "paragraph")).alias("best"))
    )
    confirmed = F.when(F.col("best.shared") >= min_shared, F.col("best.family")).when(F.col("best").isNotNull(), UNKNOWN)
    return (
        documents.select("doc_id")
        .distinct()
        .join(best, "doc_id", "left")
        .select(
            "doc_id",
            confirmed.alias("family"),
            (1 / (1 + F.exp(-F.col("best.score")))).alias("probability"),
            F.col("best.shared").alias("shared"),
            F.col("best.paragraph").alias("paragraph"),
        )
    )


def scan_licences_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return scan_licences(read_table(spark, root, "documents"))
