"""N-gram Jaccard join: link documents whose five-word shingles are at least 80 % the same.

MinHash bands bring together documents that may be similar; connected bands make groups.
A group is compared as a whole or band by band, whichever takes fewer comparisons: copies share
most of their bands, while pages with a common template form long chains of few common ones.
Pairs are compared by MinHash values a few at a time. A pair is dropped
as soon as the posterior probability that it reaches the threshold is negligible. The exact
similarity of the shingle sets decides the rest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.arrays import TextBatch, mix, run_hash, run_sums
from martforge.llm.batches import portions
from martforge.operators.components import connected_components
from martforge.tables import read_table
from martforge.workspace import cut_lineage

SHINGLE = 5
# At a similarity of 0.8, two documents share no band with a probability of 7 in a million.
BANDS, BAND_ROWS = 30, 5
# Pairs are dropped below this probability of reaching the threshold.
TOLERANCE = 1e-6
STEP, MOST = 16, 64
TILE = 2000
_FACTORS = np.random.default_rng(5).integers(1, 2**63, BANDS * BAND_ROWS + MOST, dtype=np.uint64) | np.uint64(1)

_SIGNED = "doc_id bigint, content_a bigint, content_b bigint, bands array<bigint>"
_LINKS = "doc_id bigint, n_links bigint, label bigint"


def _shingles(batch: TextBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingle hashes, their texts, and a hash of each text's sequence of words.

    A text of fewer than five words is one shingle; a text without words has none.
    """
    words = batch.words()
    sums = run_sums(words.hashes())
    size = np.minimum(SHINGLE, words.counts)
    starts = np.flatnonzero(np.arange(len(words.text)) + size[words.text] <= (words.first + words.counts)[words.text])
    text = words.text[starts]
    return run_hash(sums, starts, starts + size[text]), text, run_hash(sums, words.first, words.first + words.counts)


def _min_hashes(shingles: np.ndarray, bounds: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """One row for each factor: the smallest product of each text's shingles with it."""
    return np.stack([np.minimum.reduceat(shingles * factor, bounds) for factor in factors])


def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in portions(batches):
        batch = TextBatch(part["text"].to_pylist())
        shingles, text, content = _shingles(batch)
        full, bounds = np.unique(text, return_index=True)
        bands = np.empty((len(full), BANDS), dtype=np.uint64)
        for band in range(BANDS if len(full) else 0):
            rows = _min_hashes(shingles, bounds, _FACTORS[band * BAND_ROWS : (band + 1) * BAND_ROWS])
            key = np.full(len(full), band, dtype=np.uint64)
            for row in rows:
                key = mix(key + row)
            bands[:, band] = key
        sizes = np.zeros(len(content) + 1, dtype=np.int32)
        sizes[full + 1] = BANDS
        yield pa.RecordBatch.from_arrays(
            [
                part["doc_id"],
                pa.array(content.view(np.int64)),
                pa.array(mix(content + batch.words().counts.astype(np.uint64)).view(np.int64)),
                pa.ListArray.from_arrays(np.cumsum(sizes, dtype=np.int32), pa.array(bands.ravel().view(np.int64))),
            ],
            names=["doc_id", "content_a", "content_b", "bands"],
        )


def least_matches(compared: int, threshold: float, tolerance: float) -> int:
    """Fewest equal MinHash values, of those compared, that keep a pair.

    With every similarity equally likely at first, `m` matches of `n` leave a probability of
    P(Binomial(n + 1, threshold) <= m) that the similarity reaches the threshold.
    """
    total = 0.0
    for matches in range(compared + 1):
        total += comb(compared + 1, matches) * threshold**matches * (1 - threshold) ** (compared + 1 - matches)
        if total >= tolerance:
            return matches
    return compared


def linked_pairs(texts: list[str], sides: np.ndarray, threshold: float) -> Iterator[tuple[int, np.ndarray]]:
    """Each text with those after it that reach the threshold; the ends lie on `sides` 0 and 1.

    If all texts are on side 0, every pair of them counts.
    """
    shingles, text, _ = _shingles(TextBatch(texts))
    order = np.lexsort((shingles, text))
    shingles, text = shingles[order], text[order]
    new = np.concatenate(([True], (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])))
    shingles, text = shingles[new], text[new]
    bounds = np.searchsorted(text, np.arange(len(texts) + 1))
    sizes = np.diff(bounds)
    hashes = _min_hashes(shingles, bounds[:-1], _FACTORS[-MOST:]).T.copy()
    names, numbers = np.unique(shingles, return_inverse=True)
    own = np.zeros(len(names), dtype=bool)
    crossing = sides.any()
    for i in range(len(texts) - 1):
        others = np.arange(i + 1, len(texts))
        if crossing:
            others = others[sides[others] != sides[i]]
        # The similarity can't exceed the ratio of the set sizes.
        others = others[np.minimum(sizes[others], sizes[i]) >= threshold * np.maximum(sizes[others], sizes[i])]
        matches = np.zeros(len(others), dtype=np.int64)
        for at in range(0, MOST, STEP):
            matches += (hashes[others, at : at + STEP] == hashes[i, at : at + STEP]).sum(axis=1)
            likely = matches >= least_matches(at + STEP, threshold, TOLERANCE)
            others, matches = others[likely], matches[likely]
        if not len(others):
            continue
        own[numbers[bounds[i] : bounds[i + 1]]] = True
        lengths = sizes[others]
        ends = np.cumsum(lengths)
        held = own[numbers[np.arange(ends[-1]) + np.repeat(bounds[others] - ends + lengths, lengths)]]
        common = np.add.reduceat(held, ends - lengths, dtype=np.int64)
        own[numbers[bounds[i] : bounds[i + 1]]] = False
        # Compared as common >= threshold * union, with room for rounding.
        others = others[common >= threshold * (lengths + sizes[i] - common) - 1e-9]
        if len(others):
            yield i, others


def compared_together(bands: DataFrame, groups: DataFrame) -> DataFrame:
    """Where each document meets those that it is compared with.

    Takes the `doc_id, band_no, band` of documents and the `doc_id, component` of those in groups.
    Returns `doc_id, place, band_no` and `n_parts`, the number of parts that a large place is cut into.
    The place is the component, with a `band_no` of -1, or each of the document's bands.
    """
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("n_documents"))
    shared = bands.join(groups, "doc_id")
    counts = shared.groupBy("component", "band_no", "band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    plans = counts.groupBy("component").agg(F.sum(F.col("n").cast("double") * F.col("n")).alias("by_band")).join(sizes, "component")
    by_band = F.col("by_band") < F.col("n_documents").cast("double") * F.col("n_documents")
    parts = F.ceil(F.col("n") / TILE).cast("int").alias("n_parts")
    whole = plans.where(~by_band).select("component", F.col("n_documents").alias("n"))
    in_bands = counts.join(plans.where(by_band).select("component"), "component")
    return (
        groups.join(whole, "component").select("doc_id", F.col("component").alias("place"), F.lit(-1).alias("band_no"), parts)
        .unionByName(
            shared.join(in_bands, ["component", "band_no", "band"]).select("doc_id", F.col("band").alias("place"), "band_no", parts)
        )
    )


def link_documents(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Give each document its class of near duplicates and the number of its links.

    Takes `doc_id, text`; other columns are ignored. Two documents are linked if the Jaccard
    similarity of their sets of five-word shingles is at least `threshold`; classes are the
    documents linked directly or through others. Returns one row for each id: `doc_id`,
    `class_id` (the smallest id of the class), `copy_of` (the smallest id with the same
    sequence of words) and `n_links` (linked documents, copies included).

    Texts of one to four words are one shingle. Texts without words, NULL among them, are
    linked to nothing. Rows without an id can't be named and are left out. Rows that are there
    twice count once; of different texts with the same id, only one is compared.

    Copies are compared once. Where more than 2,000 different texts meet, they are compared in
    tiles of 2,000 by 2,000, each a task of its own. An empty table gives no rows.
    """
    documents = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    signed = cut_lineage(documents.mapInArrow(sign, _SIGNED))
    content = ["content_a", "content_b"]
    full = signed.where(F.size("bands") > 0)
    distinct = full.groupBy(*content).agg(F.min("doc_id").alias("copy_of"), F.count_distinct("doc_id").alias("n_copies"))
    distinct = cut_lineage(distinct)

    originals = full.join(distinct.select(F.col("copy_of").alias("doc_id"), *content), ["doc_id", *content])
    originals = originals.dropDuplicates(["doc_id"]).select("doc_id", "bands")
    bands = originals.select("doc_id", F.posexplode("bands").alias("band_no", "band"))
    lowest = bands.groupBy("band").agg(F.min("doc_id").alias("lowest"), F.max("doc_id").alias("highest"))
    together = bands.join(lowest.where("lowest < highest"), "band").select("doc_id", "lowest").where("doc_id != lowest")
    groups = cut_lineage(connected_components(together.distinct()).withColumnRenamed("node", "doc_id"))

    part = F.pmod(F.xxhash64("doc_id"), "n_parts").cast("int")
    dealt = (
        compared_together(bands, groups)
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1)))
        .select("doc_id", "place", "band_no", "part", F.least("part", "other").alias("tile_a"), F.greatest("part", "other").alias("tile_b"))
        .join(distinct.select(F.col("copy_of").alias("doc_id"), "n_copies"), "doc_id")
        .join(originals, "doc_id")
        .join(documents, "doc_id")
    )

    def compare(tile: pa.Table) -> pa.Table:
        tile = tile.take(np.unique(tile["doc_id"].to_numpy(), return_index=True)[1])
        ids, copies = tile["doc_id"].to_numpy(), tile["n_copies"].to_numpy()
        sides = (tile["part"].to_numpy() != tile["tile_a"].to_numpy()).astype(np.int8)
        links, label = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
        band_no = tile["band_no"][0].as_py()
        bands = tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(ids), BANDS)
        for i, others in linked_pairs(tile["text"].to_pylist(), sides, threshold):
            if band_no >= 0:  # a pair counts only in the first band that both have
                others = others[(bands[others] == bands[i]).argmax(axis=1) == band_no]
                if not len(others):
                    continue
            links[i] += copies[others].sum()
            links[others] += copies[i]
            joined = np.unique(np.append(label[others], label[i]))
            label[np.isin(label, joined)] = joined[0]
        return pa.table({"doc_id": ids, "n_links": links, "label": ids[label]})

    linked = dealt.groupBy("place", "band_no", "tile_a", "tile_b").applyInArrow(compare, _LINKS)
    linked = cut_lineage(linked)
    classes = connected_components(linked.select("doc_id", "label"))
    counts = linked.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"))
    known = (
        distinct.join(counts.withColumnRenamed("doc_id", "copy_of"), "copy_of", "left")
        .join(classes.toDF("copy_of", "class_id"), "copy_of", "left")
        .select(
            *content,
            "copy_of",
            F.coalesce("class_id", "copy_of").alias("class_id"),
            (F.coalesce("n_links", F.lit(0)) + F.col("n_copies") - 1).alias("n_links"),
        )
    )
    return (
        signed.select("doc_id", *[F.when(F.size("bands") > 0, F.col(c)).alias(c) for c in content])
        .join(known, content, "left")
        .groupBy("doc_id")
        .agg(F.min(F.struct(F.coalesce("class_id", "doc_id"), F.coalesce("copy_of", "doc_id"), F.coalesce("n_links", F.lit(0)))).alias("of"))
        .select("doc_id", F.col("of.*"))
        .toDF("doc_id", "class_id", "copy_of", "n_links")
    )


def link_documents_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return link_documents(read_table(spark, root, "documents"))
