"""SentencePiece encoding with the N best segmentations, and decoding.

Pieces never reach from one word into the next, so each different word is segmented once.
Forward Viterbi scores give the best segmentation of a word. A backward A* search uses the
same scores as exact estimates of what is still ahead, and so finds segmentations in the
order of their scores. Only words with the smallest loss for their second-best segmentation
can differ among a text's N best ones, so the search runs over the lattice of those words.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.arrays import TextBatch, run_hash, run_sums, runs_of, slices
from martforge.llm.batches import portions
from martforge.tables import read_table

SPACE = "▁"
MOST_WORDS = 400_000
DECODED_ROWS = 256
_ENCODED = "doc_id bigint, ids array<int>, other_ids array<array<int>>, scores array<double>, n_pieces array<int>"


class PieceModel:
    """Pieces and scores of a SentencePiece model with byte fallback and a leading space."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in ids]
        self.bytes = np.array([i for i in ids if model.is_byte(i)])
        if len(self.bytes) != 256:
            raise ValueError(f"{path} has no byte pieces, so it can't encode every text")
        normal = [i for i in ids if not special[i] and not model.is_byte(i)]
        self.pieces = {model.id_to_piece(i): (i, model.get_score(i)) for i in normal}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.pieces):
            raise ValueError(f"{path} has pieces that reach over several words")
        self.longest = max(map(len, self.pieces))
        # A character without a piece is spelled in bytes, at a score below that of any piece in use.
        self.spelled = min(score for _, score in self.pieces.values() if score > -1e8) - 10
        names = list(self.pieces)
        letters = np.array([ord(letter) for name in names for letter in name], dtype=np.uint64)
        ends = np.cumsum(list(map(len, names)))
        hashes = run_hash(run_sums(letters + np.uint64(1)), ends - list(map(len, names)), ends)
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        # Most runs of letters are no piece; their leading hash bits tell it for all but a few.
        self.possible = np.zeros(1 << 22, dtype=bool)
        self.possible[hashes >> np.uint64(42)] = True
        self.ids = np.array([self.pieces[name][0] for name in names])[order]
        self.scores = np.array([self.pieces[name][1] for name in names])[order]
        text = {i: name.replace(SPACE, " ").encode() for name, (i, _) in self.pieces.items()}
        text |= {int(i): bytes([value]) for value, i in enumerate(self.bytes)}
        self.text_sizes = np.array([len(text.get(i, b"")) for i in ids])
        self.text_starts = np.cumsum(self.text_sizes) - self.text_sizes
        self.text = np.frombuffer(b"".join(text.get(i, b"") for i in ids), np.uint8)

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """Texts of the runs of ids between the bounds, without the leading space.

        Control pieces have no text.
        """
        sizes = self.text_sizes[ids]
        data = slices(self.text, self.text_starts[ids], sizes).tobytes()
        cuts = np.concatenate(([0], np.cumsum(sizes)))[bounds]
        return [data[start:end].decode("utf-8", "replace")[1:] for start, end in zip(cuts, cuts[1:])]


@lru_cache(maxsize=1)
def load_model(path: str) -> PieceModel:
    return PieceModel(path)


class Segmenter:
    """Best segmentation of every word met so far, and the loss of its second-best one."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.place: dict[int, int] = {}
        self.words: list[str] = []
        self.ids = np.empty(0, dtype=np.int32)  # of all words, one after another
        self.sizes = np.empty(0, dtype=np.int64)
        self.starts = np.empty(0, dtype=np.int64)
        self.scores = np.empty(0)
        self.losses = np.empty(0)

    def _edges(self, words: list[str]) -> tuple[np.ndarray, ...]:
        """All pieces in the words: begin and end node, id and score. A word has a node more than letters."""
        model = self.model
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
        sums = run_sums(letters + np.uint64(1))
        word = np.repeat(np.arange(len(words)), sizes)
        last = np.cumsum(sizes)[word]
        at = np.arange(len(letters))
        begins, ends, ids, scores = [], [], [], []
        for length in range(1, model.longest + 1):
            fits = at[at + length <= last]
            hashes = run_hash(sums, fits, fits + length)
            if length > 1:
                likely = model.possible[hashes >> np.uint64(42)]
                fits, hashes = fits[likely], hashes[likely]
            found = np.minimum(np.searchsorted(model.hashes, hashes), len(model.hashes) - 1)
            known = model.hashes[found] == hashes
            if length == 1:  # one letter is always possible, if need be in bytes
                ids.append(np.where(known, model.ids[found], -1))
                scores.append(np.where(known, model.scores[found], model.spelled))
            else:
                fits = fits[known]
                ids.append(model.ids[found[known]])
                scores.append(model.scores[found[known]])
            begins.append(fits + word[fits])
            ends.append(begins[-1] + length)
        return sizes, *map(np.concatenate, (begins, ends, ids, scores))

    @staticmethod
    def _best(first: np.ndarray, begins: np.ndarray, ends: np.ndarray, scores: np.ndarray, n_nodes: int, step: np.ndarray):
        """Best score from the first nodes to each node, and the edge that reaches it so."""
        best = np.full(n_nodes, -np.inf)
        best[first] = 0
        through = np.full(n_nodes, -1)
        order = np.lexsort((ends, step))
        for start, end in zip((bounds := runs_of(step[order]))[:-1], bounds[1:]):
            edges = order[start:end]
            total = best[begins[edges]] + scores[edges]
            nodes = runs_of(ends[edges])
            top = np.maximum.reduceat(total, nodes[:-1])
            hit = np.flatnonzero(total == np.repeat(top, np.diff(nodes)))[::-1]
            best[ends[edges[nodes[:-1]]]] = top
            through[ends[edges[hit]]] = edges[hit]
        return best, through

    def learn(self, words: list[str]) -> None:
        sizes, begins, ends, ids, scores = self._edges(words)
        last = np.cumsum(sizes + 1) - 1
        first = last - sizes
        n_nodes = int(last[-1]) + 1
        origin = np.repeat(first, sizes + 1)
        forward, through = self._best(first, begins, ends, scores, n_nodes, ends - origin[ends])
        final = np.repeat(last, sizes + 1)
        backward, _ = self._best(last, ends, begins, scores, n_nodes, final[begins] - begins)
        chosen = np.zeros(len(begins), dtype=bool)
        node, open_ = last.copy(), np.arange(len(words))
        while len(open_):
            edge = through[node[open_]]
            chosen[edge] = True
            node[open_] = begins[edge]
            open_ = open_[node[open_] > first[open_]]
        word = np.searchsorted(first, begins, "right") - 1
        second = np.full(len(words), -np.inf)
        np.maximum.at(second, word[~chosen], (forward[begins] + scores + backward[ends])[~chosen])
        path = np.flatnonzero(chosen)
        path = path[np.argsort(begins[path])]
        chosen_ids, owner = ids[path], word[path]
        unknown = np.flatnonzero(chosen_ids < 0)
        if len(unknown):
            letters = [words[w][at] for w, at in zip(owner[unknown], (begins[path] - first[owner])[unknown])]
            spelled = [letter.encode("utf-8", "surrogatepass") for letter in letters]
            times = np.ones(len(path), dtype=np.int64)
            times[unknown] = list(map(len, spelled))
            chosen_ids, owner = np.repeat(chosen_ids, times), np.repeat(owner, times)
            chosen_ids[chosen_ids < 0] = self.model.bytes[np.frombuffer(b"".join(spelled), np.uint8)]
        sizes = np.bincount(owner, minlength=len(words))
        self.starts = np.append(self.starts, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.append(self.sizes, sizes)
        self.ids = np.append(self.ids, chosen_ids.astype(np.int32))
        self.words += words
        self.scores = np.append(self.scores, forward[last])
        self.losses = np.append(self.losses, np.maximum(forward[last] - second, 0))

    def find(self, hashes: np.ndarray, word_at: Callable[[int], str]) -> np.ndarray:
        """Places of the words in the tables; those not met before are segmented first."""
        keys = hashes.tolist()
        places = np.fromiter(map(self.place.get, keys, repeat(-1)), np.int64, len(keys))
        new = np.flatnonzero(places < 0)
        if len(new):
            places[new] = np.arange(len(self.words), len(self.words) + len(new))
            self.place.update(zip(hashes[new].tolist(), places[new].tolist()))
            self.learn([word_at(i) for i in new.tolist()])
        return places


@lru_cache(maxsize=1)
def known_words(path: str) -> list[Segmenter]:
    """The words that this worker has met, kept from one task to the next."""
    return [Segmenter(load_model(path))]


def best_segmentations(model: PieceModel, words: tuple[str, ...], n_best: int) -> list[tuple[float, list[int]]]:
    """The N best segmentations of a run of words, as score and ids, best first.

    The search goes backward from the end of the text. The forward Viterbi score of a node is
    the exact best score of the way that is left, so complete paths appear in order.
    """
    text = "".join(words)
    begins: list[list[tuple[int, float, tuple[int, ...]]]] = [[] for _ in range(len(text) + 1)]
    forward = [0.0] + [-np.inf] * len(text)
    for end in range(1, len(text) + 1):
        for start in range(max(0, end - model.longest), end):
            piece = model.pieces.get(text[start:end])
            if piece is None and end - start == 1:
                piece = -1, model.spelled
            if piece is not None:
                begins[end].append((start, piece[1], piece[0]))
                forward[end] = max(forward[end], forward[start] + piece[1])
    heap, count, found = [(-forward[-1], 0, len(text), 0.0, None)], 1, []
    while heap and len(found) < n_best:
        total, _, node, behind, path = heapq.heappop(heap)
        if node == 0:
            ids, at = [], 0
            while path:
                i, end, path = path
                ids += [i] if i >= 0 else model.bytes[list(text[at].encode("utf-8", "surrogatepass"))].tolist()
                at = end
            found.append((-total, ids))
            continue
        for start, score, i in begins[node]:
            heapq.heappush(heap, (-(forward[start] + score + behind), count, start, score + behind, (i, node, path)))
            count += 1
    return found


def _ways(model: PieceModel, word: str, ids: tuple[int, ...], n_best: int) -> list[tuple[float, list[int]]]:
    """The N best segmentations of a word as score and ids; of equally good ones, `ids` comes first."""
    found = best_segmentations(model, (word,), n_best)
    return [(found[0][0], list(ids)), *[way for way in found if way[1] != list(ids)]][:n_best]


def _combined(ways: list[list[tuple[float, list[int]]]], n_best: int) -> list[tuple[float, list[list[int]]]]:
    """The N best choices of one way for each word, best first."""
    best: list[tuple[float, list[list[int]]]] = [(0.0, [])]
    for own in ways:
        both = [(score + more, [*chosen, ids]) for score, chosen in best for more, ids in own]
        best = sorted(both, key=lambda choice: -choice[0])[:n_best]
    return best


def _lists(arrays: list[np.ndarray], offsets: np.ndarray | list[int]) -> pa.ListArray:
    """Lists of arrays of ids; the offsets count arrays."""
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    ids = pa.array(np.concatenate([np.empty(0, np.int32), *arrays]), pa.int32())
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.ListArray.from_arrays(pa.array(ends), ids))


def encoded_batches(batches: Iterable[pa.RecordBatch], model_path: str, n_best: int) -> Iterator[pa.RecordBatch]:
    """Encode batches of `doc_id, text`, a portion of text at a time."""
    model = load_model(model_path)
    kept = known_words(model_path)
    ways = lru_cache(maxsize=50_000)(lambda word, ids: _ways(model, word, ids, n_best))
    for part in portions(batches):
        if len(kept[0].words) > MOST_WORDS:
            kept[0] = Segmenter(model)
        known = kept[0]
        texts = part["text"].to_pylist()
        batch = TextBatch([" " + text.replace("▁", " ") if text else "" for text in texts])
        data = batch.data
        # A word begins with its spaces; line feeds stand alone.
        before = np.concatenate(([10], data[:-1]))
        starts = np.flatnonzero(((data == 32) & (before != 32)) | (data == 10) | (before == 10))
        ends = np.append(starts[1:], len(data))
        inside = np.ones(len(data), dtype=bool)
        inside[batch.starts + batch.sizes] = False
        starts, ends = starts[inside[starts]], ends[inside[starts]]
        hashes, first, word = np.unique(run_hash(batch.byte_sums(), starts, ends), return_index=True, return_inverse=True)
        raw = data.tobytes()
        spans = list(zip(starts[first].tolist(), ends[first].tolist()))

        def word_at(i: int) -> str:
            start, end = spans[i]
            return raw[start:end].decode("utf-8", "surrogatepass").replace(" ", SPACE)

        places = known.find(hashes, word_at)[word]
        bounds = np.searchsorted(starts, np.append(batch.starts, len(data)))
        sizes = known.sizes[places]
        ids = slices(known.ids, known.starts[places], sizes)
        word_ids = np.concatenate(([0], np.cumsum(sizes)))
        tokens = word_ids[bounds]
        # The N best segmentations differ only in the N - 1 words that lose least by another one.
        scores, counts, others, n_others = [], [], [], [0]
        for start, end in zip(bounds, bounds[1:]):
            own = places[start:end]
            losses = known.losses[own]
            few = np.argpartition(losses, n_best - 2)[: n_best - 1] if len(own) >= n_best else np.arange(len(own))
            few = np.sort(few) + start
            froms, tos = word_ids[few].tolist(), word_ids[few + 1].tolist()
            words = [known.words[p] for p in places[few]]
            best = _combined([ways(*way) for way in zip(words, [tuple(ids[a:b].tolist()) for a, b in zip(froms, tos)])], n_best)
            gaps = [ids[a:b] for a, b in zip([word_ids[start], *tos], [*froms, word_ids[end]])]
            found = [ids[word_ids[start] : word_ids[end]]]
            for _, chosen in best[1:]:
                parts = [part for gap, own_ids in zip(gaps, chosen) for part in (gap, np.array(own_ids, np.int32))]
                found.append(np.concatenate([*parts, gaps[-1]]))
            others += found[1:]
            n_others.append(len(others))
            total = known.scores[own].sum() - best[0][0]
            scores.append([total + score for score, _ in best])
            counts.append(list(map(len, found)))
        yield pa.RecordBatch.from_arrays(
            [
                part["doc_id"],
                pa.ListArray.from_arrays(tokens.astype(np.int32), pa.array(ids, pa.int32())),
                _lists(others, n_others),
                pa.array(scores, pa.list_(pa.float64())),
                pa.array(counts, pa.list_(pa.int32())),
            ],
            names=["doc_id", "ids", "other_ids", "scores", "n_pieces"],
        )


def encode_documents(documents: DataFrame, model_path: str, n_best: int = 3) -> DataFrame:
    """Encode each text in its N best segmentations.

    Takes `doc_id, text`; other columns are ignored. `model_path` is a model file that every
    worker can read. Returns for each row `doc_id`, the `ids` of the best segmentation,
    `other_ids` with those of each further one, and for all N, best first, `scores` and `n_pieces`. Short texts may have fewer. Of
    segmentations with equal scores any may come first. An empty or NULL text has no ids, and
    one empty segmentation.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return encoded_batches(batches, model_path, n_best)

    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(encode, _ENCODED)


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """Turn `ids` back into `text`; the other columns stay. NULL ids give an empty text."""

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(model_path)
        for batch in batches:
            place = batch.schema.get_field_index("ids")
            for start in range(0, batch.num_rows, DECODED_ROWS):
                part = batch.slice(start, DECODED_ROWS)
                ids = pc.fill_null(part["ids"], pa.scalar([], part["ids"].type))
                bounds = np.concatenate(([0], np.cumsum(pc.list_value_length(ids))))
                yield part.set_column(place, "text", pa.array(model.decode(ids.flatten().to_numpy(), bounds), pa.string()))

    columns = [f"`{field.name}` {field.dataType.simpleString()}" for field in encoded.schema if field.name != "ids"]
    place = encoded.columns.index("ids")
    return encoded.mapInArrow(decode, ", ".join([*columns[:place], "text string", *columns[place:]]))


def segmentations_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode all documents with the piece model in the folder that `TOKENIZER_DIR` names.

    Returns `doc_id`, and for each of the three best segmentations its score, number of pieces,
    a checksum of its ids, and the digest of the text that they decode to. Both steps run in one
    pass, so the ids never leave the worker.
    """
    model_path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(model_path)
        for batch in encoded_batches(batches, model_path, 3):
            checksums, digests = [], []
            for lists in (batch["ids"], batch["other_ids"].flatten()):
                ids, bounds = lists.flatten().to_numpy(), lists.offsets.to_numpy()
                texts = model.decode(ids, bounds)
                checksums.append([zlib.crc32(ids[start:end].tobytes()) for start, end in zip(bounds, bounds[1:])])
                digests.append([hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest() for text in texts])
            cuts = batch["other_ids"].offsets.to_pylist()
            checksums, digests = (
                [[first, *others[start:end]] for first, start, end in zip(best, cuts, cuts[1:])]
                for best, others in (checksums, digests)
            )
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["scores"], batch["n_pieces"], pa.array(checksums, pa.list_(pa.int64())),
                 pa.array(digests, pa.list_(pa.string()))],
                names=["doc_id", "scores", "n_pieces", "ids_crc32", "decoded_sha256"],
            )

    documents = read_table(spark, root, "documents").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return documents.mapInArrow(
        digest, "doc_id bigint, scores array<double>, n_pieces array<int>, ids_crc32 array<bigint>, decoded_sha256 array<string>"
    )
