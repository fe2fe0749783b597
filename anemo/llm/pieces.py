"""Texts as subword pieces of a SentencePiece vocabulary, with the N best segmentations.

All pieces that occur in a text form a lattice, and a segmentation is a path through it. A forward
Viterbi pass gives the best score of every beginning. A backward A* search then takes these scores as
exact estimates of what is left, so that it meets complete segmentations best first. No piece goes on
after a word into the next blank; the lattice falls into units of blanks and a word, each distinct unit
is solved once, and the best segmentations of a text combine those of its units.
"""

from __future__ import annotations

import hashlib
import heapq
import itertools
import os
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from anemo.llm import tokens

N_BEST = 3
#: Score of a byte that no piece covers; low enough to be a last resort.
BYTE_SCORE = -100.0
#: Scores are whole multiples of 1 / GRAIN, so that sums are exact in any order and equals are equal.
GRAIN = 1024
#: Units of similar length in bytes are solved together, longer ones one by one.
WIDTHS = (0, 8, 12, 20, 64)
#: Text of which the distinct units are solved at once.
SLICE_BYTES = 8 << 20
SPACE = 0x20


class Vocabulary:
    """Pieces as UTF-8 with plain spaces, their ids and log-probabilities, and ids of single bytes."""

    def __init__(self, pieces: dict[bytes, tuple[int, float]], byte_ids: list[int]):
        self.pieces = {p: (i, round(score * GRAIN) / GRAIN) for p, (i, score) in pieces.items()}
        self.byte_ids = np.array(byte_ids, np.int32)
        self._sizes: dict[bytes, list[int]] = {}  # of pieces that end with two given bytes, or the last of them
        for tail in {p[-2:] for p in pieces if len(p) > 1} | {bytes([a, b]) for a in range(256) for b in range(256) if bytes([b]) in pieces}:
            self._sizes[tail] = [1]
        for piece in pieces:
            if len(piece) > 1 and len(piece) not in self._sizes[piece[-2:]]:
                self._sizes[piece[-2:]].append(len(piece))
        self.longest = max(map(len, pieces), default=1)
        self._solved: dict[tuple[bytes, int], list[tuple[float, list[int]]]] = {}
        self._tables = None

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Read a .model file. Its own scores are kept if they are log-probabilities; a model of
        merges only ranks its pieces, and gets Zipf's law by rank instead."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        usual = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))]
        merges = min((model.get_score(i) for i in usual), default=0) < -1000
        byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        pieces = {}
        for rank, i in enumerate(usual):
            pieces[model.id_to_piece(i).replace("▁", " ").encode()] = i, -float(np.log(rank + 2) + np.log(np.log(size))) if merges else model.get_score(i)
        if any(b" " in p.lstrip(b" ") for p in pieces):
            raise ValueError("a piece of this vocabulary goes on from a word into a blank")
        return cls(pieces, byte_ids)

    def text(self, ids: np.ndarray) -> bytes:
        """The bytes that the pieces spell, without the blank put before a text."""
        if not hasattr(self, "_spelling"):
            self._spelling = {i: p for p, (i, _) in self.pieces.items()} | {int(i): bytes([b]) for b, i in enumerate(self.byte_ids)}
        return b"".join(map(self._spelling.__getitem__, ids))[1:]

    def arcs(self, unit: bytes, end: int):
        """Pieces that end at ``end``: (start, id, score)."""
        for size in self._sizes.get(unit[max(0, end - 2) : end], ()) if end > 1 else (1,):
            if size <= end and (found := self.pieces.get(unit[end - size : end])):
                yield end - size, *found
        yield end - 1, int(self.byte_ids[unit[end - 1]]), BYTE_SCORE

    def n_best(self, unit: bytes, n: int) -> list[tuple[float, list[int]]]:
        """The ``n`` best segmentations of a unit, best first. Of equals, the one whose last piece that
        differs is longer comes first.

        An open path is its last piece and a link to the pieces after it. Only its best way on is put
        on the agenda, and the next best once that is taken; each place is gone through ``n`` times at most.
        """
        if found := self._solved.get((unit, n)):
            return found
        best = array("d", [0.0])
        for end in range(1, len(unit) + 1):
            best.append(max(best[start] + score for start, _, score in self.arcs(unit, end)))

        def way(end: int, k: int, done: float, after):
            ways = sorted((-(best[start] + score), start, piece, score) for start, piece, score in self.arcs(unit, end))
            if k < len(ways):
                loss, start, piece, score = ways[k]
                heapq.heappush(agenda, (loss - done, start, next(serial), piece, score, end, k, done, after))

        agenda, found, serial, visits = [], [], itertools.count(), bytearray(len(unit) + 1)
        way(len(unit), 0, 0.0, None)
        while agenda and len(found) < n:
            _, start, _, piece, score, end, k, done, after = heapq.heappop(agenda)
            way(end, k + 1, done, after)
            done, path = done + score, (piece, after)
            if start:
                if visits[start] < n:
                    visits[start] += 1
                    way(start, 0, done, path)
                continue
            ids = []
            while path:
                ids.append(path[0])
                path = path[1]
            found.append((done, ids))
        if len(unit) <= WIDTHS[-1]:
            if len(self._solved) > 200_000:
                self._solved.clear()
            self._solved[unit, n] = found
        return found

    def _table(self):
        """Hash tables of the pieces with slots by the upper bits of a polynomial of their bytes;
        a piece whose slot was taken goes to the next table."""
        if self._tables is None:
            up, _ = tokens.powers(self.longest + 1)
            hashes = np.array([(tokens.BYTE_VALUES[np.frombuffer(p, np.uint8)] * up[: len(p)]).sum(dtype=np.uint64) for p in self.pieces], np.uint64)
            ids, scores = (np.array([v[k] for v in self.pieces.values()], t) for k, t in ((0, np.int32), (1, np.float32)))
            left, self._tables = np.arange(len(hashes)), []
            while len(left):
                slots = (hashes[left] >> np.uint64(44 - 10 * len(self._tables))).astype(np.int64) & 0xFFFFF
                _, first = np.unique(slots, return_index=True)
                table = np.full(1 << 20, -1, np.int32)
                table[slots[first]] = left[first]
                left = np.delete(left, first)
                self._tables.append(table)
            self._values = hashes, ids, scores
        return self._tables

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are pieces, and the numbers of these."""
        rows, places, found = np.arange(len(hashes)), [], []
        for k, table in enumerate(self._table()):
            number = table[(hashes[rows] >> np.uint64(44 - 10 * k)).astype(np.int64) & 0xFFFFF]
            taken = number >= 0
            rows, number = rows[taken], number[taken]
            same = self._values[0][number] == hashes[rows]
            places.append(rows[same])
            found.append(number[same])
            rows = rows[~same]
        return np.concatenate(places), np.concatenate(found)

    def best_and_gap(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For many short units at once: the best pieces of all, how many each unit has, and how much
        worse the second best segmentation is.

        The second best path leaves the best one somewhere, so it is the best path through any arc
        that the best one lacks; forward and backward scores give that for all arcs.
        """
        lengths = ends - starts
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        n, width = len(starts), int(lengths.max())
        alive = np.searchsorted(-lengths, -np.arange(width + 1), "right")  # units of at least that length
        up, down = tokens.powers(width + 1)
        sums = np.zeros((width + 1, n), np.uint64)
        for k in range(width):
            rows = alive[k + 1]
            sums[k + 1, :rows] = sums[k, :rows] + tokens.BYTE_VALUES[data[starts[:rows] + k]] * up[k]
        ahead, back = (np.full((width + 1, n), -np.inf, np.float32) for _ in range(2))
        ahead[0] = 0
        came, piece = np.zeros((width + 1, n), np.int8), np.zeros((width + 1, n), np.int32)
        (_, ids, scores), arcs = (self._table(), self._values)[1], []
        for end in range(1, width + 1):
            rows = alive[end]
            ahead[end, :rows] = ahead[end - 1, :rows] + BYTE_SCORE
            came[end, :rows], piece[end, :rows] = end - 1, self.byte_ids[data[starts[:rows] + end - 1]]
            arcs.append((end - 1, end, np.arange(rows), np.float32(BYTE_SCORE), piece[end, :rows].copy()))
            for start in range(max(0, end - self.longest), end):
                at, found = self.look_up((sums[end, :rows] - sums[start, :rows]) * down[start])
                if len(at):
                    score, which = scores[found], ids[found]
                    arcs.append((start, end, at, score, which))
                    reached = ahead[start, at] + score
                    better = reached > ahead[end, at]
                    at, which = at[better], which[better]
                    ahead[end, at], came[end, at], piece[end, at] = reached[better], start, which
        back[lengths, np.arange(n)] = 0
        for start, end, at, score, _ in reversed(arcs):
            back[start, at] = np.maximum(back[start, at], back[end, at] + score)
        used, place, pieces = np.zeros((width + 1, n), bool), lengths.copy(), []
        moving = np.arange(n)
        while len(moving):
            here = place[moving]
            used[here, moving] = True
            pieces.append((moving, piece[here, moving]))
            place[moving] = came[here, moving]
            moving = moving[place[moving] > 0]
        total, second = ahead[lengths, np.arange(n)], np.full(n, -np.inf, np.float32)
        for start, end, at, score, which in arcs:
            best = used[end, at] & (came[end, at] == start) & (piece[end, at] == which)
            second[at] = np.maximum(second[at], np.where(best, -np.inf, ahead[start, at] + score + back[end, at]))
        counts, gaps = np.zeros(n, np.int64), np.zeros(n)
        counts[order], gaps[order] = np.bincount(np.concatenate([u for u, _ in pieces]), minlength=n), np.maximum(total - second, 0)
        upto, flat = np.cumsum(counts), np.zeros(int(counts.sum()), np.int32)
        for k, (u, which) in enumerate(pieces):  # the k-th piece from the end of each unit
            flat[upto[order[u]] - 1 - k] = which
        return flat, counts, gaps


def units(texts: tokens.Texts) -> tuple[tokens.Texts, np.ndarray, np.ndarray]:
    """The texts with a blank before each, and the byte spans of blanks followed by a word."""
    n = len(texts)
    data = np.insert(texts.data, texts.bounds[:-1], SPACE)
    bounds = texts.bounds + np.arange(n + 1)
    blank = data == SPACE
    opens = blank.copy()
    opens[1:] &= ~blank[:-1]
    opens[bounds[:-1]] = True
    starts = np.flatnonzero(opens)
    return tokens.Texts(texts.first, data, bounds), starts, np.append(starts[1:], len(data))


def combined(options: list[tuple[int, list[tuple[float, list[int]]]]], n: int) -> list[tuple[float, list[tuple[int, list[int]]]]]:
    """The ``n`` least losses over all ways to choose one option for each unit, with the changes
    to the best choice. Only the ``n - 1`` units that lose least by a change can matter."""
    losses = [[(best[0][0] - score, unit, ids) for score, ids in best] for unit, best in options]
    ways = [(0.0, [])]
    for unit in losses:
        ways = heapq.nsmallest(n, ((loss + more, changes + ([(at, ids)] if k else [])) for (loss, changes), (k, (more, at, ids)) in itertools.product(ways, enumerate(unit))), key=lambda w: w[0])
    return ways


CHANGES = ArrayType(StructType([StructField("unit", IntegerType()), StructField("ids", ArrayType(IntegerType()))]))
OTHERS = ArrayType(StructType([StructField("loss", DoubleType()), StructField("changes", CHANGES)]))


def _segment(vocabulary: Vocabulary, n: int):
    others_type = pa.list_(pa.struct([("loss", pa.float64()), ("changes", pa.list_(pa.struct([("unit", pa.int32()), ("ids", pa.list_(pa.int32()))])))]))

    def segment(batches):
        for batch in batches:
            for part in tokens.slices(batch.column(1), SLICE_BYTES):
                texts, starts, ends = units(part)
                hashes = tokens.SpanHashes(tokens.BYTE_VALUES[texts.data]).of(starts, ends)
                _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
                long = ends[first] - starts[first] > WIDTHS[-1]
                counts, gaps, flat = np.zeros(len(first), np.int64), np.zeros(len(first)), [[]] * len(first)
                at, ids = np.zeros(len(first), np.int64), [np.zeros(0, np.int32)]
                lengths, total = ends[first] - starts[first], 0
                for least, most in zip(WIDTHS, WIDTHS[1:]):
                    some = np.flatnonzero((lengths > least) & (lengths <= most))
                    if len(some):
                        best, counts[some], gaps[some] = vocabulary.best_and_gap(texts.data, starts[first[some]], ends[first[some]])
                        at[some] = total + np.cumsum(counts[some]) - counts[some]
                        ids.append(best)
                        total += len(best)
                for u in np.flatnonzero(long):
                    best = vocabulary.n_best(texts.data[starts[first[u]] : ends[first[u]]].tobytes(), 2)
                    counts[u], gaps[u], flat[u] = len(best[0][1]), best[0][0] - best[1][0] if len(best) > 1 else np.inf, best[0][1]
                at[long] = total + np.cumsum(counts[long]) - counts[long]
                ids = np.concatenate([*ids, *(np.array(flat[u], np.int32) for u in np.flatnonzero(long))])
                sizes = counts[which]
                upto = np.append(0, np.cumsum(sizes))
                every = ids[np.repeat(at[which] - upto[:-1], sizes) + np.arange(upto[-1])]
                cut = np.searchsorted(starts, texts.bounds)
                decoded = [hashlib.sha256(vocabulary.text(every[a:b])).hexdigest() for a, b in zip(upto[cut[:-1]], upto[cut[1:]])]
                others = []
                for a, b in zip(cut[:-1], cut[1:]):
                    gap = gaps[which[a:b]]
                    near = np.argpartition(gap, min(n - 1, len(gap)) - 1)[: n - 1] if n > 1 else []
                    options = [(int(u), vocabulary.n_best(texts.data[starts[a + u] : ends[a + u]].tobytes(), n)) for u in sorted(near)]
                    others.append([{"loss": loss, "changes": [{"unit": u, "ids": x} for u, x in changes]} for loss, changes in combined(options, n)[1:]])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, len(part)), tokens.list_array(every, upto[cut], pa.int32()), pa.array(others, others_type), pa.array(decoded, pa.string())],
                    names=["id", "ids", "others", "decoded_sha256"],
                )

    return segment


def encode(documents: DataFrame, vocabulary: Vocabulary, n: int = N_BEST, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, ids, others, decoded_sha256) of each row: the piece ids of the best segmentation, the next
    best as their loss in log-probability and the units (blanks with a word, from 0) that differ, and
    the digest of the text that the ids decode to.

    Decoding gives back every text exactly. A null or empty text is the single blank before it.
    """
    schema = StructType([StructField("id", documents.schema[id_column].dataType), StructField("ids", ArrayType(IntegerType())), StructField("others", OTHERS), StructField("decoded_sha256", StringType())])
    return documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).mapInArrow(_segment(vocabulary, n), schema)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(id, text) from (id, ids)."""

    def spell(batches):
        for batch in batches:
            texts = [vocabulary.text(x.values.to_numpy()).decode() if x.is_valid else None for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["id", "text"])

    return encoded.select("id", "ids").mapInArrow(spell, StructType([encoded.schema["id"], StructField("text", StringType())]))


def encode_documents(documents: DataFrame, model_path: str | None = None) -> DataFrame:
    """doc_id, number of pieces, ids, the next best segmentations and the digest of the decoded text. The vocabulary is by default
    piece_bpe_32k.model in the folder that TOKENIZER_DIR names."""
    vocabulary = Vocabulary.load(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encode(documents, vocabulary).select(F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_pieces"), "ids", "others", "decoded_sha256")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of every document of ``documents``."""
    return encode_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
