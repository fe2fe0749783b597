"""Benchmark passages in training text, found with a positional inverted index.

The index is a table of segments. A segment holds a few megabytes of whole documents: its terms,
and for each term the sorted positions at which it occurs. Test phrases are looked up segment by
segment: the postings of a phrase's rarest word give the places where the phrase could start, and
the postings of its other words, shifted by their place in the phrase, strike out places from the
next rarest word on. No posting list leaves its segment, so frequent words and passages cost no
shuffle, and test items are taken in blocks of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anemo.llm import tokens
from anemo.llm.store import written

WINDOW_WORDS = 10
NEAR_WORDS = 2
#: Positions left free between documents; a phrase with shifts below this stays in one document.
GAP = 64
ITEM_BLOCK_BYTES = 16 << 20
INDEX_SCHEMA = "segment string, doc_ids array<string>, n_words array<int>, terms binary, ends binary, positions binary"


def build_index(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Write the postings of every word of every document; one row for each segment.

    Words are runs of ASCII letters, digits and characters beyond ASCII, with A-Z as a-z. A null
    text has no words; a null id stays null; repeated rows are documents of their own.
    """

    def segments(batches):
        from pyspark import TaskContext

        made = 0
        for batch in batches:
            for part in tokens.slices(batch.column(1)):
                found = tokens.words(part, tokens.ALPHANUMERIC)
                counts = np.diff(found.bounds)
                at = np.arange(len(found.hashes)) + np.repeat(np.arange(len(part)) * GAP, counts)
                order = np.argsort(found.hashes, kind="stable")
                terms = found.hashes[order]
                last = np.flatnonzero(np.append(terms[1:] != terms[:-1], True)) if len(terms) else np.zeros(0, np.int64)
                made += 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([f"{TaskContext.get().partitionId()}-{made}"]),
                        pa.array([batch.column(0).slice(part.first, len(part)).to_pylist()], pa.list_(pa.string())),
                        pa.array([counts.tolist()], pa.list_(pa.int32())),
                        pa.array([terms[last].tobytes()], pa.binary()),
                        pa.array([(last + 1).astype(np.int32).tobytes()], pa.binary()),
                        pa.array([at[order].astype(np.int32).tobytes()], pa.binary()),
                    ],
                    names=["segment", "doc_ids", "n_words", "terms", "ends", "positions"],
                )

    rows = documents.select(F.col(id_column).cast("string"), F.col(text_column).cast("string"))
    return written(rows.mapInArrow(segments, INDEX_SCHEMA), "postings")


class Phrases:
    """Windows of consecutive words of test items: a row of word hashes for each window."""

    def __init__(self, ids: list[str], texts: list[str], window: int):
        grids, owners, lengths = [], [], []
        for part in tokens.slices(pa.array(texts, pa.large_string())):
            found = tokens.words(part, tokens.ALPHANUMERIC)
            for i, (a, b) in enumerate(zip(found.bounds[:-1], found.bounds[1:])):
                n = min(window, b - a)
                if n:
                    grid = np.zeros((b - a - n + 1, window), np.uint64)
                    grid[:, :n] = np.lib.stride_tricks.sliding_window_view(found.hashes[a:b], n)
                    grids.append(grid)
                    owners.append(np.full(len(grid), part.first + i))
                    lengths.append(np.full(len(grid), n))
        self.ids = ids
        self.words = np.concatenate(grids) if grids else np.zeros((0, window), np.uint64)
        self.owner = np.concatenate(owners) if owners else np.zeros(0, np.int64)
        self.length = np.concatenate(lengths) if lengths else np.zeros(0, np.int64)


def locate(phrases: Phrases, terms: np.ndarray, ends: np.ndarray, positions: np.ndarray, slack: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(phrase, start, position of its rarest word) of every place in a segment where each word
    of a phrase stands within ``slack`` positions of its place, as counted from the rarest."""
    nowhere = (np.zeros(0, np.int64),) * 3
    if not len(terms) or not len(phrases.owner):
        return nowhere
    width = phrases.words.shape[1]
    used = np.arange(width) < phrases.length[:, None]
    term = np.minimum(np.searchsorted(terms, phrases.words), len(terms) - 1)
    alive = np.flatnonzero(((terms[term] == phrases.words) | ~used).all(axis=1))
    if not len(alive):
        return nowhere
    begins = np.append(0, ends[:-1])
    counts = np.where(used[alive], (ends - begins)[term[alive]], np.iinfo(np.int64).max)
    order = np.argsort(counts, axis=1, kind="stable")
    span = int(positions.max()) + 2 * GAP
    postings = np.repeat(np.arange(len(terms)) * span, ends - begins) + positions
    rarest = order[:, 0]
    lists = term[alive, rarest]
    sizes = (ends - begins)[lists]
    row = np.repeat(np.arange(len(alive)), sizes)
    within = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    start = positions[np.repeat(begins[lists], sizes) + within] - rarest[row]
    for k in range(1, width):
        place = order[row, k]
        there = place >= phrases.length[alive[row]]
        shifted = start + place
        key = term[alive[row], place] * span + shifted
        near = np.minimum(np.searchsorted(postings, key - np.minimum(slack, shifted)), len(postings) - 1)
        keep = there | ((postings[near] >= key - slack) & (postings[near] <= key + slack) & (shifted >= 0))
        row, start = row[keep], start[keep]
    return alive[row], start, start + order[row, 0]


def _search(phrases: Phrases, slack: int):
    def search(batches):
        for batch in batches:
            for row in batch.to_pylist():
                n_words = np.array(row["n_words"], np.int64)
                first = np.append(0, np.cumsum(n_words + GAP))
                terms = np.frombuffer(row["terms"], np.uint64)
                ends = np.frombuffer(row["ends"], np.int32).astype(np.int64)
                positions = np.frombuffer(row["positions"], np.int32).astype(np.int64)
                near, _, at = locate(phrases, terms, ends, positions, slack)
                exact, start, seen = locate(phrases, terms, ends, positions, 0) if len(near) else (near, at, at)
                items, near_items, runs = ([[] for _ in n_words] for _ in range(3))
                for found, where, into in ((near, at, near_items), (exact, seen, items)):
                    doc = np.searchsorted(first, where, "right") - 1
                    for d, item in np.unique(np.stack([doc, phrases.owner[found]], axis=1), axis=0).tolist():
                        into[d].append(phrases.ids[item])
                if len(exact):
                    steps = np.bincount(start, minlength=first[-1] + 1) - np.bincount(start + phrases.length[exact], minlength=first[-1] + 1)
                    edges = np.flatnonzero(np.diff(np.append(0, np.cumsum(steps) > 0).astype(np.int8)))
                    for a, b in edges.reshape(-1, 2).tolist():
                        d = int(np.searchsorted(first, a, "right")) - 1
                        runs[d].append({"from": a - int(first[d]), "to": b - int(first[d])})
                yield pa.RecordBatch.from_pylist(
                    [
                        {"segment": row["segment"], "place": i, "doc_id": d, "n_words": int(n), "items": items[i], "near_items": near_items[i], "runs": runs[i]}
                        for i, (d, n) in enumerate(zip(row["doc_ids"], n_words))
                    ],
                    schema=pa.schema(
                        [("segment", pa.string()), ("place", pa.int32()), ("doc_id", pa.string()), ("n_words", pa.int64()), ("items", pa.list_(pa.string())), ("near_items", pa.list_(pa.string())), ("runs", pa.list_(pa.struct([("from", pa.int32()), ("to", pa.int32())])))]
                    ),
                )

    return search


def find_phrases(index: DataFrame, items: DataFrame, item_column: str = "item_id", text_column: str = "text", window: int = WINDOW_WORDS, slack: int = NEAR_WORDS) -> DataFrame:
    """For each indexed document, the items of which a phrase of ``window`` consecutive words
    (a shorter item: all its words) occurs exactly (``items``) or with each word at most ``slack``
    places off (``near_items``), and the word runs that exact phrases cover.

    Items without words or with a null text match nothing. Items are read in blocks of about
    16 MB; each block is one pass over the index, so any number of items is searched whole.
    """
    texts = items.select(F.col(item_column).cast("string").alias("item"), F.col(text_column).cast("string").alias("text")).where("text is not null")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, found = 1 + size // ITEM_BLOCK_BYTES, None
    schema = "segment string, place int, doc_id string, n_words bigint, items array<string>, near_items array<string>, runs array<struct<`from`: int, `to`: int>>"
    for block in range(blocks):
        rows = texts.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        phrases = Phrases([r["item"] for r in rows], [r["text"] for r in rows], window)
        part = index.mapInArrow(_search(phrases, slack), schema)
        found = part if found is None else found.unionAll(part)
    return found.groupBy("segment", "place").agg(
        F.first("doc_id").alias("doc_id"),
        F.first("n_words").alias("n_words"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
        F.array_distinct(F.flatten(F.collect_list("near_items"))).alias("near_items"),
        F.array_sort(F.flatten(F.collect_list("runs"))).alias("runs"),
    )


#: Words in the union of sorted runs: each run adds what lies beyond the furthest end so far.
COVERED_WORDS = """aggregate(runs, struct(0L as n, 0 as upto),
    (s, r) -> struct(s.n + greatest(0, r.to - greatest(r.from, s.upto)) as n, greatest(s.upto, r.to) as upto), s -> s.n)"""


def find_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document: its words, those inside benchmark phrases, and the items.

    Extra columns of either table are ignored. An empty benchmark leaves every document clean.
    """
    id_type = documents.schema["doc_id"].dataType
    return find_phrases(build_index(documents), benchmark).select(
        F.col("doc_id").cast(id_type).alias("doc_id"),
        "n_words",
        F.expr(COVERED_WORDS).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("runs") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def remove_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark phrase, with their columns."""
    verdicts = find_contamination(documents, benchmark).where("contaminated and doc_id is not null")
    return documents.join(verdicts.select("doc_id").distinct(), "doc_id", "left_anti")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of ``documents`` against every item of ``benchmark``."""
    return find_contamination(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
