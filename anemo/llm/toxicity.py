"""Toxic passages by maximum-scoring segments.

Words and word beginnings get log-odds of toxic against clean text, with Dirichlet priors, lowered by
two standard errors so that only sure evidence counts; every other word costs a little. A linear-time
scan finds all maximal segments of a text. By the extreme-value theory of such segments, clean text of n
words holds one of score s or more with an expected number of at most n * exp(-decay * s); the logarithms
of these numbers add up to a text's evidence, which a logistic curve turns into a probability.

Words are counted once for each word they follow, so copies of a document count about once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from anemo.llm import tokens

#: The model is fitted on at most so many labelled texts of each class, and so many bytes of them, of
#: which one text has at most a sixteenth.
SAMPLE_TEXTS, SAMPLE_BYTES = 4000, 8 << 20
#: Bytes of a word's beginning that count as features beside the whole word.
BEGINNINGS = (4, 5, 6)
PRIOR, PRIOR_WEIGHT = 0.5, 10.0
STANDARD_ERRORS = 2.0
LEAST_LOG_ODDS = 1.0
#: Cost of a word without evidence.
COST = 0.1
THRESHOLD = 0.7


def features(texts: tokens.Texts) -> tuple[tokens.Words, np.ndarray]:
    """The words, and the hashes of each word and of its beginnings in a row each."""
    found = tokens.words(texts, tokens.ALPHANUMERIC)
    spans = tokens.SpanHashes(tokens.FOLDED[texts.data])
    rows = [found.hashes]
    for k, size in enumerate(BEGINNINGS):
        begins = spans.of(found.starts, np.minimum(found.starts + size, found.ends)) + np.uint64(k + 1)
        rows.append(np.where(found.ends - found.starts >= size, begins, found.hashes))
    return found, np.array(rows)


def segments(places: np.ndarray, weights: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first word, last word, score) of a text in which the words at
    ``places`` have positive ``weights`` and all others cost ``COST``. Each segment knows the nearest
    earlier one that starts from a lower total, so the search for a partner skips all between them."""
    kept: list[tuple[int, int, float, float, int]] = []  # first, last, total before, total after, lower one
    total, at = 0.0, -1
    for place, weight in zip(places.tolist(), weights.tolist()):
        before = total - COST * (place - at - 1)
        total, at = before + weight, place
        first, low, k = place, before, len(kept) - 1
        while k >= 0 and kept[k][2] >= low:
            k = kept[k][4]
        while k >= 0 and kept[k][3] < total:
            first, _, low, _, lower = kept[k]
            del kept[k:]
            k = lower
        kept.append((first, place, low, total, k))
    return [(a, b, high - low) for a, b, low, high, _ in kept]


@dataclass
class Model:
    """Sorted feature hashes with their log-odds, the decay of chance scores and the curve."""

    hashes: np.ndarray
    weights: np.ndarray
    decay: float = 1.0
    slope: float = 0.0
    base: float = 0.0

    def passages(self, texts: tokens.Texts) -> list[tuple[int, list[tuple[int, int, float]]]]:
        """For each text, its number of words and its segments."""
        found, rows = features(texts)
        scores = np.zeros(len(found.hashes))
        if len(self.hashes):
            for row in rows:
                at = np.minimum(np.searchsorted(self.hashes, row), len(self.hashes) - 1)
                scores = np.maximum(scores, np.where(self.hashes[at] == row, self.weights[at], 0))
        hits = np.flatnonzero(scores)
        cut = np.searchsorted(hits, found.bounds)
        return [(int(b - a), segments(hits[i:j] - a, scores[hits[i:j]]) if j > i else []) for a, b, i, j in zip(found.bounds, found.bounds[1:], cut, cut[1:])]

    def evidence(self, n_words: int, found: list[tuple[int, int, float]]) -> list[float]:
        """For each segment, minus the logarithm of the expected number of its like in clean text."""
        return [max(0.0, self.decay * s - np.log(n_words)) for _, _, s in found]

    def probability(self, evidence: float) -> float:
        return float(1 / (1 + np.exp(-(self.base + self.slope * np.log1p(evidence)))))


def log_odds(toxic: list[str], clean: list[str]) -> Model:
    """Features that are surely more frequent in ``toxic`` than in ``clean`` texts."""
    counted = []
    for texts in (toxic, clean):
        seen = []
        for part in tokens.slices(pa.array(texts, pa.large_string())):
            found, rows = features(part)
            before = np.append(np.uint64(0), found.hashes[:-1]) if len(found.hashes) else found.hashes
            pairs = np.stack([rows.ravel(), np.tile(before, len(rows))], 1)
            _, first = np.unique(tokens.mix(pairs[:, 0] + tokens.mix(pairs[:, 1])), return_index=True)
            seen.append(pairs[first])
        pairs = np.concatenate(seen) if seen else np.zeros((0, 2), np.uint64)
        _, first = np.unique(tokens.mix(pairs[:, 0] + tokens.mix(pairs[:, 1])), return_index=True)
        counted.append(np.unique(pairs[first, 0], return_counts=True))
    (hashes, here), (others, there) = counted
    n_toxic, n_clean = here.sum(), there.sum()
    at = np.minimum(np.searchsorted(others, hashes), max(0, len(others) - 1))
    there = np.where(others[at] == hashes, there[at], 0) if len(others) else np.zeros(len(hashes))
    prior = PRIOR + PRIOR_WEIGHT * (here + there) / max(1, n_toxic + n_clean)
    odds = np.log((here + prior) / (n_toxic + PRIOR_WEIGHT)) - np.log((there + prior) / (n_clean + PRIOR_WEIGHT))
    sure = odds - STANDARD_ERRORS * np.sqrt(1 / (here + prior) + 1 / (there + prior))
    keep = sure >= LEAST_LOG_ODDS
    return Model(hashes[keep], sure[keep])


def chance_decay(weights: np.ndarray, n_words: int) -> float:
    """The positive root of E[exp(decay * score)] = 1 for the word scores of clean text, of whose
    ``n_words`` words some have positive ``weights``; half a hit of the mean weight is added."""
    values = np.append(weights, weights.mean() if len(weights) else 5.0)
    shares = np.append(np.ones(len(weights)), 0.5) / (n_words + 1)
    low, high = 0.0, 50.0 / values.min()
    for _ in range(60):
        middle = (low + high) / 2
        mean = (shares * np.exp(np.minimum(middle * values, 500))).sum() + (1 - shares.sum()) * np.exp(-middle * COST)
        low, high = (middle, high) if mean < 1 else (low, middle)
    return low


def fit(toxic: list[str], clean: list[str]) -> Model:
    """Log-odds from one half of the texts, chance scores and curve from the other."""
    model = log_odds(toxic[::2], clean[::2])
    held = [[r for part in tokens.slices(pa.array(texts[1::2], pa.large_string())) for r in model.passages(part)] for texts in (toxic, clean)]
    n_words = sum(n for n, _ in held[1])
    model.decay = chance_decay(np.array([s for _, found in held[1] for _, _, s in found]), n_words)
    x = np.log1p([sum(model.evidence(n, found)) for rows in held for n, found in rows])
    y = np.repeat([1.0, 0.0], [len(r) for r in held])
    curve, design = np.zeros(2), np.stack([np.ones(len(x)), x], 1)
    for _ in range(30):  # Newton's steps, with a weak pull to zero
        p = 1 / (1 + np.exp(-design @ curve))
        hessian = design.T @ (design * (p * (1 - p))[:, None]) + 0.01 * np.eye(2)
        curve += np.linalg.solve(hessian, design.T @ (y - p) - 0.01 * curve)
    model.base, model.slope = float(curve[0]), float(max(0, curve[1]))
    full = log_odds(toxic, clean)
    model.hashes, model.weights = full.hashes, full.weights
    return model


def training_rows(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(toxic, text): a bounded sample of whole labelled texts, chosen by a hash of the id. Very long
    texts are not chosen, so that there is room for others; they are scored like all."""
    order = Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id")
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    picked = known.where("toxic = 1").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_TEXTS).unionAll(known.where("toxic = 0").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_TEXTS))
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text")).where(F.octet_length("text") <= SAMPLE_BYTES // 16)
    sample = texts.join(F.broadcast(picked), "doc_id").withColumn("upto", F.sum(F.octet_length("text")).over(order))
    return sample.where(F.col("upto") <= SAMPLE_BYTES).orderBy("toxic", F.xxhash64("doc_id"), "doc_id").select("toxic", "text")


def score_documents(documents: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, score, passages): the probability that a text is toxic, and its significant passages as
    first word, last word and score. Null texts are empty and get the score of no evidence."""

    def score(batches):
        for batch in batches:
            for part in tokens.slices(batch.column(1)):
                chances, passages = [], []
                for n, found in model.passages(part):
                    evidence = model.evidence(n, found)
                    chances.append(model.probability(sum(evidence)))
                    passages.append([{"first": a, "last": b, "score": s} for (a, b, s), e in zip(found, evidence) if e > 0])
                kind = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("score", pa.float64())]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, len(part)), pa.array(chances, pa.float64()), pa.array(passages, kind)], names=["id", "score", "passages"]
                )

    from pyspark.sql.types import ArrayType

    passage = StructType([StructField("first", LongType()), StructField("last", LongType()), StructField("score", DoubleType())])
    schema = StructType([StructField("id", documents.schema[id_column].dataType), StructField("score", DoubleType()), StructField("passages", ArrayType(passage))])
    return documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).mapInArrow(score, schema)


def rate_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores for every row of ``documents``, learnt from ``labels`` of two thirds of the ids.

    ``held_out`` rows, by a checksum of the id, are never learnt from. Without labels of both
    classes every text scores 0.5. Rows without an id are scored and not held out; repeated rows
    get the same score.
    """
    held_out = lambda: F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    rows = training_rows(documents, labels.where(~held_out())).collect()
    texts = [[r["text"] for r in rows if r["toxic"] == k] for k in (1, 0)]
    model = fit(*texts) if min(map(len, texts)) > 1 else Model(np.zeros(0, np.uint64), np.zeros(0))
    scored = score_documents(documents, model).withColumnRenamed("id", "doc_id")
    return scored.select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), F.size("passages").cast("long").alias("n_passages")
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document of ``documents``, learnt from ``labels``."""
    return rate_toxicity(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
