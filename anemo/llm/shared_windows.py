"""Removal of word sequences that an earlier document holds too, by level-wise doubling.

Windows are looked up across the corpus at a short length first. Only where they are repeated is the
text looked at again, at up to twice that length, and so on until the asked length is reached or no
candidate is left. A longer window is judged by one window of the length before: the one with the least
hash among those inside it, which equal windows have in common. So each level but the last sends one
window in several to the shuffle, and text that is unique leaves after the first.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from anemo.llm import tokens

LENGTH = 13
#: No level starts with windows longer than this.
SHORTEST = 8

WINDOW_SCHEMA = "name bigint, id bigint, place int, known boolean"


def levels(length: int) -> list[int]:
    """Window lengths up to ``length``, each at most twice the one before."""
    found = [length]
    while found[0] > SHORTEST:
        found.insert(0, (found[0] + 1) // 2)
    return found


def _least_of_next(names: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` neighbours, the place of its first least value."""
    at, covered = np.arange(len(names)), 1
    while covered < width:
        step = min(covered, width - covered)
        left, right = at[:-step], at[step:]
        at = np.where(names[right] < names[left], right, left)
        covered += step
    return at


def candidates(words: tokens.Words, lengths: list[int], level: int, repeated: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Places and names of the windows of a level that must be looked up. ``repeated`` tells for
    each word whether the window of the level before that starts there is repeated."""
    place = np.arange(len(words.hashes))
    room = np.repeat(words.bounds[1:], np.diff(words.bounds)) - place
    at = np.flatnonzero(room >= lengths[level])
    if not len(at):
        return at, np.zeros(0, np.uint64)
    names = cache(lambda level: tokens.SpanHashes(words.hashes).rolling(lengths[level]))

    def part_of(level: int, at: np.ndarray) -> np.ndarray:
        """The window of ``level`` that speaks for the one of the next level at each place."""
        return _least_of_next(names(level), lengths[level + 1] - lengths[level] + 1)[at]

    if repeated is not None:
        at = at[repeated[part_of(level - 1, at)]]
    if level + 1 < len(lengths):
        longer = np.flatnonzero(room >= lengths[level + 1])
        wanted = np.zeros(len(place), bool)
        if len(longer):
            wanted[part_of(level, longer)] = True
        at = at[wanted[at]]
    return at, names(level)[at]


def _marks(words: tokens.Words, places: pa.Array, length: int) -> np.ndarray:
    """The listed places of each text, where it has ``length`` words left, as flags over all words of the slice."""
    flags = np.zeros(len(words.hashes), bool)
    lists = np.diff(places.offsets.to_numpy())
    values = places.values.slice(places.offsets[0].as_py(), int(lists.sum())).to_numpy()
    first, end = np.repeat(words.bounds[:-1], lists), np.repeat(words.bounds[1:], lists)
    at = first + values
    flags[at[at + length <= end]] = True
    return flags


def _windows(lengths: list[int], level: int):
    """Windows to look up. Where a slice of text holds one in several documents, only those of the
    smallest id need the lookup: the others are known to be repeated and are dealt
    out by id and place."""
    last = level + 1 == len(lengths)

    def windows(batches):
        for batch in batches:
            for part in tokens.slices(batch.column(1)):
                words = tokens.words(part, ~tokens.BLANKS, fold=False)
                repeated = _marks(words, batch.column(2).slice(part.first, len(part)), lengths[level - 1]) if level else None
                at, names = candidates(words, lengths, level, repeated)
                if not len(at):
                    continue
                text = np.searchsorted(words.bounds, at, "right") - 1
                ids = batch.column(0).slice(part.first, len(part)).to_numpy()[text]
                order = np.lexsort((ids, names))
                heads = np.append(True, names[order][1:] != names[order][:-1])
                group = np.empty(len(order), np.int64)
                group[order] = np.cumsum(heads) - 1
                least, most = ids[order][heads], ids[order][np.append(heads[1:], True)]
                later = ids != least[group]
                known = later if last else (least != most)[group]
                columns = [np.where(later, ids + (at >> 10), names.view(np.int64)), ids, (at - words.bounds[text]).astype(np.int32), known]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["name", "id", "place", "known"])

    return windows


def repeated_places(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """(id, places): where in each text of ``texts`` (id, content) a window of ``length`` words starts
    that also starts in a text with a smaller id. Texts without one have no row."""
    lengths, found = levels(length), None
    for level in range(len(lengths)):
        live = texts if found is None else texts.join(found, "id")
        windows = live.mapInArrow(_windows(lengths, level), WINDOW_SCHEMA)
        same = Window.partitionBy("name")
        other = F.col("id") if level + 1 == len(lengths) else F.max("id").over(same)
        windows = windows.withColumn("known", F.col("known") | (F.min("id").over(same) < other)).where("known")
        found = windows.groupBy("id").agg(F.collect_list("place").alias("places"))
    return found


def _cut(length: int):
    def cut(batches):
        for batch in batches:
            places = batch.column(2)
            for part in tokens.slices(batch.column(1)):
                words = tokens.words(part, ~tokens.BLANKS, fold=False)
                starts = np.flatnonzero(_marks(words, places.slice(part.first, len(part)), length))
                steps = np.zeros(len(words.hashes) + length + 1, np.int64)
                steps[starts] += 1
                steps[starts + length] -= 1
                left = np.cumsum(steps)[: len(words.hashes)] == 0
                text = np.repeat(np.arange(len(part)), np.diff(words.bounds))
                n_left = np.bincount(text[left], minlength=len(part))
                # Bytes of the words that stay, each but a text's last with the blank after it.
                opens, closes, owner = words.starts[left], words.ends[left], text[left]
                blanks = closes[:-1][owner[1:] == owner[:-1]]
                data = part.data.copy()
                data[blanks] = 0x20
                inside = np.zeros(len(data) + 1, np.int8)
                inside[opens] += 1
                inside[closes] -= 1
                keep = np.cumsum(inside[:-1], dtype=np.int8) > 0
                keep[blanks] = True
                bounds = np.append(0, np.cumsum(keep))[part.bounds].astype(np.int32)
                kept = pa.StringArray.from_buffers(len(part), pa.py_buffer(bounds.tobytes()), pa.py_buffer(data[keep].tobytes()))
                n_words = np.diff(words.bounds)
                ids = batch.column(0).slice(part.first, len(part))
                yield pa.RecordBatch.from_arrays([ids, kept, pa.array(n_words), pa.array(n_words - n_left)], names=["id", "kept", "n_words", "n_removed"])

    return cut


def remove_shared_windows(documents: DataFrame, length: int = LENGTH, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, kept, n_words, n_removed) of each row: its words, joined by single spaces, without those
    inside a run of ``length`` words that also starts in a document with a smaller integer id.

    Runs are judged on the input, not on what is left; those repeated only within a document stay.
    Null texts have no words. Rows without an id stay whole and are no source of repeats. Rows that
    share an id are one document: none is a source for another, and a place cut in one is cut in all.
    """
    texts = documents.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("string").alias("content"))
    named = texts.where("id is not null")  # the same for every join, so that its shuffle is done once
    found = named.join(repeated_places(named, length), "id", "left").unionByName(texts.where("id is null"), allowMissingColumns=True)
    found = found.select("id", "content", F.coalesce("places", F.array().cast("array<int>")).alias("places"))
    return found.mapInArrow(_cut(length), "id bigint, kept string, n_words bigint, n_removed bigint")


def shared_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document of ``documents`` without the passages of earlier ones."""
    left = remove_shared_windows(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return left.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
