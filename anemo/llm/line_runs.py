"""Removal of runs of lines that occur earlier in the corpus.

Lines become 64-bit ids and a document a sequence of ids. Prefix doubling ranks the suffixes of all
sequences as a suffix array does: first by one line, then by the ranks of two neighbouring runs of
1, 2, 4, ... lines, each time with one distributed sort of the pairs that occur more than once.
Suffixes whose prefix stands alone leave the race, so later rounds are small. Two overlapping ranks
name a run of any length, and the suffixes with equal names form an interval whose longest common
prefix has at least that length. In each interval the first suffix stays and the shared lines of
the others go.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from anemo.llm import tokens
from anemo.llm.store import set_aside, written

#: Words that a repeated run of whole lines must have.
LEAST_WORDS = 50

#: A place in the corpus. Texts that share an id are told apart by their digest.
PLACE = ["id", "digest", "line"]


def shortest_runs(n_words: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """(first line, last line) of the shortest runs of at least ``least_words`` words from each line
    on and up to each line, in order. Together they cover any longer run that is repeated."""
    total = np.append(0, np.cumsum(n_words))
    line = np.arange(len(n_words))
    last = np.searchsorted(total, total[:-1] + least_words)  # one past the run that opens here
    first = np.searchsorted(total, total[1:] - least_words, "right") - 1  # where the run that ends here opens
    opens, closes = last <= len(line), first >= 0
    runs = np.unique(np.concatenate([np.stack([line, last - 1], 1)[opens], np.stack([first, line], 1)[closes]]), axis=0)
    return runs[:, 0], runs[:, 1]


def _lines(least_words: int, id_field: StructField):
    """The lines with words of each text: their number among these, id, the most lines of any run to be
    looked up in the text, and of each such run that opens here the lines and the places in the text."""
    run = StructType([StructField(name, IntegerType()) for name in ("n", "first", "last")])
    schema = StructType([id_field, StructField("digest", LongType()), StructField("line", IntegerType()), StructField("name", LongType()),
                         StructField("longest", IntegerType()), StructField("runs", ArrayType(run))])

    def lines(batches):
        for batch in batches:
            for part in tokens.slices(batch.column(2)):
                found = tokens.words(part, ~tokens.BLANKS, fold=False)
                breaks = np.flatnonzero(part.data == 10)
                line = np.searchsorted(breaks, found.starts)  # of each word, counted over the slice
                spans = tokens.SpanHashes(found.hashes)
                before = np.searchsorted(breaks, part.bounds[:-1])
                rows, runs = [], []
                for i, (a, b) in enumerate(zip(found.bounds[:-1], found.bounds[1:])):
                    if b - a >= least_words:
                        heads = a + np.flatnonzero(np.append(True, line[a + 1 : b] != line[a : b - 1]))
                        tails = np.append(heads[1:], b)
                        first, last = shortest_runs(tails - heads, least_words)
                        n, number = last - first + 1, line[heads] - before[i]
                        places = np.arange(len(heads))
                        rows.append((np.full(len(heads), part.first + i), places, spans.of(heads, tails), np.full(len(heads), n.max()), np.bincount(first, minlength=len(heads))))
                        runs.append((n, number[first], number[last]))
                if rows:
                    row, places, name, longest, held = (np.concatenate(c) for c in zip(*rows))
                    row = pa.array(row)
                    runs = pa.StructArray.from_arrays([pa.array(np.concatenate(c).astype(np.int32)) for c in zip(*runs)], names=["n", "first", "last"])
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(row), batch.column(1).take(row), pa.array(places.astype(np.int32)), pa.array(name.view(np.int64)),
                         pa.array(longest.astype(np.int32)), tokens.list_array(runs, np.append(0, np.cumsum(held)), None)],
                        names=schema.names,
                    )

    return lines, schema


def _ranked(suffixes: DataFrame, *by: str) -> DataFrame:
    """The suffixes that share their values of ``by`` with others, with the rank of these values."""
    shared = suffixes.groupBy(*by).agg(F.count("*").alias("held")).where("held > 1").orderBy(*by)
    ranks = written(shared.select(*by, F.monotonically_increasing_id().alias("new")), "ranks")
    return written(suffixes.join(ranks, list(by)).select(*PLACE, "longest", F.col("new").alias("rank")), "suffixes")


def _named(runs: DataFrame, suffixes: DataFrame, width: int) -> DataFrame:
    """The runs of ``width`` to twice as many lines, named by the ranks of their first and last ``width`` lines."""
    heads = suffixes.select(*PLACE, F.col("rank").alias("head"))
    tails = suffixes.select("id", "digest", F.col("line").alias("end"), F.col("rank").alias("tail"))
    runs = runs.where((F.col("n") >= width) & (F.col("n") < 2 * width)).join(heads, PLACE)
    return runs.withColumn("end", F.col("line") + F.col("n") - width).join(tails, ["id", "digest", "end"]).drop("end")


def find_line_runs(documents: DataFrame, least_words: int = LEAST_WORDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, digest of the text, first line, last line) of runs that also start at a smaller id or an earlier line."""
    id_field = StructField("id", documents.schema[id_column].dataType)
    text = F.col(text_column).cast("string")
    texts = documents.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("digest"), text.alias("text")).where("id is not null")
    lines = written(texts.mapInArrow(*_lines(least_words, id_field)), "lines")
    runs = lines.select(*PLACE, F.inline("runs"))
    longest = lines.agg(F.max("longest")).first()[0] or 1

    suffixes, width = _ranked(lines.select(*PLACE, "longest", "name"), "name"), 1
    named = _named(runs, suffixes, width)
    while 2 * width <= longest:
        following = Window.partitionBy("id", "digest").orderBy("line").rangeBetween(width, width)
        width *= 2
        pairs = suffixes.where(F.col("longest") >= width).withColumn("next", F.first("rank").over(following)).where("next is not null")
        suffixes = _ranked(pairs, "rank", "next")
        named = named.unionByName(_named(runs, suffixes, width))
    named = written(named, "line-runs")

    interval = ["n", "head", "tail"]
    earliest = named.groupBy(*interval).agg(F.min(F.struct(*PLACE)).alias("earliest"), F.count("*").alias("held")).where("held > 1")
    return named.join(earliest, interval).where(F.struct(*PLACE) != F.col("earliest")).select("id", "digest", "first", "last")


def _without_lines(text_at: int):
    def edit(batches):
        for batch in batches:
            texts, n_lines, n_removed = [], [], []
            for text, runs in zip(batch.column(text_at), batch.column(batch.num_columns - 1)):
                text = text.as_py()
                lines = (text or "").split("\n")
                gone = np.zeros(len(lines) + 1, np.int64)
                if runs.is_valid:
                    np.add.at(gone, runs.values.field("first").to_numpy(), 1)
                    np.add.at(gone, runs.values.field("last").to_numpy() + 1, -1)
                    gone = np.cumsum(gone)
                    text = "\n".join(x for x, g in zip(lines, gone.tolist()) if not g)
                texts.append(text)
                n_lines.append(len(lines))
                n_removed.append(int((gone[:-1] > 0).sum()))
            columns = [*batch.columns[:-1], pa.array(n_lines, pa.int64()), pa.array(n_removed, pa.int64())]
            columns[text_at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=[f"c{i}" for i in range(len(columns))])

    return edit


def remove_line_runs(documents: DataFrame, least_words: int = LEAST_WORDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``documents`` without lines in runs of at least ``least_words`` words that occur earlier,
    with two more columns at the end: the lines of the text and those removed.

    Lines are equal when their words are, whatever the white space; blank lines within a run go
    with it. Null texts stay null and count as one line. Rows without an id stay whole; rows that
    share an id and a text are one document, and different texts under one id are ordered by digest.
    """
    runs = find_line_runs(documents, least_words, id_column, text_column)
    runs = runs.groupBy("id", "digest").agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    same = (documents[id_column] == runs["id"]) & (F.xxhash64(documents[text_column].cast("string")) == runs["digest"])
    joined = documents.join(runs, same, "left").select(*(documents[c] for c in documents.columns), runs["runs"])
    schema = StructType([*documents.schema.fields, StructField("n_lines", LongType()), StructField("n_removed_lines", LongType())])
    return joined.mapInArrow(_without_lines(documents.columns.index(text_column)), schema)


def remove_copied_lines(documents: DataFrame) -> DataFrame:
    """``documents`` without repeated line runs; those of which nothing but white space is left go.
    Other columns stay as they are, whatever their names."""
    documents, columns = set_aside(documents, "doc_id", "text")
    left = remove_line_runs(documents)
    return left.where(r"n_removed_lines = 0 or text rlike '[^\\x20\\x09-\\x0D]'").select(*columns)


def repeated_line_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, removed lines and the digest of what is left, for every document of ``documents``."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_line_runs(documents).select("doc_id", "n_lines", "n_removed_lines", F.sha2("text", 256).alias("kept_sha256"))
