"""Quality rules: counts over each text, and lines that many documents of a host share.

A line that stands in many documents of one host is page furniture: a menu, a footer, a notice.
Lines are compared by a hash of their letters, and documents are told apart by a hash of their whole
text instead of their ids. A page that was copied many times therefore counts once, and its own text
isn't taken for furniture; copies are for the near-duplicate rules. Everything is a DataFrame
expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from anemo.llm.store import set_aside

BLANK = r"[\x20\x09-\x0D]"
_BLANKS = " \t\n\x0b\f\r"
SYMBOLS = r"[#*$%&|<>]"
LEAST_WORDS = 20
WINDOW_WORDS = 8
MOST_REPEATED_PERCENT = 30
#: A line is furniture in more than so many documents of a host, and more than this share of them.
MOST_DOCUMENTS, MOST_SHARE = 20, 0.001
#: A document is depleted when furniture makes up more than this share of its characters.
MOST_FURNITURE = 0.5


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once. A plain column may be computed anew at each
    mention when the optimiser moves a filter, and so for each element inside a lambda."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column) -> Column:
    """How many words are inside 8-word windows that an array of words holds twice or more."""
    windows = F.transform(F.slice(words, 1, F.size(words) - (WINDOW_WORDS - 1)), lambda _, i: F.xxhash64(F.slice(words, i + 1, WINDOW_WORDS)))
    hash_at = lambda pairs, k: F.get(pairs, k)["hash"]

    def covered(pairs: Column) -> Column:  # pairs of hash and place in order; each window adds at most 8 words
        twice = F.filter(pairs, lambda x, k: x["hash"].eqNullSafe(hash_at(pairs, k - 1)) | x["hash"].eqNullSafe(hash_at(pairs, k + 1)))
        start = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW_WORDS).alias("last"))
        step = lambda s, p: F.struct((s["n"] + F.least(F.lit(WINDOW_WORDS), p - s["last"])).alias("n"), p.alias("last"))
        return F.aggregate(F.sort_array(F.transform(twice, lambda x: x["place"])), start, step, lambda s: s["n"])

    def count(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), _bound(pairs, covered)).otherwise(0)

    return F.when(F.size(words) > WINDOW_WORDS, _bound(windows, count)).otherwise(0)


def text_counts(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """``documents`` with word, symbol, repeated-line and repeated-window counts of the whole text.

    Words are runs of anything but ASCII white space. ``n_repeat_words`` counts the words inside
    8-word windows that the text holds twice or more. A null text has no words.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    bare = F.btrim(text, F.lit(_BLANKS))
    words = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, f"{BLANK}+"))
    of_words = _bound(words, lambda w: F.struct(F.size(w).alias("n_words"), F.length(F.concat_ws("", w)).alias("word_chars"), repeated_words(w).alias("n_repeat_words")))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(_BLANKS)) != "")
    counted = documents.select(
        *documents.columns,
        of_words.alias("_words"),
        (F.octet_length(text) - F.octet_length(F.regexp_replace(text, SYMBOLS, ""))).alias("n_symbols"),
        _bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"),
    )
    counts = {"n_words": "_words.n_words", "word_chars": "_words.word_chars", "n_symbols": "n_symbols", "n_dup_lines": "n_dup_lines", "n_repeat_words": "_words.n_repeat_words"}
    return counted.select(*documents.columns, *(F.col(c).cast("long").alias(name) for name, c in counts.items()))


def furniture(documents: DataFrame, id_column: str = "doc_id", host_column: str = "source", text_column: str = "text") -> DataFrame:
    """(id, line, share): lines that too many different documents of the host hold, by their number
    in the text and their share of its characters. Rows without an id count as documents but are not
    listed; a missing host is one host."""
    text = F.col(text_column).cast("string")
    lines = documents.select(
        F.col(id_column).alias("id"), F.coalesce(F.col(host_column).cast("string"), F.lit("")).alias("host"), F.xxhash64(text).alias("copy"), F.length(text).alias("n_chars"), F.split(text, "\n").alias("lines")
    )
    line = """transform(lines, (x, i) -> struct(
        xxhash64(lower(regexp_replace(x, '[^\\\\p{L}]+', ' '))) as hash,
        length(x) / greatest(n_chars, 1) as share, i as line, x rlike '\\\\p{L}' as has_letters))"""
    lines = lines.select("id", "host", "copy", F.explode(F.expr(line)).alias("at")).select("id", "host", "copy", "at.*").where("has_letters").drop("has_letters")
    sizes = documents.groupBy(F.coalesce(F.col(host_column).cast("string"), F.lit("")).alias("host")).agg(F.count("*").alias("n_documents"))
    seen = lines.groupBy("host", "hash").agg(F.count_distinct("copy").alias("n")).where(F.col("n") > MOST_DOCUMENTS)
    frequent = seen.join(sizes, "host").where(F.col("n") > MOST_SHARE * F.col("n_documents")).select("host", "hash")
    return lines.where("id is not null").join(frequent, ["host", "hash"]).select("id", "line", "share").distinct()


def rate_documents(documents: DataFrame) -> DataFrame:
    """Counts and verdict for each row of ``documents`` (doc_id, text, source).

    ``base_failed``: fewer than 20 words, or over 30 % of them in repeated windows. ``kept``: not
    that, and at most half of the characters in lines that too many documents of the source share.
    Null texts have no words; rows without an id have no shared lines; repeated rows count as one copy.
    """
    lost = furniture(documents).groupBy("id").agg(F.sum("share").alias("furniture_share"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    rated = text_counts(documents.select("doc_id", "text")).drop("text").withColumn("base_failed", failed)
    share = F.coalesce("furniture_share", F.lit(0.0))
    return rated.join(lost, rated["doc_id"] == lost["id"], "left").select(
        *rated.columns, (~F.col("base_failed") & (share <= MOST_FURNITURE)).alias("kept"), share.alias("furniture_share")
    )


def apply_quality_rules(documents: DataFrame) -> DataFrame:
    """The documents that pass, with their columns, and without the lines that too many share. Null
    texts fail; rows without an id keep all lines. Other columns may have any name."""
    documents, back = set_aside(documents, "doc_id", "text", "source")
    lines = furniture(documents).groupBy("id").agg(F.sum("share").alias("_share"), F.collect_set("line").alias("_gone"))
    columns = documents.columns
    rated = text_counts(documents).where((F.col("n_words") >= LEAST_WORDS) & (100 * F.col("n_repeat_words") <= MOST_REPEATED_PERCENT * F.col("n_words"))).select(*columns)
    left = F.expr(r"concat_ws('\n', filter(split(text, '\n'), (x, i) -> not array_contains(_gone, i)))")
    joined = rated.join(lines.withColumnRenamed("id", "_id"), F.col("doc_id") == F.col("_id"), "left").where(F.coalesce("_share", F.lit(0.0)) <= MOST_FURNITURE)
    return joined.withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(left)).select(*back)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdicts for every document of ``documents``."""
    return rate_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
