"""Credentials in text, and how widely each is held.

Patterns give candidates with their places. A candidate's hash is then counted over the corpus by
repository (the document) and owner (its source): a key in many owners' or very many documents' text is
a copied example, one that few hold looks live. Long random-looking strings without a telling name or prefix are
too common to report on their form alone, so they are reported only where one owner has them, in few
documents.
Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from anemo.llm.store import written

#: kind: pattern, group that holds the secret, least characters of the group, and words of which
#: the lower-case text must have one for the pattern to be tried.
PATTERNS = {
    "assign": (r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, ("password", "passwd", "secret", "token", "api")),
    "access": (r"AKIA[A-Z0-9]+", 0, 20, ("akia",)),
    "hex": (r"[0-9a-f]{24,}", 0, 24, ()),
    "random": (r"[A-Za-z0-9+/_-]{32,}", 0, 32, ()),
}
KINDS = list(PATTERNS)
BASE_KINDS = KINDS[:3]
#: A secret that more owners or more repositories hold is a copied example.
MOST_OWNERS, MOST_REPOSITORIES = 2, 10


def mixed(match: Column) -> Column:
    """Whether a string has digits, small and capital letters, as random keys of that length do."""
    return match.rlike("[0-9]") & match.rlike("[a-z]") & match.rlike("[A-Z]")


def _candidates(kind: str) -> Column:
    """The matches of one kind in ``text``: place, order of the kind, end and hash of the secret.

    The text between matches and the matches themselves, taken in turn, give the places.
    """
    pattern, group, least, clues = PATTERNS[kind]
    likely = F.col("text").rlike(pattern)
    if clues:
        some = F.lit(False)
        for clue in clues:
            some = some | F.lower("text").contains(clue)
        likely = some & likely
    parts = F.arrays_zip(
        F.split("text", pattern, -1).alias("before"), F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("match"), F.regexp_extract_all("text", F.lit(pattern), F.lit(group)).alias("secret")
    )
    empty = "cast(array() as array<struct<start: int, kind: int, end: int, secret: bigint>>)"
    walked = F.aggregate(
        parts,
        F.struct(F.lit(0).alias("at"), F.expr(empty).alias("found")),
        lambda s, p: F.struct(
            (s["at"] + F.length(p["before"]) + F.coalesce(F.length(p["match"]), F.lit(0))).alias("at"),
            F.when(
                (F.length(p["secret"]) >= least) & (mixed(p["match"]) if kind == "random" else F.lit(True)),
                F.concat(
                    s["found"],
                    F.array(
                        F.struct(
                            (s["at"] + F.length(p["before"])).alias("start"),
                            F.lit(KINDS.index(kind)).alias("kind"),
                            (s["at"] + F.length(p["before"]) + F.length(p["match"])).alias("end"),
                            F.xxhash64(p["secret"]).alias("secret"),
                        )
                    ),
                ),
            )
            .otherwise(s["found"])
            .alias("found"),
        ),
        lambda s: s["found"],
    )
    return F.when(likely, walked).otherwise(F.expr(empty))


def scan(documents: DataFrame, id_column: str = "doc_id", owner_column: str = "source", text_column: str = "text") -> DataFrame:
    """(id, owner, found): the candidates of each row by place; a null text has none."""
    texts = documents.select(F.col(id_column).alias("id"), F.col(owner_column).cast("string").alias("owner"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    found = texts.select("id", "owner", *(_candidates(kind).alias(kind) for kind in KINDS))
    base = F.concat(*BASE_KINDS)
    clear = F.filter("random", lambda x: ~F.exists(base, lambda b: (b["start"] < x["end"]) & (x["start"] < b["end"])))
    return found.select("id", "owner", F.array_sort(F.concat(base, clear)).alias("found"))


def ownership(found: DataFrame) -> DataFrame:
    """(secret, repositories, owners): in how many documents and sources each secret occurs."""
    held = found.select("id", "owner", F.explode("found.secret").alias("secret")).distinct()
    by_owner = held.groupBy("secret", "owner").agg(F.count("*").alias("n"))
    return by_owner.groupBy("secret").agg(F.sum("n").alias("repositories"), F.count("*").alias("owners"))


def _joined(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    name = lambda x: F.element_at(F.array(*map(F.lit, KINDS)), x["kind"] + 1)
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", name(x), x["start"], x["end"])), ",")


def find_secrets(documents: DataFrame) -> DataFrame:
    """For each row of ``documents`` (doc_id, source, text): the number and places of secrets by
    kind, how many look live or are copied examples, and in how many documents the most copied one is. Places are code points, ends exclusive.
    Rows without an id have no ownership, and so no spans of the kind ``random``."""
    found = written(scan(documents), "secrets")
    spans = found.where("id is not null").select("id", F.explode("found").alias("span"))
    few = F.col("repositories") <= MOST_REPOSITORIES
    known = spans.join(ownership(found), F.col("span.secret") == F.col("secret"))
    known = known.select("id", "span", "repositories", (few & (F.col("owners") <= MOST_OWNERS)).alias("live"), (few & (F.col("owners") == 1)).alias("own"))
    rated = known.groupBy(F.col("id").alias("doc")).agg(F.collect_set(F.struct("span", "live", "own")).alias("rated"), F.max("repositories").alias("repositories"))
    base = F.filter("found", lambda x: x["kind"] < len(BASE_KINDS))
    added = F.filter("rated", lambda x: (x["span"]["kind"] >= len(BASE_KINDS)) & x["own"])
    every = F.array_sort(F.concat(base, F.coalesce(F.transform(added, lambda x: x["span"]), F.slice("found", 1, 0))))
    count = lambda kind: F.size(F.filter("found", lambda x: x["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    rate = lambda live: F.greatest(F.size(F.filter("rated", lambda x: x["live"] == live)), F.lit(0)).cast("long")
    return found.join(rated, found["id"] == rated["doc"], "left").select(
        F.col("id").alias("doc_id"), *map(count, BASE_KINDS), F.sha2(_joined(base), 256).alias("base_sha256"), _joined(every).alias("spans"), rate(True).alias("n_live"), rate(False).alias("n_copied"), F.coalesce("repositories", F.lit(0)).alias("most_repositories")
    )


def secret_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document of ``documents``."""
    return find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
