"""Near-duplicate documents by SetSketch registers over word shingles.

A document is the set of its five-word shingles. Its sketch holds one register for each of many
random orders: the smallest value in that order on an exponentially spaced, truncated scale. Two
sketches merge by taking the larger registers, and equal registers become likelier with the
sets' similarity. Bands of registers bring similar documents into one bucket, the joint likelihood
of two sketches sorts out the dissimilar pairs, and the full sets decide.

Equal sets are one class from the start. Within a bucket classes are compared with one hub, round by
round, only where the bucket still holds separate groups, so that thousands of copies need about as
many comparisons as there are copies, never all pairs. When hubs give no more links, the classes of
buckets that still hold separate groups are joined on their rarest shingles. Two similar sets always
share one of these, while a long passage that many documents hold is not among them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from anemo.llm import tokens
from anemo.llm.store import written

SHINGLE_WORDS = 5
SIMILARITY = 0.75
REGISTERS, BAND_REGISTERS = 128, 4
#: Scale of the registers: base, rate and largest value. At this base, equal registers are about
#: as likely as the similarity of the sets.
BASE, RATE, LARGEST = 1.001, 20.0, 65535
#: Pairs estimated five standard errors below the threshold are not compared in full.
LEAST_ESTIMATE = SIMILARITY - 5 * (SIMILARITY * (1 - SIMILARITY) / REGISTERS) ** 0.5
#: Shingles in one batch of rows.
BATCH_SHINGLES = 200_000
#: Holders of one shingle that are compared with others as one list, on average.
LIST_MEMBERS = 500

_index = np.arange(1, REGISTERS + 1, dtype=np.uint64)
_FACTORS = (tokens.mix(_index) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_OFFSETS = tokens.mix(_index + np.uint64(REGISTERS)).astype(np.uint32)


def shingle_sets(texts: tokens.Texts, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted distinct hashes of ``size``-word shingles of each text, a shorter text being one."""
    found = tokens.words(texts, ~tokens.BLANKS)
    spans = tokens.SpanHashes(found.hashes)
    sets = []
    for a, b in zip(found.bounds[:-1], found.bounds[1:]):
        starts = np.arange(a, max(b - size + 1, min(a + 1, b)))
        sets.append(np.unique(spans.of(starts, np.minimum(starts + size, b))))
    return sets


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The registers of a set; those of a union are the larger ones of its parts."""
    registers = np.zeros(REGISTERS, np.uint16)
    keys = (shingles >> np.uint64(32)).astype(np.uint32)
    for part in np.split(keys, range(2048, len(keys), 2048)):
        if len(part):
            least = ((part[:, None] ^ _OFFSETS) * _FACTORS).min(axis=0)
            value = -np.log1p(-(least + 0.5) / 2.0**32) / RATE
            registers = np.maximum(registers, np.clip(np.floor(1 - np.log(value) / np.log(BASE)), 0, LARGEST).astype(np.uint16))
    return registers


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One hash for each band of consecutive registers."""
    edges = np.arange(0, REGISTERS + 1, BAND_REGISTERS)
    hashes = tokens.SpanHashes(registers.astype(np.uint64) + np.uint64(1)).of(edges[:-1], edges[1:])
    return tokens.mix(hashes + np.arange(len(hashes), dtype=np.uint64))


def estimated_similarity(left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray) -> np.ndarray:
    """The similarity at which the larger, smaller and equal registers of each pair of sketches
    are likeliest, given the sizes of the sets."""
    above, below = (left > right).sum(axis=1)[:, None], (left < right).sum(axis=1)[:, None]
    u = (n_left / (n_left + n_right))[:, None]
    grid = np.linspace(0, 1, 201) * np.minimum(u / (1 - u), (1 - u) / u)
    chance = lambda x: np.maximum(-np.log1p(-np.maximum(x, 0) * (BASE - 1) / BASE) / np.log(BASE), 1e-12)
    more, less = chance(u - (1 - u) * grid), chance((1 - u) - u * grid)
    likelihood = above * np.log(more) + below * np.log(less) + (left.shape[1] - above - below) * np.log(np.maximum(1 - more - less, 1e-12))
    return np.take_along_axis(grid, likelihood.argmax(axis=1)[:, None], 1)[:, 0]


def _signatures(id_field: StructField):
    def signatures(batches):
        for batch in batches:
            for part in tokens.slices(batch.column(1)):
                sets = shingle_sets(part)
                registers = np.array([sketch(s) for s in sets])
                keys = np.array([band_keys(r) for r in registers]).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(part.first, len(part)),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                        pa.array(np.array([tokens.mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                        tokens.list_array(keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1], pa.int64()),
                        pa.array([r.tobytes() for r in registers], pa.binary()),
                    ],
                    names=["id", "n_shingles", "sum_a", "sum_b", "bands", "sketch"],
                )

    kinds = [("n_shingles", LongType()), ("sum_a", LongType()), ("sum_b", LongType()), ("bands", ArrayType(LongType())), ("sketch", BinaryType())]
    return signatures, StructType([id_field, *(StructField(k, t) for k, t in kinds)])


def _likely(batches):
    for batch in batches:
        left, right = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint16).reshape(-1, REGISTERS) for k in (2, 4))
        sizes = [batch.column(k).to_numpy().astype(float) for k in (3, 5)]
        keep = estimated_similarity(left, right, *sizes) >= LEAST_ESTIMATE if len(left) else np.zeros(0, bool)
        yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _similar(batches):
    for batch in batches:
        keep = []
        for left, right in zip(batch.column(2), batch.column(3)):
            x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (left, right))
            both = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(100 * both >= round(100 * SIMILARITY) * (len(x) + len(y) - both))
        yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _sets(batches):
    for batch in batches:
        for part in tokens.slices(batch.column(1)):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(part.first, len(part)), pa.array([s.tobytes() for s in shingle_sets(part)], pa.binary())], names=["id", "shingles"]
            )


def merged_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (id, group) with groups joined that ``links`` (a, b) between ids connect.

    The new name of a group is its smallest old one. Names move along links and are looked up in
    one another until none changes, in about as many rounds as the logarithm of the longest chain.
    """
    ends = [groups.select(F.col("id").alias(x), F.col("group").alias(f"{x}_group")) for x in "ab"]
    pairs = links.join(ends[0], "a").join(ends[1], "b").select(F.col("a_group").alias("x"), F.col("b_group").alias("y")).where("x != y")
    pairs = written(pairs.unionAll(pairs.select("y", "x")).distinct(), "group-links")
    names = pairs.groupBy("x").agg(F.least(F.min("y"), F.col("x")).alias("name"))
    while True:
        names = written(names, "group-names")
        near = pairs.join(names.select(F.col("x").alias("y"), F.col("name").alias("other")), "y").groupBy("x").agg(F.min("other").alias("other"))
        far = names.select(F.col("x").alias("name"), F.col("name").alias("further"))
        moved = names.join(near, "x").join(far, "name").select("x", F.least("name", "other", "further").alias("new"), "name")
        moved = written(moved, "group-names")
        names = moved.select("x", F.col("new").alias("name"))
        if moved.where("new != name").isEmpty():
            break
    return groups.join(names.withColumnRenamed("x", "group"), "group", "left").select("id", F.coalesce("name", "group").alias("group"))


def _hub_pairs(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """From each bucket that holds separate groups: each group's most central class with the bucket's hub."""
    heads = buckets.join(groups, "id").groupBy("key", "group").agg(F.max(F.struct("weight", "id")).alias("head"))
    hubs = heads.groupBy("key").agg(F.max("head").alias("hub"), F.count("*").alias("groups")).where("groups > 1")
    return _ordered(heads.join(hubs, "key").select(F.col("head.id").alias("x"), F.col("hub.id").alias("y")))


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.where("x != y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def _single_shingles(batches):
    for batch in batches:
        sizes = pc.binary_length(batch.column(1)).to_numpy() // 8
        part = np.cumsum(sizes) // BATCH_SHINGLES
        for rows in np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(part)) + 1):
            if len(rows):
                ids, sets = (batch.column(k).slice(rows[0], len(rows)) for k in (0, 1))
                shingles = np.frombuffer(b"".join(sets.to_pylist()), np.int64)
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(np.repeat(np.arange(len(rows)), sizes[rows]))), pa.array(shingles)], names=["id", "shingle"])


def _rare_shingle_pairs(buckets: DataFrame, groups: DataFrame, sets: DataFrame, sizes: DataFrame) -> DataFrame:
    """All pairs that can be similar, of classes in separate groups that share buckets with other groups.

    Let the shingles of each set be in one order, common ones first, and ``rest`` be the place of a
    shingle in it. Two sets share no more shingles than the smaller ``rest`` of the rarest one they share.
    Similar sets of n and m shingles share (n + m) * SIMILARITY / (1 + SIMILARITY) or more, so this
    ``rest`` is in the last quarter of both, and in the last seventh of the smaller set.
    """
    rows = buckets.join(groups, "id")
    mixed = rows.groupBy("key").agg(F.min("group").alias("first"), F.max("group").alias("last")).where("first != last")
    open_classes = written(rows.join(mixed, "key", "left_semi").select("id", "group").distinct().join(sizes, "id"), "open-classes")
    wanted = sets.join(open_classes, "id", "left_semi")
    single = wanted.mapInArrow(_single_shingles, StructType([sets.schema["id"], StructField("shingle", LongType())]))
    shared = single.groupBy("shingle").agg(F.count("*").alias("held")).where("held > 1")
    place = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("held"), "shingle"))
    part = F.pmod(F.xxhash64("id"), F.ceil(F.col("held") / LIST_MEMBERS)).alias("part")
    rare = single.join(shared, "shingle").select("id", "shingle", place.alias("rest"), part).join(open_classes, "id").where(F.col("rest") >= SIMILARITY * F.col("n_shingles"))
    rare = written(rare, "rare-shingles")

    enough = lambda rest, n, m: (1 + SIMILARITY) * rest >= SIMILARITY * (n + m)
    smaller = rare.where(enough(F.col("rest"), F.col("n_shingles"), F.col("n_shingles"))).groupBy("shingle", F.col("group").alias("other"), F.col("part").alias("other_part"))
    smaller = smaller.agg(F.max("rest").alias("most"), F.min("n_shingles").alias("least"), F.collect_list(F.struct("id", "rest", "n_shingles")).alias("members"))
    likely = enough(F.least("most", "rest"), F.col("least"), F.col("n_shingles")) & (F.col("least") <= F.col("n_shingles")) & (F.col("group") != F.col("other"))
    fits = F.filter("members", lambda x: enough(F.least(x["rest"], "rest"), x["n_shingles"], F.col("n_shingles")) & (x["n_shingles"] <= F.col("n_shingles")))
    return _ordered(rare.join(smaller, "shingle").where(likely).select(F.col("id").alias("x"), F.explode(F.transform(fits, lambda x: x["id"])).alias("y")))


def group_near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_shingles, group) of each distinct id; ``group`` is the smallest id that links reach.

    Words are runs of anything but ASCII white space, with A-Z as a-z. Texts without words, and
    null texts, have no shingles and no links. Rows without an id are left out. Of rows that share
    an id, the set with the most shingles counts.
    """
    id_field = StructField("id", documents.schema[id_column].dataType)
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).where("id is not null")
    signatures = written(texts.mapInArrow(*_signatures(id_field)), "sketches")

    same = ["sum_a", "sum_b", "n_shingles"]
    classes = signatures.where("n_shingles > 0").groupBy(*same).agg(F.min("id").alias("class"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch"))
    classes = written(classes, "classes")
    members = signatures.join(classes.select(*same, "class"), same, "left")
    members = members.groupBy("id").agg(F.max(F.struct("n_shingles", "class")).alias("best")).select("id", "best.*")

    keys = classes.select(F.col("class").alias("id"), F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    buckets = written(keys.join(shared, "key"), "buckets")
    weights = buckets.groupBy("id").agg(F.sum("size").alias("weight"))
    buckets = written(buckets.join(weights, "id"), "weighted-buckets")
    groups = weights.select("id", F.col("id").alias("group"))
    sketches = classes.select(F.col("class").alias("id"), "sketch", "n_shingles")

    set_schema = StructType([id_field, StructField("shingles", BinaryType())])
    wanted = texts.join(groups.select("id"), "id", "left_semi").mapInArrow(_sets, set_schema)
    sets = written(wanted, "shingles")
    pair_schema = StructType([StructField(x, id_field.dataType) for x in "ab"])
    sides = lambda table, x: table.select(F.col("id").alias(x), *(F.col(c).alias(f"{c}_{x}") for c in table.columns[1:]))

    def links(pairs: DataFrame) -> DataFrame:
        likely = pairs.join(sides(sketches, "a"), "a").join(sides(sketches, "b"), "b").select("a", "b", "sketch_a", "n_shingles_a", "sketch_b", "n_shingles_b")
        likely = likely.mapInArrow(_likely, pair_schema)
        full = likely.join(sides(sets, "a"), "a").join(sides(sets, "b"), "b").select("a", "b", "shingles_a", "shingles_b")
        return written(full.mapInArrow(_similar, pair_schema), "links")

    tested = None
    while True:
        pairs = _hub_pairs(buckets, groups)
        pairs = written(pairs if tested is None else pairs.join(tested, ["a", "b"], "left_anti"), "pairs")
        found = links(pairs)
        if found.isEmpty():
            break
        groups = written(merged_groups(groups, found), "groups")
        tested = pairs if tested is None else tested.unionAll(pairs)
    found = links(written(_rare_shingle_pairs(buckets, groups, sets, sketches.select("id", "n_shingles")), "pairs"))
    if not found.isEmpty():
        groups = merged_groups(groups, found)
    found = members.join(groups.withColumnRenamed("id", "class"), "class", "left")
    return found.select("id", "n_shingles", F.coalesce("group", "class", "id").alias("group"))


def find_near_duplicates(documents: DataFrame) -> DataFrame:
    """doc_id, size of its shingle set, group and whether it is the one to keep of its group."""
    return group_near_duplicates(documents).select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("group").alias("component_id"), (F.col("id") == F.col("group")).alias("kept")
    )


def remove_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each group, with its columns; rows without an id stay."""
    dropped = find_near_duplicates(documents).where("not kept").select("doc_id")
    return documents.join(dropped, "doc_id", "left_anti")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of ``documents`` with its near-duplicate group."""
    return find_near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
