"""Removal of long byte strings that occur earlier in the corpus, by prefix-free parsing.

A rolling hash over 32-byte strings places triggers: the smallest hash among those inside a
100-byte string is its trigger, so each such string has one and equal strings have equal ones.
Neighbouring strings under one trigger form a phrase, and the text is parsed into overlapping
phrases of at most 168 bytes. The sorted parse shows each phrase's first copy; later copies are
repeats as a whole. Only the dictionary, the first copies, is looked into, and of it only phrases
that share a trigger with another phrase: their 100-byte prefixes are sorted to find the earliest.
Where very many phrases share one trigger, they are halved, and the halves are grouped by more of the text
around the trigger, until no task has to hold such a group.
Strings are ordered by their hashes, because only equality matters here, not the alphabet.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anemo.llm import tokens
from anemo.llm.store import written

LENGTH = 100
TRIGGER_BYTES = 32
#: Text that a task gathers before it sorts the strings of complete trigger groups.
BLOCK_BYTES = 4 << 20
#: Different phrases that one trigger may have before they are halved.
CROWD = 1000

PARSE_SCHEMA = "trigger bigint, phrase bigint, id bigint, start int, n int, repeated boolean"
MARK_SCHEMA = "trigger bigint, id bigint, start int, n int, repeated boolean"


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours, by doubling the width covered."""
    covered = 1
    while covered * 2 <= width:
        values = np.minimum(values[:-covered], values[covered:])
        covered *= 2
    return np.minimum(values[: len(values) - (width - covered)], values[width - covered :]) if width > covered else values


def parse(texts: tokens.Texts, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """The phrases of all texts: trigger, content hash, text, first start and number of starts."""
    lengths = np.diff(texts.bounds)
    if len(texts.data) < length:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    spans = tokens.SpanHashes(tokens.BYTE_VALUES[texts.data])
    grams = spans.rolling(TRIGGER_BYTES)
    least = _sliding_least(grams, length - TRIGGER_BYTES + 1)
    steps = np.zeros(len(texts.data) + 1, np.int8)
    full = lengths >= length
    np.add.at(steps, texts.bounds[:-1][full], 1)
    np.add.at(steps, texts.bounds[1:][full] - length + 1, -1)
    inside = np.cumsum(steps[: len(least)], dtype=np.int8) > 0
    opens = inside.copy()
    opens[1:] &= ~inside[:-1] | (least[1:] != least[:-1]) | (grams[: len(least) - 1] == least[:-1])
    closes = inside.copy()
    closes[:-1] &= ~inside[1:] | opens[1:]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    text = np.searchsorted(texts.bounds, start, "right") - 1
    return least[start], spans.of(start, end + length - 1), text, start - texts.bounds[text], end - start


def _later_copies(trigger: np.ndarray, phrase: np.ndarray, ids: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which phrases have an earlier copy among the given ones."""
    order = np.lexsort((start, ids, phrase, trigger))
    first = np.ones(len(order), bool)
    first[1:] = (trigger[order][1:] != trigger[order][:-1]) | (phrase[order][1:] != phrase[order][:-1])
    source = order[np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))]
    later = np.zeros(len(order), bool)
    later[order] = (ids[order] != ids[source]) | (start[order] != start[source])
    return later


def _parse_rows(batches):
    """The phrases; a copy of one in the same slice of text is already marked as repeated."""
    for batch in batches:
        for part in tokens.slices(batch.column(1)):
            trigger, phrase, text, start, n = parse(part)
            ids = batch.column(0).slice(part.first, len(part)).take(pa.array(text))
            repeated = _later_copies(trigger, phrase, ids.to_numpy(), start)
            yield pa.RecordBatch.from_arrays(
                [pa.array(trigger.view(np.int64)), pa.array(phrase.view(np.int64)), ids, pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32)), pa.array(repeated)],
                names=["trigger", "phrase", "id", "start", "n", "repeated"],
            )


def _mark(batches):
    """From phrases sorted by trigger, content, id and start: later copies as repeated, and first
    copies whose trigger has other phrases too. Keeps one row from batch to batch."""
    schema = pa.schema([("trigger", pa.int64()), ("id", pa.int64()), ("start", pa.int32()), ("n", pa.int32()), ("repeated", pa.bool_())])
    last = None  # trigger and phrase of the last row, and place of the first copy of that phrase
    waiting = None  # the first phrase of the last trigger, as long as it is the only one

    def rows(columns, keep, repeated):
        return pa.RecordBatch.from_arrays([*(pa.array(c[keep]) for c in columns), pa.array(np.full(int(keep.sum()), repeated))], schema=schema)

    for batch in batches:
        known = batch.column(5)
        marked = batch.filter(known)
        yield pa.RecordBatch.from_arrays([marked.column(c) for c in (0, 2, 3, 4, 5)], schema=schema)
        batch = batch.filter(pc.invert(known))
        if not batch.num_rows:
            continue
        trigger, phrase, ids, start, n = (c.to_numpy() for c in batch.columns[:5])
        columns = (trigger, ids, start, n)
        new_trigger, new_phrase = np.ones(len(trigger), bool), np.ones(len(trigger), bool)
        new_trigger[1:] = trigger[1:] != trigger[:-1]
        new_phrase[1:] = new_trigger[1:] | (phrase[1:] != phrase[:-1])
        if last is not None:
            new_trigger[0] = trigger[0] != last[0]
            new_phrase[0] = new_trigger[0] or phrase[0] != last[1]
        first = np.maximum.accumulate(np.where(new_phrase, np.arange(len(trigger)), -1))
        first_id = np.where(first >= 0, ids[first], last[2] if last else 0)
        first_start = np.where(first >= 0, start[first], last[3] if last else 0)
        yield rows(columns, ~new_phrase & ((ids != first_id) | (start != first_start)), True)
        heads = np.flatnonzero(new_phrase)
        if len(heads):
            opening = new_trigger[heads]
            if waiting is not None and not opening[0]:
                yield waiting
            waiting = None
            shared = ~opening
            shared[:-1] |= ~opening[1:]
            keep = np.zeros(len(trigger), bool)
            keep[heads[shared]] = True
            yield rows(columns, keep, False)
            if opening[-1]:
                keep[:] = False
                keep[heads[-1]] = True
                waiting = rows(columns, keep, False)
        last = trigger[-1], phrase[-1], first_id[-1], first_start[-1]


def _phrase_texts(batches):
    """The bytes of the listed phrases of each document."""
    for batch in batches:
        triggers, ids, starts, crowded, found = [], [], [], [], []
        for id_, text, phrases in zip(*batch.columns[:3]):
            if phrases.is_valid and text.is_valid:
                data = text.as_py()
                for p in phrases.as_py():
                    triggers.append(p["trigger"])
                    ids.append(id_.as_py())
                    starts.append(p["start"])
                    crowded.append(p["crowded"])
                    found.append(data[p["start"] : p["start"] + p["n"] + LENGTH - 1])
        columns = [pa.array(triggers, pa.int64()), pa.array(ids, pa.int64()), pa.array(starts, pa.int32()), pa.array(crowded, pa.bool_()), pa.array(found, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=["trigger", "id", "start", "crowded", "content"])


def _strings(part: tokens.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(phrase, place in it, hash) of every 100-byte string of some phrases."""
    counts = np.diff(part.bounds) - LENGTH + 1
    row = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    return row, within, tokens.SpanHashes(tokens.BYTE_VALUES[part.data]).rolling(LENGTH)[part.bounds[row] + within]


PIECE_SCHEMA = "trigger bigint, piece bigint, id bigint, start int, core int, width int, content binary"


def _with_cores(batches):
    """Phrases with the place of their trigger, which all their strings share, as their core."""
    for batch in batches:
        for part in tokens.slices(batch.column(3)):
            rows = batch.slice(part.first, len(part))
            grams = tokens.SpanHashes(tokens.BYTE_VALUES[part.data]).rolling(TRIGGER_BYTES)
            wanted = np.repeat(rows.column(0).to_numpy().view(np.uint64), np.diff(part.bounds))[: len(grams)]
            found = np.flatnonzero(grams == wanted)
            core = found[np.searchsorted(found, part.bounds[:-1])] - part.bounds[:-1]
            width = np.full(len(part), TRIGGER_BYTES, np.int32)
            yield pa.RecordBatch.from_arrays([rows.column(1), rows.column(2), pa.array(core.astype(np.int32)), pa.array(width), rows.column(3)], names=["id", "start", "core", "width", "content"])


def _halves(batches):
    """Each piece of text (id, start, core, width, content) as at most two, whose strings share a longer core.

    Strings that reach far enough to the left of the core form one piece, the others the second. On which
    side a string belongs follows from its own bytes, so equal strings stay under one core.
    """
    for batch in batches:
        for part in tokens.slices(batch.column(4)):
            ids, starts, core, width = (batch.column(k).slice(part.first, len(part)).to_numpy() for k in range(4))
            spans, begin = tokens.SpanHashes(tokens.BYTE_VALUES[part.data]), part.bounds[:-1]
            core, last = core.astype(np.int64), np.diff(part.bounds) - LENGTH
            split = core - (LENGTH - width + 1) // 2  # the last string of the left piece
            for first, final, opens, closes in (
                (np.zeros_like(last), np.minimum(split, last), split, core + width),
                (np.maximum(split + 1, 0), last, core, split + 1 + LENGTH),
            ):
                some = np.flatnonzero(first <= final)
                a, b, opens, closes = begin[some] + first[some], begin[some] + final[some] + LENGTH, opens[some], closes[some]
                keys = [spans.of(begin[some] + opens, begin[some] + closes), spans.of(a, b)]
                content = pa.array([part.data[x:y].tobytes() for x, y in zip(a, b)], pa.binary())
                numbers = [starts[some] + first[some], opens - first[some], closes - opens]
                columns = [*(pa.array(k.view(np.int64)) for k in keys), pa.array(ids[some]), *(pa.array(n.astype(np.int32)) for n in numbers), content]
                yield pa.RecordBatch.from_arrays(columns, names=["trigger", "piece", "id", "start", "core", "width", "content"])


def _later_strings(table: pa.Table) -> pa.RecordBatch:
    """Runs of strings that an earlier row or place of the table holds too."""
    ids, starts = table.column("id").to_numpy(), table.column("start").to_numpy().astype(np.int64)
    content = table.column("content").combine_chunks()
    (part,) = tokens.slices(content if isinstance(content, pa.Array) else content.chunk(0), 1 << 62)
    row, within, hashes = _strings(part)
    _, first, group = np.unique(hashes, return_index=True, return_inverse=True)
    place = starts[row] + within
    later = (ids[row] != ids[row[first[group]]]) | (place != place[first[group]])
    opens, closes = later.copy(), later.copy()
    same = row[1:] == row[:-1]
    opens[1:] &= ~(later[:-1] & same)
    closes[:-1] &= ~(later[1:] & same)
    a, b = np.flatnonzero(opens), np.flatnonzero(closes)
    return pa.RecordBatch.from_arrays([pa.array(ids[row[a]]), pa.array(place[a].astype(np.int32)), pa.array((b - a + 1).astype(np.int32))], names=["id", "start", "n"])


def _repeated_strings(batches):
    """From phrases sorted by trigger, id and start, some complete triggers at a time."""
    held, size = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        if size >= BLOCK_BYTES:
            trigger = batch.column(0).to_numpy()
            change = np.flatnonzero(trigger != held[-1].column(0)[-1].as_py())
            cut = int(change[0]) if len(change) else batch.num_rows
            held.append(batch.slice(0, cut))
            batch = batch.slice(cut)
            if not batch.num_rows:
                continue
            yield _later_strings(pa.Table.from_batches(held))
            held, size = [], 0
        held.append(batch)
        size += batch.nbytes
    if held:
        yield _later_strings(pa.Table.from_batches(held))


def find_repeats(texts: DataFrame) -> DataFrame:
    """(id, start, n): runs of ``n`` neighbouring 100-byte strings of ``texts`` (id, text as
    binary), of which each also starts at a smaller id, or earlier in the same text."""
    parsed = texts.where("id is not null").mapInArrow(_parse_rows, PARSE_SCHEMA)
    place = F.when(F.col("repeated"), F.xxhash64("id", "start")).otherwise(F.col("trigger"))  # marked copies can go anywhere
    marks = parsed.repartition(place).sortWithinPartitions("trigger", "phrase", "id", "start").mapInArrow(_mark, MARK_SCHEMA)
    marks = written(marks, "phrases")
    dictionary = marks.where("not repeated")
    crowds = dictionary.groupBy("trigger").agg(F.count("*").alias("held")).where(F.col("held") > CROWD)
    listed = F.struct("trigger", "start", "n", F.col("held").isNotNull().alias("crowded"))
    dictionary = dictionary.join(crowds, "trigger", "left").groupBy("id").agg(F.collect_list(listed).alias("phrases"))
    content = texts.join(dictionary, "id").mapInArrow(_phrase_texts, "trigger bigint, id bigint, start int, crowded boolean, content binary")
    content = written(content, "phrase-texts")

    few = content.where("not crowded").select("trigger", "id", "start", "content")
    copies, pieces = _part_crowds(content.where("crowded").select("trigger", "id", "start", "content"))
    together = reduce(DataFrame.unionAll, [few, *pieces]).repartition("trigger").sortWithinPartitions("trigger", "id", "start")
    strings = together.mapInArrow(_repeated_strings, "id bigint, start int, n int")
    return reduce(DataFrame.unionAll, [marks.where("repeated").select("id", "start", "n"), strings, *copies])


def _part_crowds(phrases: DataFrame) -> tuple[list[DataFrame], list[DataFrame]]:
    """The phrases of crowded triggers as later copies (id, start, n) and as pieces in groups that one task can sort.

    Each round halves the phrases and groups the halves by their longer cores. Copies of a half are repeats as
    a whole; of the first ones, groups that are still crowded take another round. It ends at the latest
    when a core is a whole string, as its group then has one piece.
    """
    copies, pieces = [], []
    crowded = phrases.mapInArrow(_with_cores, "id bigint, start int, core int, width int, content binary")
    while not crowded.isEmpty():
        halves = written(crowded.mapInArrow(_halves, PIECE_SCHEMA), "halves")
        earliest = halves.groupBy("trigger", "piece").agg(F.min(F.struct("id", "start", "core", "width", "content")).alias("first"))
        earliest = written(earliest, "pieces")
        places = earliest.select("trigger", "piece", F.struct("first.id", "first.start").alias("place"))
        later = halves.join(places, ["trigger", "piece"]).where("struct(id, start) != place")
        copies.append(later.select("id", "start", (F.length("content") - LENGTH + 1).alias("n")))
        held = earliest.groupBy("trigger").agg(F.count("*").alias("held")).where("held > 1")
        shared = earliest.join(held, "trigger").select("trigger", "first.*", "held")
        pieces.append(shared.where(F.col("held") <= CROWD).select("trigger", "id", "start", "content"))
        crowded = shared.where(F.col("held") > CROWD).select("id", "start", "core", "width", "content")
    return copies, pieces


def _cut_out(batches):
    schema = pa.schema([("id", pa.int64()), ("kept", pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64())])
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            rows = []
            for id_, text, runs in zip(*batch.slice(at, 256).columns[:3]):
                data = np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid and len(text.as_buffer()) else np.zeros(0, np.uint8)
                spans = 0
                kept = data
                if runs.is_valid:
                    start = runs.values.field("start").to_numpy().astype(np.int64)
                    steps = np.zeros(len(data) + 1, np.int64)
                    np.add.at(steps, start, 1)
                    np.add.at(steps, start + runs.values.field("n").to_numpy() + LENGTH - 1, -1)
                    gone = np.cumsum(steps[:-1]) > 0
                    spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                    kept = data[~gone]
                rows.append((id_.as_py(), kept.tobytes(), len(data), len(data) - len(kept), spans))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def remove_repeats(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, kept bytes, n_bytes, n_removed, n_spans) of each row.

    A byte goes when a string of 100 bytes that covers it also starts earlier in the corpus, by
    integer id and place; matches never cross documents. Null texts are empty. Rows without an id
    stay whole and are no source of repeats; rows that share an id and a text are one document.
    """
    texts = documents.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("string").cast("binary").alias("text"))
    runs = find_repeats(texts).groupBy("id").agg(F.collect_list(F.struct("start", "n")).alias("runs"))
    return texts.join(runs, "id", "left").mapInArrow(_cut_out, "id bigint, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What repeat removal leaves of every document of ``documents``."""
    left = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return left.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
