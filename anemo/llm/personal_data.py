"""Personal data in text: patterns, and a character tagger for what they miss.

Patterns find well-formed addresses and numbers. Their spans, in a bounded sample of stretches of text of
each kind, train a tagger, once as they are and once in a form that breaks the pattern, such as a telephone
number without its plus sign. The tagger then looks at every stretch near a digit or an @ sign, as personal
data of these kinds can't be elsewhere, and adds what the patterns miss.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from anemo.llm.char_tagger import Tagger, kinds, windows
from anemo.llm.store import written

KINDS = ("email", "ip", "card", "phone")
_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_CLUE = re.compile(r"[0-9@]")
#: Characters on both sides of a digit or @ that belong to its stretch.
MARGIN = 24
#: The tagger is trained on at most so many stretches of each kind and without any, of at most so many
#: characters each.
SAMPLE_STRETCHES, SAMPLE_CHARS = 400, 512
#: Spans that the tagger adds have an @ or so many digits; card numbers need a valid check digit.
LEAST_DIGITS = 9

SPAN = StructType([StructField("kind", IntegerType()), StructField("start", IntegerType()), StructField("end", IntegerType())])
STRETCH = StructType([StructField("start", IntegerType()), StructField("text", StringType())])


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(number: str) -> bool:
    """Whether the digits have a valid check digit."""
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(number))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def addresses(text: str):
    """Places of e-mail addresses, found from each @ backwards, so that long words cost one look."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL_PART))
        free = at + 1
        if start < at and (domain := _DOMAIN.match(text, free)):
            free = domain.end()
            yield start, free
        at = text.find("@", free)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of well-formed personal data, by kind, then place."""
    found = []
    found += [(0, *span) for span in addresses(text)]
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    found += [(2, *m.span()) for m in _CARD.finditer(text) if 13 <= len(digits(m[0])) <= 19 and passes_luhn(digits(m[0]))]
    if "+" in text:
        found += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(digits(m[0])) <= 15]
    return found


def stretches(text: str) -> list[tuple[int, str]]:
    """Start and text of each stretch around digits and @ signs; overlapping ones are one."""
    places = np.array([m.start() for m in _CLUE.finditer(text)])
    if not len(places):
        return []
    breaks = np.flatnonzero(np.diff(places) > 2 * MARGIN)
    first, last = places[np.append(0, breaks + 1)], places[np.append(breaks, len(places) - 1)]
    return [(max(0, a - MARGIN), text[max(0, a - MARGIN) : b + MARGIN + 1]) for a, b in zip(first.tolist(), last.tolist())]


def _scan(batches):
    spans_type = pa.list_(pa.struct([(x, pa.int32()) for x in ("kind", "start", "end")]))
    stretch_type = pa.list_(pa.struct([("start", pa.int32()), ("text", pa.string())]))
    for batch in batches:
        spans, near = [], []
        for text in batch.column(1):
            text = text.as_py() or ""
            found = stretches(text)
            near.append([{"start": a, "text": t} for a, t in found])
            spans.append([{"kind": k, "start": a, "end": b} for k, a, b in pattern_spans(text)] if found else [])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, spans_type), pa.array(near, stretch_type)], names=["id", "spans", "stretches"])


def scan(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, spans, stretches) of each row; a null text has none."""
    schema = StructType([StructField("id", documents.schema[id_column].dataType), StructField("spans", ArrayType(SPAN)), StructField("stretches", ArrayType(STRETCH))])
    return documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).mapInArrow(_scan, schema)


def broken(kind: int, part: str) -> str:
    """Personal data in a form that its pattern misses."""
    if kind == KINDS.index("email"):
        return part.replace("@", " @ ")
    if kind == KINDS.index("phone"):
        return part.lstrip("+")
    return re.sub("[0-9]{4}(?=[0-9])", r"\g<0>.", digits(part)) if kind == KINDS.index("card") else part


def example(text: str, spans: list[tuple[int, int, int]], change=lambda kind, part: part) -> tuple[str, np.ndarray]:
    """The text with each span changed, and the tag of each character."""
    parts, tags, at = [], [], 0
    for kind, start, end in sorted(spans, key=lambda s: s[1]):
        if start >= at:
            parts += [text[at:start], change(kind, text[start:end])]
            tags += [np.zeros(start - at, np.int64), np.full(len(parts[-1]), kind + 1)]
            at = end
    return "".join([*parts, text[at:]]), np.concatenate([*tags, np.zeros(len(text) - at, np.int64)])


def train_tagger(found: DataFrame) -> Tagger:
    """A tagger of the kinds, from the pattern spans in samples of stretches chosen by hash."""
    near = found.select("spans", F.explode("stretches").alias("near")).where(F.length("near.text") <= SAMPLE_CHARS)
    inside = F.filter("spans", lambda s: (s["start"] >= F.col("near.start")) & (s["end"] <= F.col("near.start") + F.length("near.text")))
    near = near.select("near", inside.alias("spans"))
    samples = [near.where(F.exists("spans", lambda s: s["kind"] == k)) for k in range(len(KINDS))] + [near.where(F.size("spans") == 0)]
    x, y = [], []
    for sample in samples:
        for row in sample.orderBy(F.xxhash64("near.text"), "near").limit(SAMPLE_STRETCHES).collect():
            spans = [(s["kind"], s["start"] - row["near"]["start"], s["end"] - row["near"]["start"]) for s in row["spans"]]
            for change in [{}, {"change": broken}] if spans else [{}]:
                text, tags = example(row["near"]["text"], spans, **change)
                x.append(windows(kinds(text)))
                y.append(windows(tags))
    tagger = Tagger(len(KINDS) + 1)
    if x:
        tagger.train(np.concatenate(x), np.concatenate(y))
    else:
        tagger.weights["bias"][0] = 100  # nothing to learn from: tag nothing
    return tagger


def tagged_spans(tagger: Tagger, near: list[tuple[int, str]]) -> list[list[tuple[int, int, int]]]:
    """(kind, start, end) of what the tagger finds in each stretch, without blanks at the ends."""
    result = []
    for (start, text), tags in zip(near, tagger.decode([kinds(t) for _, t in near])):
        edges = np.flatnonzero(np.diff(np.concatenate([[0], tags, [0]])))
        found = []
        for a, b in zip(edges.tolist(), edges[1:].tolist()):
            part = text[a:b]
            likely = "@" in part.strip() if tags[a] == 1 else len(digits(part)) >= LEAST_DIGITS
            if tags[a] and likely and (tags[a] != 3 or passes_luhn(digits(part))):
                a += len(part) - len(part.lstrip())
                found.append((int(tags[a]) - 1, start + a, start + a + len(part.strip())))
        result.append(found)
    return result


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in spans)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """For each row of ``documents`` (doc_id, text): the number of pattern spans of each kind, a
    digest of them, and all spans, those of the tagger included where they overlap no other. Null
    texts have none; rows without an id and repeated rows are looked at like all others."""
    found = written(scan(documents), "personal-data")
    tagger = train_tagger(found)

    def rate(batches):
        for batch in batches:
            rows = batch.select(["spans", "stretches"]).to_pylist()
            near = [(s["start"], s["text"]) for row in rows for s in row["stretches"]]
            tagged = iter(tagged_spans(tagger, near))
            columns = [[] for _ in range(len(KINDS) + 2)]
            for row in rows:
                base = [(s["kind"], s["start"], s["end"]) for s in row["spans"]]
                added = [s for _ in row["stretches"] for s in next(tagged) if all(s[2] <= a or b <= s[1] for _, a, b in base)]
                values = [sum(s[0] == k for s in base) for k in range(len(KINDS))]
                for column, value in zip(columns, [*values, hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(sorted(base + added))]):
                    column.append(value)
            arrays = [pa.array(c, pa.int64()) for c in columns[:-2]] + [pa.array(c, pa.string()) for c in columns[-2:]]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names=["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    id_type = found.schema["id"].dataType.simpleString()
    return found.mapInArrow(rate, f"doc_id {id_type}, {', '.join(f'n_{k} bigint' for k in KINDS)}, base_sha256 string, spans string")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document of ``documents``."""
    return find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
