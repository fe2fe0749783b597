"""Very long texts without blanks, repeated rows, rows without ids and columns named like an operator's own."""

from __future__ import annotations

import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from anemo.llm import line_runs, personal_data, pieces, quality, secrets, toxicity
from tests.llm.conftest import prose


def seconds(job, *args) -> float:
    start = time.perf_counter()
    job(*args)
    return time.perf_counter() - start


def test_segments_take_linear_time_and_equal_the_plain_scan():
    def plain(places, weights):
        kept, total, at = [], 0.0, -1
        for place, weight in zip(places, weights):
            low = total - toxicity.COST * (place - at - 1)
            total, at, first = low + weight, place, place
            while True:
                lower = [k for k, s in enumerate(kept) if s[2] < low]
                if not lower or kept[lower[-1]][3] >= total:
                    break
                first, _, low, _ = kept[lower[-1]]
                del kept[lower[-1] :]
            kept.append((first, place, low, total))
        return [(a, b, high - low) for a, b, low, high in kept]

    rng = np.random.default_rng(0)
    for _ in range(200):
        places = np.flatnonzero(rng.random(120) < 0.3)
        weights = rng.random(len(places)) * rng.choice([0.1, 1, 3])
        assert toxicity.segments(places, weights) == plain(places.tolist(), weights.tolist())
    assert seconds(toxicity.segments, np.arange(1_000_000) * 40, np.ones(1_000_000)) < 20


def test_addresses_in_long_words():
    pattern = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
    rng = random.Random(2)
    for _ in range(3000):
        text = "".join(rng.choice("ab.@@- é") for _ in range(rng.randint(0, 25)))
        assert list(personal_data.addresses(text)) == [m.span() for m in pattern.finditer(text)]
    old = re.compile(r"[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)")
    for _ in range(3000):
        text = "".join(rng.choice("12.. a") for _ in range(rng.randint(0, 25)))
        assert [m.span() for m in personal_data._IP.finditer(text)] == [m.span() for m in old.finditer(text)]
    for long in ("a" * 5_000_000 + "@", "7" * 5_000_000):
        assert seconds(personal_data.pattern_spans, long) < 20


def test_the_tagger_finds_what_patterns_miss(make_documents):
    """All numbers and addresses are made up."""
    rng = random.Random(8)
    number = lambda: f"+{rng.randint(1, 9)} ({rng.randint(200, 999)}) {rng.randint(200, 999)}-{rng.randint(1000, 9999)}"
    address = lambda: f"{prose(rng.random(), 1)}{rng.randint(1, 99)}@{prose(rng.random(), 1)}.example.org"
    texts = {i: f"{prose(i, 12)} {number() if i % 2 else address()} {prose(-i, 12)}" for i in range(300)}
    texts |= {i: f"{prose(i, 9)} {rng.randint(1, 3000)} {prose(-i, 9)}" for i in range(300, 500)}
    texts |= {i: f"{prose(i, 12)} {number()[1:] if i % 2 else address().replace('@', ' @ ')} {prose(-i, 12)}" for i in range(500, 600)}
    rows = {r["doc_id"]: r for r in personal_data.find_personal_data(make_documents(texts)).collect()}
    assert all(rows[i]["n_phone"] + rows[i]["n_email"] == 0 for i in range(300, 600))
    assert np.mean([rows[i]["spans"] != "" for i in range(500, 600)]) > 0.8
    assert np.mean([rows[i]["spans"] != "" for i in range(300, 500)]) < 0.02


def test_random_secrets_are_judged_one_by_one(make_documents):
    """Made-up strings: only the mixed one is reported, and long runs take no time."""
    texts = {1: "Ab3" * 12 + " " + "x" * 40 + " " + "-" * 50, 2: "y" * 5_000_000}
    start = time.perf_counter()
    rows = {r["doc_id"]: r["spans"] for r in secrets.find_secrets(make_documents(texts)).collect()}
    assert rows == {1: "random:0:36", 2: ""} and time.perf_counter() - start < 90


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_short_and_long_units_are_solved_alike(vocabulary):
    rng = random.Random(4)
    units = [b" " + "".join(rng.choice("aeinorst漢é") for _ in range(rng.randint(1, 20))).encode()[:60] for _ in range(400)]
    data, ends = np.frombuffer(b"".join(units), np.uint8), np.cumsum([len(u) for u in units])
    flat, counts, gaps = vocabulary.best_and_gap(data, np.append(0, ends[:-1]), ends)
    for unit, ids, gap in zip(units, np.split(flat, np.cumsum(counts)[:-1]), gaps):
        (score, best), (second, _) = vocabulary.n_best(unit, 2)
        assert best == ids.tolist() and score - second == gap


def test_a_page_without_blanks_is_encoded(make_documents, vocabulary):
    rng = random.Random(5)
    texts = {1: "".join(rng.choice("的一是不了人我在有他这为之大来以个中上们") for _ in range(60_000)), 2: "ab" * 50_000}
    encoded = pieces.encode(make_documents(texts), vocabulary)
    assert {r["id"]: r["text"] for r in pieces.decode(encoded, vocabulary).collect()} == texts


def test_stages_keep_columns_named_like_their_own(make_documents):
    text, notice = prose(1, 200), prose(2, 60)
    docs = make_documents([(1, text), (1, text), (None, text + notice), (3, None), (4, prose(4, 100) + "\n" + text)])
    names = ["n_words", "_words", "_gone", "_share", "_id", "id", "n_removed_lines", "runs", "others", "a.b"]
    docs = docs.select("doc_id", "text", "source", *(F.lit(k).alias(c) for k, c in enumerate(names)))
    for stage, left in ((quality.apply_quality_rules, 4), (line_runs.remove_copied_lines, 5)):
        result = stage(docs)
        assert result.columns == docs.columns and result.count() == left
        assert result.select(*(f"`{c}`" for c in names)).distinct().collect() == [tuple(range(len(names)))]
        assert stage(docs.limit(0)).count() == 0
