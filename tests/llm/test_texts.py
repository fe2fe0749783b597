"""Operators that rate, scan or encode texts."""

from __future__ import annotations

import collections
import hashlib
import heapq
import os
import random
import re

import numpy as np
import pytest

from anemo.llm import char_tagger, personal_data, pieces, quality, secrets, toxicity
from tests.llm.conftest import prose


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen = collections.Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {i + k for i in range(len(words) - 7) if seen[tuple(words[i : i + 8])] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_equal_the_definition(make_documents, odd_texts):
    texts = odd_texts | {20: (prose(1, 12) + "\n") * 4 + "a|b <c> #", 21: "\x0bx\x0c y\r\n"}
    rows = quality.rate_documents(make_documents(texts)).collect()
    assert {r["doc_id"]: (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) for r in rows} == {i: counts(t) for i, t in texts.items()}
    for r in rows:
        assert r["base_failed"] == (r["n_words"] < 20 or 100 * r["n_repeat_words"] > 30 * r["n_words"])


def test_shared_lines_deplete_documents_but_copies_do_not(make_documents):
    menu = [prose(k, 14, 14) for k in range(900, 903)]
    texts = {i: "\n".join(x for line in menu for x in (prose(10 * i + len(line), 2), line)) for i in range(40)}  # mostly menu
    texts |= {100 + i: prose(500 + i, 60) + "\n" + menu[0] + "\n" + prose(700 + i, 30) for i in range(40)}
    texts |= {200 + i: prose(3, 90) for i in range(40)}
    documents = make_documents(texts, source=lambda i: "one")
    kept = {r["doc_id"] for r in quality.rate_documents(documents).where("kept").collect()}
    assert kept == {i for i in texts if i >= 100}
    left = {r["doc_id"]: r["text"] for r in quality.apply_quality_rules(documents).collect()}
    assert set(left) == kept and menu[0] not in left[100] and left[200] == texts[200]


def test_lines_are_furniture_whatever_stands_around_them(make_documents):
    """A notice of several lines between blank lines, and a footer after one, have the same neighbours everywhere."""
    notice, footer = prose(900, 36), prose(901, 12)
    texts = {i: f"{prose(10 + i, 60)}\n\n{notice}\n\n{prose(100 + i, 24)}\n\n{footer}" for i in range(30)}
    texts |= {100 + i: f"{prose(200 + i, 12)}\n\n{notice}\n\n{footer}" for i in range(30)}  # mostly notice
    documents = make_documents(texts, source=lambda i: "one")
    left = {r["doc_id"]: r["text"] for r in quality.apply_quality_rules(documents).collect()}
    assert set(left) == set(range(30)) == {r["doc_id"] for r in quality.rate_documents(documents).where("kept").collect()}
    assert not any(line in text for text in left.values() for line in [*notice.split("\n"), footer])


#: Credentials made up for the test.
KEY = "AKIA" + "ABCDEFGH12345678"
SECRETS = {
    1: f"x password = 'hunter-22' and é {KEY} token=ab secret=token:abcdefg",
    2: "API_KEY: " + "0123456789abcdef" * 2,
    3: None,
    4: "",
    5: f"{KEY} {KEY}\n" + "Ab3" * 12,
    6: f"see {KEY}",
    7: f"see {KEY}",
}


def test_secrets_and_their_ownership(make_documents):
    patterns = {"assign": r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", "access": "(AKIA[A-Z0-9]+)", "hex": "([0-9a-f]+)"}
    least = {"assign": 6, "access": 20, "hex": 24}
    rows = {r["doc_id"]: r for r in secrets.find_secrets(make_documents(SECRETS, source=lambda i: f"owner{i}")).collect()}
    assert set(rows) == set(SECRETS)
    for i, text in SECRETS.items():
        spans = sorted((m.start(), k, kind, m.end()) for k, kind in enumerate(patterns) for m in re.finditer(patterns[kind], text or "") if len(m[1]) >= least[kind])
        joined = ",".join(f"{kind}:{a}:{b}" for a, _, kind, b in spans)
        assert rows[i]["base_sha256"] == hashlib.sha256(joined.encode()).hexdigest()
        assert rows[i]["spans"] == joined + (",random:42:78" if i == 5 else "")
    assert (rows[6]["n_live"], rows[6]["n_copied"]) == (0, 1) and rows[2]["n_live"] == 2
    assert secrets.find_secrets(make_documents([])).count() == 0


def test_secrets_in_many_documents_of_one_owner_are_copied(make_documents):
    texts = {i: f"{prose(i, 5)} {KEY} " + "Ab3" * 12 for i in range(30)} | {100: "password = hunter-22"}  # made-up credentials
    rows = {r["doc_id"]: (r["n_live"], r["n_copied"], r["most_repositories"], "random" in r["spans"]) for r in secrets.find_secrets(make_documents(texts, source=lambda i: "one")).collect()}
    assert rows == {i: (0, 2, 30, False) for i in range(30)} | {100: (1, 0, 1, False)}


def test_toxicity_learns_words_and_their_beginnings(spark, make_documents):
    rng = random.Random(5)
    texts, labels = {}, []
    for i in range(600):
        words = prose(i, rng.randint(20, 200)).split(" ")
        if i % 5 == 0:
            for _ in range(1 + len(words) // 25):
                words.insert(rng.randrange(len(words)), rng.choice(["zworst", "zkbad" + prose(rng.random(), 1)]))  # made-up insults
        texts[i] = " ".join(words)
        labels.append((i, int(i % 5 == 0)))
    texts |= {1000: None, 1001: ""}
    table = spark.createDataFrame(labels + [(3, None), (None, 1)], "doc_id bigint, toxic int")
    rows = {r["doc_id"]: r for r in toxicity.rate_toxicity(make_documents(texts), table).collect()}
    held = [i for i, _ in labels if rows[i]["held_out"]]
    right = [rows[i]["predicted"] == (i % 5 == 0) for i in held]
    assert len(held) > 100 and np.mean(right) > 0.95
    assert rows[1000]["score"] == rows[1001]["score"] < 0.5
    assert {r["score"] for r in toxicity.rate_toxicity(make_documents({1: "a"}), table.limit(0)).collect()} == {0.5}


def test_a_very_long_text_leaves_room_in_the_sample(spark, make_documents, monkeypatch):
    monkeypatch.setattr(toxicity, "SAMPLE_BYTES", 64_000)
    texts = {i: prose(i, 20) for i in range(20)}
    table = spark.createDataFrame([(i, i % 2) for i in texts], "doc_id bigint, toxic int")
    for first in toxicity.training_rows(make_documents(texts), table).groupBy("toxic").agg({"text": "first"}).collect():
        long = {i: t * 1000 if t == first[1] else t for i, t in texts.items()}
        chosen = {r["text"] for r in toxicity.training_rows(make_documents(long), table).collect()}
        assert chosen == set(texts.values()) - {first[1]}  # all others, and whole


def test_segments_are_all_maximal_ones():
    places, weights = np.array([3, 5, 60, 61, 90]), np.array([1.0, 1.0, 2.0, 0.5, 0.2])
    found = toxicity.segments(places, weights)
    assert [(a, b) for a, b, _ in found] == [(3, 5), (60, 61), (90, 90)]
    assert np.allclose([s for _, _, s in found], [1.9, 2.5, 0.2])


#: Addresses and numbers made up for the test.
PERSONAL = {
    1: "é write to jo.ann@mail.example.com or +1 (555) 010-9999, from 10.0.0.255 not 10.0.0.256",
    2: "4111 1111 1111 1111 and 4111 1111 1111 1112",
    3: None,
    4: "",
    5: "no clues here",
}


def test_personal_data_patterns(make_documents):
    rows = {r["doc_id"]: r for r in personal_data.find_personal_data(make_documents(PERSONAL)).collect()}
    spans = {1: "email:11:34,ip:62:72,phone:38:55", 2: "card:0:19", 3: "", 4: "", 5: ""}
    assert {i: (r["n_email"], r["n_ip"], r["n_card"], r["n_phone"]) for i, r in rows.items()} == {1: (1, 1, 0, 1), 2: (0, 0, 1, 0), 3: (0,) * 4, 4: (0,) * 4, 5: (0,) * 4}
    for i, joined in spans.items():
        assert rows[i]["base_sha256"] == hashlib.sha256(joined.encode()).hexdigest()
        assert set(filter(None, joined.split(","))) <= set(rows[i]["spans"].split(","))
    assert personal_data.find_personal_data(make_documents([])).count() == 0


def tagged_text(rng):
    """A made-up number among words, and its tags."""
    number = "".join(rng.choice("0123456789") for _ in range(12))
    before, after = prose(rng.random(), 5) + " ", " " + prose(rng.random(), 9) + " 42"
    return before + number + after, [0] * len(before) + [1] * 12 + [0] * len(after)


def test_tagger_gradient_and_held_out_accuracy():
    rng = random.Random(3)
    tagger = char_tagger.Tagger(2)
    rows = [tagged_text(rng) for _ in range(300)]
    x = np.concatenate([char_tagger.windows(char_tagger.kinds(t)) for t, _ in rows[:200]])
    y = np.concatenate([char_tagger.windows(np.array(g)) for _, g in rows[:200]])
    weights = tagger.weights
    tagger.weights = {k: v.astype(float) for k, v in weights.items()}
    _, gradient = tagger.gradient(x[:4], y[:4])
    for name, g in gradient.items():
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        losses = []
        for step in (1e-3, -2e-3):
            tagger.weights[name][at] += step
            losses.append(tagger.gradient(x[:4], y[:4])[0])
        tagger.weights[name][at] += 1e-3
        assert (losses[0] - losses[1]) / 2e-3 == pytest.approx(g[at], rel=0.02)
    tagger.weights = weights
    tagger.train(x, y, steps=60)
    found = tagger.decode([char_tagger.kinds(t) for t, _ in rows[200:]])
    assert np.mean([list(f) == g for f, (_, g) in zip(found, rows[200:])]) > 0.9


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_encoding_decodes_to_the_same_text(make_documents, odd_texts, vocabulary):
    texts = odd_texts | {20: " lead  and trail ", 21: "x" * 500 + "\x00"}
    encoded = pieces.encode(make_documents(texts), vocabulary)
    assert {r["id"]: r["text"] for r in pieces.decode(encoded, vocabulary).collect()} == {i: t or "" for i, t in texts.items()}
    assert {r["id"]: r["decoded_sha256"] for r in encoded.collect()} == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in texts.items()}
    assert pieces.encode(make_documents([]), vocabulary).count() == 0


def test_n_best_segmentations_are_the_best_of_all(make_documents, vocabulary):
    texts = {1: "the end", 2: "internationalisation of 漢 things", 3: "a"}
    for row in pieces.encode(make_documents(texts), vocabulary, n=4).collect():
        data = b" " + texts[row["id"]].encode()
        paths = [[] for _ in range(len(data) + 1)]
        paths[0] = [(0.0, ())]
        for end in range(1, len(data) + 1):
            paths[end] = heapq.nlargest(4, [(s + score, (*p, piece)) for start, piece, score in vocabulary.arcs(data, end) for s, p in paths[start]])
        assert tuple(row["ids"]) == paths[-1][0][1]
        assert [o["loss"] for o in row["others"]] == pytest.approx([paths[-1][0][0] - s for s, _ in paths[-1][1:]], abs=2e-3)
