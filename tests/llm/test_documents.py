"""Operators that compare or look up whole documents."""

from __future__ import annotations

import itertools
import re

import numpy as np

from anemo.llm import contamination, licences, near_duplicates
from tests.llm.conftest import prose


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def shingles(text, size=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_groups_equal_all_pairs(make_documents, odd_texts):
    base = prose(20, 200).split(" ")
    copies = {100 + k: " ".join(w if (i * 7 + k) % 61 else f"v{k}" for i, w in enumerate(base)) for k in range(30)}
    texts = odd_texts | copies
    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    for a, b in itertools.combinations(sorted(texts), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    rows = near_duplicates.find_near_duplicates(make_documents(texts)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in rows} == {i: (len(sets[i]), g, g == i) for i, g in group.items()}


def test_sketches_merge_and_estimate_similarity():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    left, right = values[:2000], values[500:2500]
    assert (near_duplicates.sketch(values[:2500]) == np.maximum(near_duplicates.sketch(left), near_duplicates.sketch(right))).all()
    found = near_duplicates.estimated_similarity(near_duplicates.sketch(left)[None], near_duplicates.sketch(right)[None], np.array([2000.0]), np.array([2000.0]))
    assert abs(found[0] - 0.6) < 0.15


def test_near_duplicates_of_odd_rows(make_documents):
    text = prose(1, 50)
    documents = make_documents([(1, text), (1, text), (2, text), (None, text)])
    assert {(r["doc_id"], r["component_id"]) for r in near_duplicates.find_near_duplicates(documents).collect()} == {(1, 1), (2, 1)}
    assert sorted(str(r["doc_id"]) for r in near_duplicates.remove_near_duplicates(documents).collect()) == ["1", "1", "None"]
    assert near_duplicates.find_near_duplicates(make_documents([])).count() == 0


def windows(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
    size = min(10, len(words))
    return [tuple(words[i : i + size]) for i in range(len(words) - size + 1)] if words else []


def test_contamination_equals_direct_search(spark, make_documents, odd_texts, monkeypatch):
    monkeypatch.setattr(contamination, "ITEM_BLOCK_BYTES", 1000)  # several passes over the index
    passage = odd_texts[1].split("\n")
    items = {"a": "\n".join(passage[2:4]), "b": "one, two!", "c": None, "d": "...", "e": prose(77, 30), "f": passage[2] + " " + prose(78, 9), "g": "one two"}
    table = spark.createDataFrame(list(items.items()), "item_id string, text string")
    expected = {}
    for i, text in odd_texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
        hit, found = set(), set()
        for item, t in items.items():
            wanted = set(windows(t))
            for size in {len(w) for w in wanted}:
                for k in range(len(words) - size + 1):
                    if tuple(words[k : k + size]) in wanted:
                        hit.update(range(k, k + size))
                        found.add(item)
        expected[i] = len(words), len(hit), len(found), bool(hit)
    rows = contamination.find_contamination(make_documents(odd_texts), table).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["n_items"], r["contaminated"]) for r in rows} == expected
    left = contamination.remove_contaminated(make_documents(odd_texts), table)
    assert {r["doc_id"] for r in left.collect()} == {i for i, e in expected.items() if not e[3]}


def test_phrases_with_a_word_out_of_place_are_near(spark, make_documents):
    words = prose(5, 10).split()
    moved = words[:4] + ["extra"] + words[4:]
    index = contamination.build_index(make_documents({1: " ".join(moved), 2: " ".join(words), 3: " ".join(reversed(words))}))
    items = spark.createDataFrame([("p", " ".join(words))], "item_id string, text string")
    rows = {r["doc_id"]: (r["items"], r["near_items"]) for r in contamination.find_phrases(index, items).collect()}
    assert rows == {"1": ([], ["p"]), "2": (["p"], ["p"]), "3": ([], [])}
    assert {tuple(r["items"]) for r in contamination.find_phrases(index, items.limit(0)).collect()} == {()}


def test_licence_texts_are_found_in_any_layout(spark, make_documents):
    mit = dict(licences.KNOWN_TEXTS)["ISC"]
    texts = {
        1: "Copyright (c) 2020, A. Person\n\n" + mit.replace('"', "'").replace(" ", "  ").upper(),
        2: "Some made-up text.\nReleased under the MIT Licence",
        3: "Nothing here",
        4: None,
        5: "",
    }
    known = spark.createDataFrame(licences.KNOWN_TEXTS, "licence string, text string")
    rows = {r["doc_id"]: (r["licence"], r["notices"]) for r in licences.find_licences(make_documents(texts), known).collect()}
    assert rows == {1: ("ISC", ["ISC"]), 2: (None, ["MIT"]), 3: (None, []), 4: (None, []), 5: (None, [])}
    assert licences.find_licences(make_documents([]), known).count() == 0


def test_full_licence_texts_are_found_among_other_text(spark, make_documents):
    full = {name: text for name, text in reversed(licences.known_texts()) if "\n\n" in text}
    names = ["Apache-2.0", "BSD-3-Clause", "CC-BY-SA-4.0", "GPL-3.0-only", "LGPL-2.1-only", "MIT", "MPL-2.0"]
    texts = {i: full[name] for i, name in enumerate(names)}
    commented = lambda text: "/*\n" + "\n".join(f" * {line}" for line in text.split("\n")) + "\n */\nint main() {}\n"
    texts |= {100 + i: f"Made-up program.\n\n{commented(full[name])}" for i, name in enumerate(names)}
    texts[200] = full["BSD-3-Clause"].replace("the copyright holder nor", "Example Works, Inc. nor")
    texts[201] = full["MIT"][:-40]
    known = spark.createDataFrame(licences.known_texts(), "licence string, text string")
    rows = {r["doc_id"]: (r["licence"], r["notices"]) for r in licences.find_licences(make_documents(texts), known).collect()}
    expected = {i: (name, [name]) for i, name in enumerate(names)} | {100 + i: (None, [name]) for i, name in enumerate(names)}
    assert rows == expected | {200: ("BSD-3-Clause", ["BSD-3-Clause"]), 201: (None, [])}


def test_links_between_documents_that_share_most_of_their_text(make_documents):
    """All documents hold one long passage, and the few that are near duplicates are still found."""
    passage = prose(50, 150, 150)
    texts = {}
    for k in range(150):
        own = prose(1000 + k, 50, 50)
        texts[2 * k] = f"{passage} {own}"
        texts[2 * k + 1] = f"{passage} {own.rsplit(' ', 20)[0]} {prose(2000 + k, 20, 20)}"
    assert len(shingles(texts[0]) & shingles(texts[2])) * 100 < 75 * len(shingles(texts[0]) | shingles(texts[2]))
    rows = near_duplicates.find_near_duplicates(make_documents(texts)).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == {i: i - i % 2 for i in texts}


def test_links_inside_large_buckets_are_all_found(make_documents):
    """Hundreds of documents share a template of four fifths of their text, and no two of them are similar but for
    a few pairs, just over the threshold, that have some of the rest in common."""
    template = prose(51, 160, 160)
    texts = {k: f"{template} {prose(3000 + k, 40, 40)}" for k in range(600)}
    for k in range(0, 60, 2):
        own = texts[k].split(" ")[160:]
        texts[k + 1] = " ".join([template, *own[:18], prose(5000 + k, 22, 22)])
    alike = lambda a, b: len(shingles(texts[a]) & shingles(texts[b])) / len(shingles(texts[a]) | shingles(texts[b]))
    assert alike(100, 101) < 0.75 <= min(alike(k, k + 1) for k in range(0, 60, 2)) < 0.8
    rows = near_duplicates.find_near_duplicates(make_documents(texts)).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == {i: i - i % 2 if i < 60 else i for i in texts}
