from __future__ import annotations

import hashlib

import pyarrow as pa
import pytest

from anemo.llm import line_runs, repeated_text
from tests.llm.conftest import prose


def removed_bytes(texts):
    """The definition, string by string."""
    seen, result = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = [False] * len(data)
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = [True] * 100
            seen.add(data[k : k + 100])
        spans = sum(g and (k == 0 or not gone[k - 1]) for k, g in enumerate(gone))
        result[i] = bytes(b for b, g in zip(data, gone) if not g), len(data), sum(gone), spans
    return result


def test_repeats_equal_the_definition(make_documents, odd_texts):
    rows = repeated_text.remove_repeats(make_documents(odd_texts)).collect()
    assert {r["id"]: (bytes(r["kept"]), r["n_bytes"], r["n_removed"], r["n_spans"]) for r in rows} == removed_bytes(odd_texts)


@pytest.mark.parametrize("name,limit", [("BLOCK_BYTES", 500), ("CROWD", 3)])
def test_many_near_copies_in_small_blocks_and_crowds(make_documents, monkeypatch, name, limit):
    monkeypatch.setattr(repeated_text, name, limit)
    base = prose(9, 60)
    texts = {i: base[: 7 * i] + f"<{i}>" + base[7 * i :] for i in range(1, 40)}
    rows = repeated_text.remove_repeats(make_documents(texts)).collect()
    assert {r["id"]: (bytes(r["kept"]), r["n_bytes"], r["n_removed"], r["n_spans"]) for r in rows} == removed_bytes(texts)


def test_a_crowded_phrase_becomes_two_pieces_not_one_row_for_each_string():
    data = prose(40, 40).encode()[:168]
    phrase = pa.RecordBatch.from_pydict({"id": [7], "start": [1000], "core": [68], "width": [32], "content": [data]})
    pieces = [p for batch in repeated_text._halves([phrase]) for p in batch.to_pylist()]
    assert [(p["start"], len(p["content"]) - 99) for p in pieces] == [(1000, 35), (1035, 34)]
    for p in pieces:
        at = p["start"] - 1000
        assert p["content"] == data[at : at + len(p["content"])]
        core = at + p["core"], at + p["core"] + p["width"]
        assert core[0] <= 68 and core[1] >= 100 and p["width"] > 32
        last_start = at + len(p["content"]) - 100
        assert core[0] >= last_start and core[1] <= at + 100  # every string of the piece holds the whole core


def test_repeated_rows_and_missing_ids_keep_their_text(make_documents):
    text = prose(1, 100)
    rows = repeated_text.remove_repeats(make_documents([(1, text), (1, text), (None, text)])).collect()
    assert [r["n_removed"] for r in rows] == [0, 0, 0]
    assert repeated_text.remove_repeats(make_documents([])).count() == 0


def deleted_lines(texts, least_words):
    """Lines in a run of whole lines with enough words that also starts earlier, by all pairs."""
    places, runs = {}, {}
    for i in sorted(texts):
        lines = [tuple(x.split()) for x in (texts[i] or "").split("\n")]
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                run = tuple(lines[a:b])
                if all(run) and sum(map(len, run)) >= least_words:
                    if places.setdefault(run, (i, a)) != (i, a):
                        runs.setdefault(i, set()).update(range(a, b))
    return {i: len(runs.get(i, ())) for i in texts}


def test_line_runs_equal_the_definition(make_documents, odd_texts):
    texts = {i: t for i, t in odd_texts.items() if i not in (7, 11)}
    left = line_runs.remove_line_runs(make_documents(texts)).collect()
    assert {r["doc_id"]: r["n_removed_lines"] for r in left} == deleted_lines(texts, line_runs.LEAST_WORDS)
    by_id = {r["doc_id"]: r["text"] for r in left}
    assert by_id[1] == texts[1] and by_id[2] == "" and by_id[5] is None and by_id[4] == prose(2, 80)


def test_runs_of_short_lines_equal_the_definition(make_documents):
    """Runs of up to 50 lines, which take every round of doubling, with a very common line among them."""
    words = prose(30, 400, 1).split("\n")
    lines = [w if k % 7 else "common" for k, w in enumerate(words)]
    texts = {
        1: "\n".join(lines[:150]),
        2: "\n".join(lines[200:260] + lines[20:90] + ["end"]),
        3: "\n\n".join(f"{a} {b}" for a, b in zip(lines[::2], lines[1::2])),
        4: "\n".join(lines[30:79] + ["other"] + lines[80:131] + ["common"] * 120),
        5: "\n".join(["common"] * 60 + lines[210:270]),
    }
    left = line_runs.remove_line_runs(make_documents(texts)).collect()
    expected = deleted_lines({i: t for i, t in texts.items() if i != 3}, line_runs.LEAST_WORDS) | {3: 0}
    assert {r["doc_id"]: r["n_removed_lines"] for r in left} == expected and min(expected[2], expected[4], expected[5]) > 50


def test_texts_that_share_an_id_are_told_apart(make_documents):
    a, b = prose(31, 60), prose(32, 60)
    rows = line_runs.remove_line_runs(make_documents([(1, a), (1, a), (1, b), (2, f"{b}\nnew line"), (None, a)])).collect()
    assert sorted((str(r["doc_id"]), r["text"]) for r in rows) == sorted([("1", a), ("1", a), ("1", b), ("2", "new line"), ("None", a)])


def test_fully_copied_documents_go_and_columns_stay(make_documents, odd_texts):
    documents = make_documents(odd_texts)
    left = line_runs.remove_copied_lines(documents)
    assert left.columns == documents.columns
    assert {r["doc_id"] for r in left.collect()} == set(odd_texts) - {2}
    assert line_runs.remove_copied_lines(make_documents([])).count() == 0


def test_query_digests(spark, sf0001):
    rows = repeated_text.repeated_text(spark, sf0001).collect()
    whole = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    assert len(rows) == len(whole)
    for r in rows:
        if not r["n_removed"]:
            assert r["kept_sha256"] == hashlib.sha256(whole[r["doc_id"]].encode()).hexdigest()
