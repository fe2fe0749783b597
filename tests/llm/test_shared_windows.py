from __future__ import annotations

import re

import pytest

from anemo.llm import shared_windows
from tests.llm.conftest import prose


def without_shared(texts, length):
    """The definition, window by window."""
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}
    seen, result = set(), {}
    for i in sorted(texts):
        own = [tuple(words[i][k : k + length]) for k in range(len(words[i]) - length + 1)]
        gone = {k + j for k, window in enumerate(own) if window in seen for j in range(length)}
        result[i] = " ".join(w for k, w in enumerate(words[i]) if k not in gone), len(words[i]), len(gone)
        seen.update(own)
    return result


def found(rows):
    return {r["id"]: (r["kept"], r["n_words"], r["n_removed"]) for r in rows.collect()}


def test_lengths_double():
    assert shared_windows.levels(13) == [7, 13]
    assert shared_windows.levels(5) == [5]
    assert all(b <= 2 * a for n in range(9, 300) for a, b in zip(shared_windows.levels(n), shared_windows.levels(n)[1:]))


@pytest.mark.parametrize("length", [13, 3, 30])
def test_equals_the_definition(make_documents, odd_texts, length):
    texts = odd_texts | {20: "a b c " * 20, 21: "x a b c " * 9, 22: prose(3, 30_000)[5000:9000]}
    assert found(shared_windows.remove_shared_windows(make_documents(texts), length)) == without_shared(texts, length)


def test_many_near_copies(make_documents, monkeypatch):
    monkeypatch.setattr(shared_windows.tokens, "SLICE_BYTES", 500)
    words = prose(9, 90).split()
    texts = {i: " ".join(words[: i % 60] + [f"<{i}>"] + words[i % 60 :]) for i in range(1, 150)}
    assert found(shared_windows.remove_shared_windows(make_documents(texts))) == without_shared(texts, 13)


def test_repeated_rows_missing_ids_and_no_rows(make_documents):
    text = " ".join(prose(1, 60).split())
    rows = shared_windows.remove_shared_windows(make_documents([(1, text), (1, text), (2, text), (None, text), (1, "short")])).collect()
    assert sorted((r["id"] or 0, r["n_removed"]) for r in rows) == [(0, 0), (1, 0), (1, 0), (1, 0), (2, 60)]
    assert {r["kept"] for r in rows} == {text, "short", ""}
    assert shared_windows.remove_shared_windows(make_documents({})).count() == 0
