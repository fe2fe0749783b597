"""Small corpora with odd rows. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, id string, key int, n double"


def prose(seed: int, n_words: int, per_line: int = 12) -> str:
    """Made-up words in lines."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdefghio") for _ in range(rng.randint(2, 8))) for _ in range(n_words)]
    return "\n".join(" ".join(words[i : i + per_line]) for i in range(0, n_words, per_line))


@pytest.fixture(scope="session")
def make_documents(spark):
    """Documents from {doc_id: text}, with columns whose names clash with common ones."""

    def make(texts, source=lambda i: f"s{(i or 0) % 3}"):
        items = texts.items() if isinstance(texts, dict) else texts
        return spark.createDataFrame([(i, t, "en", source(i), len(t or ""), "x", 1, None) for i, t in items], SCHEMA).repartition(4)

    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Copies, near copies, shared passages, blanks, an empty, a null and a very long text."""
    base = prose(1, 300)
    changed = base.split(" ")
    changed[40] = changed[200] = "changed"
    return {
        1: base,
        2: base,
        3: " ".join(changed),
        4: prose(2, 80) + "\n" + "\n".join(base.split("\n")[3:12]),
        5: None,
        6: "",
        7: " \n\t ",
        8: "one two",
        9: "One TWO",
        10: "ab" * 400,
        11: prose(3, 30_000),
        12: prose(4, 5) + "\n" + base.upper(),
        13: "é ü 漢字 \U0001f600 " * 30,
        14: prose(5, 60, 60),
        15: prose(6, 40) + "\n" + prose(5, 60, 60) + "\n" + prose(7, 10),
    }
