"""Small corpora made up for these tests."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string, source string, component string, kept int"


def prose(seed: int, words: int) -> str:
    """Invented words, repeatable by seed."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghijklmnopr") for _ in range(draw.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="session")
def corpus(spark):
    """Copies, edited copies, nulls, blanks, a very long text and columns named like the operators' own."""
    rows = []
    for i in range(60):
        rows.append((i, prose(i, 5 + 3 * i), f"s{i % 3}", "x", 7))
    original = prose(1000, 300).split()
    for i in range(100, 140):  # copies of one text, each with its own edits: closer to it than to each other
        words = list(original)
        for k in range(i % 7):
            words[(i * 37 + k * 41) % 300] = f"edit{i}x{k}"
        rows.append((i, " ".join(words), "s1", None, None))
    rows += [(200 + i, f"Same  TEXT\tof all{' ' * (i % 3 + 1)}these rows", None, None, None) for i in range(30)]
    rows += [(300, None, "s0", None, None), (301, "", "s0", None, None), (302, " \n\t ", "s2", None, None), (303, "one", None, None, None),
             (304, "One", "s1", None, None), (305, prose(77, 60_000), "s2", None, None), (306, "é\u2003ü 漢字 \x00 a", "s2", None, None)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], DOCS)
