"""Small document tables with the odd rows that real collections have. All texts are made up."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from made_up import words

# Python workers import the library too.
os.environ["PYTHONPATH"] = os.pathsep.join([str(Path(__file__).resolve().parents[2]), os.environ.get("PYTHONPATH", "")])

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, digest string, size int, word long, score double"


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple[int | None, str | None]]:
    """Nulls, empty and very long texts, ties, repeated rows and near copies."""
    base = words(1, 200)
    near = [*base[:100], "other", *base[101:]]
    return [
        (5, " ".join(base)), (3, "  ".join(base)), (9, " ".join(near)), (4, "\t".join(base)), (4, "\t".join(base)),
        (10, None), (11, ""), (12, " \n "), (13, "One two"), (14, "one  TWO"), (15, "é ü 😀 x"), (None, "no id here"),
        (16, " ".join(words(2, 60_000))), (17, "a" * 300_000), (18, " ".join(words(3, 120))),
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The odd texts with columns that clash with names the operators use themselves."""
    rows = [(i, t, "en", None if (i or 0) % 3 == 0 else f"s{(i or 0) % 3}", len(t or ""), "x", 1, 2, 0.5) for i, t in odd_texts]
    return spark.createDataFrame(rows, DOCUMENTS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCUMENTS)
