"""Guessed and checked tokens, token alignment and fill-in-the-middle examples against plain versions."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tavla.llm import fill_in_middle, speculative_bpe
from tokenizers import Tokenizer

# Made-up odd texts: special tokens' names, unusual white space, scripts, long words, marks.
ODD = [
    None, "", " ", "x ", "  a  b\t\tc\r\n d", "they'll  \n\n x\x1c1 \x85 z", "x<|endoftext|> y <|endoftext|><|endoftext|>", "<|endoftext",
    "数字 ١٢٣ ½x Ⅳ ①", "՘ a\U0001df81b", "a" * 3000, "banana" * 60, " " * 70, "é😀" * 40, "x▁y", "a\0b", "<s> <unk> <0x41>", "one<P>two", "\n\nline\n",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], speculative_bpe.VOCABULARY_FILE))


@pytest.fixture(scope="module")
def texts(spark, tiny):
    return ODD + [row.text for row in spark.read.parquet(f"{tiny}/documents.parquet").select("text").collect()]


def test_guessed_tokens_equal_the_library(library, texts):
    for kept_words in (1, 10_000):
        own = speculative_bpe.Encoder(speculative_bpe.read_vocabulary(), kept_words=kept_words)
        for text, ids in zip(texts, own.encode(texts), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids
            assert own.decode(ids) == (text or "")


def test_token_columns_and_digests(spark, library, odd_docs, no_docs, odd_texts):
    definition = speculative_bpe.read_vocabulary()
    ids = speculative_bpe.encode("text", definition)
    assert odd_docs.filter(speculative_bpe.decode(ids, definition) != F.coalesce("text", F.lit(""))).isEmpty()
    expected = Counter()
    for doc_id, text in odd_texts:
        tokens = library.encode(text or "", add_special_tokens=False).ids
        digests = np.array(tokens, "<u4").tobytes(), (text or "").encode()
        expected[doc_id, len(tokens), *(hashlib.sha256(d).hexdigest() for d in digests)] += 1
    assert Counter(tuple(row) for row in speculative_bpe.token_digests(odd_docs).collect()) == expected
    assert speculative_bpe.token_digests(no_docs).count() == 0


def plain_alignment(text, library, model):
    """Groups as text and all links, from the byte ranges of all tokens."""
    if not text:
        return "", [], (0, 0)
    letters = speculative_bpe.byte_letters()
    a = [(i, bytes(letters[c] for c in library.id_to_token(i))) for i in library.encode(" " + text, add_special_tokens=False).ids]
    pieces = [(i, model.id_to_piece(i)) for i in model.encode(text)]
    b = [(i, bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces]
    if any(b"".join(token for _, token in side) != f" {text}".encode() for side in (a, b)):
        return "", [], (0, 0)
    ranges = []
    for side in (a, b):
        end = 0
        ranges.append([(end, end := end + len(token), i) for i, token in side])
    links = [(i, j) for s, e, i in ranges[0] for t, f, j in ranges[1] if s < f and t < e]
    groups, start = [], 0
    for end in sorted(set.intersection(*[{e for _, e, _ in side} for side in ranges])):
        groups.append("|".join(",".join(str(i) for s, e, i in side if start <= s and e <= end) for side in ranges))
        start = end
    return ";".join(groups), links, (len(a), len(b))


def plain_example(doc_id, text, units):
    """One example by slicing the text's list of units."""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * n : 8 * n + 8], 16) for n in range(4))
    first, second = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:first]), "".join(units[first:second]), "".join(units[second:])
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    if h4 % 100 < 20:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


SPLITS = {"code_point": r"(?s).", "word": r"(?a)^\s*\S*\s*|\S+\s*", "line": r"[^\n]*\n|[^\n]+"}


@pytest.mark.parametrize("unit", fill_in_middle.UNITS)
def test_examples_equal_slicing(spark, texts, odd_texts, unit):
    rows = [*enumerate(texts), *odd_texts]
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "doc_id long, text string, n int, form string")
    examples = fill_in_middle.transform(docs, unit=unit)
    expected = Counter(plain_example(i, text or "", [u for u in re.findall(SPLITS[unit], text or "") if u]) for i, text in rows)
    assert Counter(map(tuple, examples.collect())) == expected
    assert {form for _, _, form, *_ in expected} == {"plain", "psm", "spm"}
    again = examples.groupBy("doc_id", fill_in_middle.restored("output", "form").alias("text")).count().collect()
    assert {(row.doc_id, row.text) for row in again} == {(i, text or "") for i, text in rows}
    assert fill_in_middle.transform(docs.limit(0)).count() == 0
