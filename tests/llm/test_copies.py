"""Exact and near copies against brute force."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import corpus_pipeline
from made_up import words
from tavla.llm import exact_dedup, near_dedup


def test_exact_copies_match_brute_force(odd_docs, odd_texts):
    groups = defaultdict(list)
    for doc_id, text in odd_texts:
        groups[hashlib.sha256(re.sub("[\x20\x09-\x0D]+", " ", text or "").encode()).hexdigest()].append(doc_id)
    rows = exact_dedup.mark_copies(odd_docs).collect()
    assert len(rows) == len(odd_texts)
    for row in rows:
        ids = groups[row.text_sha256]
        assert row.group_size == len(ids)
        assert row.keep_id == min((i for i in ids if i is not None), default=None)
    assert sum(row.kept for row in rows) == len(groups)
    kept = exact_dedup.drop_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(map(str, (r.doc_id for r in kept.collect()))) == sorted(str(r.doc_id) for r in rows if r.kept)


def similar(a: set, b: set, limit: int) -> bool:
    return bool(a and b) and 100 * len(a & b) >= limit * len(a | b)


def shingles(text: str | None) -> set:
    found = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def smallest_linked(texts: dict, limit: int = near_dedup.LIMIT_PERCENT) -> dict:
    """Brute-force groups: every two documents are compared."""
    sets = {i: shingles(t) for i, t in texts.items()}
    label = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                if label[a] > label[b] and similar(sets[a], sets[b], limit):
                    label[a], changed = label[b], True
    return label


def test_near_copies_match_brute_force(spark, odd_docs, odd_texts):
    rows = near_dedup.near_copies(odd_docs).collect()
    expected = smallest_linked({i: t for i, t in odd_texts if i is not None})
    assert len(rows) == len(odd_texts)
    for row in rows:
        if row.doc_id is not None:
            assert row.component_id == expected[row.doc_id]
            assert row.n_shingles == len(shingles(dict(odd_texts)[row.doc_id]))


def test_chains_of_edits_are_linked(spark):
    """Each text differs from the last by one word, so only neighbours are similar enough."""
    text, texts = words(7, 90), {}
    for i in range(40):
        text = [*text[: i * 2], f"new{i}", *text[i * 2 + 1 :]]
        texts[100 - i] = " ".join(text)
    texts |= {200 + n: " ".join(words(50, 60) + words(60 + n, 40)) for n in range(20)}  # a shared passage is no copy
    texts |= {300 + n: " ".join(words(80, 10 + n)) for n in range(3)}  # sets of six, seven and eight shingles
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_dedup.near_copies(docs).collect()}
    assert found == smallest_linked(texts)
    kept = {r.doc_id for r in near_dedup.drop_near_copies(docs).collect()}
    assert kept == set(found.values())


def test_long_lists_and_large_groups_lose_no_link(spark, monkeypatch):
    """One passage in all texts, one large group of near copies and many pairs, with small blocks."""
    monkeypatch.setattr(near_dedup, "LIST_BLOCK", 12)
    monkeypatch.setattr(near_dedup, "SET_BLOCK", 12)
    monkeypatch.setattr(near_dedup, "PAIRED_BLOCKS", 1)
    passage, texts = words(1, 60), {}
    for n in range(60):
        own = passage + words(100 + n, 60)
        texts[1000 - n] = " ".join(own)
        texts[2000 - n] = " ".join([*own[:-1], "changed"])
    for n in range(150):
        texts[3000 - n] = " ".join([*passage, *words(2, 80), f"copy{n}"])
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_dedup.near_copies(docs).collect()} == smallest_linked(texts)


def test_rare_pairs_among_many_similar_pages_are_linked(spark, monkeypatch):
    """Pages from one template, all just below the limit to each other, but for some pairs just above it."""
    monkeypatch.setattr(near_dedup, "LIST_BLOCK", 12)
    monkeypatch.setattr(near_dedup, "SET_BLOCK", 12)
    monkeypatch.setattr(near_dedup, "PAIRED_BLOCKS", 1)
    template = words(1, 90)
    texts = {n: " ".join([*template, *words(100 + n, 8)]) for n in range(240)}
    for n in range(12):
        texts[300 + n] = " ".join([*template, words(100 + n, 8)[0], *words(500 + n, 7)])
    expected = smallest_linked(texts)
    assert 12 <= sum(i != group for i, group in expected.items()) < 20
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_dedup.near_copies(docs).collect()} == expected


def test_groups_do_not_depend_on_the_length_of_lists(spark, monkeypatch):
    """Short texts, each with some that are one word longer; those share lists too long for a block."""
    monkeypatch.setattr(near_dedup, "LIST_BLOCK", 2)
    texts = {10 * n + k: " ".join([*words(n, 11), f"new{k}"][: 12 if k else 11]) for n in range(60) for k in range(4)}
    expected = smallest_linked(texts)
    assert len(set(expected.values())) == 60
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_dedup.near_copies(docs).collect()} == expected


def test_the_corpus_keeps_one_of_texts_that_share_four_fifths(spark):
    """Pairs of short and long texts with similarities from 0.80 to below 0.85, and some below."""
    texts = {}
    for n, (shared, added) in enumerate([(4, 1), (5, 1), (8, 2), (12, 3), (40, 10), (82, 18), (400, 98), (3, 1), (79, 21)]):
        text = words(20 + n, shared + 4 + added)
        texts |= {10 * n: " ".join(text), 10 * n + 1: " ".join(text[: shared + 4])}
    expected = smallest_linked(texts, 80)
    assert len(set(expected.values())) == len(texts) - 7
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()} == set(expected.values())


def test_empty_tables(no_docs):
    assert exact_dedup.mark_copies(no_docs).count() == 0
    assert exact_dedup.drop_copies(no_docs).count() == 0
    assert near_dedup.near_copies(no_docs).count() == 0
