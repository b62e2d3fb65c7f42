"""Tokens, classifiers, mixing, page text and search against references or held-out rows."""

from __future__ import annotations

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tavla.llm import bpe, labelled, mixing, quality, topk, toxicity, wrappers


def test_tokens_equal_the_reference_library(odd_docs, odd_texts):
    ranks = bpe.read_ranks()
    own = bpe.codec(ranks)
    reference = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=own.ranks, special_tokens={})
    texts = [text or "" for _, text in odd_texts if len(text or "") < 200_000] + ["aaaaaaa" * 50, "they'll  \n\n x\x1c1", "数字 ١٢٣ ½x", "banana" * 9]
    for text in texts:
        assert own.encode(text) == reference.encode_ordinary(text)
        assert own.decode(own.encode(text)) == text.encode()
    tokens = bpe.encode("text", ranks)
    same = odd_docs.select(bpe.decode(tokens, ranks) == F.coalesce("text", F.lit("")).cast("binary"))
    assert all(row[0] for row in same.collect())
    assert bpe.token_digests(odd_docs).count() == odd_docs.count()


@pytest.mark.parametrize("scores, label, least", [(quality.quality_scores, "quality", 0.97), (toxicity.toxicity_scores, "toxic", 0.94)])
def test_classifiers_on_held_out_documents(spark, data_root, scores, label, least):
    folder = str(data_root / "sf0.1")
    rows = scores(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").filter("held_out")
    assert rows.select(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] >= least


def test_classifiers_take_odd_rows_and_missing_labels(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for module in (quality, toxicity):
        rows = odd_docs.select(module.score(module.train(odd_docs, labels), F.col("text")).alias("s")).collect()
        assert all(0 <= row.s <= 1 for row in rows)
        assert no_docs.select(module.score(module.train(no_docs, labels), F.col("text"))).count() == 0
    assert odd_docs.filter(labelled.held_out()).count() < odd_docs.count()


def test_mix_reaches_its_targets(spark, odd_docs, no_docs):
    rows = [(i, " ".join(["w"] * (20 + i % 50)), "abcd"[min(3, i % 7)]) for i in range(3000)]
    docs = spark.createDataFrame([*rows, (5000, None, None), (5001, "x y", None)], "doc_id long, text string, source string")
    mixed = mixing.mix(docs)
    found = mixed.join(docs.select("doc_id", "source"), "doc_id").groupBy("source").agg(
        F.sum("size").alias("size"), F.first("target").alias("target"), F.sum("taken").alias("taken")
    ).collect()
    assert abs(sum(r.target for r in found) - sum(r["size"] for r in found)) < 1e-3
    for row in found:
        assert row.target <= 3 * row["size"]
        assert abs(row.taken - row.target) <= 0.03 * row.target + 4
    assert mixed.filter("taken > 3 * size").isEmpty()
    assert sorted(mixed.drop("row_no").collect()) == sorted(mixing.mix(docs).drop("row_no").collect())
    assert mixing.mix(odd_docs).count() == odd_docs.count()
    assert mixing.mix(no_docs).count() == mixing.mixed_documents(no_docs).count() == 0


PAGE = """<html><head><title>T</title><script>var a="</p><p>no</p>";</script></head><body><header>Top</header>
<nav><ul><li><a href="/a">A</a></li><li><a href="/b">B</a></li></ul></nav><div class="cookie-notice">Accept?</div>
<article><h1>{0} &amp; more</h1><p>First <b>bo</b>ld {0}.<p>Second&nbsp;{1}<div class="comments"><p>Me too</p></div></article>
<aside>See also</aside><form><p>Mail</p><input></form><footer>&copy; us</footer></body></html>"""


def test_page_text_leaves_out_what_is_not_the_article(spark):
    rows = [(i, f"https://h{i % 2}.example/{i}", PAGE.format(f"t{i}", "x" * i)) for i in range(1, 30)]
    pages = spark.createDataFrame([*rows, (90, None, None), (91, "no url", ""), (92, "https://h1.example", "just text")], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in wrappers.extract(pages).collect()}
    assert len(found) == len(rows) + 3
    for i in range(1, 30):
        assert found[i] == f"t{i} & more First bold t{i}. Second {'x' * i}"
    assert (found[90], found[91], found[92]) == ("", "", "just text")
    assert wrappers.extract(pages.limit(0)).count() == 0
    assert "(<li> <a> #text </a> </li>)+" in wrappers.infer([row[2] for row in rows])[0]


@pytest.mark.parametrize("element", ["article", "div"])
def test_page_text_has_what_stands_beside_the_longest_part(element):
    page = "<body><div>Welcome</div><{0}><h1>Title {1}</h1><div class='body'><p>{2}</p></div><p>Closing {1}</p></{0}></body>"
    pages = [page.format(element, i, f"long text {i} " * 50) for i in range(6)]
    _, *found = wrappers.infer(pages)
    assert wrappers.main_text(pages[2], *found) == f"Title 2 {'long text 2 ' * 50}Closing 2"


def test_page_text_does_not_hang_on_layout_classes():
    """Made-up pages with layout words on the body, an id for each article, and asides in cells and paragraphs."""
    page = """<body class="has-sidebar"><p>Hello</p><table><tr><td class="sidebar">Links<td><article id="post-{0}" class="no-footer">
    <h1>Title {0}</h1><p class="advert">Buy this<p>Long text {0}. <p class="lead">And more.</p></article></td></tr></table><p>Bye</p></body>"""
    pages = [page.format(i) for i in range(5)]
    _, *found = wrappers.infer(pages)
    assert [wrappers.main_text(own, *found) for own in pages] == [f"Title {i} Long text {i}. And more." for i in range(5)]
    assert wrappers.main_text('<body class="has-sidebar"><p>Alone</p></body>', "") == "Alone"


def test_every_page_of_a_host_counts_for_its_wrapper(spark):
    """Made-up hosts: each page of one has an element of its own, and the long articles of the other are on few pages."""
    rows = [(i, "https://a.example/", f"<body><p>Hi {i}</p><x{i}>Text {i}</x{i}></body>") for i in range(700)]
    for i in range(700, 1000):
        text = f"<article><p>{f'Long text {i} ' * 900}</p></article>" if i % 100 == 0 else ""
        rows.append((i, "https://b.example/", f"<body><p>Welcome, visitor {i}, to our pages</p>{text}</body>"))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {row.host: row for row in wrappers.infer_wrappers(pages).collect()}
    assert all(f"<x{i}>" in found["a.example"].wrapper for i in range(700))
    assert found["b.example"].place == "body article"


def test_search_equals_brute_force(spark):
    random = np.random.default_rng(1)
    vectors = [(i, [float(x) for x in np.round(random.normal(0, 0.3, 12), 1)]) for i in range(1, 900)]
    odd = [(900, None), (901, [1.0, None] * 6), (902, [float("nan")] * 12), (903, []), (904, [1.0]), (None, [1.0] * 12), (950, vectors[3][1])]
    table = spark.createDataFrame([*vectors, *odd], "vec_id long, embedding array<float>")
    rows = topk.nearest(table, table.filter("vec_id % 50 = 0"), 5).collect()
    usable = [(i, np.floor(np.array(v, np.float32).astype(float) * 256)) for i, v in [*vectors, odd[-1]]]
    for query_id, query in usable:
        if query_id % 50 == 0:
            best = sorted((-int(query @ v), i) for i, v in usable if i != query_id)[:5]
            assert sorted((r["rank"], r.vec_id, r.score) for r in rows if r.query_id == query_id) == [(n + 1, i, -s) for n, (s, i) in enumerate(best)]
    twice = topk.nearest(table, table.filter("vec_id = 50").unionAll(table.filter("vec_id = 50")), 5)
    assert sorted(twice.collect()) == sorted(2 * [r for r in rows if r.query_id == 50])
    assert topk.nearest(table.limit(0), table.limit(0), 5).count() == 0
