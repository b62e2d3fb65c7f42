"""Secrets and personal data: pattern spans against plain searches, and what the models add.

All credentials, addresses and numbers are made up.
"""

from __future__ import annotations

import random
import re

import numpy as np
from tavla.llm import privacy, secrets

TEXTS = [
    "a@b.com_x@c.org a@b..c a@b.c. 1.2.3.4.5.6.7.8 256.1.1.1 001.002.03.255",
    "4111 1111-1111 1111 4111111111111111 41111111111111111111111 5500 0000 0000 0004 +",
    "é+1 (234) 555-6789. ++49-30-123456 +1 2 +12345678901234567", "😀 me@x.yz 10.0.0.1", None, "", "x" * 200_000 + "@a.b",
    "secret=token:abcdef1 Password = 'hunter22' API_KEY:short api-key=no AKIA" + "Q" * 16 + " " + "0a" * 12 + " token=abc",
]


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def luhn(text: str) -> bool:
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits(text)))]
    return sum(v - 9 * (v > 9) for v in doubled) % 10 == 0


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(x) <= 255 for x in s.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and luhn(s)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15),
}


def test_personal_data_matches_plain_search(spark):
    # More findings than are placed at once, in a text longer than the pieces it is searched in.
    texts = TEXTS[:7] + ["é😀 " + " ".join(f"me{i}@mail.example or 10.0.{i % 300}.1" for i in range(700))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in privacy.find_personal_data(docs).collect():
        found = [(s.kind, s.start, s.end) for s in row.entities]
        text = texts[row.doc_id] or ""
        assert found == [(k, m.start(), m.end()) for k, (p, ok) in PERSONAL.items() for m in re.finditer(p, text) if ok(m[0])]


def test_terms_that_give_a_person_away_are_taken_out(spark):
    plain = [f"the {w} was here and the rest was there" for w in "one two six ten red big old new".split() * 5]
    texts = [f"{w} zorblax wrote from zo@mail.example about the {w}" for w in ("first", "second", "third")] + plain
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = privacy.find_personal_data(docs)
    terms = {(r.doc_id, texts[r.doc_id][t.start : t.end]) for r in found.collect() for t in r.terms}
    assert {(i, "zorblax") for i in range(3)} <= terms
    assert not any("the" == term or doc > 2 for doc, term in terms)
    clean = docs.join(found.drop("text"), "doc_id").select(privacy.sanitised("text", "entities").alias("t")).filter("doc_id = 0").first().t
    assert clean == "first zorblax wrote from [email] about the first"


def test_revealing_terms_are_found_in_copies_and_far_from_the_entity(spark):
    """The name and the address are made up."""
    far = " so it went on and on" * 8
    told = ["Zorblax wrote from zo@mail.example on trains", f"boats are for zo@mail.example they say{far} zorblax"]
    texts = told * 40 + ["nobody but Zorblax was there"] + [f"plain text {n} of the day" for n in range(100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: {texts[r.doc_id][t.start : t.end] for t in r.terms} for r in privacy.find_personal_data(docs).collect()}
    assert all("zorblax" in {term.lower() for term in found[i]} for i in range(81))
    assert not any(found[i] for i in range(81, len(texts)))


def test_secret_patterns_match_plain_search():
    text = TEXTS[-1]
    kinds = [(kind, text[start:end]) for start, kind, end in secrets.known_spans(text)]
    assert kinds == [
        ("assign", "Password = 'hunter22"), ("access", "AKIA" + "Q" * 16), ("hex", "0a" * 12),
    ]


def test_network_tells_secrets_from_long_words():
    choose = random.Random(3)
    codes, labels = [], []
    for i in range(600):
        secret = i % 3 == 0
        token = "".join(choose.choice("0123456789abcdef" if secret else "aeinorst") for _ in range(32)) + ("" if secret else "7")
        codes.append(secrets.encoded(f"see {token} there", 4, 4 + len(token)))
        labels.append(int(secret))
    codes, labels = np.stack(codes), np.array(labels)
    network = secrets.fit(codes[:450], labels[:450])
    found = network.probabilities(codes[450:]) >= network.threshold
    assert (found == labels[450:]).mean() > 0.95
    assert secrets.fit(codes[:0], labels[:0]) is None


def test_secret_scan_takes_odd_rows(odd_docs, no_docs):
    assert secrets.find_secrets(odd_docs, secrets.train(odd_docs)).count() == odd_docs.count()
    assert secrets.find_secrets(no_docs, secrets.train(no_docs)).count() == 0
    assert privacy.find_personal_data(no_docs).count() == 0
    assert privacy.find_personal_data(odd_docs).count() == odd_docs.count()
