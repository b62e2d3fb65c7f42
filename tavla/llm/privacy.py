"""Find personal data and the words that give it away, and take both out of a text.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers. Removing
them is not enough where a nearby word occurs almost only with one of them: who knows the
word can name the person. How much a term reveals an entity is estimated from the whole
corpus: the information that the term gives about the entity, ln(P(entity | term) /
P(entity)), as a share of all there is to know, ln(1 / P(entity)). Terms beyond one
threshold are generalised, beyond a higher one removed, wherever they stand in any text.

Everything is DataFrame functions. Spans count code points, with the end exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tavla.llm import bloom, exact_dedup
from tavla.session import fresh_location

KINDS = ("email", "ip", "card", "phone")

# A match may start right after the previous one, or where no earlier start is possible;
# this keeps long runs of allowed characters from being searched again from each of them.
_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?:\G|(?<![0-9]))[0-9](?:[\x20-]?[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# The surroundings of an entity are this many characters before and after it.
CONTEXT = 60
_TERM_START, _TERM_END = r"(?<![\p{L}0-9@._-])", r"(?![\p{L}0-9@_-])"
_TERM = _TERM_START + r"\p{L}{3,}+" + _TERM_END

# Shares of the information about an entity from which a term is generalised or removed,
# and the number of different surroundings in which the two must have been seen together.
GENERALISE_FROM = 0.7
REMOVE_FROM = 0.85
LEAST_CONTEXTS = 2


_SPANS = "array<struct<kind:string,start:bigint,end:bigint,value:string>>"

# Matches are placed in blocks of this many, and texts cut into pieces of this many characters,
# so that work grows with a text's findings and not with their square.
_BLOCK, _PIECE = 256, 4096


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where functions inside may refer to the value without working it out again."""
    return F.transform(F.array(value), use)[0]


def _positions(text: Column, pattern: Column | str, matches: Column, kind: str) -> Column:
    """The ``matches`` of ``pattern`` as (kind, start, end, value), placed by the text between them."""
    none = F.array().cast(_SPANS)

    def block_step(state: Column, block: Column) -> Column:
        size = F.aggregate(block, F.lit(0).cast("bigint"), lambda total, pair: total + F.length(pair["between"]) + F.length(pair["match"]))
        return F.struct(
            (state["at"] + size).alias("at"), F.concat(state["blocks"], F.array(F.struct(state["at"].alias("at"), block.alias("pairs")))).alias("blocks")
        )

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["between"])
        end = start + F.length(pair["match"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), pair["match"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    between = F.slice(F.split(text, pattern, -1), 1, F.size(matches))
    blocks = _with(
        F.arrays_zip(between.alias("between"), matches.alias("match")),
        lambda pairs: F.transform(F.sequence(F.lit(1), F.size(pairs), F.lit(_BLOCK)), lambda first: F.slice(pairs, first, F.lit(_BLOCK))),
    )
    no_blocks = F.array().cast("array<struct<at:bigint,pairs:array<struct<between:string,match:string>>>>")
    placed = F.aggregate(
        blocks, F.struct(F.lit(0).cast("bigint").alias("at"), no_blocks.alias("blocks")), block_step, lambda state: state["blocks"]
    )
    spans = F.transform(
        placed, lambda block: F.aggregate(block["pairs"], F.struct(block["at"].alias("at"), none.alias("spans")), step, lambda state: state["spans"])
    )
    return F.when(F.size(matches) > 0, F.flatten(spans)).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    digits = F.reverse(_digits(value))
    places = F.sequence(F.lit(1), F.length(digits))
    doubled = lambda i: F.substr(digits, i, F.lit(1)).cast("int") * (F.lit(2) - i % 2)
    total = F.aggregate(places, F.lit(0), lambda total, i: total + doubled(i) - F.when(doubled(i) > 9, 9).otherwise(0))
    return total % 10 == 0


def _holds(span: Column) -> Column:
    """Whether a match is an entity: byte-sized parts, a card's checksum, a phone's length."""
    value, digits = span["value"], F.length(_digits(span["value"]))
    return (
        F.when(span["kind"] == "ip", value.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2}|)(?:\.|$)){4}$"))
        .when(span["kind"] == "card", F.when(digits.between(16, 19), _passes_luhn(value)).otherwise(False))
        .when(span["kind"] == "phone", digits.between(8, 15))
        .otherwise(True)
    )


def with_entities(docs: DataFrame) -> DataFrame:
    """Add ``entities``: the personal data of ``text`` by kind as listed, then start. Null counts as empty."""
    text = F.coalesce("text", F.lit(""))
    sign = {"email": text.contains("@"), "phone": text.contains("+")}
    found = docs.withColumns(
        {
            f"_{kind}": F.when(sign.get(kind, F.lit(True)), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).otherwise(F.array().cast("array<string>"))
            for kind, pattern in _PATTERNS.items()
        }
    )
    spans = F.concat(*(_positions(text, pattern, F.col(f"_{kind}"), kind) for kind, pattern in _PATTERNS.items()))
    return found.withColumn("entities", F.filter(spans, _holds)).drop(*(f"_{kind}" for kind in KINDS))


def _sightings(text: Column) -> Column:
    """Each of the ``entities`` with its surroundings and the terms in them, as (entity, context, near)."""

    def part(pieces: Column, start: Column, size: Column) -> Column:
        return F.substr(F.get(pieces, F.floor(start / _PIECE).cast("int")), (start % _PIECE + 1).cast("int"), size.cast("int"))

    def sighting(pieces: Column, entity: Column) -> Column:
        start = F.greatest(entity["start"] - CONTEXT, F.lit(0))
        before, after = part(pieces, start, entity["start"] - start), part(pieces, entity["end"], F.lit(CONTEXT))
        return F.struct(
            F.xxhash64(entity["kind"], F.lower(entity["value"])).alias("entity"), F.xxhash64(before, after).alias("context"),
            _terms(F.concat_ws(" ", before, after)).alias("near"),
        )

    starts = F.sequence(F.lit(0), F.when(F.size("entities") > 0, F.length(text)).otherwise(0), F.lit(_PIECE))
    # Pieces overlap by what surrounds an entity.
    pieces = F.transform(starts, lambda start: F.substr(text, start + 1, F.lit(_PIECE + CONTEXT)))
    return _with(pieces, lambda pieces: F.transform("entities", lambda entity: sighting(pieces, entity)))


def _forms(text: Column | str) -> Column:
    """The different terms of a text as they are written."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(_TERM), F.lit(0)))


def _terms(text: Column | str) -> Column:
    return F.array_distinct(F.transform(_forms(text), lambda form: F.xxhash64(F.lower(form))))


def _stored(table: DataFrame, label: str) -> DataFrame:
    at = fresh_location(table.sparkSession, label)
    table.write.parquet(at)
    return table.sparkSession.read.parquet(at)


def revealing_terms(found: DataFrame) -> DataFrame:
    """Hashed ``term`` with its highest ``disclosure`` of any entity, from ``GENERALISE_FROM`` up.

    Texts, terms, entities and what they share are all counted once for each different text
    of the corpus, so copies change nothing.
    """
    copies = _stored(
        exact_dedup.mark_copies(found.select(F.col("row_no").alias("doc_id"), "text")).filter("not kept").select(F.col("doc_id").alias("row_no")), "copies"
    )
    total = max(found.count() - copies.count(), 2)
    texts = bloom.without_ids(found.select("row_no", "text"), copies, "row_no")
    seen = bloom.without_ids(found.filter(F.size("sightings") > 0).select("row_no", "sightings"), copies, "row_no").select("row_no", F.inline("sightings"))
    entities = seen.groupBy("entity").agg(F.count_distinct("row_no").alias("entity_docs"), F.count_distinct("context").alias("contexts"))
    known = F.log(F.lit(float(total)) / F.least("entity_docs", F.lit(total - 1)))
    # A term in more texts than ``most`` cannot reveal the entity, even if it is in all of the entity's texts.
    most = F.col("entity_docs") * F.exp((1 - GENERALISE_FROM) * F.col("known")) + 1
    repeated = entities.filter(F.col("contexts") >= LEAST_CONTEXTS).withColumn("known", known).withColumn("most", most)
    hits = _stored(seen.join(repeated.select("entity", "known", "most"), "entity"), "sightings")
    counts = _stored(texts.select(F.explode(_terms("text")).alias("term")).groupBy("term").agg(F.count("*").alias("term_docs")).filter("term_docs > 1"), "terms")
    marked = bloom.with_mark(texts, bloom.filter_words(hits.select(bloom.position("row_no").alias("position"))), bloom.position("row_no"))
    words = marked.filter("maybe").select("row_no", F.explode(_terms("text")).alias("term")).join(counts, "term")
    together = (
        hits.join(words, "row_no").filter("term_docs <= most")
        .groupBy("term", "entity", "term_docs", "known").agg(F.count_distinct("row_no").alias("both"), F.count_distinct("context").alias("contexts"))
        .filter((F.col("both") > 1) & (F.col("contexts") >= LEAST_CONTEXTS))
        .select("term", (1 - F.log(F.col("term_docs") / F.col("both")) / F.col("known")).alias("disclosure"))
    )
    # Standing beside an entity more than once counts even within one text.
    beside = (
        hits.select("row_no", "entity", "known", "context", F.explode("near").alias("term")).groupBy("term", "entity", "known")
        .agg(F.count_distinct("context").alias("contexts"), F.count_distinct("row_no").alias("both"))
        .filter(F.col("contexts") >= LEAST_CONTEXTS)
        .join(counts, "term", "left")
        .select("term", (1 - F.log(F.coalesce("term_docs", "both") / F.col("both")) / F.col("known")).alias("disclosure"))
    )
    return together.unionByName(beside).filter(F.col("disclosure") >= GENERALISE_FROM).groupBy("term").agg(F.max("disclosure").alias("disclosure"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``row_no, doc_id, entities, terms``: the personal data of each text and the terms that reveal it.

    ``terms`` holds (kind, start, end, value) like ``entities``; its kind is ``general`` for
    terms to generalise and ``removed`` for terms to remove, and its value is null.
    """
    text = F.coalesce("text", F.lit(""))
    found = _stored(
        with_entities(docs.select("doc_id", "text"))
        .withColumn("sightings", _sightings(text))
        .select(F.monotonically_increasing_id().alias("row_no"), "doc_id", text.alias("text"), "entities", "sightings"),
        "entities",
    )
    revealing = _stored(revealing_terms(found), "revealing-terms")
    forms = found.select("row_no", F.explode(_forms("text")).alias("form")).withColumn("term", F.xxhash64(F.lower("form")))
    maybe = bloom.with_mark(forms, bloom.filter_words(revealing.select(bloom.position("term").alias("position"))), bloom.position("term")).filter("maybe")
    kind = F.when(F.col("disclosure") >= REMOVE_FROM, "removed").otherwise("general")
    kinds = _stored(
        maybe.join(revealing, "term").groupBy("row_no").agg(F.map_from_entries(F.collect_list(F.struct("form", kind.alias("kind")))).alias("kinds")), "term-kinds"
    )
    none = F.array().cast("array<struct<kind:string,start:bigint,end:bigint,value:string>>")
    marked = bloom.with_mark(found.drop("sightings"), bloom.filter_words(kinds.select(bloom.position("row_no").alias("position"))), bloom.position("row_no"))
    # The terms of a text consist of letters only, so they can stand in a pattern as they are.
    pattern = F.concat(F.lit(_TERM_START + "(?:"), F.array_join(F.map_keys("kinds"), "|"), F.lit(")" + _TERM_END))
    spans = _positions(F.col("text"), F.col("pattern"), F.regexp_extract_all("text", F.col("pattern"), F.lit(0)), "term")
    outside = F.filter(spans, lambda x: ~F.exists("entities", lambda e: (x["start"] < e["end"]) & (e["start"] < x["end"])))
    terms = F.transform(
        outside, lambda x: F.struct(F.col("kinds")[x["value"]].alias("kind"), x["start"].alias("start"), x["end"].alias("end"), F.lit(None).cast("string").alias("value"))
    )
    having = marked.filter("maybe").join(kinds, "row_no", "left").withColumn("pattern", pattern)
    return marked.filter("not maybe").select("row_no", "doc_id", "entities", none.alias("terms")).unionByName(
        having.select("row_no", "doc_id", "entities", F.coalesce(F.array_sort(terms), none).alias("terms"))
    )


def sanitised(text: Column | str, spans: Column | str) -> Column:
    """The text with its spans replaced: entities by their kind in brackets, revealing terms by
    ``[term]``, or by nothing where they are to be removed. Overlapping spans count as the first."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    spans = F.col(spans) if isinstance(spans, str) else spans
    ordered = F.array_sort(F.transform(spans, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind"))))

    def step(state: Column, span: Column) -> Column:
        kept = F.substr(text, (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        mark = F.when(span["kind"] == "removed", "").when(span["kind"] == "general", "[term]").otherwise(F.concat(F.lit("["), span["kind"], F.lit("]")))
        inside = span["start"] < state["at"]
        return F.struct(
            F.when(inside, F.greatest(state["at"], span["end"])).otherwise(span["end"]).alias("at"),
            F.when(inside, state["out"]).otherwise(F.concat(state["out"], kept, mark)).alias("out"),
        )

    first = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out"))
    return F.aggregate(ordered, first, step, lambda state: F.concat(state["out"], F.substr(text, (state["at"] + 1).cast("int"), F.length(text))))


def personal_data_spans(spark, data_dir: str) -> DataFrame:
    """Find the personal data of all documents, with counts by kind and a digest of the pattern spans."""
    written = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("entities", lambda x: x["kind"] == kind)).cast("long")
    return find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(written(F.col("entities")), 256).alias("base_sha256"),
        written(F.concat("entities", "terms")).alias("spans"),
        F.size("terms").cast("long").alias("n_terms"),
    )
