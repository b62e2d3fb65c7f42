"""Strict JSON checks on response bodies, as JVM-side column expressions.

Spark's ``try_parse_json`` rejects NaN, Infinity, single quotes, leading zeros and
truncated text, but it stops after the first complete value and ignores anything after
it, so ``{"a":1} x`` would pass. Reading the body wrapped twice closes that gap:

* ``[<body>]``      fails on trailing text unless that text starts with ``]`` or ``,``
* ``{"k":<body>}``  fails on trailing text unless that text starts with ``}`` or ``,``

Both succeed only if the trailing text starts with ``,``, and a comma cannot both
continue an array of values and an object of members, so the body is valid exactly when
both wrapped reads succeed. The object wrapper is parsed into the variant document,
which stays wrapped, as taking a value out of a variant builds it anew; the array wrapper
only needs a streaming token scan (``json_array_length``), which builds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outcomes of body validation, in the order they are tested.
VERDICT_MALFORMED = "malformed"
VERDICT_NOT_OBJECT = "not_object"
VERDICT_NOT_ARRAY = "not_array"
VERDICT_BAD_ELEMENT = "bad_element"
VERDICT_OK = "ok"

# The four whitespace characters RFC 8259 allows between tokens.
JSON_WHITESPACE = " \t\r\n"


def strict_document(body: Column) -> Column:
    """The variant ``{"k": <body>}`` if the body is one strict JSON value, else SQL NULL."""
    in_object = F.try_parse_json(F.concat(F.lit('{"k":'), body, F.lit("}")))
    in_array = F.json_array_length(F.concat(F.lit("["), body, F.lit("]")))
    return F.when(in_array.isNotNull(), in_object)


def starts_as_object(body: Column) -> Column:
    """True when the first non-blank character is ``{``; for valid JSON, an object."""
    return F.startswith(F.ltrim(body, F.lit(JSON_WHITESPACE)), F.lit("{"))


def departures_value(doc: Column, key: str = "departures") -> Column:
    """The raw variant under ``key``: SQL NULL when absent, a variant null for JSON null."""
    return F.try_variant_get(doc, f"$.k.{key}", "variant")


def departures_array(doc: Column, key: str = "departures") -> Column:
    """The array under ``key`` as ``array<variant>``; NULL when it is not an array."""
    return F.try_variant_get(doc, f"$.k.{key}", "array<variant>")


def departure_shells(doc: Column, key: str = "departures") -> Column:
    """The array under ``key`` cast to ``array<struct<>>``: one empty struct per object
    element and NULL for any other element; NULL when the value is not an array.

    Casting to a struct with no fields checks that an element is an object without
    copying any of its content.
    """
    return F.try_variant_get(doc, f"$.k.{key}", "array<struct<>>")


def any_non_object(shells: Column) -> Column:
    """True if some element is not a JSON object (a JSON null included)."""
    return F.exists(shells, lambda e: e.isNull())


def body_verdict(body: Column, doc: Column, raw: Column, arr: Column) -> Column:
    """The first failing check of a body, or ``ok``.

    ``doc`` is :func:`strict_document` of ``body``; ``raw`` and ``arr`` are
    :func:`departures_value` and :func:`departure_shells` of ``doc``. ``raw`` copies the
    value, so it comes last and only tells an absent key from a value that is no array.
    """
    return (
        F.when(doc.isNull(), F.lit(VERDICT_MALFORMED))
        .when(~starts_as_object(body), F.lit(VERDICT_NOT_OBJECT))
        .when(any_non_object(arr), F.lit(VERDICT_BAD_ELEMENT))
        .when(arr.isNotNull() | raw.isNull(), F.lit(VERDICT_OK))
        .otherwise(F.lit(VERDICT_NOT_ARRAY))
    )
