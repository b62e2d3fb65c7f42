"""Brute-force Python versions of the body checks, used as test oracles."""

from __future__ import annotations

import json

import pandas as pd


def _reject_constant(text):
    raise ValueError(text)


def decode(body):
    """Python's decoder made strict: NaN and Infinity are rejected; None if malformed."""
    if body is None:
        return None
    try:
        return ("ok", json.loads(body, parse_constant=_reject_constant))
    except ValueError:
        return None


def verdict(body) -> tuple[str, int | None]:
    decoded = decode(body)
    if decoded is None:
        return "malformed", None
    doc = decoded[1]
    if not isinstance(doc, dict):
        return "not_object", None
    if "departures" not in doc:
        return "ok", 0
    deps = doc["departures"]
    if not isinstance(deps, list):
        return "not_array", None
    if any(not isinstance(e, dict) for e in deps):
        return "bad_element", None
    return "ok", len(deps)


def distinct_responses(data_dir: str) -> pd.DataFrame:
    frame = pd.read_parquet(f"{data_dir}/departure_responses.parquet")
    return frame.drop_duplicates(["load_id", "request_idx"]).reset_index(drop=True)


def assessed(data_dir: str) -> pd.DataFrame:
    frame = distinct_responses(data_dir)
    checks = [verdict(b) if s == 200 else (None, None) for s, b in zip(frame["status"], frame["body"])]
    frame["verdict"] = [c[0] for c in checks]
    frame["count"] = [c[1] for c in checks]
    frame["good"] = frame["verdict"] == "ok"
    frame["date"] = pd.to_datetime(frame["fetched_at"], utc=True).dt.date
    return frame
