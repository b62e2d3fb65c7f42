"""Text clean-up for names and messages: Unicode NFC and white-space rules.

Spark has no Unicode normalisation function, so these are small Arrow-batched helpers.
Jobs apply them to distinct values only (site names, distinct messages), never to the
raw rows, so their cost follows the vocabulary, not the data volume.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The helpers run inside Python workers; shipping them by value means executors need
# nothing but pandas, whether or not this package is installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _nfc(text: str) -> str:
    return text if unicodedata.is_normalized("NFC", text) else unicodedata.normalize("NFC", text)


def nfc_strip_text(text):
    """NFC form with leading and trailing white space removed."""
    return None if text is None else _nfc(text).strip()


def squash_text(text):
    """NFC form, trimmed, each inner run of white space made one space."""
    return None if text is None else " ".join(_nfc(text).split())


def name_key_text(text):
    """Case-insensitive key of a name: the squashed name in lower case, in NFC."""
    return None if text is None else _nfc(squash_text(text).lower())


@F.pandas_udf(StringType())
def nfc_strip(values: pd.Series) -> pd.Series:
    """Column version of :func:`nfc_strip_text`."""
    return values.map(nfc_strip_text, na_action="ignore")


@F.pandas_udf(StringType())
def squash(values: pd.Series) -> pd.Series:
    """Column version of :func:`squash_text`."""
    return values.map(squash_text, na_action="ignore")


@F.pandas_udf(StringType())
def name_key(values: pd.Series) -> pd.Series:
    """Column version of :func:`name_key_text`."""
    return values.map(name_key_text, na_action="ignore")
