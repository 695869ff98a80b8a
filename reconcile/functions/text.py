"""Unicode normal forms.

Spark SQL has no Unicode normalization function, so NFC runs as an
Arrow-batched pandas UDF.  Callers apply it only to values that already
differ, which keeps the Python share of the work small.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _nfc_one(value):
    if value is None:
        return None
    return unicodedata.normalize("NFC", value)


@F.pandas_udf(T.StringType())
def nfc(values: pd.Series) -> pd.Series:
    """Unicode NFC form of each value; null stays null."""
    return values.map(_nfc_one, na_action="ignore")


def _cosmetic_one(value):
    if value is None:
        return None
    return unicodedata.normalize("NFC", value.strip()).lower()


@F.pandas_udf(T.StringType())
def cosmetic_form(values: pd.Series) -> pd.Series:
    """Outer white space removed, NFC, then lower case (full Unicode mapping).

    Two values with the same cosmetic form differ only in case, outer
    white space or Unicode composition.
    """
    return values.map(_cosmetic_one, na_action="ignore")


def same_after_nfc(left: Column, right: Column) -> Column:
    """True when both values are non-null and equal once both are NFC."""
    return left.isNotNull() & right.isNotNull() & (nfc(left) == nfc(right))
