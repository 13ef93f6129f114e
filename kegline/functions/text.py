"""Text normalisation helpers.

Spark's ``lower`` is not full Unicode case folding (``ß`` stays ``ß``) and
Spark has no NFKC normaliser, so those two steps run in a vectorised pandas
UDF. Everything after them - token extraction, filtering to letters and
digits - is a JVM regular expression.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Ship this module's code with each task, so Python workers need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Java regex classes for "Unicode letter or decimal digit".
LETTER_OR_DIGIT = r"[\p{L}\p{Nd}]"
NOT_LETTER_OR_DIGIT = r"[^\p{L}\p{Nd}]"


@F.pandas_udf(StringType())
def _casefold(s: pd.Series) -> pd.Series:
    return s.map(lambda v: v.casefold() if isinstance(v, str) else None)


@F.pandas_udf(StringType())
def _nfkc_casefold(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFKC", v).casefold() if isinstance(v, str) else None)


def casefold(col: Column) -> Column:
    """Full Unicode case folding."""
    return _casefold(col)


def name_key(col: Column) -> Column:
    """NFKC form, case-folded, letters and digits only; null when nothing is left."""
    key = F.regexp_replace(_nfkc_casefold(col), NOT_LETTER_OR_DIGIT, "")
    return F.when(F.length(key) > 0, key)


def tokens(col: Column) -> Column:
    """Array of maximal letter-or-digit runs of the case-folded text."""
    return F.regexp_extract_all(casefold(col), F.lit(f"{LETTER_OR_DIGIT}+"), 0)


def is_blank(col: Column) -> Column:
    """Null, or empty after trimming white space."""
    return col.isNull() | (F.length(F.regexp_replace(col, r"^\s+|\s+$", "")) == 0)


def url_host(col: Column) -> Column:
    """Host of a URL: after '://' up to '/', '?', '#' or ':', lower-cased, without 'www.'."""
    host = F.lower(F.regexp_extract(col, r"^[^/?#:]*://([^/?#:]*)", 1))
    host = F.regexp_replace(host, r"^www\.", "")
    return F.when(F.length(host) > 0, host)
