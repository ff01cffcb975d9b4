"""Normalisation of free-text names written by people, such as road names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


@pandas_udf(T.StringType())
def _nfc(names: pd.Series) -> pd.Series:
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))


def road_name(name: Column) -> Column:
    """A road name in Unicode NFC, lower-cased, trimmed, inner white-space runs as
    one space.  Spark has no Unicode normalisation function, so NFC runs as an
    Arrow-batched pandas UDF; callers apply it to distinct names, not to every row.
    """
    folded = F.lower(_nfc(name))
    return F.trim(F.regexp_replace(folded, r"\s+", " "))
