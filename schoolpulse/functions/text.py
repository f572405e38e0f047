"""Text of grid fields and parsing of grid search queries."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A search query's terms: each double-quoted phrase, and each other run of non-space characters
# (which ends where a phrase begins).
_TERM = re.compile(r'"([^"]*)"|((?:(?!"[^"]*")\S)+)')


def search_terms(query: str) -> list[str]:
    """Split a free-text query into its terms: quoted phrases and bare words."""
    terms = []
    for phrase, word in _TERM.findall(query or ""):
        terms.append(word if word else phrase)
    return terms


def shown_text(column: str, data_type: T.DataType, hours: bool = False) -> Column:
    """A field as the grid prints it: names as stored, numbers in plain digits, hours with
    exactly one decimal, dates as YYYY-MM-DD and null as empty text."""
    c = F.col(column)
    if isinstance(data_type, T.DateType):
        text = F.date_format(c, "yyyy-MM-dd")
    elif isinstance(data_type, (T.DoubleType, T.FloatType, T.DecimalType)) or hours:
        text = F.call_function("format_number", c.cast("double"), F.lit("0.0"))
    elif isinstance(data_type, T.StringType):
        text = c
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))
