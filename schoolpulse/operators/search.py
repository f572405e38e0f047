"""Grid search: a regular expression on one column, and free text over all columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolpulse.functions.predicates import all_of, any_of
from schoolpulse.functions.text import search_terms, shown_text


def shown_columns(df: DataFrame, columns: Sequence[str], hours: Sequence[str] = ()) -> dict[str, Column]:
    types = {f.name: f.dataType for f in df.schema.fields}
    return {c: shown_text(c, types[c], c in hours) for c in columns}


def column_matches(df: DataFrame, column: str, pattern: str) -> Column:
    """The column's shown text contains a match of the Java regular expression; an empty
    pattern matches every row."""
    if not pattern:
        return F.lit(True)
    return shown_columns(df, [column])[column].rlike(pattern)


def text_matches(df: DataFrame, query: str, columns: Sequence[str], hours: Sequence[str] = ()) -> Column:
    """Every term of the query occurs, ignoring case, in the shown text of some column.

    Each term is tested column by column, so a term never matches across the boundary of
    two fields. An empty query matches every row.
    """
    shown = shown_columns(df, columns, hours)
    lowered = [F.lower(text) for text in shown.values()]
    conditions = []
    for term in search_terms(query):
        needle = F.lower(F.lit(term))
        conditions.append(any_of(text.contains(needle) for text in lowered))
    return all_of(conditions)
