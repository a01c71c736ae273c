"""Expressions and names shared by the text operators. A word is a run without ASCII white space."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = "[ \\t-\\r]+"


def words(text: str) -> Column:
    """The words of a text column in order; none for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACES), lambda w: w != "")


def free_column(df: DataFrame, name: str) -> str:
    """``name``, with as many marks in front as it takes to differ from all columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
