"""Missing-value tokens of delimited genotype files.

Lab and field files mark an empty cell in many ways. A cell that exactly equals
one of these tokens (case-sensitive, untrimmed) is read as null; everything else
is kept verbatim, so ``na``, `` NA``, ``-`` and a lone space survive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 19 default missing-value tokens of the common CSV readers, in code-point order.
MISSING_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def is_missing(col: Column | str) -> Column:
    """True when the cell is null or exactly one of the missing tokens."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | c.isin(*MISSING_TOKENS)


def nullify_missing(col: Column | str) -> Column:
    """The cell itself, or null when it is missing."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~c.isin(*MISSING_TOKENS), c)


# The tokens as a SQL list, for reference queries over the delivered tables.
MISSING_TOKENS_SQL = ", ".join("'" + t + "'" for t in MISSING_TOKENS)


def nullify_missing_sql(column: str) -> str:
    """SQL expression: the column, or NULL when it is a missing token."""
    return f"CASE WHEN {column} IN ({MISSING_TOKENS_SQL}) THEN NULL ELSE {column} END"
