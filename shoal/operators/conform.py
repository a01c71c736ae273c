"""Type conformance of delivered lines to a declared table.

``conform`` converts each typed field and flags the line when a present field
fails to convert (a *type* fault) or a not-null column is missing (a *not_null*
fault). ``type_violations`` lists the failing fields one row each. Both are
narrow, shuffle-free projections over the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoal.functions.convert import STRICT, ConvertOptions, converter
from shoal.sources.delivered import BOOKKEEPING
from shoal.specs import TableSpec

TYPE_FAULT = "_type_fault"
NOT_NULL_FAULT = "_not_null_fault"


def _typed(spec: TableSpec, options: ConvertOptions):
    return {c: converter(spec.type_of(c), options) for c in spec.typed_columns}


def conform(lines: DataFrame, spec: TableSpec, options: ConvertOptions = STRICT) -> DataFrame:
    """Lines with typed columns in declared order, plus the two fault flags.

    ``lines`` holds the bookkeeping columns and the table's columns as text,
    already null where missing.
    """
    typed = _typed(spec, options)
    # a field is converted once, for its value and for its fault
    converted = {f"_typed_{c}": convert(F.col(c)).cast(spec.type_of(c).lower()) for c, convert in typed.items()}
    values = [(F.col(f"_typed_{c}") if c in typed else F.col(c)).alias(c) for c in spec.column_names]
    fails = [F.col(c).isNotNull() & F.col(f"_typed_{c}").isNull() for c in typed]
    type_fault = F.greatest(*fails, F.lit(False)) if fails else F.lit(False)
    missing = [F.col(c).isNull() for c in spec.not_null]
    not_null_fault = F.greatest(*missing, F.lit(False)) if missing else F.lit(False)
    return lines.withColumns(converted).select(
        *BOOKKEEPING, *values, type_fault.alias(TYPE_FAULT), not_null_fault.alias(NOT_NULL_FAULT)
    )


def type_violations(lines: DataFrame, spec: TableSpec, options: ConvertOptions = STRICT) -> DataFrame:
    """One row per present field that fails conversion: file_name, line_no, column_name, value."""
    typed = _typed(spec, options)
    if not typed:
        return lines.select(
            "file_name", "line_no", F.lit(None).cast("string").alias("column_name"),
            F.lit(None).cast("string").alias("value"),
        ).where(F.lit(False))
    faults = F.array(
        *[
            F.when(
                F.col(c).isNotNull() & fn(F.col(c)).isNull(),
                F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")),
            )
            for c, fn in typed.items()
        ]
    )
    return (
        lines.select("file_name", "line_no", F.explode(F.filter(faults, lambda x: x.isNotNull())).alias("f"))
        .select("file_name", "line_no", "f.column_name", "f.value")
    )
