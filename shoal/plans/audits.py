"""Integrity audits of delivered lines and stored tables.

Parquet tables enforce none of the declared constraints, so each check is a
DataFrame job returning its violations:

* type violations: present fields that fail conversion (block a file);
* primary-key repeats within one delivered file (block that file);
* alternate-key values shared by different primary keys;
* missing values in the one NOT NULL column;
* over-long short ids and alleles (reported only);
* child values with no parent row (reported only);
* marker ids that differ only in letter case.

Every check is a projection, a partial-aggregate ``groupBy`` or an anti join;
none gathers a key's rows in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.functions.convert import STRICT, ConvertOptions, to_bigint
from shoal.functions.missing import MISSING_TOKENS_SQL, is_missing, nullify_missing, nullify_missing_sql
from shoal.operators.conform import type_violations as field_type_violations
from shoal.operators.repeats import with_crowded_keys
from shoal.session import materialize
from shoal.sources.delivered import distinct_lines, normalized_lines, read_table
from shoal.specs import DatasetSpec, TableSpec


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def type_violations(
    spark: SparkSession, dataset: DatasetSpec, source_dir: str, options: ConvertOptions = STRICT
) -> DataFrame:
    """table_name, file_name, line_no, column_name, value for every failing field."""
    parts = []
    for src, target in dataset.deliveries:
        spec = dataset.table(target)
        if not spec.typed_columns:
            continue
        lines = normalized_lines(read_table(spark, source_dir, src), spec.column_names)
        parts.append(field_type_violations(lines, spec, options).select(F.lit(src).alias("table_name"), "*"))
    return _union(parts)


def _key_columns(spec: TableSpec, lines: DataFrame) -> tuple[F.Column, F.Column]:
    """Primary key as (key_a, key_b) text; BIGINT keys compare as integers."""
    pk = spec.primary_key

    def text(c: str) -> F.Column:
        if spec.type_of(c) == "BIGINT":
            return to_bigint(F.col(c)).cast("string")
        return F.col(c)

    a = text(pk[0])
    b = text(pk[1]) if len(pk) > 1 else F.lit(None).cast("string")
    return a, b


def primary_key_violations(spark: SparkSession, dataset: DatasetSpec, source_dir: str) -> DataFrame:
    """table_name, file_name, key_a, key_b, lines: key values on two or more lines of one file."""
    parts = []
    for src, target in dataset.deliveries:
        spec = dataset.table(target)
        lines = normalized_lines(read_table(spark, source_dir, src), list(spec.primary_key))
        a, b = _key_columns(spec, lines)
        keyed = lines.select("file_name", a.alias("key_a"), b.alias("key_b")).where(
            F.col("key_a").isNotNull() & (F.col("key_b").isNotNull() if len(spec.primary_key) > 1 else F.lit(True))
        )
        if len(spec.primary_key) > 1:
            keyed = with_crowded_keys(materialize(keyed, "keyed-lines"), ["file_name", "key_a"], "key_b")
        parts.append(
            keyed.groupBy("file_name", "key_a", "key_b")
            .agg(F.count(F.lit(1)).alias("lines"))
            .where(F.col("lines") > 1)
            .select(F.lit(src).alias("table_name"), "file_name", "key_a", "key_b", "lines")
        )
    return _union(parts)


# Alternate keys audited across all delivered rows: (input table, column, its primary key).
ALTERNATE_KEYS = (
    ("herring_samples", "Short_sid", "Sample_id"),
    ("herring_markers", "Short_mid", "Marker_id"),
    ("salmon_samples", "Short_ID", "Sample_ID"),
    ("salmon_rivers", "River_full_name", "River_short"),
)


def unique_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """table_name, column_name, value, keys: alternate values held by two or more primary keys."""
    parts = []
    for table, column, pk in ALTERNATE_KEYS:
        # a pair of values is what matters; repeated lines and re-delivered files collapse in the distinct
        raw = read_table(spark, source_dir, table)
        pairs = raw.select(nullify_missing(column).alias("value"), nullify_missing(pk).alias("pk")).dropna()
        parts.append(
            pairs.distinct()
            .groupBy("value")
            .agg(F.count(F.lit(1)).alias("keys"))
            .where(F.col("keys") > 1)
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "keys")
        )
    return _union(parts)


def not_null_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """file_name, line_no, Sample_ID, Probeset_ID of salmon call lines with a missing genotype."""
    calls = read_table(spark, source_dir, "salmon_calls").where(is_missing("Genotype"))
    return distinct_lines(calls.select("file_name", "line_no", "Sample_ID", "Probeset_ID"))


def length_violations(tables: list[tuple[str, DataFrame, str, list[tuple[str, int]]]]) -> DataFrame:
    """table_name, column_name, row_key, value, length for values over their declared length.

    ``tables`` holds (label, rows, key column, [(column, limit)]). Lengths count
    Unicode characters.
    """
    parts = []
    for label, rows, key, limits in tables:
        for column, limit in limits:
            parts.append(
                rows.where(F.char_length(column) > limit).select(
                    F.lit(label).alias("table_name"),
                    F.lit(column).alias("column_name"),
                    F.col(key).alias("row_key"),
                    F.col(column).alias("value"),
                    F.char_length(column).cast("int").alias("length"),
                )
            )
    return _union(parts)


def foreign_key_orphans(relationships: list[tuple[str, DataFrame, str, DataFrame, str]]) -> DataFrame:
    """relationship, child_value, child_rows for non-null child values without a parent row.

    ``relationships`` holds (name, child rows, child column, parent rows, parent column).
    Children are counted per value first, so the anti join sees one row per value.
    """
    parts = []
    for name, child, ccol, parent, pcol in relationships:
        values = (
            child.where(F.col(ccol).isNotNull())
            .groupBy(F.col(ccol).cast("string").alias("child_value"))
            .agg(F.count(F.lit(1)).alias("child_rows"))
        )
        parents = parent.where(F.col(pcol).isNotNull()).select(F.col(pcol).cast("string").alias("child_value")).distinct()
        parts.append(
            values.join(parents, "child_value", "left_anti").select(
                F.lit(name).alias("relationship"), "child_value", "child_rows"
            )
        )
    return _union(parts)


def declared_relationships(dataset: DatasetSpec, tables: dict[str, DataFrame]) -> list[tuple]:
    """The dataset's declared references among the given tables.

    Each is (name, child rows, child column, parent rows, parent column), named
    like 'Samples.River>Rivers'.
    """
    out = []
    for spec in dataset.tables:
        for fk in spec.foreign_keys:
            if spec.name in tables and fk.parent in tables:
                out.append(
                    (f"{spec.name}.{fk.column}>{fk.parent}", tables[spec.name], fk.column, tables[fk.parent], fk.parent_column)
                )
    return out


def declared_lengths(dataset: DatasetSpec, tables: dict[str, DataFrame]) -> list[tuple]:
    """The dataset's declared text lengths as (label, rows, key column, [(column, limit)])."""
    return [
        (f"{dataset.name}.{spec.name}", tables[spec.name], spec.primary_key[0], list(spec.max_lengths))
        for spec in dataset.tables
        if spec.max_lengths and spec.name in tables
    ]


def marker_case_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """marker_id, folded, variants: candidate ids equal to another after lower-casing."""
    called = read_table(spark, source_dir, "herring_calls").select(nullify_missing("Marker_id").alias("marker_id"))
    panel = read_table(spark, source_dir, "herring_markers").select("Marker_id").withColumnRenamed("Marker_id", "marker_id")
    ids = called.unionByName(panel).where(F.col("marker_id").isNotNull()).distinct().withColumn(
        "folded", F.lower("marker_id")
    )
    variants = ids.groupBy("folded").agg(F.count(F.lit(1)).alias("variants")).where(F.col("variants") > 1)
    return ids.join(variants, "folded").select("marker_id", "folded", "variants")


# Reference SQL over the delivered tables, registered as views under their names.
NOT_NULL_VIOLATIONS_SQL = f"""
SELECT DISTINCT file_name, line_no, Sample_ID, Probeset_ID
FROM salmon_calls
WHERE Genotype IS NULL OR Genotype IN ({MISSING_TOKENS_SQL})
"""


def _unique_sql(table: str, column: str, pk: str, lines: bool) -> str:
    source = f"(SELECT DISTINCT file_name, line_no, {column}, {pk} FROM {table})" if lines else table
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, v AS value, count(DISTINCT k) AS keys
FROM (SELECT {nullify_missing_sql(column)} AS v, {nullify_missing_sql(pk)} AS k FROM {source} AS rows) AS pairs
WHERE v IS NOT NULL AND k IS NOT NULL
GROUP BY v HAVING count(DISTINCT k) > 1"""


UNIQUE_VIOLATIONS_SQL = "\nUNION ALL".join(
    _unique_sql(table, column, pk, table != "herring_markers") for table, column, pk in ALTERNATE_KEYS
)

MARKER_CASE_COLLISIONS_SQL = f"""
WITH ids AS (
  SELECT DISTINCT marker_id FROM (
    SELECT {nullify_missing_sql('Marker_id')} AS marker_id FROM herring_calls
    UNION ALL
    SELECT Marker_id AS marker_id FROM herring_markers
  ) AS candidates
  WHERE marker_id IS NOT NULL
), folded AS (
  SELECT marker_id, lower(marker_id) AS folded, count(*) OVER (PARTITION BY lower(marker_id)) AS variants
  FROM ids
)
SELECT marker_id, folded, variants FROM folded WHERE variants > 1
"""
