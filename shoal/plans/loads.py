"""Load jobs: delivered field files into a dataset's declared tables.

A load conforms the distinct lines of a delivered table, judges
its files in arrival order (``operators.acceptance``), then appends the lines
of every accepted file to the declared table in one write job. A rejected file
leaves the table untouched and never stops later files or tables.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.functions.convert import STRICT, ConvertOptions
from shoal.functions.missing import nullify_missing
from shoal.operators.acceptance import Judgement, judge_files, key_entries
from shoal.operators.conform import conform
from shoal.operators.reshape import WideMatrix
from shoal.plans import prepare
from shoal.sources.delivered import BOOKKEEPING, normalized_lines, read_table
from shoal.sources.raw_files import parse_files
from shoal.sources.sinks import write_long_csv
from shoal.session import materialize
from shoal.specs import DATASETS, HERRING, DatasetSpec, TableSpec
from shoal.warehouse import Warehouse


@dataclass
class LoadResult:
    """A judged delivery: file outcomes, faulty lines, key conflicts, its typed lines and, once stored, the table."""

    table_name: str
    delivered: str
    files: DataFrame
    line_faults: DataFrame
    conflicts: DataFrame
    staged: DataFrame
    stored: DataFrame | None = None

    def outcome(self) -> DataFrame:
        """table_name, file_name, lines, accepted, reason: one row per delivered file."""
        return self.files.select(
            F.lit(self.table_name).alias("table_name"), "file_name", "lines", "accepted", "reason"
        )


def judge_delivery(
    wh: Warehouse, dataset: DatasetSpec, target: str, delivered: DataFrame, options: ConvertOptions = STRICT,
    beside_stored: bool = False, name: str | None = None, reread: bool = False,
) -> LoadResult:
    """Judge the files of a delivery for table ``target``; nothing is stored.

    With ``beside_stored``, a file that repeats a key of a row already stored is rejected.
    The conformed lines are written first, as every step must see the same ones. A table
    as it was delivered can be ``reread`` instead: a step then reads the columns it needs.
    """
    spec = dataset.table(target)
    staged = conform(normalized_lines(delivered, spec.column_names, reread), spec, options)
    if not reread:
        staged = materialize(staged, "conformed-lines")
    stored_keys = None
    if beside_stored and not wh.read(dataset.name, target).isEmpty():
        filters = wh.key_filters(dataset.name, spec)
        stored_keys = filters.stored_keys(wh.batches(dataset.name, target), key_entries(staged, spec.keys))
    judged: Judgement = judge_files(staged, spec.keys, stored_keys)
    return LoadResult(
        table_name=target,
        delivered=name or target,
        files=materialize(judged.files, "file-outcomes"),
        line_faults=judged.line_faults,
        conflicts=judged.conflicts,
        staged=staged,
    )


def store_accepted(wh: Warehouse, dataset: DatasetSpec, result: LoadResult, recreate: bool) -> LoadResult:
    """Store the lines of every accepted file in one write job, in place of the table's rows or beside them."""
    accepted = result.files.where("accepted").select("file_name")
    spec = dataset.table(result.table_name)
    rows = result.staged.join(accepted, "file_name", "left_semi").select(*spec.column_names)
    (wh.overwrite if recreate else wh.append)(dataset.name, result.table_name, rows, cluster_by=spec.keys[0][0])
    return replace(result, stored=wh.read(dataset.name, result.table_name))


def load_delivered(
    spark: SparkSession,
    wh: Warehouse,
    dataset: DatasetSpec,
    delivered_name: str,
    delivered: DataFrame,
    options: ConvertOptions = STRICT,
    recreate: bool = True,
    reread: bool = False,
) -> LoadResult:
    """Judge the files of one delivered table and store the accepted ones whole.

    With ``recreate`` the target table is replaced by the accepted lines, as if
    dropped, recreated empty and appended to, so a rerun on the same input gives
    an identical table. Otherwise the accepted lines are appended, and a file
    that repeats a key of a row already stored is rejected whole. For ``reread`` see
    ``judge_delivery``.
    """
    target = dataset.target_of(delivered_name)
    judged = judge_delivery(wh, dataset, target, delivered, options, not recreate, delivered_name, reread)
    return store_accepted(wh, dataset, judged, recreate)


def load_files(wh: Warehouse, files: DataFrame) -> DataFrame:
    """Load raw files (see ``sources.raw_files``) into the declared tables they are meant for.

    The tables must exist; their rows stay, and a file that repeats a stored key is
    rejected whole. Every refused or rejected file is added with its reason to the
    table ``Refused_files``. Returns one row for each stored line: ``dataset``, ``target``,
    ``file_name``, ``line_no`` and ``fields``, each declared column's text, null if missing.
    """
    parsed = materialize(parse_files(files), "parsed-files")
    lines = parsed.where("refused is null")
    targets = lines.select("dataset", "target").distinct().collect()  # declared tables only

    def load(dataset: str, target: str) -> DataFrame:
        own = lines.where((F.col("dataset") == dataset) & (F.col("target") == target))
        fields = [F.col("fields")[c].alias(c) for c in DATASETS[dataset].table(target).column_names]
        judged = judge_delivery(wh, DATASETS[dataset], target, own.select(*BOOKKEEPING, *fields), beside_stored=True)
        store_accepted(wh, DATASETS[dataset], judged, recreate=False)
        return judged.files.select(F.lit(dataset).alias("dataset"), F.lit(target).alias("target"), "file_name", "reason")

    refused = parsed.where("refused is not null").select("dataset", "target", "file_name", F.col("refused").alias("reason"))
    with ThreadPoolExecutor(max_workers=max(1, len(targets))) as pool:
        outcomes = reduce(DataFrame.unionByName, pool.map(lambda t: load(*t), targets), refused)
    rejected = outcomes.where("reason is not null")
    (wh.append if wh.exists("deliveries", "Refused_files") else wh.overwrite)("deliveries", "Refused_files", rejected)
    stored = lines.join(rejected, ["dataset", "target", "file_name"], "left_anti")
    present = F.transform_values("fields", lambda _, text: nullify_missing(text))
    return stored.select("dataset", "target", "file_name", "line_no", present.alias("fields"))


def load_table(
    spark: SparkSession, wh: Warehouse, dataset: DatasetSpec, delivered_name: str, source_dir: str,
    options: ConvertOptions = STRICT,
) -> LoadResult:
    """Load one delivered table read from ``<source_dir>/<delivered_name>.parquet``."""
    delivered = read_table(spark, source_dir, delivered_name)
    return load_delivered(spark, wh, dataset, delivered_name, delivered, options, reread=True)


def load_dataset(
    spark: SparkSession, wh: Warehouse, dataset: DatasetSpec, source_dir: str, reread: bool = True,
) -> list[LoadResult]:
    """Refresh all declared tables, then load every delivered table in the dataset's order.

    Without ``reread``, the conformed lines are written, for callers that go on reading them.
    """
    wh.refresh(dataset)
    return [
        load_delivered(spark, wh, dataset, src, read_table(spark, source_dir, src), recreate=False, reread=reread)
        for src, _ in dataset.deliveries
    ]


def dataset_outcome(results: list[LoadResult]) -> DataFrame:
    """One row per stored table and delivered file: table_name, file_name, lines, accepted, reason."""
    return reduce(DataFrame.unionByName, [r.outcome() for r in results])


def quarantine(wh: Warehouse, dataset: DatasetSpec, results: list[LoadResult]) -> DataFrame:
    """Every delivered line that blocks its file, once per fault, written to its own table.

    Columns: table_name (the delivered input), file_name, line_no, reason.
    """
    rows = reduce(
        DataFrame.unionByName,
        [r.line_faults.select(F.lit(r.delivered).alias("table_name"), "file_name", "line_no", "reason") for r in results],
    )
    wh.overwrite(dataset.name, "Quarantine", rows)
    return wh.read(dataset.name, "Quarantine")


def guarded_load(
    spark: SparkSession, wh: Warehouse, dataset: DatasetSpec, target: str, source_dir: str,
) -> DataFrame:
    """Load the delivered table feeding ``target`` only if ``target`` is a declared table.

    The name must match a declared table exactly, letter case included; any other
    name raises ``KeyError`` before anything is read, created or changed. Declared
    tables without a delivered input return no rows.
    """
    spec = dataset.table(target)
    source = dataset.delivered_input(spec.name)
    if source is None:
        return spark.createDataFrame([], "file_name STRING, lines BIGINT, accepted BOOLEAN, reason STRING")
    result = load_table(spark, wh, dataset, source, source_dir)
    return result.files.select("file_name", "lines", "accepted", "reason")


def bind_by_name(batch: DataFrame, spec: TableSpec) -> DataFrame:
    """Bind batch columns to the table's columns by name, ignoring letter case.

    A batch column that matches no table column raises ``ValueError``; table
    columns absent from the batch are filled with null when the batch is loaded.
    """
    lookup = {c.lower(): c for c in spec.column_names}
    data_columns = [c for c in batch.columns if c not in BOOKKEEPING]
    unknown = [c for c in data_columns if c.lower() not in lookup]
    if unknown:
        raise ValueError(f"columns {unknown} match no column of {spec.name}")
    return batch.select(*BOOKKEEPING, *[F.col(c).alias(lookup[c.lower()]) for c in data_columns])


def load_lab_matrix(wh: Warehouse, wide: DataFrame | WideMatrix, long_file: str) -> LoadResult:
    """Write a wide lab matrix as the long call file ``long_file`` and add its calls to the stored Genotypes.

    The matrix is one delivered file: it is stored whole beside the rows stored before,
    or not at all if a pair of fish and marker repeats in it or is already stored. Equal
    rows of the matrix count once.
    """
    lines = materialize(prepare.long_order(WideMatrix.of(wide).distinct()), "long-calls")
    write_long_csv(lines.select("line_pos", *prepare.LONG_COLUMNS), "line_pos", long_file)
    delivered = lines.select(
        F.lit(long_file.rsplit("/", 1)[-1]).alias("file_name"), F.col("line_pos").alias("line_no"),
        F.current_timestamp().alias("received_at"), *prepare.LONG_COLUMNS,
    )
    return load_delivered(wh.spark, wh, HERRING, "herring_calls", delivered, recreate=False)


def append_by_name(
    spark: SparkSession, wh: Warehouse, dataset: DatasetSpec, target: str, batches: DataFrame,
) -> LoadResult:
    """Append delivered batches to ``target`` by column name, judged as a load of that table.

    Rows stored before stay; a batch that repeats one of their keys is rejected whole.
    """
    spec = dataset.table(target)
    bound = bind_by_name(batches, spec)
    delivered_name = dataset.delivered_input(target)
    if not wh.exists(dataset.name, target):
        wh.create_empty(dataset.name, spec)
    return load_delivered(spark, wh, dataset, delivered_name, bound, recreate=False)
