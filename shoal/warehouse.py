"""Stored tables of a dataset, kept as Parquet folders under one root.

Each declared table lives at ``<root>/<dataset>/<Table>``, in a folder for each version
of it, and a version in a folder for each batch that was added. The complete batches of the
newest version are the table. Replacing a table writes a new version,
so results that read an earlier one stay readable until the application ends. Refreshing
a dataset recreates its tables empty with their declared schemas; loads append
whole accepted batches in one write job each. ``register_views`` exposes the
tables as temporary views named ``<dataset>_<Table>`` for SQL queries.

Staging data (the conformed lines a load checks and then writes) lives under
``<root>/_staging`` so the rows checked are exactly the rows written.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from shoal.operators.key_filters import KeyFilters
from shoal.session import complete_folders, hadoop_path, shared_dir
from shoal.specs import DatasetSpec, TableSpec


#: Folders of a version that hold its rows.
BATCH = "batch"


class Warehouse:
    #: Table versions that this application wrote, and may delete when it ends.
    _written: set[str] = set()

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def in_shared_dir(cls, spark: SparkSession, name: str = "warehouse") -> "Warehouse":
        """This application's warehouse inside the cluster's shared checkpoint folder.

        The folder is named after the Spark application, so a run only ever
        replaces tables it wrote itself.
        """
        return cls(spark, f"{shared_dir(spark)}/shoal-{name}-{spark.sparkContext.applicationId}")

    def _versions(self, dataset: str, table: str) -> list[str]:
        """Names of the table's versions that hold a complete batch, oldest first."""
        found, fs = hadoop_path(self.spark, f"{self.root}/{dataset}/{table}/version-*/{BATCH}-*/_SUCCESS")
        return sorted({s.getPath().getParent().getParent().getName() for s in fs.globStatus(found) or []})

    def path(self, dataset: str, table: str) -> str:
        """The folder of the table's newest version; of its first one, if there is none yet."""
        versions = self._versions(dataset, table)
        return f"{self.root}/{dataset}/{table}/{versions[-1] if versions else 'version-00000000'}"

    def staging_path(self, dataset: str, name: str) -> str:
        return f"{self.root}/_staging/{dataset}/{name}"

    def view_name(self, dataset: str, table: str) -> str:
        return f"{dataset}_{table}"

    def create_empty(self, dataset: str, spec: TableSpec) -> None:
        """Replace the table by an empty one with its declared schema."""
        self.overwrite(dataset, spec.name, self.spark.createDataFrame([], spec.ddl))

    def refresh(self, dataset: DatasetSpec) -> list[str]:
        """Drop and recreate every declared table of the dataset empty.

        The tables are independent, so their small write jobs run concurrently.
        """
        with ThreadPoolExecutor(max_workers=len(dataset.tables)) as pool:
            list(pool.map(lambda spec: self.create_empty(dataset.name, spec), dataset.tables))
        return dataset.table_names

    def append(self, dataset: str, table: str, rows: DataFrame, cluster_by: str | None = None) -> None:
        """Add ``rows`` as a batch of their own; the table no longer equals what one load read.

        The batch counts from the moment its write job is complete: one that breaks off
        leaves the table as it was. Rows with equal ``cluster_by`` lie in the same files.
        """
        if self.provenance(dataset, table):
            self.write_provenance(dataset, table, "")
        self._write_batch(self.path(dataset, table), rows, cluster_by)

    @staticmethod
    def _write_batch(version: str, rows: DataFrame, cluster_by: str | None) -> None:
        if cluster_by:
            rows = rows.hint("rebalance", cluster_by)
        rows.write.parquet(f"{version}/{BATCH}-{uuid.uuid4().hex}")

    def overwrite(self, dataset: str, table: str, rows: DataFrame, cluster_by: str | None = None) -> None:
        """Write the table's next version; ``rows`` may read the present one."""
        versions = self._versions(dataset, table)
        number = int(versions[-1].split("-")[1]) + 1 if versions else 1
        path = f"{self.root}/{dataset}/{table}/version-{number:08d}-{uuid.uuid4().hex}"
        self._write_batch(path, rows, cluster_by)
        self._written.add(path)
        for old in versions:
            if (earlier := f"{self.root}/{dataset}/{table}/{old}") in self._written:
                folder, fs = hadoop_path(self.spark, earlier)
                fs.deleteOnExit(folder)

    def exists(self, dataset: str, table: str) -> bool:
        return bool(self._versions(dataset, table))

    def batches(self, dataset: str, table: str) -> list[str]:
        """Folders of the table's complete batches."""
        return complete_folders(self.spark, f"{self.path(dataset, table)}/{BATCH}-*")

    def read(self, dataset: str, table: str) -> DataFrame:
        return self.spark.read.parquet(*self.batches(dataset, table))

    def key_filters(self, dataset: str, spec: TableSpec) -> KeyFilters:
        """Filters that tell which files of the table's newest version may hold a key."""
        return KeyFilters(self.spark, f"{self.path(dataset, spec.name)}/key-filters", spec.keys)

    def stage(self, dataset: str, name: str, rows: DataFrame) -> DataFrame:
        """Materialise rows once and return them read back, cutting their lineage."""
        path = self.staging_path(dataset, name)
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def register_views(self, dataset: DatasetSpec) -> list[str]:
        """Register every stored table of the dataset as a temporary view; returns the view names."""
        names = []
        for spec in dataset.tables:
            if not self.exists(dataset.name, spec.name):
                continue
            name = self.view_name(dataset.name, spec.name)
            self.read(dataset.name, spec.name).createOrReplaceTempView(name)
            names.append(name)
        return names

    # --- load provenance -------------------------------------------------------------------

    def _marker(self, dataset: str, table: str):
        return hadoop_path(self.spark, f"{self.path(dataset, table)}/_LOADED_FROM")

    def write_provenance(self, dataset: str, table: str, text: str) -> None:
        """Record what a completed load read; a later version of the table has none."""
        path, fs = self._marker(dataset, table)
        out = fs.create(path, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def provenance(self, dataset: str, table: str) -> str | None:
        path, fs = self._marker(dataset, table)
        if not fs.exists(path):
            return None
        stream = fs.open(path)
        try:
            jvm = self.spark.sparkContext._jvm
            return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def input_fingerprint(self, path: str) -> str:
        """Names, sizes and modification times of the files under ``path``."""
        p, fs = hadoop_path(self.spark, path)
        files = fs.listFiles(p, True)
        parts = []
        while files.hasNext():
            s = files.next()
            parts.append(f"{s.getPath().toString()}:{s.getLen()}:{s.getModificationTime()}")
        return "|".join(sorted(parts))
