"""Runnable jobs, one per published query, each taking (spark, source_dir).

``source_dir`` holds the delivered tables as ``<name>.parquet``. Jobs that
store tables or write files do so in a warehouse inside the cluster's shared
checkpoint folder (``spark.checkpoint.dir``) and return DataFrames read back
from what they wrote, so results never carry the lineage of the load.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.functions.convert import LENIENT, ConvertOptions, STRICT
from shoal.plans import audits, axes, exports, formats, genetics, linkage, loads, mixed_stocks, population, prepare, salvage
from shoal.plans.exports import HERRING_MATRIX, SALMON_MATRIX
from shoal.session import materialize
from shoal.sources.delivered import normalized_lines, read_table
from shoal.sources.sinks import write_single_text_file, write_text_parts
from shoal.specs import DATASETS, HERRING, SALMON
from shoal.warehouse import Warehouse


def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.in_shared_dir(spark)


def lenient_warehouse(spark: SparkSession) -> Warehouse:
    """Tables filled with the lenient options, apart from the strictly loaded ones."""
    return Warehouse.in_shared_dir(spark, "lenient")


def _load(spark: SparkSession, delivered: str, source_dir: str, options: ConvertOptions = STRICT):
    dataset = HERRING if delivered.startswith("herring") else SALMON
    wh = warehouse(spark) if options == STRICT else lenient_warehouse(spark)
    result = loads.load_table(spark, wh, dataset, delivered, source_dir, options)
    wh.write_provenance(dataset.name, result.table_name, _provenance(wh, delivered, source_dir, options))
    return result


def _provenance(wh: Warehouse, delivered: str, source_dir: str, options: ConvertOptions) -> str:
    return f"{delivered}|{options}|{wh.input_fingerprint(f'{source_dir.rstrip(chr(47))}/{delivered}.parquet')}"


def _stored_all(spark: SparkSession, delivered: list[str], source_dir: str) -> list[DataFrame]:
    """Stored tables for several delivered tables, loading the missing ones concurrently."""
    with ThreadPoolExecutor(max_workers=len(delivered)) as pool:
        return list(pool.map(lambda d: _stored(spark, d, source_dir), delivered))


def _stored(spark: SparkSession, delivered: str, source_dir: str) -> DataFrame:
    """The stored table loaded from ``delivered``; reused when the same input was already loaded."""
    dataset = HERRING if delivered.startswith("herring") else SALMON
    target = dataset.target_of(delivered)
    wh = warehouse(spark)
    if wh.provenance(dataset.name, target) == _provenance(wh, delivered, source_dir, STRICT):
        return wh.read(dataset.name, target)
    return _load(spark, delivered, source_dir).stored


# --- loads -------------------------------------------------------------------------------


def load_herring_calls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored herring Genotypes rows after loading every delivered call file whole or not at all."""
    return _load(spark, "herring_calls", source_dir).stored


def load_herring_species(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored Species_id_codes rows."""
    return _load(spark, "herring_species", source_dir).stored


def load_herring_samples(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored herring Samples rows."""
    return _load(spark, "herring_samples", source_dir).stored


def load_herring_catch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored Hafro_samples_info rows, typed strictly."""
    return _load(spark, "herring_catch", source_dir).stored


def load_herring_catch_lenient(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored Hafro_samples_info rows with decimal commas and day-first dates accepted."""
    return _load(spark, "herring_catch", source_dir, LENIENT).stored


def load_salmon_rivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored salmon Rivers rows."""
    return _load(spark, "salmon_rivers", source_dir).stored


def load_salmon_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored SNP_position rows."""
    return _load(spark, "salmon_positions", source_dir).stored


def load_salmon_calls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored salmon Genotypes rows with integer codes."""
    return _load(spark, "salmon_calls", source_dir).stored


def load_salmon_samples(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored salmon Samples rows."""
    return _load(spark, "salmon_samples", source_dir).stored


def _load_dataset(spark: SparkSession, dataset, source_dir: str) -> DataFrame:
    wh = warehouse(spark)
    results = loads.load_dataset(spark, wh, dataset, source_dir)
    for r in results:
        wh.write_provenance(dataset.name, r.table_name, _provenance(wh, r.delivered, source_dir, STRICT))
    return loads.dataset_outcome(results)


def load_herring_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the six herring tables, load four in order; one outcome row per table and file."""
    return _load_dataset(spark, HERRING, source_dir)


def load_salmon_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the five salmon tables, load four in order; one outcome row per table and file."""
    return _load_dataset(spark, SALMON, source_dir)


def _judge(spark: SparkSession, delivered: str, source_dir: str, options: ConvertOptions = STRICT):
    """Judge a delivered table as its load would, without touching the stored tables."""
    dataset = HERRING if delivered.startswith("herring") else SALMON
    lines = read_table(spark, source_dir, delivered)
    target = dataset.target_of(delivered)
    return loads.judge_delivery(warehouse(spark), dataset, target, lines, options, name=delivered, reread=True)


def _quarantine(spark: SparkSession, dataset, source_dir: str) -> DataFrame:
    with ThreadPoolExecutor(max_workers=len(dataset.deliveries)) as pool:
        results = list(pool.map(lambda d: _judge(spark, d[0], source_dir), dataset.deliveries))
    return loads.quarantine(warehouse(spark), dataset, results)


def herring_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every herring line that blocks its file, once per fault, stored in its own table."""
    return _quarantine(spark, HERRING, source_dir)


def salmon_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every salmon line that blocks its file, once per fault, stored in its own table."""
    return _quarantine(spark, SALMON, source_dir)


def herring_catch_quarantine_lenient(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catch lines that block their file even with decimal commas and day-first dates accepted."""
    judged = _judge(spark, "herring_catch", source_dir, LENIENT)
    return loads.quarantine(lenient_warehouse(spark), HERRING, [judged]).drop("table_name")


def load_csv_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load raw ';'-separated files into the eleven declared tables, which start empty."""
    wh = Warehouse.in_shared_dir(spark, f"files-{uuid.uuid4().hex}")
    for dataset in DATASETS.values():
        wh.refresh(dataset)
    return loads.load_files(wh, read_table(spark, source_dir, "csv_files"))


def salvage_refused_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load both datasets, then store the good lines of the files they refused; one row for each added line."""
    wh = warehouse(spark)

    def added(dataset) -> DataFrame:
        return salvage.salvage_dataset(wh, dataset, loads.load_dataset(spark, wh, dataset, source_dir, reread=False))

    with ThreadPoolExecutor(max_workers=len(DATASETS)) as pool:
        return reduce(DataFrame.unionByName, pool.map(added, DATASETS.values()))


def _conflicts(spark: SparkSession, delivered: str, source_dir: str, sample: str, marker: str) -> DataFrame:
    return _judge(spark, delivered, source_dir).conflicts.select(
        "file_name", "line_no", F.col("key_a").alias(sample), F.col("key_b").alias(marker), "stored_file"
    )


def herring_append_key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Herring call lines whose (Sample_id, Marker_id) an earlier accepted file stored."""
    return _conflicts(spark, "herring_calls", source_dir, "Sample_id", "Marker_id")


def salmon_append_key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Salmon call lines whose (Sample_ID, Probeset_ID) an earlier accepted file stored."""
    return _conflicts(spark, "salmon_calls", source_dir, "Sample_ID", "Probeset_ID")


def guarded_load(spark: SparkSession, source_dir: str, dataset: str = "herring", target: str = "Genotypes") -> DataFrame:
    """Load into ``target`` only when it is one of the dataset's declared table names."""
    return loads.guarded_load(spark, warehouse(spark), DATASETS[dataset], target, source_dir)


# Reference SQL over the stored tables, registered as views: every call with its sample's metadata.
CALL_ROWS_SQL = """
SELECT fish.Sample_id, fish.Short_sid, fish.Pop_name, called.Marker_id, called.Gt
FROM herring_Genotypes AS called
JOIN herring_Samples AS fish ON fish.Sample_id = called.Sample_id
"""


def table_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored herring calls joined to samples through Spark SQL over the registered tables."""
    _stored_all(spark, ["herring_calls", "herring_samples"], source_dir)
    warehouse(spark).register_views(HERRING)
    return spark.sql(CALL_ROWS_SQL)


# --- audits ------------------------------------------------------------------------------


def herring_type_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fields of delivered herring lines that are present but fail their declared type."""
    return audits.type_violations(spark, HERRING, source_dir)


def salmon_type_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fields of delivered salmon lines that are present but fail their declared type."""
    return audits.type_violations(spark, SALMON, source_dir)


def herring_primary_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Primary-key values repeated within one delivered herring file."""
    return audits.primary_key_violations(spark, HERRING, source_dir)


def salmon_primary_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Primary-key values repeated within one delivered salmon file."""
    return audits.primary_key_violations(spark, SALMON, source_dir)


def unique_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alternate-key values shared by different primary keys."""
    return audits.unique_violations(spark, source_dir)


def not_null_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Salmon call lines with a missing genotype."""
    return audits.not_null_violations(spark, source_dir)


def length_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored short ids over 12 characters and alleles over one, reported only."""
    herring_samples, salmon_samples = _stored_all(spark, ["herring_samples", "salmon_samples"], source_dir)
    probes = read_table(spark, source_dir, "salmon_probes")
    return audits.length_violations(
        audits.declared_lengths(HERRING, {"Samples": herring_samples})
        + audits.declared_lengths(SALMON, {"Samples": salmon_samples, "SNP_annotations": probes})
    )


def herring_foreign_key_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child values of the loaded herring tables with no parent row."""
    calls, species, samples, catch = _stored_all(
        spark, ["herring_calls", "herring_species", "herring_samples", "herring_catch"], source_dir
    )
    tables = {
        "Genotypes": calls,
        "Species_id_codes": species,
        "Samples": samples,
        "Hafro_samples_info": catch,
        "Storage_info": read_table(spark, source_dir, "herring_storage"),
        "Genetic_markers": read_table(spark, source_dir, "herring_markers"),
    }
    return audits.foreign_key_orphans(audits.declared_relationships(HERRING, tables))


def salmon_foreign_key_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child values of the loaded salmon tables with no parent row."""
    rivers, positions, calls, samples = _stored_all(
        spark, ["salmon_rivers", "salmon_positions", "salmon_calls", "salmon_samples"], source_dir
    )
    tables = {
        "Rivers": rivers,
        "SNP_position": positions,
        "Genotypes": calls,
        "Samples": samples,
        "SNP_annotations": read_table(spark, source_dir, "salmon_probes"),
    }
    return audits.foreign_key_orphans(audits.declared_relationships(SALMON, tables))


def marker_case_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Herring marker ids that differ only in letter case."""
    return audits.marker_case_collisions(spark, source_dir)


# --- raw call lines and the wide lab matrix --------------------------------------------------


def normalize_missing_calls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct herring call lines with missing tokens read as null."""
    return prepare.normalize_missing_calls(read_table(spark, source_dir, "herring_calls"))


def concat_cell_calls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw herring calls collapsed to one space-joined text value per sample and marker."""
    return prepare.concat_cell_calls(read_table(spark, source_dir, "herring_calls"))


def prepare_long_calls(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wide herring lab matrix as long call rows, which are also written as the long call file."""
    wide = read_table(spark, source_dir, "herring_wide")
    prepare.write_long_calls(wide, f"{warehouse(spark).root}/exports/herring_prepared_calls.csv")
    return prepare.prepare_long_calls(wide)


def long_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Long call rows with their marker position and line position in the written file."""
    return prepare.long_order(read_table(spark, source_dir, "herring_wide"))


def long_csv_sink(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the long call file, then read back what was written."""
    path = f"{warehouse(spark).root}/exports/herring_long_calls.csv"
    prepare.write_long_calls(read_table(spark, source_dir, "herring_wide"), path)
    return prepare.read_long_calls(spark, path)


# --- exports -----------------------------------------------------------------------------


def _herring_inputs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    calls, samples = _stored_all(spark, ["herring_calls", "herring_samples"], source_dir)
    return calls, samples


def _salmon_inputs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    calls, samples = _stored_all(spark, ["salmon_calls", "salmon_samples"], source_dir)
    return calls, samples


def herring_call_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored herring calls joined to stored samples, five columns per call."""
    return exports.call_rows(*_herring_inputs(spark, source_dir), HERRING_MATRIX)


def salmon_call_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored salmon calls joined to stored samples, five columns per call."""
    return exports.call_rows(*_salmon_inputs(spark, source_dir), SALMON_MATRIX)


def herring_marker_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Markers that become herring matrix columns, with positions and sample counts."""
    return exports.marker_domain(*_herring_inputs(spark, source_dir), HERRING_MATRIX, "marker_id")


def salmon_probeset_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probesets that become salmon matrix columns, with positions and sample counts."""
    return exports.marker_domain(*_salmon_inputs(spark, source_dir), SALMON_MATRIX, "probeset_id")


def matrix_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line position of each exported herring sample."""
    return exports.matrix_order(*_herring_inputs(spark, source_dir), HERRING_MATRIX)


def _write_lines(spark: SparkSession, lines: DataFrame, name: str) -> DataFrame:
    """Stage the positioned lines once, then write them as one ordered file beside them."""
    wh = warehouse(spark)
    staged = wh.stage("exports", name, lines)
    exports.write_matrix_file(spark, staged, f"{wh.root}/exports/{name}.csv")
    return staged


def herring_matrix_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The herring matrix file as positioned text lines, also written as one file."""
    lines = exports.matrix_lines(*_herring_inputs(spark, source_dir), HERRING_MATRIX)
    return _write_lines(spark, lines, "herring_matrix")


def salmon_matrix_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The salmon matrix file as positioned text lines, also written as one file."""
    lines = exports.matrix_lines(*_salmon_inputs(spark, source_dir), SALMON_MATRIX)
    return _write_lines(spark, lines, "salmon_matrix")


def export_herring_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flagship: the herring sample-by-marker matrix, written as one sorted file."""
    rows = exports.exported_rows(*_herring_inputs(spark, source_dir), HERRING_MATRIX)
    _write_lines(spark, exports.lines_of(rows, HERRING_MATRIX), "herring_matrix")
    return exports.matrix_of(rows, HERRING_MATRIX)


def export_herring_matrix_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The herring matrix as ordered part files, for panels too large for one file; one row per line."""
    wh = warehouse(spark)
    lines = materialize(exports.matrix_lines(*_herring_inputs(spark, source_dir), HERRING_MATRIX), "matrix-lines")
    parts = write_text_parts(lines, "position", "line", f"{wh.root}/exports/herring_matrix_parts")
    return parts.select("part_file", "position", "line")


def load_lab_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """A lab matrix added to the stored herring calls, and the matrix file of old and new calls together."""
    wh = Warehouse.in_shared_dir(spark, f"lab-{uuid.uuid4().hex}")  # a table of its own to enlarge
    calls, samples = _herring_inputs(spark, source_dir)
    wh.overwrite("herring", "Genotypes", calls)
    wide = read_table(spark, source_dir, "herring_wide")
    enlarged = loads.load_lab_matrix(wh, wide, f"{wh.root}/exports/herring_lab_calls.csv").stored
    rows = exports.exported_rows(enlarged, samples, HERRING_MATRIX)
    lines = wh.stage("exports", "herring_matrix", exports.lines_of(rows, HERRING_MATRIX))
    exports.write_matrix_file(spark, lines, f"{wh.root}/exports/herring_matrix.csv")
    return exports.matrix_of(rows, HERRING_MATRIX)


def export_herring_genepop(spark: SparkSession, source_dir: str) -> DataFrame:
    """The herring genotypes as a Genepop file; samples it cannot name are listed in a table."""
    lines, left_out = formats.genepop_lines(*_herring_inputs(spark, source_dir))
    warehouse(spark).stage("exports", "genepop_left_out", left_out)
    return _write_lines(spark, lines, "herring_genepop")


def export_salmon_plink(spark: SparkSession, source_dir: str) -> DataFrame:
    """The salmon genotypes as a transposed PLINK file set (.tped and .tfam)."""
    calls, samples, places = _stored_all(spark, ["salmon_calls", "salmon_samples", "salmon_positions"], source_dir)
    found = formats.plink_genotypes(calls, samples, places, read_table(spark, source_dir, "salmon_probes"))
    genotypes = materialize(found, "plink-genotypes")
    root = warehouse(spark).root
    write_single_text_file(spark, formats.tped_lines(genotypes), "position", "line", f"{root}/exports/salmon.tped")
    write_single_text_file(spark, formats.tfam_lines(calls, samples), "position", "line", f"{root}/exports/salmon.tfam")
    return genotypes


def export_salmon_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """The salmon sample-by-probeset matrix of integer codes, written as one sorted file."""
    rows = exports.exported_rows(*_salmon_inputs(spark, source_dir), SALMON_MATRIX)
    _write_lines(spark, exports.lines_of(rows, SALMON_MATRIX), "salmon_matrix")
    return exports.matrix_of(rows, SALMON_MATRIX)


def salmon_genotype_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Salmon genotypes as one fixed-order integer array per exported sample."""
    return exports.genotype_vectors(*_salmon_inputs(spark, source_dir), SALMON_MATRIX)


def pivot_text_calls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored herring calls, one row per sample with a marker -> call map."""
    return exports.pivot_calls(_stored(spark, "herring_calls", source_dir), HERRING_MATRIX)


def pivot_integer_calls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored salmon calls, one row per sample with a probeset -> integer code map."""
    return exports.pivot_calls(_stored(spark, "salmon_calls", source_dir), SALMON_MATRIX)


def export_unvalidated_herring_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Herring matrix from raw delivered lines, repeated calls joined into one text cell."""
    calls = normalized_lines(read_table(spark, source_dir, "herring_calls"), ["Sample_id", "Marker_id", "Gt"])
    samples = normalized_lines(read_table(spark, source_dir, "herring_samples"), ["Sample_id", "Short_sid", "Pop_name"])
    return exports.unvalidated_matrix(calls, samples)


# --- genetic reports -----------------------------------------------------------------------

#: The fish that every salmon genotyping run repeats as its control.
CONTROL_FISH = "SCTRL-REF01"


def herring_population_fst(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far every two herring populations differ genetically, over all exported calls."""
    return genetics.population_fst(exports.export_rows(*_herring_inputs(spark, source_dir), HERRING_MATRIX))


def salmon_control_error_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Genotyping error of every run of the control fish."""
    return genetics.control_error_rates(read_table(spark, source_dir, "salmon_calls"), CONTROL_FISH)


def herring_genotyping_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored herring without a genotype, and the specimens that could be typed."""
    wide, specimens = (read_table(spark, source_dir, t) for t in ("herring_wide", "herring_storage"))
    return genetics.genotyping_backlog(*_herring_inputs(spark, source_dir), wide, specimens, ["area", "oName", "pop"])


def herring_stock_assignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """The spawning stock that each feeding herring most likely belongs to."""
    return genetics.stock_assignment(*_herring_inputs(spark, source_dir))


def herring_assignment_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many spawning herring of each stock are assigned to it, and to which others the rest go."""
    return genetics.assignment_accuracy(*_herring_inputs(spark, source_dir))


def herring_stock_composition(spark: SparkSession, source_dir: str) -> DataFrame:
    """The share of every spawning stock in each feeding catch."""
    return mixed_stocks.stock_composition(*_herring_inputs(spark, source_dir))


def herring_fish_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """All that is stored about each herring, in one row."""
    tables = ["herring_calls", "herring_species", "herring_samples", "herring_catch"]
    return genetics.fish_records(*_stored_all(spark, tables, source_dir), read_table(spark, source_dir, "herring_storage"))


def salmon_marker_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well each salmon probeset works in each river."""
    return population.marker_quality(exports.exported_rows(*_salmon_inputs(spark, source_dir), SALMON_MATRIX))


def salmon_relatives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of salmon that are close relatives, or one fish under two ids."""
    return population.relatives(exports.exported_rows(*_salmon_inputs(spark, source_dir), SALMON_MATRIX))


def salmon_unlinked_probesets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which salmon probesets to keep so that none repeats a neighbour's information."""
    calls, samples, places = _stored_all(spark, ["salmon_calls", "salmon_samples", "salmon_positions"], source_dir)
    return linkage.unlinked_probesets(exports.exported_rows(calls, samples, SALMON_MATRIX), places)


def salmon_population_axes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every salmon's place on the ten main axes of genetic variation."""
    return axes.population_axes(exports.exported_rows(*_salmon_inputs(spark, source_dir), SALMON_MATRIX))
