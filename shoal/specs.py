"""Declared tables of the herring and salmon genotype datasets.

Each dataset is a set of keyed tables. A table declares its columns and types in
source order and spelling, its primary key, alternate (unique) keys, not-null
columns and references to parent tables. Delivered inputs say which table of
field files feeds which declared table.

Spark's Parquet tables enforce none of these constraints, so the load jobs and
audits of this package check them as DataFrame jobs.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Column:
    name: str
    type: str  # STRING, BIGINT, DOUBLE, BOOLEAN, DATE, TIMESTAMP_NTZ
    nullable: bool = True


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    primary_key: tuple[str, ...]
    unique: tuple[tuple[str, ...], ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    max_lengths: tuple[tuple[str, int], ...] = ()

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{c.name} {c.type}" for c in self.columns)

    def type_of(self, name: str) -> str:
        return next(c.type for c in self.columns if c.name == name)

    @property
    def keys(self) -> tuple[tuple[str, ...], ...]:
        """Primary key first, then the alternate keys."""
        return (self.primary_key, *self.unique)

    @property
    def not_null(self) -> list[str]:
        return [c.name for c in self.columns if not c.nullable]

    @property
    def typed_columns(self) -> list[str]:
        return [c.name for c in self.columns if c.type != "STRING"]


@dataclass(frozen=True)
class DatasetSpec:
    name: str
    tables: tuple[TableSpec, ...]
    # (delivered input table, declared target table), in load order
    deliveries: tuple[tuple[str, str], ...] = field(default=())
    encoding: str = "utf-8"  # of its delivered files

    def table(self, name: str) -> TableSpec:
        """The declared table; the name must match exactly, letter case included."""
        for t in self.tables:
            if t.name == name:
                return t
        raise KeyError(f"{self.name} declares no table named {name!r}")

    @property
    def table_names(self) -> list[str]:
        return [t.name for t in self.tables]

    def delivered_input(self, target: str) -> str | None:
        return next((src for src, dst in self.deliveries if dst == target), None)

    def target_of(self, delivered: str) -> str:
        return next(dst for src, dst in self.deliveries if src == delivered)


def _cols(ddl: str, not_null: tuple[str, ...] = ()) -> tuple[Column, ...]:
    out = []
    for part in ddl.split(","):
        name, typ = part.split()
        out.append(Column(name, typ, name not in not_null))
    return tuple(out)


HERRING = DatasetSpec(
    name="herring",
    tables=(
        TableSpec(
            "Samples",
            _cols("Sample_id STRING, Short_sid STRING, Species_id_code BIGINT, Pop_name STRING, Maturity STRING"),
            primary_key=("Sample_id",),
            unique=(("Short_sid",),),
            foreign_keys=(
                ForeignKey("Species_id_code", "Species_id_codes", "Species_id_code"),
                ForeignKey("Sample_id", "Hafro_samples_info", "Sample_id"),
                ForeignKey("Sample_id", "Storage_info", "Sample_id"),
            ),
            max_lengths=(("Short_sid", 12),),
        ),
        TableSpec(
            "Genotypes",
            _cols("Sample_id STRING, Marker_id STRING, Gt STRING"),
            primary_key=("Sample_id", "Marker_id"),
            foreign_keys=(
                ForeignKey("Sample_id", "Samples", "Sample_id"),
                ForeignKey("Marker_id", "Genetic_markers", "Marker_id"),
            ),
        ),
        TableSpec(
            "Storage_info",
            _cols("Sample_id STRING, Box STRING, Plate_id STRING, Well STRING, Sample_type STRING, Specimen_id BIGINT"),
            primary_key=("Specimen_id",),
        ),
        TableSpec(
            "Genetic_markers",
            _cols(
                "Marker_id STRING, Short_mid STRING, Possible_genotypes STRING, Marker_type STRING, "
                "Probe_sequence STRING, Marker_info STRING"
            ),
            primary_key=("Marker_id",),
            unique=(("Short_mid",),),
        ),
        TableSpec(
            "Species_id_codes",
            _cols("Species_id_code BIGINT, Species_latin STRING, Species_english STRING, Species_icelandic STRING"),
            primary_key=("Species_id_code",),
        ),
        TableSpec(
            "Hafro_samples_info",
            _cols(
                "Sample_id STRING, Date_time_collect TIMESTAMP_NTZ, Year_sampled BIGINT, Latitute DOUBLE, "
                "Longitute DOUBLE, Cruise_id STRING, Station STRING, Age BIGINT, Weight DOUBLE, Maturity BIGINT, "
                "Length BIGINT, Sex BIGINT, Ship_id BIGINT, Location STRING, Sample_type STRING"
            ),
            primary_key=("Sample_id",),
        ),
    ),
    deliveries=(
        ("herring_calls", "Genotypes"),
        ("herring_species", "Species_id_codes"),
        ("herring_samples", "Samples"),
        ("herring_catch", "Hafro_samples_info"),
    ),
    encoding="latin-1",
)

SALMON = DatasetSpec(
    name="salmon",
    tables=(
        TableSpec(
            "Samples",
            _cols(
                "Sample_ID STRING, Short_ID STRING, Species STRING, River STRING, Hybrid BOOLEAN, "
                "Date_collected DATE, Latitude DOUBLE, Longitude DOUBLE"
            ),
            primary_key=("Sample_ID",),
            unique=(("Short_ID",),),
            foreign_keys=(ForeignKey("River", "Rivers", "River_short"),),
            max_lengths=(("Short_ID", 12),),
        ),
        TableSpec(
            "Genotypes",
            _cols("Sample_ID STRING, Probeset_ID STRING, Genotype BIGINT", not_null=("Genotype",)),
            primary_key=("Sample_ID", "Probeset_ID"),
            foreign_keys=(
                ForeignKey("Sample_ID", "Samples", "Sample_ID"),
                ForeignKey("Probeset_ID", "SNP_annotations", "Probeset_ID"),
            ),
        ),
        TableSpec(
            "SNP_annotations",
            _cols(
                "Probeset_ID STRING, Affymetrix_ID STRING, Flank_sequence STRING, Allele_A STRING, "
                "Allele_B STRING, Custom_ID STRING, Info STRING"
            ),
            primary_key=("Probeset_ID",),
            foreign_keys=(ForeignKey("Probeset_ID", "SNP_position", "Probeset_ID"),),
            max_lengths=(("Allele_A", 1), ("Allele_B", 1)),
        ),
        TableSpec(
            "SNP_position",
            _cols("Probeset_ID STRING, Chromosome STRING, Position BIGINT"),
            primary_key=("Probeset_ID",),
        ),
        TableSpec(
            "Rivers",
            _cols(
                "River_short STRING, River_full_name STRING, Country STRING, Region STRING, "
                "Longitude DOUBLE, Latitude DOUBLE"
            ),
            primary_key=("River_short",),
            unique=(("River_full_name",),),
        ),
    ),
    deliveries=(
        ("salmon_rivers", "Rivers"),
        ("salmon_positions", "SNP_position"),
        ("salmon_calls", "Genotypes"),
        ("salmon_samples", "Samples"),
    ),
)

DATASETS = {"herring": HERRING, "salmon": SALMON}

# Delivery bookkeeping columns carried by every delivered field-file table.
FILE_NAME, LINE_NO, RECEIVED_AT = "file_name", "line_no", "received_at"
