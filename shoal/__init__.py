"""shoal: Spark jobs for herring and salmon genotype data.

Delivered lab and field files are checked and loaded into keyed Parquet tables
whole-file-or-nothing, audited for key, type, length and reference faults, and
exported as sample-by-marker matrices.
"""
