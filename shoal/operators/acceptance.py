"""Whole-file acceptance of delivered files in arrival order.

Files are judged in (received_at, file_name) order. A file is rejected whole
when one of its lines has a *type* or *not_null* fault, when two of its lines
share a primary or unique key value (*key_in_file*), or when one of its key
values was stored by a file accepted before it (*key_stored*). Otherwise every
line is stored. Keys with a null part never collide.

The last rule makes the outcome sequential: whether a file is accepted depends
on which earlier files were. The plan keeps it distributed and small:

1. A file's arrival order is the struct (received_at, file_name).
2. Keys held by one line only, nearly all of them, can never collide. All whose first
   part, such as a fish, has no repeated key drop out (``operators.repeats``). The
   remaining *interesting* lines are written once.
3. A (key, file) count over them gives in-file repeats and, per key, how many
   files hold it.
4. A key's *signature* is a hash of the set of files holding it. Acceptance
   depends on keys only through these sets, and a re-delivered file gives all
   its keys one signature, so the sequential part sees a handful of signatures
   instead of millions of keys. Files with in-file faults start rejected.
5. The signatures are resolved in rounds (``outrun``), each a few aggregates and
   joins: the earliest open file of all its signatures is accepted, and every other
   holder of one of them is rejected. The earliest open file is always decided, so
   the rounds end; there are half as many as files in the longest chain of resends.
6. Each signature's owner is its earliest accepted file; a line conflicts when
   its key's owner arrived before its own file.

Every aggregate over keys is combined map-side before its shuffle, and the
joins of lines to per-key results leave skewed keys to adaptive skew-join
splitting.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoal.operators.conform import NOT_NULL_FAULT, TYPE_FAULT
from shoal.operators.repeats import with_crowded_keys
from shoal.session import materialize

KEY = ["key_id", "key_a", "key_b"]
ORDER = "_order"

REASONS = ("type", "not_null", "key_in_file", "key_stored")


@dataclass
class Judgement:
    """Outcome of judging a set of delivered files.

    files: file_name, received_at, lines, accepted, reason
    line_faults: file_name, line_no, reason (one row per line and fault)
    conflicts: file_name, line_no, key_id, key_a, key_b, stored_file
    """

    files: DataFrame
    line_faults: DataFrame
    conflicts: DataFrame

    def accepted_files(self) -> DataFrame:
        return self.files.where("accepted").select("file_name")


def arrival_order():
    """A file's place in arrival order: (received_at, file_name), compared as a struct."""
    return F.struct(F.col("received_at").alias("received_at"), F.col("file_name").alias("file_name"))


def key_entries(conformed: DataFrame, keys: tuple[tuple[str, ...], ...]) -> DataFrame:
    """One row per line and non-null key value: file_name, line_no, received_at, key_id, key_a, key_b."""
    parts = []
    for i, cols in enumerate(keys):
        a = F.col(cols[0]).cast("string")
        # single-column keys carry '' as second part: never a real value, since '' reads as missing
        b = F.col(cols[1]).cast("string") if len(cols) > 1 else F.lit("")
        present = a.isNotNull() & (b.isNotNull() if len(cols) > 1 else F.lit(True))
        parts.append(
            conformed.where(present).select(
                "file_name", "line_no", "received_at", F.lit(i).alias("key_id"), a.alias("key_a"), b.alias("key_b")
            )
        )
    return reduce(DataFrame.unionByName, parts)


def outrun(claims: DataFrame) -> DataFrame:
    """Claimants of ``claims`` (``sig``, ``_order``) that an earlier one keeps from what they claim.

    In rising order, a claimant takes everything it claims, or nothing if any of it is taken
    already. Returns the ``_order`` of those that take nothing, each once. ``claims`` is read
    several times, so it should be a written table.
    """
    lost = [claims.select(ORDER).limit(0)]
    while not claims.isEmpty():
        first = claims.groupBy("sig").agg(F.min(ORDER).alias("_first"))
        takes = claims.join(first, "sig").groupBy(ORDER).agg(F.min(F.col(ORDER) == F.col("_first")).alias("_takes"))
        marked = claims.join(takes, ORDER)
        taken = marked.groupBy("sig").agg(F.max("_takes").alias("_taken"))
        decided = materialize(marked.join(taken, "sig"), "claims")
        lost.append(decided.where("_taken and not _takes").select(ORDER).distinct())
        claims = decided.where("not _taken").select("sig", ORDER).join(lost[-1], ORDER, "left_anti")
    return reduce(DataFrame.unionByName, lost)


def judge_files(
    conformed: DataFrame,
    keys: tuple[tuple[str, ...], ...],
    stored_keys: DataFrame | None = None,
) -> Judgement:
    """Judge every file of ``conformed`` (output of ``conform``) in arrival order.

    ``stored_keys`` (KEY) holds keys stored before all of these files, as when a
    batch is added to a filled table; no file is named for them.
    """
    if stored_keys is not None:
        stored_keys = materialize(stored_keys, "stored-keys")
    files = conformed.groupBy("file_name", "received_at").agg(
        F.count(F.lit(1)).alias("lines"),
        F.max(TYPE_FAULT).alias("_any_type"),
        F.max(NOT_NULL_FAULT).alias("_any_not_null"),
    )
    files = materialize(files, "files").withColumn(ORDER, arrival_order())
    entries = key_entries(conformed, keys).withColumn(ORDER, arrival_order()).drop("received_at")

    # every key on two or more lines is among these; all others never collide
    interesting = materialize(with_crowded_keys(entries, KEY[:2], KEY[2]), "interesting-lines")

    per_key_file = materialize(
        interesting.groupBy(*KEY, ORDER).agg(F.count(F.lit(1)).alias("_n")), "key-files"
    )
    repeats_in_file = per_key_file.where(F.col("_n") > 1).select(*KEY, ORDER)
    dup_files = repeats_in_file.select(ORDER).distinct().withColumn("_dup", F.lit(True))

    files = files.join(dup_files, ORDER, "left")
    in_file_fault = F.col("_any_type") | F.col("_any_not_null") | F.coalesce(F.col("_dup"), F.lit(False))
    faulty = files.where(in_file_fault).select(ORDER)
    if stored_keys is not None:
        # keys already in the table: a batch file holding one of them can never be stored
        blocked = entries.join(stored_keys, KEY, "left_semi").select(ORDER).distinct()
        faulty = faulty.unionByName(blocked).distinct()

    # A key's signature is a 128-bit hash of the set of files holding it, combined map-side:
    # no list of files is built, so the work grows with the (key, file) rows alone.
    digests = [F.bit_xor(F.xxhash64(F.lit(seed), ORDER)).alias(f"h{seed}") for seed in (1, 2)]
    holders = per_key_file.groupBy(*KEY).agg(F.count(F.lit(1)).alias("files"), *digests).where("files > 1")
    key_sig = materialize(holders.select(*KEY, F.struct("files", "h1", "h2").alias("sig")), "key-signatures")
    sig_pairs = key_sig.join(per_key_file.select(*KEY, ORDER), KEY).select("sig", ORDER).distinct()
    claims = materialize(sig_pairs.join(faulty, ORDER, "left_anti"), "signature-claims")
    sig_owner = claims.join(outrun(claims), ORDER, "left_anti").groupBy("sig").agg(F.min(ORDER).alias("_owner"))
    conflicts = (
        interesting.join(key_sig.join(sig_owner, "sig").select(*KEY, "_owner"), KEY)
        .where(F.col(ORDER) > F.col("_owner"))
        .select("file_name", "line_no", *KEY, F.col("_owner.file_name").alias("stored_file"))
    )
    if stored_keys is not None:
        conflicts = conflicts.unionByName(
            entries.join(stored_keys, KEY, "left_semi").select(
                "file_name", "line_no", *KEY, F.lit(None).cast("string").alias("stored_file")
            )
        )
    stored_conflict_files = conflicts.select("file_name").distinct().withColumn("_stored", F.lit(True))

    files = (
        files.join(stored_conflict_files, "file_name", "left")
        .withColumn(
            "reason",
            F.when(F.col("_any_type"), F.lit("type"))
            .when(F.col("_any_not_null"), F.lit("not_null"))
            .when(F.coalesce(F.col("_dup"), F.lit(False)), F.lit("key_in_file"))
            .when(F.coalesce(F.col("_stored"), F.lit(False)), F.lit("key_stored")),
        )
        .select("file_name", "received_at", "lines", F.col("reason").isNull().alias("accepted"), "reason")
    )

    key_in_file_lines = interesting.join(repeats_in_file, [*KEY, ORDER], "left_semi").select("file_name", "line_no")
    line_faults = reduce(
        DataFrame.unionByName,
        [
            conformed.where(TYPE_FAULT).select("file_name", "line_no", F.lit("type").alias("reason")),
            conformed.where(NOT_NULL_FAULT).select("file_name", "line_no", F.lit("not_null").alias("reason")),
            key_in_file_lines.select("file_name", "line_no", F.lit("key_in_file").alias("reason")).distinct(),
            conflicts.select("file_name", "line_no", F.lit("key_stored").alias("reason")).distinct(),
        ],
    )
    return Judgement(files=files, line_faults=line_faults, conflicts=conflicts)
