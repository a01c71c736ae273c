"""Wide panels: thousands of markers export without Python in the plan."""

import time

from pyspark.sql import functions as F

from shoal.plans import exports
from shoal.plans.exports import SALMON_MATRIX


def test_wide_panel_export_is_jvm_only_and_quick(spark):
    # made-up panel: 200 samples x 3,000 probesets, one cell in seven missing
    ids = spark.range(0, 200 * 3000).select(
        F.format_string("SA%05d", (F.col("id") / 3000).cast("int")).alias("Sample_ID"),
        F.format_string("AX-%06d", F.col("id") % 3000).alias("Probeset_ID"),
        (F.col("id") % 3 - 1).alias("Genotype"),
    )
    calls = ids.where(F.xxhash64("Sample_ID", "Probeset_ID") % 7 != 0)
    samples = calls.select("Sample_ID").distinct().select(
        "Sample_ID", F.lower("Sample_ID").alias("Short_ID"), F.lit("ELL").alias("River")
    )
    start = time.time()
    lines = exports.matrix_lines(calls, samples, SALMON_MATRIX)
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    rows = lines.orderBy("position").collect()
    assert len(rows) == 201
    assert all(r["line"].count(";") == 3002 for r in rows)
    assert time.time() - start < 300
