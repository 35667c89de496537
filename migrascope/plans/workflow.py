"""Jobs over what workflow runs left in their output folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from migrascope.operators import bundle, routing
from migrascope.sources import load, scratch_dir


def output_naming(spark: SparkSession, base: str) -> DataFrame:
    """Stored name of every output that a workflow run left: its input's base name with ``.error`` or ``.zip``."""
    left = load(spark, base, "workflow_outputs").where(F.col("content").isNotNull())
    return left.select("output_id", routing.stored_output_name(F.col("input_path"), F.col("name")).alias("stored"))


def workflow_job_results(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Success, stored name and result line of every workflow run.

    A run fails when it left nothing, an ``.error`` file or a zip with an entry ``FAILURE``; a damaged zip
    alone is no failure.  Writes each output under its stored name to ``outputs`` and the result lines as
    text to ``result_log``.
    """
    runs = load(spark, base, "workflow_outputs").select("output_id", "input_path", "name", "content")
    name, left = F.lower("name"), F.col("content").isNotNull()
    # Only the bytes of zips are handed to the function that opens them.
    entries = bundle.zip_entry_names(F.when(name.contains("zip"), F.col("content")))
    marked = F.coalesce(F.array_contains(entries, "FAILURE"), F.lit(False))
    judged = runs.select(
        "output_id", (left & ~F.coalesce(name.endswith(".error"), F.lit(False)) & ~marked).alias("success"),
        F.when(left, routing.stored_output_name(F.col("input_path"), F.col("name"))).alias("stored"), "content",
    )
    target = out_dir or scratch_dir(spark, "workflow_job_results")
    judged.write.mode("overwrite").parquet(f"{target}/outputs")
    key = F.coalesce(F.concat("stored", F.lit(", ")), F.lit(""))
    line = F.concat(key, F.lit("\tSUCCESS:"), F.col("success").cast("string"), F.lit(", "))
    results = spark.read.parquet(f"{target}/outputs").select("output_id", "success", "stored", line.alias("log_line"))
    results.select("log_line").write.mode("overwrite").text(f"{target}/result_log")
    return results


def bundle_verify(spark: SparkSession, base: str) -> DataFrame:
    """Every file that a bundle lists or holds, with its listed and actual MD5 and whether its CRC32 is right."""
    outputs = load(spark, base, "workflow_outputs").where(F.col("content").isNotNull())
    bundles = outputs.where(~F.coalesce(F.lower("name").endswith(".error"), F.lit(False)))
    return bundle.verify_zips(bundles.select("output_id", F.col("content").alias("zip")))


# Reference SQL (DuckDB dialect, tables registered as views under their names) stating what the job
# above returns; the test suite compares the job with its statement.

OUTPUT_NAMING_SQL = """
select output_id,
       string_split(input_path, '/')[-1] || case when ends_with(name, '.error') then '.error' else '.zip' end as stored
from workflow_outputs where content is not null
"""
