"""Fidelity measurements: PSNR and SSIM sidecars, threshold gates and PSNR from pixel grids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from migrascope.functions import java_double, java_double_matches
from migrascope.functions.xml import with_xpath_fields, without_external_dtd, xml_well_formed

PSNR_SUFFIX = ".psnr"
SSIM_SUFFIX = ".siftcomp.xml"
# Gate limits of the native job (PSNR in dB, SSIM) and the stricter PSNR limit of the workflow form.
PSNR_LIMIT = 48.0
SSIM_LIMIT = 0.9
STRICT_PSNR_LIMIT = 50.0


def psnr_values(sidecars: DataFrame) -> DataFrame:
    """``.psnr`` sidecars: first line read as a Java double; other text gives 0.0, null text null."""
    first = F.substring_index(F.col("text"), "\n", 1)
    return sidecars.where(F.col("name").endswith(PSNR_SUFFIX)).select(
        "sidecar_id", "hash",
        java_double(first, unreadable=0.0).alias("psnr"),
        F.coalesce(java_double_matches(first), F.lit(False)).alias("parsed"),
    )


def ssim_values(sidecars: DataFrame) -> DataFrame:
    """``.siftcomp.xml`` sidecars: ``/comparison/task/ssim`` as a number, null when unreadable or absent."""
    df = sidecars.where(F.col("name").endswith(SSIM_SUFFIX)).withColumn("text", without_external_dtd(F.col("text")))
    df = df.withColumn("_ok", F.coalesce(xml_well_formed(F.col("text")), F.lit(False)))
    df = with_xpath_fields(df, F.col("_ok"), "text", ["boolean(/comparison/task/ssim)", "/comparison/task/ssim"], "_v")
    v = F.col("_v")
    return df.select("sidecar_id", "hash", F.when(v[0] == "true", v[1].try_cast("double")).alias("ssim"))


def first_per_hash(values: DataFrame, value: str) -> DataFrame:
    """Value of the sidecar with the smallest id per hash (a partial aggregate, no full sort)."""
    return values.groupBy("hash").agg(F.min(F.struct("sidecar_id", value)).alias("_m")).select(
        "hash", F.col(f"_m.{value}").alias(value), F.lit(True).alias(f"has_{value}")
    )


def above(value: Column, limit: float) -> Column:
    """Strictly above ``limit``; null and NaN fail (Spark orders NaN above every number)."""
    return F.coalesce((value > F.lit(limit)) & ~F.isnan(value), F.lit(False))


def gate(sidecars: DataFrame, psnr_limit: float = PSNR_LIMIT, ssim_limit: float = SSIM_LIMIT) -> DataFrame:
    """Per hash with a PSNR or SSIM sidecar: first values and their strict gates.

    ``has_psnr`` and ``has_ssim`` tell whether the hash has a sidecar of that kind at all.
    """
    psnr = first_per_hash(psnr_values(sidecars), "psnr")
    ssim = first_per_hash(ssim_values(sidecars), "ssim")
    return psnr.join(ssim, "hash", "full_outer").select(
        "hash", "psnr", above(F.col("psnr"), psnr_limit).alias("psnr_ok"),
        "ssim", above(F.col("ssim"), ssim_limit).alias("ssim_ok"),
        F.coalesce("has_psnr", F.lit(False)).alias("has_psnr"),
        F.coalesce("has_ssim", F.lit(False)).alias("has_ssim"),
    )


def raster_psnr(rasters: DataFrame) -> DataFrame:
    """PSNR between each hash's original and derived pixel grids (smallest raster_id of each role).

    Both grids of a hash meet in one aggregation row (one shuffle of the grids), then the squared
    differences are summed by array functions inside the row; no pixel-level shuffle.
    """
    def pick(role: str) -> Column:
        is_role = F.col("role") == role
        return F.min_by(
            F.when(is_role, F.struct("pixels", "max_value")), F.when(is_role, F.col("raster_id"))
        )

    pairs = rasters.groupBy("hash").agg(
        pick("original").alias("o"), pick("derived").alias("d"),
        F.count(F.when(F.col("role") == "original", 1)).alias("_no"),
        F.count(F.when(F.col("role") == "derived", 1)).alias("_nd"),
    ).where((F.col("_no") > 0) & (F.col("_nd") > 0))
    a, b = F.col("o.pixels"), F.col("d.pixels")
    n = F.size(a)
    comparable = a.isNotNull() & b.isNotNull() & (F.size(a) == F.size(b)) & (n > 0)
    sq = F.aggregate(
        F.zip_with(a, b, lambda x, y: (x.cast("double") - y.cast("double")) * (x.cast("double") - y.cast("double"))),
        F.lit(0.0), lambda acc, v: acc + v,
    )
    # The squared error is computed in its own projection: the PSNR reads it twice, and an expression
    # with lambdas is not shared between uses, so inlining it would walk the pixels three times.
    errors = pairs.select(
        "hash", F.col("o.max_value").cast("double").alias("_peak"),
        F.when(comparable, n).cast("int").alias("n"), F.when(comparable, sq / n).alias("mse"),
        comparable.alias("comparable"),
    )
    mse, peak = F.col("mse"), F.col("_peak")
    psnr = F.when(mse == 0, F.lit(float("inf"))).otherwise(10 * F.log10(peak * peak / mse))
    return errors.select("hash", "n", "mse", F.when(F.col("comparable"), psnr).alias("psnr"), "comparable")
