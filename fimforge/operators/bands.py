"""Middle-length bands per sampling strategy.

Each strategy's 5th and 95th percentile of middle length (code points) defines a band;
lengths outside it are masked (kept rows, null length) or the rows dropped. Exact bands use
``percentile``, which keeps one count per distinct length and so stays small for integer
lengths; the approximate variant uses ``percentile_approx`` for very large inputs. Bands
have one row per strategy and are broadcast to the examples: a shuffle would send each strategy to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOW_Q, HIGH_Q = 0.05, 0.95


def with_middle_length(examples: DataFrame) -> DataFrame:
    return examples.withColumn("middle_length", F.length("middle").cast("int"))


GRID = 1000


def quantile_grid(col: Column, accuracy: int) -> Column:
    """A quantile sketch read at ``GRID + 1`` evenly spaced percentages."""
    return F.percentile_approx(col, [i / GRID for i in range(GRID + 1)], accuracy)


def interpolated_quantile(grid: Column, n: Column, q: float) -> Column:
    """Linear interpolation between the two ranks around (n - 1) * q, each read from a sketch
    queried at ``GRID + 1`` evenly spaced percentages (the middle of a rank's share)."""
    h = (n - 1).cast("double") * F.lit(q)
    lo, hi = F.floor(h), F.ceil(h)

    def at(rank: Column) -> Column:
        idx = F.least(F.lit(GRID), F.greatest(F.lit(0), F.round((rank + 0.5) / n * GRID))).cast("int")
        return F.element_at(grid, idx + 1).cast("double")

    return at(lo) + (h - lo) * (at(hi) - at(lo))


def middle_length_bands(examples: DataFrame, approx_accuracy: int | None = None) -> DataFrame:
    """Exact bands by default; with ``approx_accuracy``, bands from a quantile sketch, exact
    for small groups and within a hundredth of rank for large ones."""
    lengths = with_middle_length(examples).filter(
        F.col("strategy").isNotNull() & F.col("middle_length").isNotNull())
    if approx_accuracy is None:
        q = F.percentile(F.col("middle_length"), [LOW_Q, HIGH_Q])
        return lengths.groupBy("strategy").agg(F.count(F.lit(1)).alias("n_lengths"), q.alias("q")).select(
            "strategy", "n_lengths", F.col("q")[0].cast("double").alias("p5"),
            F.col("q")[1].cast("double").alias("p95"))
    grid = quantile_grid(F.col("middle_length"), approx_accuracy)
    agg = lengths.groupBy("strategy").agg(F.count(F.lit(1)).alias("n_lengths"), grid.alias("grid"))
    return agg.select("strategy", "n_lengths", interpolated_quantile(F.col("grid"), F.col("n_lengths"), LOW_Q).alias("p5"),
                      interpolated_quantile(F.col("grid"), F.col("n_lengths"), HIGH_Q).alias("p95"))


def mask_middle_length_outliers(examples: DataFrame, bands: DataFrame | None = None) -> DataFrame:
    """Every row kept; ``masked_length`` is null outside [p5, p95] of its strategy."""
    bands = middle_length_bands(examples) if bands is None else bands
    withlen = with_middle_length(examples)
    joined = withlen.join(F.broadcast(bands.select("strategy", "p5", "p95")), "strategy", "left")
    inside = (F.col("middle_length") >= F.col("p5")) & (F.col("middle_length") <= F.col("p95"))
    return joined.withColumn("masked_length", F.when(inside, F.col("middle_length")))


def drop_middle_length_outliers(examples: DataFrame) -> DataFrame:
    return mask_middle_length_outliers(examples).filter(F.col("masked_length").isNotNull())
