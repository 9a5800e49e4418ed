"""How far each monthly file's values have moved from all earlier files.

Every file leaves a small summary per column: exact counts of present and missing
values, and a quantile sketch.  Sketches merge, so a new file is compared with all
earlier ones through their summaries, without reading their trips again.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.schemas import AMOUNT_COLUMNS

COLUMNS = ["passenger_count", "trip_distance", *AMOUNT_COLUMNS]
#: A sketch of this size knows a value's rank to about 0.003, and quantiles 1/500 apart miss 0.002.
SKETCH_SIZE, POINTS = 1000, 500


def file_summaries(raw: DataFrame) -> DataFrame:
    """filename, column_name, file_values, file_missing and sketch.  NaN counts as missing."""
    present = {c: F.when(~F.isnan(c), F.col(c)) for c in COLUMNS}
    wide = raw.groupBy("filename").agg(F.count("*").alias("trips"), *(F.count(v).alias(f"{c}_values") for c, v in present.items()),
                                       *(F.kll_sketch_agg_double(v, SKETCH_SIZE).alias(f"{c}_sketch") for c, v in present.items()))
    return wide.select("filename", F.inline(F.array(*(F.struct(
        F.lit(c).alias("column_name"), F.col(f"{c}_values").alias("file_values"), (F.col("trips") - F.col(f"{c}_values")).alias("file_missing"),
        F.when(F.col(f"{c}_values") > 0, F.col(f"{c}_sketch")).alias("sketch")) for c in COLUMNS))))


def store_summaries(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    """Add or replace the summaries of the files in ``raw``; returns those of all files."""
    found = file_summaries(raw)
    (found.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("filename").parquet(path))
    return spark.read.schema(found.schema).parquet(path)


@F.pandas_udf(T.DoubleType())
def largest_gap(one: pd.Series, other: pd.Series) -> pd.Series:
    """The largest difference between two samples' shares of values up to any number (Kolmogorov-Smirnov).

    Each sample is given by its quantiles in order, null if it has none.
    """
    def gap(a: np.ndarray | None, b: np.ndarray | None) -> float | None:
        if a is None or b is None:
            return None
        at = np.concatenate([a, b])
        return float(np.abs(np.searchsorted(a, at, "right") - np.searchsorted(b, at, "right")).max() / POINTS)
    return pd.Series([gap(a, b) for a, b in zip(one, other)], dtype=object)


def drift_report(summaries: DataFrame) -> DataFrame:
    """Each file but the first against all files before it by name; distance is null if either side has no values."""
    earlier = Window.partitionBy("column_name").orderBy("filename").rowsBetween(Window.unboundedPreceding, -1)
    found = summaries.select(
        "filename", "column_name", "file_values", "file_missing", F.sum("file_values").over(earlier).alias("earlier_values"),
        F.sum("file_missing").over(earlier).alias("earlier_missing"), "sketch", F.kll_merge_agg_double("sketch").over(earlier).alias("before"))
    ranks = F.array(*(F.lit(i / POINTS) for i in range(1, POINTS + 1)))
    own, past = (F.when(F.col(values) > 0, F.kll_sketch_get_quantile_double(sketch, ranks))
                 for values, sketch in (("file_values", "sketch"), ("earlier_values", "before")))
    return found.filter(F.col("earlier_values").isNotNull()).withColumn("distance", largest_gap(own, past)).drop("sketch", "before")
