"""Writing and publishing relations.

Tables are written with Spark's Parquet writer to a path the caller names,
so the same code writes to a local folder, HDFS or an object store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(spark: SparkSession, df: DataFrame, path: str,
                partition_by: list[str] | None = None) -> DataFrame:
    """Write a relation once and read it back, cutting its lineage.

    Later jobs that reuse it read the stored files instead of recomputing
    the plan, and a lost executor recomputes from the files, not the inputs.
    """
    write_table(df, path, partition_by)
    # Reading under the written schema keeps partition values typed as
    # written instead of re-inferring them from folder names.
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def publish(spark: SparkSession, df: DataFrame, name: str, kind: str = "view",
            path: str | None = None) -> DataFrame:
    """Publish a relation under a name: a temporary view, or a stored table.

    ``kind='table'`` writes the rows to ``path`` and registers a view over
    the stored files; ``kind='view'`` registers the lazy plan itself.
    """
    if kind == "table":
        if path is None:
            raise ValueError("a table needs a path")
        df = materialize(spark, df, path)
    elif kind != "view":
        raise ValueError(f"unknown kind {kind!r}")
    df.createOrReplaceTempView(name)
    return df


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path``, or an empty one of ``schema`` when none exists yet."""
    from pyspark.errors import AnalysisException
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def replace_table(spark: SparkSession, df: DataFrame, path: str, scratch: str,
                  partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite the table at ``path`` with ``df``, which may read that same table.

    Spark refuses to overwrite a path it is reading, so the new rows go to a
    scratch copy first and the table is then rewritten from the copy.
    """
    staged = materialize(spark, df, scratch, partition_by)
    write_table(staged, path, partition_by)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
