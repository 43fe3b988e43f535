"""Intermediate tables on the storage that all executors share."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.session import new_job_dir

#: Removes a query's shuffle files when it ends. Once a result is written, nothing reads them again.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: For rows of up to several MB: Spark decodes a row group's rows together, so groups stay small.
LARGE_ROWS = {"parquet.block.size": 8 << 20, "parquet.page.size.row.check.min": 1}


def stored(df: DataFrame, name: str, **options: int | str) -> DataFrame:
    """Write ``df`` as Parquet beside the session's checkpoints and read it back.

    This cuts the lineage, so a lost executor costs only the running stage.
    """
    return _written(df, new_job_dir(df.sparkSession, name), options)


def _written(df: DataFrame, path: str, options: dict[str, int | str]) -> DataFrame:
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.options(**options).parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """A function like :func:`stored` whose tables are removed when the block ends."""
    paths = []

    def keep(df: DataFrame, name: str, **options: int | str) -> DataFrame:
        paths.append(new_job_dir(spark, name))
        return _written(df, paths[-1], options)

    try:
        yield keep
    finally:
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, paths):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def text_buckets(df: DataFrame, column: str, each: int = 128 << 20) -> int:
    """How many groups to deal a table's texts to, so that none grows with the table: one for ``each`` bytes.

    There are at least as many as shuffle partitions.
    """
    size = df.agg(F.sum(F.octet_length(column).cast("long"))).first()[0] or 0
    return max(shuffle_partitions(df), -(-size // each))
