"""The warehouse: six Parquet tables in one folder.

Staging and the three fact tables are partitioned by ``run_date``, the UTC
day of the run's logical date, and within a day by ``run_part``, a hash of
the run id into a fixed number of parts; ``run_id`` is a column. A day holds
hundreds to thousands of runs, so partitions stay few and files stay large,
while a run's output can still be replaced on its own: writing runs rewrites
just their (day, part) partitions, keeping the other runs there, with a
dynamic partition overwrite. Rerunning a run therefore never doubles it, and
the share of a day it rewrites is one part. Raise ``parts`` for large days.

The two dimensions are unpartitioned. New rows are appended through an anti
join; only an asset whose earliest run arrives late changes its row. A warehouse removes files only where it wrote them itself:
purging runs or dropping a table is refused for anything this object did not
create.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructField, StructType

from quotelake import schemas

PARTITION = "run_date"
PART = "run_part"
DEFAULT_PARTS = 4
#: Tables with a few short rows a run. Their time goes into making files, so all tasks share the partitions;
#: gathered by size, the partitions of years would be written by one task.
FEW_ROWS = {"fact_rate", "fact_tier"}


def _stored_schema(name: str) -> StructType:
    schema, part = schemas.WAREHOUSE[name]
    if part is None:
        return schema
    return StructType(schema.fields + [StructField(PARTITION, DateType()), StructField(PART, IntegerType())])


def run_partitions(runs: DataFrame, parts: int = DEFAULT_PARTS) -> DataFrame:
    """run_id -> (run_date, run_part): the partition that holds a run's rows."""
    return runs.withColumns(run_place("logical_date", parts)).select("run_id", PARTITION, PART)


def run_place(logical_date: str, parts: int) -> dict[str, F.Column]:
    """The partition columns of rows with ``run_id`` and their run's logical date."""
    return {PARTITION: F.to_date(logical_date), PART: F.pmod(F.xxhash64("run_id"), F.lit(parts)).cast("int")}


def clustered(rows: DataFrame, *keys: str) -> DataFrame:
    """Bring the rows of each partition together before they are written.

    Otherwise every task writes a file into every partition, and a long history
    ends up as many tiny files. Large partitions still get several.
    """
    return rows.hint("rebalance", *[F.col(k) for k in keys])


def replace_runs(spark: SparkSession, path: str, df: DataFrame, runs: DataFrame, parts: int = DEFAULT_PARTS) -> None:
    """Write ``df`` (with ``run_id``) into a Parquet table at ``path``
    partitioned like the warehouse tables, replacing the rows of the runs it
    holds and keeping every other run. ``runs`` maps run_id to logical_date.
    Only the (day, part) partitions of those runs are rewritten, with a
    dynamic partition overwrite. It exchanges their files when it commits, so
    it can still read the rows that stay."""
    keys = [PARTITION, PART]
    new = df.join(run_partitions(runs, parts), "run_id", "inner")
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    exists = bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))
    if exists:
        stored = spark.read.schema(new.schema).parquet(path)
        if not stored.isEmpty():
            new = new.checkpoint(eager=True)
            keep = stored.join(new.select(*keys).distinct(), keys, "left_semi").join(
                new.select("run_id").distinct(), "run_id", "left_anti"
            )
            new = keep.unionByName(new)
    clustered(new, *keys).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path)


class Warehouse:
    """Six tables under ``root`` (see ``schemas.WAREHOUSE``).

    ``runs`` (run_id, logical_date) maps each run to its partition day.
    """

    def __init__(self, spark: SparkSession, root: str, runs: DataFrame, parts: int = DEFAULT_PARTS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.runs = run_partitions(runs, parts)
        self.parts = parts
        self._made: set[str] = set()
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    # -- paths and file system -------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _fs_path(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self._conf)

    def exists(self, name: str) -> bool:
        p, fs = self._fs_path(self.path(name))
        return bool(fs.exists(p))

    def _part_dir(self, name: str, day, part: int) -> str:
        return f"{self.path(name)}/{PARTITION}={day.isoformat()}/{PART}={part}"

    def _remove(self, path: str) -> None:
        if not any(path == m or path.startswith(m + "/") for m in self._made):
            raise PermissionError(f"refusing to remove {path}: not written by this warehouse")
        p, fs = self._fs_path(path)
        if fs.exists(p):
            fs.delete(p, True)

    def adopt(self, other: "Warehouse") -> "Warehouse":
        """Take over the tables another warehouse object wrote in this job (for a restart)."""
        self._made |= other._made
        return self

    # -- tables --------------------------------------------------------------
    def create_tables(self) -> "Warehouse":
        """Create every table that does not exist yet, empty, with its declared
        columns and partitioning; existing tables are left as they are."""
        for name in schemas.WAREHOUSE:
            if not self.exists(name):
                self._write_empty(name)
        return self

    def _write_empty(self, name: str) -> None:
        _, part = schemas.WAREHOUSE[name]
        empty = self.spark.createDataFrame([], _stored_schema(name))
        w = empty.write.mode("overwrite")
        if part:
            w = w.partitionBy(PARTITION, PART)
        w.parquet(self.path(name))
        self._made.add(self.path(name))

    def _stored(self, name: str) -> DataFrame:
        return self.spark.read.schema(_stored_schema(name)).parquet(self.path(name))

    def read(self, name: str) -> DataFrame:
        """A table with its declared columns."""
        schema, _ = schemas.WAREHOUSE[name]
        return self._stored(name).select(*schema.fieldNames())

    def _overwrite_days(self, name: str, rows: DataFrame) -> None:
        rows = rows.select(*_stored_schema(name).fieldNames())
        if name in FEW_ROWS:
            rows = rows.repartition(self.spark.sparkContext.defaultParallelism, PARTITION, PART)
        else:
            rows = clustered(rows, PARTITION, PART)
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(PARTITION, PART)
            .parquet(self.path(name))
        )
        self._made.add(self.path(name))

    def write_runs(self, name: str, df: DataFrame, replaced: DataFrame | None = None) -> None:
        """Replace the runs present in ``df``; every other run stays as it was.

        Runs listed in ``replaced`` (a DataFrame with ``run_id``) lose their stored
        rows even if ``df`` holds no row of them, as when a rerun rejects a run.
        Where given, it lists every run that ``df`` may hold. A ``run_key`` in
        ``df`` saves looking up the day of each run.
        """
        schema, part = schemas.WAREHOUSE[name]
        assert part == "run_id"
        if "run_key" in df.columns:
            new = df.withColumns(run_place("run_key.logical_date", self.parts)).select(*_stored_schema(name).fieldNames())
        else:
            new = df.select(*schema.fieldNames()).join(self.runs, "run_id", "inner")
        if not self.exists(name):
            self._overwrite_days(name, new)
            return
        stored = self._stored(name)
        if stored.isEmpty():
            self._overwrite_days(name, new)
            return
        again = replaced is not None and not stored.join(replaced, "run_id", "left_semi").isEmpty()
        if again or replaced is None:
            new = new.checkpoint(eager=True)
        gone = (new if replaced is None else replaced).select("run_id").distinct()
        touched = self.runs.join(gone, "run_id", "left_semi").select(PARTITION, PART).distinct()
        keep = stored.join(touched, [PARTITION, PART], "left_semi").join(gone, "run_id", "left_anti")
        # The files of a partition are exchanged when the write commits, so it can still read them.
        self._overwrite_days(name, keep.unionByName(new))
        if again:
            self.purge_runs(name, replaced.join(new.select("run_id"), "run_id", "left_anti"))

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to an unpartitioned table (the dimensions)."""
        schema, _ = schemas.WAREHOUSE[name]
        df.select(*schema.fieldNames()).write.mode("append").parquet(self.path(name))
        self._made.add(self.path(name))

    def overwrite(self, name: str, df: DataFrame) -> None:
        """Replace the rows of an unpartitioned table by ``df``, which must not read it any more."""
        schema, _ = schemas.WAREHOUSE[name]
        df.select(*schema.fieldNames()).write.mode("overwrite").parquet(self.path(name))

    def purge_runs(self, name: str, run_ids: DataFrame) -> None:
        """Delete the rows of the runs in ``run_ids`` (a DataFrame with ``run_id``);
        other runs' rows are untouched. Purging an absent run, or twice, changes nothing."""
        stored = self._stored(name)
        gone = run_ids.select("run_id").distinct()
        hit = [tuple(r) for r in stored.join(gone, "run_id", "left_semi").select(PARTITION, PART).distinct().collect()]
        if not hit:
            return
        touched = self.spark.createDataFrame(hit, f"{PARTITION} date, {PART} int")
        others = stored.join(F.broadcast(touched), [PARTITION, PART], "left_semi").select("run_id", PARTITION, PART).join(gone, "run_id", "left_anti")
        kept = {tuple(r) for r in others.select(PARTITION, PART).distinct().collect()}
        if kept:
            mixed = self.spark.createDataFrame(list(kept), touched.schema)
            self._overwrite_days(name, stored.join(F.broadcast(mixed), [PARTITION, PART], "left_semi").join(gone, "run_id", "left_anti"))
        for day, part in hit:
            if (day, part) not in kept:
                self._remove(self._part_dir(name, day, part))

    def purge_run(self, name: str, run_id: str) -> None:
        self.purge_runs(name, self.spark.createDataFrame([(run_id,)], "run_id string"))

    def truncate(self, name: str) -> None:
        """Empty a table, keeping its columns."""
        self._remove(self.path(name))
        self._write_empty(name)

    def drop(self, name: str) -> None:
        if self.exists(name):
            self._remove(self.path(name))

    def row_counts(self) -> DataFrame:
        """table_name, exists, row_count (null when the table does not exist)."""
        rows = []
        for name in schemas.WAREHOUSE:
            if self.exists(name):
                rows.append((name, True, self._stored(name).count()))
            else:
                rows.append((name, False, None))
        return self.spark.createDataFrame(rows, "table_name string, exists boolean, row_count bigint")
