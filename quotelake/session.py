"""Session settings the jobs rely on, and where jobs keep the files they write."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "quotelake.work.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings whose defaults would change results.

    * UTC session time zone: feed times are parsed with their own offset and
      stored as UTC wall-clock ``timestamp_ntz``.
    * ANSI mode: bad numeric text and integer overflow raise instead of
      silently becoming null.
    * Adaptive execution with skew-join splitting, so a hot key (the flagship
      asset, a long-unchanged rate) does not end up in one oversized task.

    * Generated methods of up to 8,000 bytes: the JVM never compiles longer
      ones, so rows would pass through interpreted code. Spark then compiles
      the expressions in parts instead.

    It also makes sure a checkpoint folder is known (see :func:`checkpoint_dir`).
    """
    conf = spark.conf
    conf.set("spark.sql.session.timeZone", "UTC")
    conf.set("spark.sql.ansi.enabled", "true")
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    conf.set("spark.sql.codegen.hugeMethodLimit", "8000")
    checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder the session names (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``).

    Only where none is set is one chosen here: in local mode a fresh folder
    under the system temporary folder (there is only one machine); on a
    cluster a ``_quotelake_checkpoints`` folder inside the SQL warehouse
    folder. Where that is on a machine's own disk, as it is by default, other
    machines could not read it, and this raises an error instead.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if not path:
            if sc.master.startswith("local"):
                import tempfile

                path = tempfile.mkdtemp(prefix="quotelake-checkpoints-")
            else:
                path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_quotelake_checkpoints"
                if path.startswith("file:"):
                    raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        sc.setCheckpointDir(path)
        path = sc.getCheckpointDir() or path
    return path.rstrip("/")


def work_dir(spark: SparkSession) -> str:
    """Root folder for tables and stream checkpoints written by the jobs.

    ``quotelake.work.dir`` wins when set; otherwise a ``quotelake`` folder
    beside the cluster's checkpoint folder is used, which is shared storage.
    """
    path = spark.conf.get(WORK_DIR_CONF, None)
    if path:
        return path.rstrip("/")
    return checkpoint_dir(spark) + "/quotelake"


def new_job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work dir for one job invocation."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
