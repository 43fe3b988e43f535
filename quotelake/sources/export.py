"""Exporting facts to an external SQL database over JDBC."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

# Environment variables naming the target database and table.
ENV_URL = "QUOTELAKE_JDBC_URL"
ENV_TABLE = "QUOTELAKE_JDBC_TABLE"
ENV_USER = "QUOTELAKE_JDBC_USER"
ENV_PASSWORD = "QUOTELAKE_JDBC_PASSWORD"
ENV_DRIVER = "QUOTELAKE_JDBC_DRIVER"


def jdbc_settings(env=None) -> dict:
    """Connection settings from the environment: url, table and properties."""
    env = os.environ if env is None else env
    url, table = env.get(ENV_URL), env.get(ENV_TABLE, "fact_quote")
    if not url:
        raise RuntimeError(f"set {ENV_URL} to the JDBC URL of the target database")
    props = {k: env[v] for k, v in (("user", ENV_USER), ("password", ENV_PASSWORD), ("driver", ENV_DRIVER)) if env.get(v)}
    return {"url": url, "table": table, "properties": props}


def _execute(spark, url: str, props: dict, sql: str, params: list[str]) -> None:
    """Run one statement on the database from the driver (for the run delete)."""
    jvm = spark.sparkContext._jvm
    jp = jvm.java.util.Properties()
    for k, v in props.items():
        if k != "driver":
            jp.setProperty(k, v)
    if props.get("driver"):
        jvm.java.lang.Class.forName(props["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(url, jp)
    try:
        st = conn.prepareStatement(sql)
        for i, p in enumerate(params, start=1):
            st.setString(i, p)
        st.executeUpdate()
    finally:
        conn.close()


def _table_exists(spark, url: str, props: dict, table: str) -> bool:
    jvm = spark.sparkContext._jvm
    jp = jvm.java.util.Properties()
    for k, v in props.items():
        if k != "driver":
            jp.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, jp)
    try:
        md = conn.getMetaData()
        for name in (table, table.upper(), table.lower()):
            rs = md.getTables(None, None, name, None)
            if rs.next():
                return True
        return False
    finally:
        conn.close()


def export_facts_jdbc(facts: DataFrame, settings: dict | None = None, batch_size: int = 10000) -> None:
    """Append quote fact rows to the external table; re-exporting a run
    replaces that run's rows instead of doubling them.

    The rows of the exported runs are deleted first (one statement per run,
    run from the driver), then the facts are appended in parallel from the
    executors with JDBC batches of ``batch_size`` rows.
    """
    spark = facts.sparkSession
    s = settings or jdbc_settings()
    url, table, props = s["url"], s["table"], dict(s["properties"])
    if _table_exists(spark, url, props, table):
        for r in facts.select("run_id").distinct().toLocalIterator():
            _execute(spark, url, props, f"DELETE FROM {table} WHERE run_id = ?", [r["run_id"]])
    (
        facts.write.mode("append")
        .option("batchsize", batch_size)
        .jdbc(url, table, properties=props)
    )


def read_facts_jdbc(spark, settings: dict | None = None) -> DataFrame:
    s = settings or jdbc_settings()
    return spark.read.jdbc(s["url"], s["table"], properties=dict(s["properties"]))
