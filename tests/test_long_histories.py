"""Jobs over long histories: few chunks, few files."""

from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.plans.collector_jobs import changed_facts, chunk_unit, fact_states
from quotelake.plans.warehouse import Warehouse
from quotelake.session import configure, new_job_dir


def _runs(spark, days: int, each: int = 1):
    at = F.timestamp_seconds(F.lit(1735689600) + F.col("id") * (86400 // each)).cast("timestamp_ntz")
    return spark.range(days * each).select(F.concat(F.lit("run "), "id").alias("run_id"), at.alias("logical_date"))


def test_longer_histories_are_cut_into_longer_chunks(spark):
    configure(spark)
    assert [chunk_unit(_runs(spark, days)) for days in (30, 150, 300, 1800)] == ["week", "month", "quarter", "year"]


def test_each_partition_gets_one_file_and_reruns_replace_only_their_runs(spark):
    configure(spark)
    runs = _runs(spark, 3, each=40)
    wh = Warehouse(spark, new_job_dir(spark, "files"), runs)
    empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.FACT_RATE.fields if f.name not in ("run_id", "exchange_rate")]
    rates = lambda some, value: some.repartition(8).select("run_id", F.lit(value).cast(schemas.RATE).alias("exchange_rate"), *empty)
    stored = lambda: {r["run_id"]: float(r["exchange_rate"]) for r in wh.read("fact_rate").collect()}

    wh.write_runs("fact_rate", rates(runs, 1), runs.select("run_id"))
    assert len(wh.read("fact_rate").inputFiles()) == 3 * 4
    assert stored() == {f"run {i}": 1.0 for i in range(120)}

    # The first ten runs come again, and the first five of them write nothing now.
    again = runs.where("cast(substr(run_id, 5) as int) < 10")
    wh.write_runs("fact_rate", rates(again.where("cast(substr(run_id, 5) as int) >= 5"), 2), again.select("run_id"))
    assert stored() == {f"run {i}": 2.0 if i < 10 else 1.0 for i in range(5, 120)}

    # A whole day comes again without rows.
    wh.write_runs("fact_rate", rates(runs.limit(0), 3), runs.where("logical_date < '2025-01-02'").select("run_id"))
    assert stored() == {f"run {i}": 1.0 for i in range(40, 120)}


def test_changed_facts_are_found_by_few_columns(spark):
    configure(spark)
    # Made-up facts: one stays, one differs by a microsecond, one in which column is null, one goes and one comes.
    def facts(rows):
        given = spark.createDataFrame(rows, "id string, ath_date string, total_supply long, max_supply long")
        return fact_states(given.select(*[(F.col(f.name) if f.name in given.columns else F.lit("1")).cast(f.dataType).alias(f.name) for f in schemas.FACT_QUOTE.fields if f.dataType.typeName() != "timestamp_ntz" or f.name == "ath_date"]))

    at = "2025-01-01 00:00:00.00000"
    before = facts([("same", at + "1", 1, None), ("time", at + "1", 1, 1), ("null", at, 7, None), ("gone", at, 1, 1)])
    after = facts([("same", at + "1", 1, None), ("time", at + "2", 1, 1), ("null", at, None, 7), ("new", at, 1, 1)])
    assert len(before.columns) == 6
    assert {r["id"]: r["action"] for r in changed_facts(before, after).collect()} == {"time": "corrected", "null": "corrected", "gone": "removed", "new": "added"}


def test_all_tasks_share_the_partitions_of_small_tables(spark):
    configure(spark)
    runs = _runs(spark, 60)
    wh = Warehouse(spark, new_job_dir(spark, "tasks"), runs)
    wh.write_runs("fact_rate", runs.select("run_id", *[F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.FACT_RATE.fields if f.name != "run_id"]))
    files = wh.read("fact_rate").inputFiles()
    # A file's name starts with the number of the task that wrote it.
    assert len(files) == 60 and len({f.rsplit("/", 1)[1].split("-")[1] for f in files}) > 1
