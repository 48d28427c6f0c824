"""Plan shape: no Python evaluation, no pair-producing joins, pruned and filtered scans."""

from dataclasses import replace

from pyspark.sql import functions as F

from speedprofile.operators.observe import attach_locale, speed_counts
from speedprofile.operators.quality import _quarantine
from speedprofile.plans.inputs import Inputs
from speedprofile.plans.pipeline import detect_and_correct, step_one
from speedprofile.sources.facts import read_baseline


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_whole_job_stays_in_the_jvm_without_pair_joins(spark, small):
    text = plan_text(detect_and_correct(Inputs.from_folder(spark, small)))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text


def test_tile_range_reaches_the_scan(spark, small):
    text = plan_text(read_baseline(spark, f"{small}/baseline.parquet", 2, 3))
    assert "PushedFilters" in text and "tilegroup" in text.split("PushedFilters")[1][:200]


def test_readings_scan_reads_only_needed_columns(spark, small):
    i = Inputs.from_folder(spark, small)
    located = attach_locale(i.observations, step_one(i).enriched)
    text = plan_text(speed_counts(located, i.holidays))
    schemas = [line for line in text.splitlines() if "observations.parquet" in line or "ReadSchema" in line]
    read = [s for s in schemas if "speed_kph" in s]
    assert read and all("utc_minute" in s for s in read)
    assert not any("week_count" in s for s in read)


def test_summary_reads_each_reading_once(spark, small):
    inputs = Inputs.from_folder(spark, small)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    watched = inputs.observations.mapInArrow(counted, inputs.observations.schema)
    assert step_one(replace(inputs, observations=watched)).bin_stats.count() > 0
    assert read.value == inputs.observations.count()


def test_quarantine_works_out_only_rows_that_break_a_rule(spark):
    worked_out = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def copies(n):
        worked_out.add(1)
        return n

    rows = spark.range(1000).select("id", F.lit(2).cast("bigint").alias("_n"))
    broken = _quarantine(rows, ["id"], [("tenth", F.col("id") % 100 == 10, copies("_n")), ("last", F.col("id") == 999, copies("_n"))])
    assert sorted(tuple(r) for r in broken.collect()) == sorted(2 * [(i, "tenth") for i in range(10, 1000, 100)] + 2 * [(999, "last")])
    assert 0 < worked_out.value < 100
