"""Profiles of barely observed segments, judged on readings that they never saw."""

import pytest
from pyspark.sql import functions as F

from speedprofile import queries
from speedprofile.config import BINS_PER_WEEK, KEY
from speedprofile.operators.sparse import FOLDS, sparse_profiles

FOLD = f"pmod(segment_id + bin div 4, {FOLDS})"


@pytest.fixture(scope="module")
def clean(spark, small):
    return queries._clean(queries._inputs(spark, small)).select(*KEY, "bin", "speed_mph").persist()


def test_held_out_speeds_beat_the_mean_of_the_segment(clean):
    profiles = sparse_profiles(clean).persist()
    assert profiles.count() == BINS_PER_WEEK * clean.select(*KEY).distinct().count()
    assert profiles.agg(F.sum("points")).first()[0] == clean.count()
    assert profiles.where("speed_mph > 0 AND held_out_mph > 0").count() == profiles.count()
    folds = clean.groupBy(*KEY, F.expr(FOLD).alias("fold")).agg(F.sum("speed_mph").alias("s"), F.count("*").alias("n"))
    alone = folds.alias("a").join(folds.alias("b"), list(KEY)).where("a.fold <> b.fold")
    alone = alone.groupBy(*KEY, F.col("a.fold").alias("fold")).agg((F.sum("b.s") / F.sum("b.n")).alias("mean_mph"))
    errors = clean.join(profiles.drop("speed_mph"), [*KEY, "bin"]).withColumn("fold", F.expr(FOLD)).join(alone, [*KEY, "fold"])
    learned, mean = errors.agg(F.avg(F.abs(F.expr("speed_mph - held_out_mph"))), F.avg(F.abs(F.expr("speed_mph - mean_mph")))).first()
    assert learned < 0.9 * mean


def test_a_fold_never_informs_its_own_held_out_speeds(spark, clean):
    segment = clean.select(*KEY).orderBy(*KEY).first()
    mine = f"tilegroup = {segment.tilegroup} AND segment_id = {segment.segment_id}"
    changed = clean.withColumn("speed_mph", F.expr(f"IF({mine} AND {FOLD} = 2, 3, 1) * speed_mph"))

    def held_out(readings, fold):
        rows = sparse_profiles(readings).where(f"{mine} AND {FOLD} = {fold}").collect()
        return {r.bin: r.held_out_mph for r in rows}

    assert held_out(changed, 2) == pytest.approx(held_out(clean, 2), rel=1e-12)
    assert held_out(changed, 3) != pytest.approx(held_out(clean, 3), rel=1e-3)


def test_one_reading_and_none(spark):
    schema = "tilegroup int, segment_id bigint, bin int, speed_mph double"
    rows = sparse_profiles(spark.createDataFrame([(1, 7, 100, 50.0)], schema)).collect()
    assert len(rows) == BINS_PER_WEEK and all(r.speed_mph > 0 and r.held_out_mph > 0 for r in rows)
    assert [r.bin for r in rows if r.points] == [100]
    assert sparse_profiles(spark.createDataFrame([], schema)).count() == 0


def test_estimates_are_made_where_the_week_of_a_segment_lies(clean):
    plan = sparse_profiles(clean)._jdf.queryExecution().executedPlan().toString()
    assert "MapInPandas" in plan and "Exchange" not in plan
