"""The learned trim ratio follows the spread of a class's speeds, not its outliers."""

import collections
import os

import pytest

from speedprofile.operators.tuning import summarize_with_class_ratios, tune_trim_ratio_by_road_class
from speedprofile.plans.inputs import Inputs
from speedprofile.plans.pipeline import step_one

# Made-up classes: (frc, segment, km/h in the middle, largest deviation as a share of it).
CLASSES = [(3, 30, 100.0, 0.1), (1, 10, 50.0, 0.2), (2, 20, 30.0, 0.3)]


def learned(spark, outliers):
    readings = [
        (1, segment, middle * (1 + spread * (i - 500) / 500), i)
        for _, segment, middle, spread in CLASSES
        for i in range(1001)
    ]
    readings += [(1, segment, 2.5 * middle, i) for _, segment, middle, _ in CLASSES for i in range(outliers)]
    obs = spark.createDataFrame(readings, "tilegroup int, segment_id long, speed_kph double, utc_minute long")
    segments = spark.createDataFrame([(s, frc) for frc, s, _, _ in CLASSES], "segment_id long, frc int")
    baseline = spark.createDataFrame(
        [(1, s, middle) for _, s, middle, _ in CLASSES], "tilegroup int, segment_id long, speed_mph double"
    )
    rows = tune_trim_ratio_by_road_class(obs, segments, baseline).collect()
    return {r.frc: r.learned_ratio for r in rows}


def test_slower_classes_get_ratios_in_proportion_to_their_spread(spark):
    above = {frc: (1 + 0.9 * spread) / (1 + 0.7 * spread) - 1 for frc, _, _, spread in CLASSES}
    expected = {frc: 1 + 0.25 * above[frc] / above[3] for frc in above}
    assert learned(spark, outliers=0) == pytest.approx(expected, abs=0.01)


def test_outliers_barely_move_the_ratios(spark):
    assert learned(spark, outliers=10) == pytest.approx(learned(spark, outliers=0), abs=0.01)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_class_ratios_only_change_the_trim(spark, data_root, folder):
    i = Inputs.from_folder(spark, os.path.join(data_root, folder))
    one = step_one(i)

    def summary(ratios):
        ratios = spark.createDataFrame(ratios, "frc int, learned_ratio double")
        rows = summarize_with_class_ratios(
            i.observations, one.candidates, i.segments, i.process_groups, i.holidays, ratios
        ).collect()
        assert len({(r.tilegroup, r.segment_id, r.country_code, r.frc, r.bin) for r in rows}) == len(rows)
        return rows

    def by_bin(rows, count):
        total = collections.Counter()
        for r in rows:
            total[r.tilegroup, r.segment_id, r.country_code, r.bin] += r[count]
        return +total

    plain = by_bin(one.bin_stats.collect(), "n_obs")
    assert by_bin(summary([]), "n_obs") == plain
    wider = summary([(2, 2.0), (3, 3.0)])
    assert by_bin(wider, "default_n_obs") == plain
    assert {(r.frc, r.trim_ratio) for r in wider} <= {(2, 2.0), (3, 3.0), (1, 1.25), (4, 1.25), (5, 1.25), (None, 1.25)}
    assert all(r.n_obs == r.default_n_obs for r in wider if r.trim_ratio == 1.25)
    assert sum(r.n_obs - r.default_n_obs for r in wider) > 0
