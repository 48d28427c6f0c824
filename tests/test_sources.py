"""Readers: declared schemas, tab-separated lookups, validation outputs."""

import os

import pytest

from speedprofile.errors import SchemaError
from speedprofile.operators.quality import passed_baseline, validate_baseline
from speedprofile.plans import jobs
from speedprofile.plans.inputs import Inputs
from speedprofile.sources.lookups import read_process_groups, read_segments


def test_missing_or_unreadable_columns_are_named(spark, scratch):
    path = os.path.join(scratch, "groups.parquet")
    spark.createDataFrame([(1, "x")], "process_group_id int, name string").write.parquet(path)
    with pytest.raises(SchemaError, match="utc_offset_hours"):
        read_process_groups(spark, path)
    bad = os.path.join(scratch, "segments.parquet")
    spark.createDataFrame([("a",)], "segment_id string").write.parquet(bad)
    with pytest.raises(SchemaError, match="segment_id"):
        read_segments(spark, bad)


def test_text_lookups_drop_malformed_lines_whole(spark, scratch):
    path = os.path.join(scratch, "segments.tsv")
    # Lookup lines made up for the test: one good, one with a text id, one short.
    lines = [
        "3000000001\t7\t1.5\t50.0\t3.0\t1\t101\t65.0\tnorth",
        "abc\t7\t1.5\t50.0\t3.0\t1\t101\t65.0\tnorth",
        "3000000002\t7\t1.5",
    ]
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    rows = read_segments(spark, path).collect()
    assert [r.segment_id for r in rows] == [3000000001]
    assert read_segments(spark, path).select("region").count() == 1


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_validation_splits_every_profile_row(spark, data_root, name):
    baseline = Inputs.from_folder(spark, os.path.join(data_root, name)).baseline
    assert passed_baseline(baseline).count() + validate_baseline(baseline).count() == baseline.count()


def test_validation_writes_its_outputs(spark, small, scratch):
    baseline = Inputs.from_folder(spark, small).baseline
    report = {r.dataset: r.rows for r in jobs.validate_inputs(spark, small, scratch).collect()}
    assert report["baseline_passed"] + report["baseline_quarantine"] == baseline.count()
