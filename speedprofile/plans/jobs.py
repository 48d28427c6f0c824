"""The job as run in production: staged in two steps, restartable, published by tile.

Every dataset written here is tile-partitioned with per-tile commits (see sources.tiles), so a
rerun or an upsert replaces whole tiles and readers never see a half-written tile.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speedprofile import schemas
from speedprofile.config import BINS_PER_WEEK, DEFAULT, KEY, Params
from speedprofile.errors import PublishCheckError
from speedprofile.operators.clean import clean_readings, compare_profiles, weekly_profiles
from speedprofile.operators.correct import correct_profiles
from speedprofile.operators.publish import complete_profiles, full_weeks, overlay_corrections, to_delivery_schema
from speedprofile.plans.inputs import Inputs
from speedprofile.plans.pipeline import detect_and_correct, step_one
from speedprofile.sources import tiles as tiled

BIN_STATS, TARGET = "bin_stats", "target"


def _sub(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}"


def _staged_tiles(spark: SparkSession, location: str, lo: int | None, hi: int | None) -> set[int]:
    """Tiles of lo..hi with staged output of either kind."""
    return {t for name in (BIN_STATS, TARGET) for t in tiled.existing_tiles(spark, _sub(location, name), lo, hi)}


def order_bin_stats(bin_stats: DataFrame) -> DataFrame:
    """Bin statistics laid out per tile, sorted by day type ('weekday' first), then slot.

    The order is layout only; no later step depends on it.
    """
    return bin_stats.repartition("tilegroup").sortWithinPartitions("tilegroup", "day_type", "slot")


def write_stage(
    bin_stats: DataFrame, target: DataFrame, location: str, files_per_tile: int = 1, overwrite: bool = False,
    tiles: Iterable[int] | None = None,
) -> DataFrame:
    """Write both step-one results tile-partitioned; report (output, tilegroup, rows, files).

    Fails when any tile (of `tiles`, or any at all) already has staged output, unless overwrite,
    which replaces all of them, with nothing where the new results have no rows.
    Bin statistics are sorted by day type, then slot, within each tile.
    """
    spark = bin_stats.sparkSession
    tiles = None if tiles is None else list(tiles)
    for name in (BIN_STATS, TARGET):
        tiled.check_absent(spark, _sub(location, name), tiles, overwrite)
    replaced = sorted(_staged_tiles(spark, location, None, None) if tiles is None else tiles) if overwrite else []
    stats = tiled.write_tiles(
        bin_stats, _sub(location, BIN_STATS), files_per_tile, sort_within=("day_type", "slot"), commit_empty=replaced
    )
    targ = tiled.write_tiles(target, _sub(location, TARGET), files_per_tile, commit_empty=replaced)
    return stats.select(F.lit(BIN_STATS).alias("output"), "*").unionByName(
        targ.select(F.lit(TARGET).alias("output"), "*")
    )


@dataclass(frozen=True)
class Stage:
    bin_stats: DataFrame
    target: DataFrame


def read_stage(spark: SparkSession, location: str, lo: int | None = None, hi: int | None = None) -> Stage:
    """Staged bin statistics and target of tiles lo..hi; missing tiles simply have no rows."""
    return Stage(
        tiled.read_tiles(spark, _sub(location, BIN_STATS), schemas.BIN_STATS, lo, hi),
        tiled.read_tiles(spark, _sub(location, TARGET), schemas.TARGET, lo, hi),
    )


def segment_filtering_job(
    spark: SparkSession,
    folder: str,
    location: str,
    lo: int | None = None,
    hi: int | None = None,
    holiday_years: tuple[str, ...] | None = None,
    files_per_tile: int = 1,
    overwrite: bool = False,
    params: Params = DEFAULT,
) -> DataFrame:
    """Step one for tiles lo..hi: stage bin statistics and target profiles, return the statistics.

    Lookups are read with their declared schemas (malformed holiday lines dropped) and only the
    tiles in range are read from the fact tables.
    """
    from dataclasses import replace

    params = replace(params, holiday_years=holiday_years) if holiday_years is not None else params
    staged = _staged_tiles(spark, location, lo, hi)
    for name in (BIN_STATS, TARGET):
        tiled.check_absent(spark, _sub(location, name), staged, overwrite)
    one = step_one(Inputs.from_folder(spark, folder, lo, hi), params)
    write_stage(one.bin_stats, one.target, location, files_per_tile, overwrite, staged)
    return read_stage(spark, location, lo, hi).bin_stats


def write_corrections(
    corrections: DataFrame, location: str, files_per_tile: int = 100, overwrite: bool = False,
    tiles: Iterable[int] | None = None, commit_empty: Iterable[int] = (),
) -> DataFrame:
    """Write corrections tile-partitioned, at most files_per_tile files per tile.

    Returns (tilegroup, rows, files) per tile written. Fails on existing tiles unless overwrite,
    which also empties those of `tiles` that no longer have corrections.
    """
    spark = corrections.sparkSession
    tiles = None if tiles is None else list(tiles)
    tiled.check_absent(spark, location, tiles, overwrite)
    if overwrite and not commit_empty:
        commit_empty = sorted(tiled.existing_tiles(spark, location) if tiles is None else tiles)
    return tiled.write_tiles(
        corrections, location, files_per_tile, bucket_by=("segment_id", "bin"), commit_empty=commit_empty
    )


def read_corrections(spark: SparkSession, location: str, lo: int | None = None, hi: int | None = None) -> DataFrame:
    return tiled.read_tiles(spark, location, schemas.CORRECTIONS, lo, hi)


def correction_job(
    spark: SparkSession,
    stage: str,
    location: str,
    lo: int | None = None,
    hi: int | None = None,
    files_per_tile: int = 100,
    overwrite: bool = False,
    params: Params = DEFAULT,
) -> DataFrame:
    """Step two for tiles lo..hi from staged data only; writes and returns the corrections."""
    present = tiled.existing_tiles(spark, location, lo, hi)
    tiled.check_absent(spark, location, present, overwrite)
    staged = read_stage(spark, stage, lo, hi)
    corrections = correct_profiles(staged.bin_stats, staged.target, params)
    write_corrections(corrections, location, files_per_tile, overwrite, present)
    return read_corrections(spark, location, lo, hi)


def rerun_tile_range(
    spark: SparkSession,
    folder: str,
    location: str,
    lo: int | None = None,
    hi: int | None = None,
    files_per_tile: int = 100,
    params: Params = DEFAULT,
) -> DataFrame:
    """Complete the corrections of tiles lo..hi after a stop; return the whole range.

    Tiles with a committed run are complete and left untouched. Every other tile in range,
    whether missing or left half-written, is recomputed in one job and committed whole; a tile
    with no corrected rows is committed empty, so a second run finds nothing to do.
    """
    inputs = Inputs.from_folder(spark, folder, lo, hi)
    if lo is None or hi is None:
        present = {r.tilegroup for r in inputs.baseline.select("tilegroup").distinct().collect()}
        wanted = {t for t in present if (lo is None or t >= lo) and (hi is None or t <= hi)}
    else:
        wanted = set(range(int(lo), int(hi) + 1))
    todo = sorted(wanted - tiled.committed_tiles(spark, location))
    if todo:
        corrections = detect_and_correct(inputs.only_tiles(todo), params)
        write_corrections(corrections, location, files_per_tile, overwrite=True, commit_empty=todo)
    return read_corrections(spark, location, lo, hi)


def write_delivery(profiles: DataFrame, location: str, files_per_tile: int = 1, commit_empty: Iterable[int] = ()) -> DataFrame:
    """Write delivery-layout profiles by tile, committing each tile whole."""
    return tiled.write_tiles(profiles, location, files_per_tile, bucket_by=("segment_id", "bin"),
                             commit_empty=commit_empty)


def read_delivery(spark: SparkSession, location: str, lo: int | None = None, hi: int | None = None) -> DataFrame:
    return tiled.read_tiles(spark, location, schemas.DELIVERY, lo, hi)


def corrected_profile_set(inputs: Inputs, params: Params = DEFAULT) -> DataFrame:
    """The delivery rows: the whole baseline with corrected speeds where the job corrected them."""
    one = step_one(inputs, params, keep_target=True)
    corrections = correct_profiles(one.bin_stats, one.target, params)
    completed = complete_profiles(one.target, corrections)
    return to_delivery_schema(
        overlay_corrections(inputs.baseline, completed, one.candidates, params.broadcast_max_rows)
    )


def publish_corrected_profiles(
    spark: SparkSession, folder: str, location: str, files_per_tile: int = 16, overwrite: bool = False,
    params: Params = DEFAULT,
) -> DataFrame:
    """Produce, check and write the corrected profile set; return it as written.

    The row count must equal the baseline's before anything is written.
    """
    tiled.check_absent(spark, location, None, overwrite)
    inputs = Inputs.from_folder(spark, folder)
    profiles = corrected_profile_set(inputs, params)
    # Written first as an uncommitted run, so the check counts what was written instead of
    # computing the profiles twice; readers see the run only once it is committed.
    run = tiled.write_run(profiles, location, files_per_tile, bucket_by=("segment_id", "bin"))
    written = tiled.run_report(spark, location, run).agg(F.sum("rows")).first()[0] or 0
    expected = inputs.baseline.count()
    if written != expected:
        raise PublishCheckError(f"corrected profiles have {written} rows, the baseline {expected}; not published")
    tiled.commit_run(spark, location, run, commit_empty=sorted(tiled.committed_tiles(spark, location)))
    return read_delivery(spark, location)


def full_week_profiles(inputs: Inputs, params: Params = DEFAULT) -> DataFrame:
    """672 bins for every profiled segment: corrected where anomalous, rebuilt from readings where missing or wrong."""
    one = step_one(inputs, params, keep_target=True)
    completed = complete_profiles(one.target, correct_profiles(one.bin_stats, one.target, params))
    clean = clean_readings(
        inputs.observations, inputs.segments, inputs.process_groups, inputs.holidays, params, inputs.baseline
    )
    compared = compare_profiles(clean, one.candidates, params=params)
    return full_weeks(inputs.baseline, completed, compared, weekly_profiles(clean, params))


def check_full_weeks(profiles: DataFrame, segments: int) -> None:
    """Fail unless `profiles` holds exactly the 672 bins of the week for each of a number of segments."""
    whole = (F.count(F.lit(1)) == BINS_PER_WEEK) & (F.countDistinct("bin") == BINS_PER_WEEK)
    found = profiles.groupBy(*KEY).agg(whole.alias("whole")).groupBy("whole").count()
    counts = {r["whole"]: r["count"] for r in found.collect()}
    if counts.get(False) or counts.get(True, 0) != segments:
        raise PublishCheckError(f"{counts.get(True, 0)} of {segments} segments have a full week; not published")


def publish_full_weeks(
    spark: SparkSession, folder: str, location: str, files_per_tile: int = 16, overwrite: bool = False,
    params: Params = DEFAULT,
) -> DataFrame:
    """Produce, write and check the full-week profile set; return it as published.

    Readers see it only once every profiled segment is found to have its 672 bins on storage.
    """
    tiled.check_absent(spark, location, None, overwrite)
    inputs = Inputs.from_folder(spark, folder)
    run = tiled.write_run(full_week_profiles(inputs, params), location, files_per_tile, bucket_by=("segment_id", "bin"))
    segments = inputs.baseline.select(*KEY).distinct().count()
    if segments:
        check_full_weeks(tiled.read_run(spark, location, run), segments)
    tiled.commit_run(spark, location, run, commit_empty=sorted(tiled.committed_tiles(spark, location)))
    return read_full_weeks(spark, location)


def read_full_weeks(spark: SparkSession, location: str, lo: int | None = None, hi: int | None = None) -> DataFrame:
    return tiled.read_tiles(spark, location, schemas.FULL_WEEKS, lo, hi)


def upsert_corrections(
    spark: SparkSession, folder: str, location: str, tiles: Iterable[int], files_per_tile: int = 16,
    params: Params = DEFAULT,
) -> DataFrame:
    """Replace tiles `tiles` of a published profile set with a fresh run; keep all other tiles.

    Each tile in the set is committed whole, empty if the fresh run has no rows for it, so a
    repeat of the same upsert leaves the dataset as it was.
    """
    tiles = sorted({int(t) for t in tiles})
    inputs = Inputs.from_folder(spark, folder).only_tiles(tiles)
    profiles = corrected_profile_set(inputs, params)
    write_delivery(profiles, location, files_per_tile, commit_empty=tiles)
    return read_delivery(spark, location)


def write_validated(passed: DataFrame, quarantined: DataFrame, location: str) -> DataFrame:
    """Write passed and quarantined rows to folders of those names; return the quarantine as written."""
    passed.write.mode("errorifexists").parquet(_sub(location, "passed"))
    quarantined.write.mode("errorifexists").parquet(_sub(location, "quarantine"))
    return quarantined.sparkSession.read.schema(quarantined.schema).parquet(_sub(location, "quarantine"))


def validate_inputs(spark: SparkSession, folder: str, location: str, params: Params = DEFAULT) -> DataFrame:
    """Split both fact tables into passed and quarantined rows and write all four datasets.

    Writes `<location>/{baseline,observations}_{passed,quarantine}` as Parquet, quarantined rows
    with their reason. Returns the number of rows written per dataset.
    """
    from speedprofile.operators import quality

    inputs = Inputs.from_folder(spark, folder)
    outputs = {
        "baseline_passed": quality.passed_baseline(inputs.baseline),
        "baseline_quarantine": quality.validate_baseline(inputs.baseline),
        "observations_passed": quality.passed_observations(inputs.observations, inputs.segments, params),
        "observations_quarantine": quality.validate_observations(inputs.observations, inputs.segments, params),
    }
    counts = []
    for name, df in outputs.items():
        path = _sub(location, name)
        df.write.mode("errorifexists").parquet(path)
        counts.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "dataset string, rows bigint")
