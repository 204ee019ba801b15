"""The archive of deliveries, single-file exports and audits of lookup files, over small made-up input."""

import uuid

import pytest
from pyspark.sql import functions as F

from helpers import norm
from starforge.plans import archive
from starforge.plans.exports import LOADED_FACT_COLUMNS, export_star
from starforge.plans.inputs import read_inputs
from starforge.plans.lookup_files import line_problems
from starforge.plans.star import build_star
from starforge.plans.warehouse import Warehouse, build_warehouse, published_star
from starforge.session import scratch_dir
from starforge.sources.versions import latest_version, version_parts


def test_each_delivery_is_archived_once(spark, monkeypatch):
    held = Warehouse(scratch_dir(spark, "test-archive"), f"t_{uuid.uuid4().hex[:8]}")
    first = spark.createDataFrame([(1.0, ""), (1.0, ""), (float("nan"), None)], "cicid double, gender string")
    assert archive.archive_delivery(spark, held, "a b/c", first) == 3
    assert archive.archive_delivery(spark, held, "a b/c", first) == 0
    with pytest.raises(ValueError, match="types differ from the archive's in gender"):
        archive.archive_delivery(spark, held, "next", spark.createDataFrame([(1.0, 2)], "cicid double, gender int"))
    second = spark.createDataFrame([(2.0, "F", 1.0)], "cicid double, gender string, validres double")

    # A load that stops after its rows are written leaves nothing behind, and can be repeated.
    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(archive, "publish_version", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            archive.archive_delivery(spark, held, "next", second)
    assert archive.archived_deliveries(spark, held).count() == 3
    assert archive.archive_delivery(spark, held, "next", second) == 1
    rows = [("a b/c", 1.0, "", None), ("a b/c", 1.0, "", None), ("a b/c", float("nan"), None, None), ("next", 2.0, "F", 1.0)]
    got = archive.archived_deliveries(spark, held).select("delivery", "cicid", "gender", "validres")
    assert norm(got.collect()) == norm(rows)
    counts = version_parts(spark, held.database, latest_version(spark, held.database)).select("partition", "row_count")
    assert norm(counts.collect()) == [("a b/c", 3), ("next", 1)]


def test_stored_tables_are_exported_without_a_shuffle(spark, sf001):
    held = Warehouse(scratch_dir(spark, "test-export"), f"t_{uuid.uuid4().hex[:8]}")
    inputs = read_inputs(spark, sf001)
    build_warehouse(spark, inputs, held)
    context, files = spark.sparkContext, scratch_dir(spark, "test-export-files")

    def most_stages(star):
        """Export a star; the most stages that one of its jobs had (a shuffle adds one)."""
        group = uuid.uuid4().hex
        context.setJobGroup(group, "export")
        rows = export_star(star, files)
        context.setLocalProperty("spark.jobGroup.id", None)
        for name, count in rows.items():
            written = spark.read.parquet(f"{files}/{name}")
            assert len(written.inputFiles()) == 1 and written.count() == count
        assert spark.read.parquet(f"{files}/fact_arrivals").columns == LOADED_FACT_COLUMNS
        tracker = context.statusTracker()
        return rows, max(len(tracker.getJobInfo(job).stageIds) for job in tracker.getJobIdsForGroup(group))

    stored, stages = most_stages(published_star(spark, held))
    assert stages == 1
    built, stages = most_stages(build_star(spark, inputs))
    assert stages > 1 and built == stored


def test_problem_lines_are_listed_as_written(spark, tmp_path):
    # A made-up lookup file: a short line, a name cut at its comma, an empty field and a repeated name.
    path = tmp_path / "codes.txt"
    path.write_text("region,country_code,country_name\nNorth,1,A\nSouth\nWest,3,B, REP. OF\n,4, A\nEast,5, A \nEast, 6 ,C\n")
    got = line_problems(spark, str(path), 1, 2).orderBy("line").select("line", "content", F.trim("code"), "problems").collect()
    assert [tuple(r) for r in got] == [
        (2, "South", None, "incomplete"), (3, "West,3,B, REP. OF", "3", "cut"), (4, ",4, A", "4", "incomplete"), (5, "East,5, A ", "5", "repeated"),
    ]
