"""Repeatable loads: incremental appends that survive a stop, revision merges."""

import datetime as dt
import os

import pytest

from sesong.operators.cleaning import quarantine
from sesong.plans import loads, running_share
from sesong.plans.inputs import Inputs
from tests.conftest import write_tables

STD = "År,Måned,Dag,Varegruppe,Antall,Beløp m/mva"


def day(n):
    return dt.datetime(2024, 1, n, 12, 0)


# Made-up exports: batch b1 exported twice (revision 2 corrects one amount and
# drops a line), batch b2 once, and batch b3 whose revision 2 has no lines.
FILES = [
    ("f1_r1.csv", "b1", 1, dt.date(2023, 5, 1), dt.date(2023, 5, 31), STD, day(1)),
    ("f2_r1.csv", "b2", 1, dt.date(2023, 6, 1), dt.date(2023, 6, 30), STD, day(2)),
    ("f3_r1.csv", "b3", 1, dt.date(2023, 7, 1), dt.date(2023, 7, 31), STD, day(3)),
    ("f1_r2.csv", "b1", 2, dt.date(2023, 5, 1), dt.date(2023, 5, 31), STD, day(4)),
    ("f3_r2.csv", "b3", 2, dt.date(2023, 7, 1), dt.date(2023, 7, 31), STD, day(5)),
    ("f4_r1.csv", "b4", 1, dt.date(2023, 8, 1), dt.date(2023, 8, 31), STD, day(6)),
]
LINES = [
    ("f1_r1.csv", 2, "2023", "5", "1", "Iskrem", "1", "10,00"),
    ("f1_r1.csv", 3, "2023", "5", "2", "Iskrem", "1", "11,00"),
    ("f1_r1.csv", 3, "2023", "5", "2", "Iskrem", "1", "11,00"),
    ("f1_r1.csv", 4, "2023", "5", "3", "Iskrem", "x", "12,00"),
    ("f2_r1.csv", 2, "2023", "6", "1", "Kaffe", "2", "20,00"),
    ("f3_r1.csv", 2, "2023", "7", "1", "Kaffe", "1", "30,00"),
    ("f1_r2.csv", 2, "2023", "5", "1", "Iskrem", "1", "15,00"),
    ("f4_r1.csv", 2, "2023", "8", "1", "Vaffel", "1", "40,00"),
]
DICT = [(1, "1", "Iskrem", "Ice cream", "Zmrzlina")]


@pytest.fixture()
def folder(spark, scratch):
    return write_tables(spark, f"{scratch}/in", LINES, FILES, DICT)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_incremental_equals_full_fact(spark, folder, scratch):
    full = rows(Inputs(spark, folder).fact_lineage())
    got = rows(loads.incremental_fact_load(spark, folder, files_per_run=2, target=f"{scratch}/t"))
    assert got == full
    # A further run finds nothing new.
    assert loads.load_increment(spark, Inputs(spark, folder), f"{scratch}/t", 2) == 0


def test_incremental_survives_a_stop_before_progress(spark, folder, scratch, monkeypatch):
    target = f"{scratch}/t"
    inputs = Inputs(spark, folder)
    assert loads.load_increment(spark, inputs, target, 2) == 2
    real = loads.write_run
    calls = []

    def stop_after_writes(df, path, run):
        real(df, path, run)
        calls.append(path)
        if path.endswith("quarantine"):
            raise RuntimeError("stopped before recording progress")

    monkeypatch.setattr(loads, "write_run", stop_after_writes)
    with pytest.raises(RuntimeError):
        loads.load_increment(spark, inputs, target, 3)
    monkeypatch.setattr(loads, "write_run", real)
    while loads.load_increment(spark, inputs, target, 1) > 0:
        pass
    assert rows(loads.read_loaded(spark, target)) == rows(inputs.fact_lineage())
    assert rows(loads.read_loaded(spark, target, "quarantine")) == rows(quarantine(inputs.checked()))
    progress = spark.read.parquet(f"{target}/_progress")
    assert progress.count() == len(FILES)  # the file without lines counts as loaded


def test_revision_upsert_keeps_latest_revision_only(spark, folder, scratch):
    got = loads.fact_revision_upsert(spark, folder, waves=3, target=f"{scratch}/u")
    latest = {"f1_r2.csv", "f2_r1.csv", "f3_r2.csv", "f4_r1.csv"}
    want = [r for r in rows(Inputs(spark, folder).fact_lineage()) if r[0] in latest]
    assert sorted((r.export_file, r.line_no) for r in got.collect()) == sorted((r[0], r[1]) for r in want)
    # b3's revision 2 has no lines: its revision 1 lines are gone all the same.
    assert got.where("batch = 'b3'").count() == 0
    assert {r.revision for r in got.where("batch = 'b1'").collect()} == {2}


def test_stop_before_an_empty_file_and_other_run_size(spark, scratch, monkeypatch):
    # The first pending file has no lines, and the restarted load takes fewer files per run.
    folder = write_tables(spark, f"{scratch}/in", [r for r in LINES if r[0] != "f1_r1.csv"], FILES, DICT)
    inputs, target = Inputs(spark, folder), f"{scratch}/t"
    with monkeypatch.context() as patch:
        patch.setattr("pyspark.sql.DataFrameWriter.parquet", _failing_progress(spark))
        with pytest.raises(RuntimeError):
            loads.load_increment(spark, inputs, target, 4)
    loads.incremental_fact_load(spark, folder, files_per_run=1, target=target)
    assert rows(loads.read_loaded(spark, target)) == rows(inputs.fact_lineage())


def _failing_progress(spark):
    from pyspark.sql import DataFrameWriter

    real = DataFrameWriter.parquet

    def parquet(self, path, *args, **kwargs):
        if path.endswith("_progress"):
            raise RuntimeError("stopped before recording progress")
        return real(self, path, *args, **kwargs)

    return parquet


def test_first_load_takes_one_run(spark, folder, scratch):
    loads.incremental_fact_load(spark, folder, target=f"{scratch}/t")
    assert spark.read.parquet(f"{scratch}/t/_progress").select("load_run").distinct().count() == 1


def test_superseded_rejects_leave_the_quarantine(spark, folder, scratch):
    target = f"{scratch}/q"
    loads.fact_revision_upsert(spark, folder, waves=3, target=target)
    assert loads.read_current(spark, target, "quarantine").count() == 0  # revision 2 of b1 has no bad line
    assert len([d for d in os.listdir(f"{target}/fact") if d.startswith("load_run=")]) <= 3


def test_revision_upsert_wave_count_does_not_matter(spark, folder, scratch):
    one = rows(loads.fact_revision_upsert(spark, folder, waves=1, target=f"{scratch}/a"))
    many = rows(loads.fact_revision_upsert(spark, folder, waves=4, target=f"{scratch}/b"))
    assert one == many


def test_running_share_report(spark, folder, scratch, monkeypatch):
    inputs, target = Inputs(spark, folder), f"{scratch}/r"
    once = rows(running_share.incremental_share_report(spark, folder, runs=1, target=f"{scratch}/once"))
    # Revision 2 of b3 has no lines, so coffee is left with b2 alone; ice cream counts as corrected.
    assert [(r[0], str(r[2]), r[6]) for r in once] == [("Ice cream", "15.00", 1), ("Kaffe", "20.00", 1), ("Vaffel", "40.00", 1)]
    assert running_share.update_share_report(spark, inputs, target, 3) == 3
    assert [(r[0], str(r[2])) for r in rows(running_share.read_share_report(spark, target))] == [("Ice cream", "32.00"), ("Kaffe", "50.00")]
    with monkeypatch.context() as patch:
        patch.setattr("pyspark.sql.DataFrameWriter.parquet", _failing_progress(spark))
        with pytest.raises(RuntimeError):
            running_share.update_share_report(spark, inputs, target, 2)
    while running_share.update_share_report(spark, inputs, target, 1):
        pass
    assert rows(running_share.read_share_report(spark, target)) == once


def test_published_fact_is_current_without_the_merge_state(spark, folder, scratch):
    merged = rows(loads.fact_revision_upsert(spark, folder, waves=2, target=f"{scratch}/p"))
    (published,) = os.listdir(f"{scratch}/p/published")
    assert rows(spark.read.parquet(f"{scratch}/p/published/{published}")) == merged
