"""Plans that hold for tables far larger than the tests': compiled code, lines that stay in place, one pass over them."""

import re

import pytest

from sesong.operators.lookup import translate
from sesong.plans import loads, modeling, warehouse
from sesong.plans.inputs import Inputs
from tests.conftest import write_tables
from tests.test_loads import DICT, FILES, LINES, rows


@pytest.fixture()
def folder(spark, scratch):
    return write_tables(spark, f"{scratch}/in", LINES, FILES, DICT)


@pytest.fixture()
def settings(spark):
    """Changes Spark settings for one test."""
    changed = []

    def change(name, value):
        changed.append((name, spark.conf.get(name)))
        spark.conf.set(name, value)

    yield change
    for name, value in changed:
        spark.conf.set(name, value)


def plan(df, capsys, mode="simple"):
    capsys.readouterr()
    df.explain(mode)
    return capsys.readouterr().out


def test_generated_methods_are_small_enough_to_compile(spark, folder, settings, capsys):
    settings("spark.sql.adaptive.enabled", "false")
    text = plan(warehouse.pandemic_excluded_base(spark, folder), capsys, "codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", text)]
    assert sizes and max(sizes) < 8000  # the JVM interprets longer methods


def test_translation_leaves_lines_in_place(spark, folder, settings, capsys):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    inputs = Inputs(spark, folder)
    assert "SortMergeJoin" not in plan(translate(inputs.checked(), inputs.dictionary), capsys)


def test_sales_base_leaves_lines_in_place(spark, folder, settings, capsys):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert "SortMergeJoin" not in plan(Inputs(spark, folder).base(), capsys)


def test_clustering_reads_the_lines_once(spark, folder):
    assert not modeling.seasonality_clustering(spark, folder, k=2).inputFiles()


def test_first_load_does_not_look_up_every_file(spark, folder, scratch, monkeypatch):
    monkeypatch.setattr(loads, "lines_of", None)
    assert rows(loads.incremental_fact_load(spark, folder, target=f"{scratch}/t")) == rows(Inputs(spark, folder).fact_lineage())


def test_current_revisions_are_read_in_place(spark, folder, scratch, settings, capsys):
    loads.fact_revision_upsert(spark, folder, target=f"{scratch}/u")
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    text = plan(loads.read_current(spark, f"{scratch}/u"), capsys)
    # Only the small tables of revisions are sorted and joined, never the fact.
    fact = text.index("/fact")
    assert "SortMergeJoin" not in text[:fact]
