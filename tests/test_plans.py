"""The physical plan of the flagship report is the one wanted at scale."""

from sesong.plans import reports
from sesong.plans.inputs import Inputs
from sesong.plans.lines import revision_diff


def plan_lines(df):
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def test_report_plan(spark, data_root):
    lines = plan_lines(reports.seasonality_report(spark, f"{data_root}/sf0.001"))
    text = "\n".join(lines)
    # No Python evaluation in the hot path.
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    # Dimensions are broadcast; the lines are never sort-merge joined.
    assert text.count("BroadcastHashJoin") >= 2 and "SortMergeJoin" not in text
    # Lines are added up by raw name and month first: no join lies between their scan and that exchange.
    i = next(k for k, line in enumerate(lines) if "Exchange hashpartitioning(name" in line)
    assert "partial_sum" in lines[i + 1]
    scan = next(k for k, line in enumerate(lines) if "FileScan parquet" in line and "belop_m_mva#" in line)
    assert i < scan and not any("Join" in line for line in lines[i:scan])


def test_scan_prunes_columns_and_pushes_filters(spark, data_root):
    lines = plan_lines(reports.seasonality_report(spark, f"{data_root}/sf0.001"))
    scan = next(line for line in lines if "FileScan parquet" in line and "export_file#" in line and "ar#" in line)
    columns = scan.split("FileScan parquet [")[1].split("]")[0]
    assert "line_no" not in columns
    assert "DataFilters: [isnotnull(export_file" in scan


def test_large_manifest_never_meets_every_line(spark, data_root):
    # With broadcasts switched off, a manifest of any size is too large for one.
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        checked = Inputs(spark, f"{data_root}/sf0.001").checked()
        text = "\n".join(plan_lines(checked.groupBy("name").agg({"amount": "sum"})))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "Join" not in text and text.count("Exchange") == 1
    assert text.index("Exchange") < text.index("partial_sum")


def test_revision_diff_scans_lines_once(spark, data_root):
    lines = plan_lines(revision_diff(spark, f"{data_root}/sf0.001"))
    assert sum("FileScan parquet" in line and "belop_m_mva" in line for line in lines) == 1
