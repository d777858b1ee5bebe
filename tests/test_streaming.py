"""Streaming ingest equals the batch load, also across a restart."""

from pyspark.sql import functions as F

from sesong.plans import reports
from sesong.plans.inputs import Inputs
from sesong.streaming import ingest


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def copy_tables(spark, src, dst, lines_filter=None, mode="overwrite"):
    lines = spark.read.parquet(f"{src}/export_lines.parquet")
    if lines_filter is not None:
        lines = lines.where(lines_filter)
    lines.repartition(3).write.mode(mode).parquet(f"{dst}/export_lines.parquet")
    if mode == "overwrite":
        for t in ("export_files", "product_dictionary"):
            spark.read.parquet(f"{src}/{t}.parquet").write.mode("overwrite").parquet(f"{dst}/{t}.parquet")


def test_ingest_equals_batch_fact(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    got = ingest.streaming_fact_ingest(spark, folder, out_dir=f"{scratch}/s")
    assert rows(got) == rows(Inputs(spark, folder).fact_lineage())


def test_ingest_resumes_after_restart(spark, data_root, scratch):
    src, dst, out = f"{data_root}/sf0.001", f"{scratch}/in", f"{scratch}/out"
    early = F.col("line_no") % 2 == 0
    copy_tables(spark, src, dst, early)
    for q in ingest.start_fact_ingest(spark, dst, out):
        q.awaitTermination()
    copy_tables(spark, src, dst, ~early, mode="append")
    for q in ingest.start_fact_ingest(spark, dst, out):
        q.awaitTermination()
    got = spark.read.parquet(f"{out}/fact")
    assert rows(got) == rows(Inputs(spark, src).fact_lineage())


def test_running_totals_equal_share_report(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    got = ingest.streaming_product_revenue(spark, folder, out_dir=f"{scratch}/r")
    assert rows(got) == rows(reports.seasonal_share_report(spark, folder))
