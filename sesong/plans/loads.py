"""Repeatable loads into a fact table folder: incremental appends and revision merges.

Every run writes its rows to a partition of its own, named by a new id, and
records that id only after all writes have committed.  Readers take the recorded
runs alone.  What a stopped run leaves behind is therefore never read, and the
next run may be cut differently.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from sesong.operators.cleaning import lines_of, listed_lines, with_parsed_fields
from sesong.plans.inputs import Inputs
from sesong.plans.warehouse import QUARANTINE_COLUMNS, stage_checked_lines
from sesong.session import beside_lines, remove_folder, run_folder

LINEAGE_FACT = ("export_file", "line_no", "Product_en", "Amount_pcs", "Price", "Date")
MERGED_FACT = ("export_file", "batch", "revision", "line_no", "Product_en", "Amount_pcs", "Price", "Date")


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def write_run(df: DataFrame, path: str, run: str) -> None:
    df.withColumn("load_run", F.lit(run)).write.mode("append").partitionBy("load_run").parquet(path)


def write_lines(checked: DataFrame, dictionary: DataFrame, target: str, run: str, tags: DataFrame | None = None) -> None:
    """Write checked lines to the ``fact`` and the ``quarantine`` of ``target``, parsing each line once.

    ``tags`` adds columns by export file."""
    spark = checked.sparkSession
    folder = run_folder(spark, "staged_lines")
    staged = stage_checked_lines(checked, dictionary, folder)
    for table, outcome, columns in (("fact", "loaded", LINEAGE_FACT), ("quarantine", "rejected", QUARANTINE_COLUMNS)):
        rows = staged.where(F.col("outcome") == outcome).select(*columns)
        write_run(rows if tags is None else rows.join(tags, "export_file"), f"{target}/{table}", run)
    remove_folder(spark, folder)


def pending_files(files: DataFrame, progress: DataFrame | None, max_files: int | None = None) -> DataFrame:
    """The files after the last one in ``progress`` by (exported_at, file_name), at most ``max_files`` of them."""
    if progress is not None:
        last = progress.select(F.max(F.struct("exported_at", "file_name"))).scalar()
        files = files.where(F.struct("exported_at", "file_name") > last)
    return files if max_files is None else files.orderBy("exported_at", "file_name").limit(max_files)


def load_increment(spark: SparkSession, inputs: Inputs, target: str, max_files: int | None = None) -> int:
    """Load the export files not loaded before into ``target``, at most ``max_files`` of them.

    Files are taken in order of (exported_at, file_name) after the last file
    recorded in ``target/_progress``.  Their fact rows go to ``target/fact``
    and their rejected lines to ``target/quarantine``.  Returns the number of
    files loaded (0 when none are left)."""
    progress = read_or_none(spark, f"{target}/_progress")
    pending = pending_files(inputs.files, progress, max_files)
    n = pending.count()
    if n:
        run = uuid.uuid4().hex
        # A first load of everything leaves out the few unlisted files instead of looking up every line's file.
        lines_in = listed_lines if progress is None and max_files is None else lines_of
        checked = with_parsed_fields(lines_in(inputs.lines, pending))
        write_lines(checked, inputs.dictionary, target, run)
        pending.select("file_name", "exported_at", F.lit(run).alias("load_run")).write.mode("append").parquet(
            f"{target}/_progress")
    return n


def incremental_fact_load(spark: SparkSession, data_dir: str, files_per_run: int | None = None,
                          target: str | None = None) -> DataFrame:
    """Load all pending export files, in one run or in runs of ``files_per_run``, then
    return the fact with export_file and line_no of each source line."""
    target = target or run_folder(spark, "incremental_fact_load")
    inputs = Inputs(spark, data_dir)
    while load_increment(spark, inputs, target, files_per_run) and files_per_run:
        pass
    return read_loaded(spark, target).select(*LINEAGE_FACT)


def read_loaded(spark: SparkSession, target: str, table: str = "fact") -> DataFrame:
    """The rows of ``fact`` or ``quarantine`` that recorded runs have written."""
    runs = spark.read.parquet(f"{target}/_progress").select("load_run").distinct()
    return spark.read.parquet(f"{target}/{table}").join(runs, "load_run", "left_semi").drop("load_run")


def current_revisions(files: DataFrame) -> DataFrame:
    """Per batch, the row with the highest revision; among equal ones the last recorded."""
    order = F.struct("revision", *(["recorded_at"] if "recorded_at" in files.columns else []))
    return files.groupBy("batch").agg(F.max_by(F.struct(*files.columns), order).alias("f")).select("f.*")


def merge_revisions(spark: SparkSession, inputs: Inputs, files: DataFrame, target: str) -> None:
    """Merge the given export files into the tables at ``target``.

    The newest revision of each batch is loaded, unless a higher one already
    is.  ``target/_state`` then points the batch to this run, which takes the
    rows of its earlier revisions, good and rejected, out of both tables."""
    incoming = current_revisions(files)
    state = read_or_none(spark, f"{target}/_state")
    if state is not None:
        higher = state.select("batch", F.col("revision").alias("loaded"))
        incoming = incoming.join(higher, (incoming["batch"] == higher["batch"]) & (higher["loaded"] > incoming["revision"]),
                                 "left_anti")
    run = uuid.uuid4().hex
    checked = with_parsed_fields(lines_of(inputs.lines, incoming))
    tags = beside_lines(incoming.select(F.col("file_name").alias("export_file"), "batch", "revision"), files)
    write_lines(checked, inputs.dictionary, target, run, tags)
    incoming.select("batch", "revision", F.current_timestamp().alias("recorded_at"), F.lit(run).alias("load_run")) \
        .write.mode("append").parquet(f"{target}/_state")


def fact_revision_upsert(spark: SparkSession, data_dir: str, waves: int = 3,
                         target: str | None = None) -> DataFrame:
    """Apply the export files in order of export time, in ``waves`` merges, and
    return the fact holding only the newest revision of each batch."""
    target = target or run_folder(spark, "fact_revision_upsert")
    inputs = Inputs(spark, data_dir)
    seconds = F.unix_timestamp(F.col("exported_at").cast("timestamp"))
    cuts = []
    if waves > 1:
        # Wave boundaries: export-time quantiles, a few numbers to the driver.
        cuts = inputs.files.select(F.percentile_approx(seconds, [w / waves for w in range(1, waves)], 10000)).first()[0]
    wave = sum((F.when(seconds > F.lit(c), 1).otherwise(0) for c in cuts), F.lit(0))
    for w in range(waves):
        merge_revisions(spark, inputs, inputs.files.where(wave == w), target)
    return spark.read.parquet(publish_current(spark, target)).select(*MERGED_FACT)


def publish_current(spark: SparkSession, target: str) -> str:
    """Write the fact without superseded rows to a new folder below ``target/published`` and return that folder.

    Anyone can read it as it is, without the merge's state.  Folders published
    earlier stay, so their readers are not disturbed."""
    path = f"{target}/published/{uuid.uuid4().hex}"
    read_current(spark, target).select(*MERGED_FACT).write.parquet(path)
    return path


def read_current(spark: SparkSession, target: str, table: str = "fact") -> DataFrame:
    """The rows of ``fact`` or ``quarantine`` that belong to each batch's current revision.

    Few batches are exported again, so the rows of recorded runs are compared
    with the superseded revisions, not with all current ones."""
    state, key = spark.read.parquet(f"{target}/_state"), ["batch", "load_run"]
    superseded = state.select(*key).join(current_revisions(state).select(*key), key, "left_anti")
    rows = spark.read.parquet(f"{target}/{table}").where(F.col("batch").isNotNull())
    return (rows.join(F.broadcast(state.select("load_run").distinct()), "load_run", "left_semi")
            .join(beside_lines(superseded), key, "left_anti").drop("load_run"))
