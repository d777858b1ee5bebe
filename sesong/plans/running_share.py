"""The seasonal share report, kept current while export files arrive.

Each run reads the lines of newly arrived files alone.  It stores their sums per
file and product name, adds them to the running totals, and takes off the stored
sums of files whose revision they replace.  Names are translated when the report
is written, so it follows the current dictionary.  A run counts once its files
are recorded, after all its tables; what a stopped run leaves is never read.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sesong.functions.dates import calendar_columns
from sesong.functions.numbers import MONEY_SUM, safe_share
from sesong.operators import seasonality as S
from sesong.operators.cleaning import lines_of, with_parsed_fields
from sesong.operators.lookup import translate
from sesong.operators.warehouse import english_lookup
from sesong.plans.inputs import Inputs
from sesong.plans.loads import pending_files, read_or_none, write_run
from sesong.session import run_folder

# How many lines give each revenue a value; without any it is null.
KNOWN = tuple(f"{name}_known" for name in S.REVENUE_NAMES)


def file_sums(inputs: Inputs, files: DataFrame) -> DataFrame:
    """Revenues, how many lines give them a value, and all lines, per file and product name of normal years."""
    loaded = with_parsed_fields(lines_of(inputs.lines, files)).where(F.col("reason").isNull())
    sales = S.exclude_period(loaded.select("export_file", "name", F.col("amount").alias("Price"),
                                           *calendar_columns("sale_date", inputs.calendar)))
    priced, season = F.col("Price").isNotNull(), F.col("IsSeason") == 1
    known = [F.count_if(value).alias(name) for value, name in zip((priced, priced | ~season, priced | season), KNOWN)]
    return S.seasonal_split(sales, keys=("export_file", "name"), more=[*known, F.count("*").alias("lines")])


def add_up(parts: list[DataFrame], key: str) -> DataFrame:
    """The sums of all ``parts`` per ``key``; keys left without lines go."""
    columns = (*S.REVENUE_NAMES, *KNOWN, "lines")
    together = reduce(DataFrame.union, (part.select(key, *columns) for part in parts))
    sums = [F.sum(F.coalesce(name, F.lit(0))).cast(MONEY_SUM if name in S.REVENUE_NAMES else "bigint").alias(name) for name in columns]
    return together.groupBy(key).agg(*sums).where("lines > 0")


def share_report(totals: DataFrame, dictionary: DataFrame) -> DataFrame:
    """The seasonal share per product, from totals per untranslated name."""
    named = translate(totals, dictionary).join(english_lookup(dictionary), "Product_en", "left")
    revenues = [F.when(F.sum(known) > 0, F.sum(name)).cast(MONEY_SUM).alias(name) for name, known in zip(S.REVENUE_NAMES, KNOWN)]
    sums = named.groupBy(*S.KEYS).agg(*revenues, F.sum("lines").alias("lines"))
    return sums.select(*S.KEYS, *S.REVENUE_NAMES, safe_share("Seasonal_Revenue", "Total_Revenue").alias("Seasonal_Share"), "lines")


def update_share_report(spark: SparkSession, inputs: Inputs, target: str, max_files: int | None = None) -> int:
    """Take up the files that have arrived since the last run, at most ``max_files``, and write the report anew.

    Of each batch the highest revision that has arrived counts, whether or not
    it has lines.  Returns the number of files taken up."""
    progress = read_or_none(spark, f"{target}/_progress")
    pending = pending_files(inputs.files, progress, max_files)
    n = pending.count()
    if not n:
        return 0
    run, number = uuid.uuid4().hex, 0
    newest = pending.groupBy("batch").agg(F.max("revision").alias("newest"))
    if progress is not None:
        earlier = progress.groupBy("batch").agg(F.max("revision").alias("earlier"))
        newest = newest.join(earlier, "batch", "left")
    else:
        newest = newest.withColumn("earlier", F.lit(None).cast("int"))
    counting = pending.join(newest, "batch").where("revision = newest AND revision >= coalesce(earlier, revision)")
    write_run(file_sums(inputs, counting), f"{target}/sums", run)
    sums = spark.read.parquet(f"{target}/sums")
    parts = [sums.where(F.col("load_run") == run)]
    if progress is not None:
        number, last = progress.select(F.max(F.struct("number", "load_run"))).first()[0]
        parts.append(spark.read.parquet(f"{target}/totals").where(F.col("load_run") == last))
        replaced = (progress.join(newest, "batch").where("revision = earlier AND newest > earlier")
                    .select(F.col("file_name").alias("export_file"), "load_run"))
        withdrawn = sums.join(replaced, ["export_file", "load_run"], "left_semi")
        parts.append(withdrawn.withColumns({name: -F.col(name) for name in (*S.REVENUE_NAMES, *KNOWN, "lines")}))
    write_run(add_up(parts, "name"), f"{target}/totals", run)
    totals = spark.read.parquet(f"{target}/totals").where(F.col("load_run") == run)
    write_run(share_report(totals, inputs.dictionary), f"{target}/report", run)
    (pending.select("file_name", "batch", "revision", "exported_at", F.lit(run).alias("load_run"), F.lit(number + 1).alias("number"))
     .write.mode("append").parquet(f"{target}/_progress"))
    return n


def read_share_report(spark: SparkSession, target: str) -> DataFrame:
    """The report as the last recorded run has written it."""
    last = spark.read.parquet(f"{target}/_progress").select(F.max_by("load_run", "number")).scalar()
    return spark.read.parquet(f"{target}/report").where(F.col("load_run") == last).drop("load_run")


def incremental_share_report(spark: SparkSession, data_dir: str, runs: int = 3, target: str | None = None) -> DataFrame:
    """Bring the report up to date with all export files, in about ``runs`` runs when none has been taken up before."""
    target = target or run_folder(spark, "incremental_share_report")
    inputs = Inputs(spark, data_dir)
    files_per_run = max(-(-inputs.files.count() // runs), 1)
    while update_share_report(spark, inputs, target, files_per_run):
        pass
    return read_share_report(spark, target)
