"""Streaming fact ingest and running revenue totals.

Export lines arrive as a stream (here a growing Parquet folder);
the manifest and the dictionary are static and joined to each micro-batch.  Sinks are exactly-once:

* the fact and the quarantine use the file sink, whose commit log in the
  checkpoint makes a restarted query neither lose nor repeat a micro-batch;
* the running totals are a stateful streaming aggregation whose state lives
  in the checkpoint; each micro-batch rewrites the (small) result table.

No watermark is set: a late line updates its product whatever its date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sesong.config import DEFAULT_CALENDAR
from sesong.functions.numbers import safe_share
from sesong.operators import seasonality as S
from sesong.operators.cleaning import lines_of, quarantine, with_parsed_fields
from sesong.operators.warehouse import english_lookup, fact_from_checked
from sesong.functions.dates import calendar_columns
from sesong.plans.inputs import Inputs
from sesong.plans.loads import LINEAGE_FACT
from sesong.session import run_folder
from sesong.sources.tables import read_table


def line_stream(spark: SparkSession, data_dir: str, max_bytes_per_trigger: str | None = None) -> DataFrame:
    """The export lines as a stream of the Parquet files named ``export_lines*.parquet``
    in ``data_dir`` (a single file or a folder of part files both match).

    A micro-batch takes all files that have arrived, or about
    ``max_bytes_per_trigger`` of them."""
    schema = read_table(spark, data_dir, "export_lines").schema
    reader = spark.readStream.schema(schema)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(f"{data_dir.rstrip('/')}/export_lines*.parquet")


def start_fact_ingest(spark: SparkSession, data_dir: str, out_dir: str, available_now: bool = True):
    """Start the two ingest queries (fact rows, rejected lines); returns them."""
    inputs = Inputs(spark, data_dir)
    checked = with_parsed_fields(lines_of(line_stream(spark, data_dir), inputs.files))
    fact = fact_from_checked(checked, inputs.dictionary).select(*LINEAGE_FACT)
    rejected = quarantine(checked)
    queries = []
    for name, df in (("fact", fact), ("quarantine", rejected)):
        writer = (df.writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", f"{out_dir}/_checkpoints/{name}")
                  .option("path", f"{out_dir}/{name}"))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        queries.append(writer.start())
    return queries


def streaming_fact_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the whole line stream and return the fact sink's committed rows."""
    out_dir = out_dir or run_folder(spark, "streaming_fact_ingest")
    for q in start_fact_ingest(spark, data_dir, out_dir):
        q.awaitTermination()
    return spark.read.parquet(f"{out_dir}/fact").select(*LINEAGE_FACT)


def _revenue_state(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    checked = with_parsed_fields(lines_of(line_stream(spark, data_dir), inputs.files))
    fact = fact_from_checked(checked, inputs.dictionary)
    base = fact.join(english_lookup(inputs.dictionary), "Product_en", "left").select(
        "Product_en", "Product_cz", "Price", *calendar_columns("Date", DEFAULT_CALENDAR))
    return S.seasonal_split(base.where(F.col("PeriodType") == "Normal"))


def start_product_revenue(spark: SparkSession, data_dir: str, out_dir: str, available_now: bool = True):
    """Start the running-totals query; each micro-batch rewrites ``out_dir/result``."""
    result = f"{out_dir}/result"

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.withColumn("Seasonal_Share", safe_share("Seasonal_Revenue", "Total_Revenue")) \
            .write.mode("overwrite").parquet(result)

    writer = (_revenue_state(spark, data_dir).writeStream.outputMode("complete")
              .option("checkpointLocation", f"{out_dir}/_checkpoints/revenue")
              .foreachBatch(publish))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def streaming_product_revenue(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Consume the whole line stream and return the final running totals."""
    out_dir = out_dir or run_folder(spark, "streaming_product_revenue")
    start_product_revenue(spark, data_dir, out_dir).awaitTermination()
    return spark.read.parquet(f"{out_dir}/result").select(
        *S.KEYS, *S.REVENUE_NAMES, "Seasonal_Share")
