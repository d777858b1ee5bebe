"""From raw documents to packed training sequences, in stages that each read what the last one wrote."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sesong.llm import mixing, packing, personal_data, quality_rules, queries, simhash
from sesong.llm.storage import checkpointed
from sesong.session import checkpoint_root


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that no quality rule rejects."""
    return quality_rules.keep_good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data and secrets replaced by their kind."""
    redacted = personal_data.redact_documents(docs)
    return redacted.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as often as their source's share of the mix asks for."""
    sizes = checkpointed(docs.select("doc_id", "source", mixing.word_count().alias("size")))
    return mixing.mix_documents(docs, queries.source_targets(sizes))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens, each piece with its place in a training sequence."""
    return packing.assign_sequences(packing.cut_documents(docs, queries.tokenizer_ranks()))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; returns the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    work = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{place}")
        docs = spark.read.parquet(f"{work}/{place}")
    return docs
