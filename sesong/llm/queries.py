"""The corpus operators over whole tables: each function takes a session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sesong.llm import (
    language_model, licenses, mixing, packing, personal_data, quality_model, quality_rules, resampling, simhash,
    token_counts, url_filter,
)
from sesong.llm.storage import checkpointed


def _documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Columns of the documents, a null text read as an empty one."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(*columns)
    return docs.withColumn("text", F.coalesce("text", F.lit("")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by the quality rules, with the counts that the verdict rests on."""
    docs = quality_rules.judge_documents(_documents(spark, folder, "doc_id", "text"), facts=True)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return docs.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and the smallest id of its group of near-duplicates."""
    prints = checkpointed(simhash.fingerprint_texts(_documents(spark, folder, "doc_id", "text"), keep=["doc_id"]))
    groups = simhash.near_duplicate_groups(prints)
    fingerprint = F.lower(F.lpad(F.hex("simhash"), 16, "0"))
    return prints.join(groups, "simhash").select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def source_targets(docs: DataFrame, size: str = "size") -> DataFrame:
    """Targets and draws for the sources of ``docs`` (``doc_id``, ``source`` and a size): 150% of all words, shared 3 : 1 : 2 in the order of the sources' names.

    No source is taken more than twice."""
    sources = mixing.source_sizes(docs, size)
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))  # one row per source
    weighted = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, (3, 1, 2))), (place - 1) % 3 + 1))
    return mixing.closest_draws(docs, mixing.share_out(checkpointed(weighted), share=1.5, most=2.0), size)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources takes."""
    docs = _documents(spark, folder, "doc_id", "source", "text")
    docs = checkpointed(docs.select("doc_id", "source", mixing.word_count().alias("size")))
    mixed = mixing.with_copies(docs, source_targets(docs))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def tokenizer_ranks() -> str:
    """The rank file of the default tokenizer, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document stands in training sequences of 2,048 tokens."""
    pieces = packing.cut_documents(_documents(spark, folder, "doc_id", "text"), tokenizer_ranks())
    pieces = checkpointed(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return packing.assign_sequences(pieces).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data or secrets."""
    found = personal_data.find_personal_data(_documents(spark, folder, "doc_id", "text"))

    def listed(spans: str) -> Column:
        rank = F.array(*map(F.lit, personal_data.KINDS))
        ordered = F.array_sort(F.transform(spans, lambda s: F.struct(
            F.array_position(rank, s["kind"]).alias("rank"), s["start"].alias("start"), s["end"].alias("end"),
            s["kind"].alias("kind"))))
        return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.withColumn("all", F.concat("spans", "learned")).select(
        "doc_id", *map(count, ("email", "ip", "card", "phone")), F.sha2(listed("spans"), 256).alias("base_sha256"), listed("all").alias("spans"))


def _fold(parts: int) -> Column:
    """A document's fold, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The learned quality of every document; a quarter of the labels is held out to measure it."""
    docs = _documents(spark, folder, "doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(_fold(4) != 2)
    model = quality_model.train(docs, labels.select("doc_id", F.col("quality").alias("label")))
    return quality_model.score_documents(docs, model, keep=["doc_id"]).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log probability of every document under a trigram model; a seventh of the documents is held out."""
    docs = _documents(spark, folder, "doc_id", "text")
    model = language_model.train(docs.filter(_fold(7) != 2))
    return language_model.score_documents(docs, model, keep=["doc_id"]).select(
        "doc_id", (_fold(7) == 2).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score", "perplexity")


#: Verdicts for parts of the web, by domain and beginning of the path.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}

#: Names of gambling, adult and pharmacy spam: whole parts of a host between dots and hyphens.
SPAM_NAMES = "(^|-)(bets|casino|poker|slots|porn|xxx|adult|pills|viagra|loans)[0-9]*(-|$)"


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep every page, by the rules for its url or else by a list of spam domains."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    labels = F.split(url_filter.url_host(), r"\.")
    spam = F.filter(F.sequence(F.lit(1), F.size(labels)), lambda i: F.get(labels, i - 1).rlike(SPAM_NAMES))
    domains = pages.select(F.explode(F.transform(spam, lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")))
                           .alias("key")).distinct()
    return url_filter.judge_urls(pages, URL_RULES, domains).select("page_id", "host", "path", "rule", "verdict")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Which licences every document names or states."""
    found = licenses.find_licenses(_documents(spark, folder, "doc_id", "text"))
    labels = F.array_sort(F.array_union("phrase_labels", "template_labels"))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"), F.array_max("places").cast("long").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join(labels, ",").alias("labels"), "score")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens every document has, and whether a context of 512 tokens is too short for it."""
    counted = token_counts.count_tokens(_documents(spark, folder, "doc_id", "text"), tokenizer_ranks())
    return counted.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "n_tokens",
                          (F.col("n_tokens") > 512).alias("over_limit"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A draw of 5% of the documents that prefers those which resemble the benchmark's texts."""
    drawn = resampling.resample(_documents(spark, folder, "doc_id", "text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
