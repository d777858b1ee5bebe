"""Mix sources to target weights by repeating or thinning out their documents.

Sizes are summed per source, and each source's target over its size gives a
repetition rate.  A document is emitted ``floor(rate)`` times, and once more if
a number drawn from the hash of its id lies below the rate's fraction.  Of a few
seeds for that hash, each source takes the one that comes closest to its target.
No source has to be sorted or gathered, however large, and reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sesong.llm.storage import broadcast_if_small, checkpointed

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    """The number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_sizes(docs: DataFrame, size: str = "size", source: str = "source") -> DataFrame:
    """``source`` and ``source_size``, one row per source; documents without a source form one of their own."""
    return checkpointed(docs.groupBy(F.col(source).alias("source")).agg(F.sum(size).alias("source_size")))


def share_out(sources: DataFrame, share: float = 1.0, most: float = 2.0) -> DataFrame:
    """``sources`` with a column ``target``: their parts of ``share`` times the size of all sources.

    The parts are in proportion to the column ``weight``, but none is above
    ``most`` times its source's size; what a source can't take goes to the
    others by weight.  If all sources are at that limit, the rest stays unused.
    The column ``seed`` starts every source's draw; see ``closest_draws``."""
    limit = most * F.col("source_size")
    per_weight = 0.0
    while True:
        part = F.lit(per_weight) * F.col("weight")
        full, open_weight, total = sources.agg(
            F.sum(F.when(part >= limit, limit).otherwise(0.0)), F.sum(F.when(part < limit, F.col("weight"))),
            F.sum("source_size")).first()
        if not open_weight:
            break
        raised = (share * total - full) / open_weight
        if raised <= per_weight * (1 + 1e-12):
            break
        per_weight = raised
    return sources.withColumn("target", F.least(limit, F.lit(per_weight) * F.col("weight")).cast("double")).withColumn(
        "seed", F.lit(0))


def copies(rate: Column, key: str = "doc_id", seed: str = "seed") -> Column:
    """How often a document is emitted at ``rate``: its whole part, and one more with its fraction as probability."""
    draw = F.shiftrightunsigned(F.xxhash64(F.col(seed), F.col(key)), 11) / F.lit(float(1 << 53))
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long")


def with_copies(docs: DataFrame, targets: DataFrame, key: str = "doc_id", source: str = "source") -> DataFrame:
    """``docs`` with ``source_size``, ``target``, ``seed`` and ``copies`` from ``targets`` (see ``share_out``).

    They replace columns of these names.  Rows with equal ids are drawn alike.  A source of size 0 has the rate 0."""
    added = ["source_size", "target", "seed"]
    rates = broadcast_if_small(targets.select(F.col("source").alias("_source"), *added))
    kept = [c for c in docs.columns if c.lower() not in (*added, "copies")]
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    return (docs.select(*kept).join(rates, F.col(source).eqNullSafe(F.col("_source")))
            .withColumn("copies", copies(rate, key)).drop("_source"))


def closest_draws(docs: DataFrame, targets: DataFrame, size: str = "size", key: str = "doc_id", source: str = "source",
                  seeds: int = 32) -> DataFrame:
    """``targets`` with the seed, of ``seeds`` many, whose draw brings each source closest to its target.

    A few long documents can hold most of a small source, so a single draw
    may miss its target widely.  All draws are summed in one pass over the sizes."""
    tried = targets.withColumn("seed", F.explode(F.sequence(F.lit(0), F.lit(seeds - 1))))
    sized = docs.select(F.col(key).alias("_key"), F.col(source).alias("source"), F.col(size).alias("_size"))
    taken = (with_copies(sized, tried, "_key").groupBy("source", "source_size", "target", "seed")
             .agg(F.sum(F.col("copies") * F.col("_size")).alias("taken")))
    best = F.min(F.struct(F.abs(F.col("taken") - F.col("target")), "seed"))
    return checkpointed(taken.groupBy("source", "source_size", "target").agg(best["seed"].alias("seed")))


def mix_documents(docs: DataFrame, targets: DataFrame, key: str = "doc_id", source: str = "source") -> DataFrame:
    """The rows of ``docs``, each as often as its source's target asks for."""
    rows = docs.select(F.struct("*").alias("_row"), F.col(key).alias("_key"), F.col(source).alias("_origin"))
    repeated = with_copies(rows, targets, "_key", "_origin").filter("copies > 0")
    return repeated.select("_row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("_row.*")
