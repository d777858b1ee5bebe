"""Draw the documents that resemble a target text collection, by importance resampling.

Runs of one to three words are hashed into a fixed number of buckets.  How much
more frequent a bucket is in the target than in the corpus gives its gain, and a
document's weight is the sum of its gains.  Adding Gumbel noise to the weights
and taking the highest scores draws documents without replacement, with chances
that follow their weights.  The lowest score drawn is found by counting scores
above given thresholds until one is left, so no task sorts or holds them all.
"""

from __future__ import annotations

from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sesong.llm.columns import with_computed
from sesong.llm.storage import checkpointed

#: Bytes outside words (all but 0-9, A-Z, a-z and those of other characters) become spaces, A-Z become a-z.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def feature_hashes(text: bytes) -> tuple[int, np.ndarray]:
    """A text's number of words, and the CRC-32 of every run of one to three words joined by a space."""
    words = text.translate(WORD_BYTES).split()
    following = [b" " + word for word in words]
    ones = list(map(crc32, words))
    twos = list(map(crc32, following[1:], ones))
    threes = list(map(crc32, following[2:], twos))
    return len(words), np.array(ones + twos + threes, np.int64)


def feature_counts(docs: DataFrame, text: str = "text", buckets: int = 10_000) -> np.ndarray:
    """How many word runs of all ``docs`` fall into each bucket.

    Each task adds up its own documents, so the driver gets ``buckets`` rows however large the corpus is."""
    def run(batches):
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for value in batch.column(0).cast(pa.large_binary()).drop_null():
                totals += np.bincount(feature_hashes(value.as_py())[1] % buckets, minlength=buckets)
        filled = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(totals[filled])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for bucket, n in docs.select(text).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of each bucket's share in the target over that in the corpus, with one added to every count."""
    corpus, target = corpus + 1.0, target + 1.0
    return np.floor(1000 * np.log(target * corpus.sum() / (corpus * target.sum()))).astype(np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_words``, ``n_features`` and ``weight``, the sum of its word runs' ``gains``; all 0 without words or text."""
    def compute(column):
        rows = np.zeros((3, len(column)), np.int64)
        for i, value in enumerate(column.cast(pa.large_binary()).fill_null(b"")):
            words, hashes = feature_hashes(value.as_py())
            rows[:, i] = words, len(hashes), gains[hashes % len(gains)].sum()
        return list(map(pa.array, rows))

    return with_computed(docs, text, "n_words long, n_features long, weight long", compute, keep)


def gumbel_noise(doc_id: str = "doc_id", seed: int = 42) -> Column:
    """1000 times a Gumbel-distributed number that depends on the seed and the id alone; a null id counts as an empty one."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def nth_highest(rows: DataFrame, column: str, n: int, steps: int = 16) -> tuple[int, int]:
    """The ``n``-th highest value of an integer column without nulls (1 <= n <= rows), and how many rows lie above it.

    Bisection by counting: each job counts the rows above ``steps - 1``
    thresholds between the bounds, until the bounds meet."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    above = 0  # rows above ``high``; the value sought is at least ``low`` and at most ``high``
    while low < high:
        cuts = sorted({low + (high - low) * i // steps for i in range(steps)})
        counts = rows.agg(*(F.count_if(F.col(column) > cut) for cut in cuts)).first()
        place = next((i for i, count in enumerate(counts) if count < n), len(cuts))
        if place:
            low = cuts[place - 1] + 1
        if place < len(cuts):
            high, above = cuts[place], counts[place]
    return low, above


def draw_highest(scored: DataFrame, n: int, score: str = "score", doc_id: str = "doc_id", among: Column | None = None) -> DataFrame:
    """``scored`` with ``rank``: 1, 2, 3... for the ``n`` rows with the highest scores, null for the others.

    ``scored`` is a stored or cheap table, read several times.  Of equal scores
    the smaller id comes first and a null id last; of rows equal in both, any
    do.  Only rows that meet ``among`` are drawn (all by default); if there are
    fewer than ``n``, all of them are."""
    among = F.lit(True) if among is None else F.coalesce(among, F.lit(False))
    # Ids in reverse order, so that a higher value comes first in both columns.
    order = F.coalesce(F.bitwise_not(F.col(doc_id).cast("long")), F.lit(-2 ** 63))
    keyed = scored.withColumn("_among", among).withColumn("_order", order)
    eligible = keyed.filter("_among").select(score, "_order")
    n = min(n, eligible.count())
    if n < 1:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    cutoff, above = nth_highest(eligible, score, n)
    last_id, _ = nth_highest(eligible.filter(F.col(score) == cutoff), "_order", n - above)
    drawn = F.col("_among") & ((F.col(score) > cutoff) | (F.col(score) == cutoff) & (F.col("_order") >= last_id))

    # Partitions hold consecutive ranges, so a row's rank is its place in its partition after all rows of earlier ones.
    ranges = checkpointed(keyed.filter(drawn).repartitionByRange(F.desc(score), F.desc("_order"))
                          .sortWithinPartitions(F.desc(score), F.desc("_order")))
    placed = ranges.withColumn("_place", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_place", 33))
    sizes = placed.groupBy("_part").agg(F.count("*").alias("_rows"))  # one row per partition
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    placed = placed.join(F.broadcast(before), "_part")
    rank = F.col("_before") + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    ranked = placed.withColumn("rank", F.when(rank <= n, rank).cast("long"))  # rows equal to the last one may go beyond n
    rest = keyed.filter(~drawn).withColumn("rank", F.lit(None).cast("long"))
    columns = [*scored.columns, "rank"]
    return ranked.select(columns).unionByName(rest.select(columns))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42, buckets: int = 10_000,
             text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Draw ``percent`` of the ``docs`` with at least ``min_words`` words, preferring those that resemble ``target``.

    Both tables have a column ``text``; null texts count as empty.  The result
    has ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document;
    the rank of those not drawn is null.  The same rows and seed give the same draw."""
    count = partial(feature_counts, text=text, buckets=buckets)
    weighed = weigh_documents(docs, bucket_gains(count(docs), count(target)), text, [doc_id])
    scored = checkpointed(weighed.withColumn("score", F.col("weight") + gumbel_noise(doc_id, seed)))
    long_enough = F.col("n_words") >= min_words
    drawn = percent * scored.filter(long_enough).count() // 100
    return draw_highest(scored, drawn, doc_id=doc_id, among=long_enough).drop("n_words")
