"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

Two fingerprints of 64 bits that differ in at most three bits agree in three of
six bit blocks at least.  Each distinct fingerprint therefore meets its partners
under one of twenty keys of three blocks.  There, a table of the distances to
fixed reference fingerprints, the pivots, rules most pairs out: by the triangle
inequality the distances of two near fingerprints to any pivot differ by no more
than the fingerprints do.  Only the remaining pairs are compared bit by bit.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sesong.llm.columns import with_computed
from sesong.llm.components import connected_components
from sesong.llm.storage import broadcast_if_small, checkpointed
from sesong.llm.text_arrays import mix

BITS = 64
PIVOTS = mix(np.arange(1, 17, dtype=np.uint64))


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """The majority of each bit over the XXH64 hashes (seed 42) of a text's word shingles.

    A-Z count as a-z.  A text with fewer words is one shingle; without words the result is 0."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words \
        else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64)
    bits = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i:i + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        bits += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint_texts(docs: DataFrame, text: str = "text", name: str = "simhash", shingle_words: int = 3,
                      keep: list[str] | None = None) -> DataFrame:
    """``docs`` with a column ``name``, the SimHash of each whole text as a signed 64-bit integer."""
    def compute(column):
        texts = column.cast(pa.large_binary()).fill_null(b"")
        hashes = np.fromiter((simhash(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
        return [pa.array(hashes.view(np.int64))]

    return with_computed(docs, text, f"{name} long", compute, keep)


def block_keys(fingerprint: str, max_distance: int) -> list:
    """Columns that are equal in at least one place for any two fingerprints within ``max_distance`` bits.

    The bits are cut into twice as many blocks as bits may differ; each key
    holds the bits of one half of the blocks."""
    blocks = max(2 * max_distance, 1)
    cuts = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [sum(1 << bit for bit in range(a, b)) for a, b in zip(cuts, cuts[1:])]
    keys = []
    for i, chosen in enumerate(combinations(masks, blocks - max_distance)):
        mask = sum(chosen)
        keys.append(F.xxhash64(F.lit(i), F.col(fingerprint).bitwiseAND(F.lit(mask - (1 << 64) * (mask >> 63)))))
    return keys


def link_group(keys: np.ndarray, prints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints within ``max_distance`` bits under equal ``keys`` (sorted).

    Of all such pairs, the links returned are enough to connect what the pairs
    connect, so their number stays below that of the fingerprints."""
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    order = np.lexsort((table[:, 0], keys))
    keys, prints, table = keys[order], prints[order], table[order]
    root = np.arange(len(keys))
    links = []
    left = np.arange(len(keys))
    for step in range(1, len(keys)):
        left = left[left + step < len(keys)]
        # Sorted by the first pivot's distance: once it is too far off, all later rows of the key are.
        left = left[(keys[left] == keys[left + step]) & (table[left + step, 0] - table[left, 0] <= max_distance)]
        if not len(left):
            break
        apart = left[root[left] != root[left + step]]
        near = apart[np.abs(table[apart] - table[apart + step]).max(1, initial=0) <= max_distance]
        near = near[np.bitwise_count(prints[near] ^ prints[near + step]) <= max_distance]
        for i in near.tolist():
            a, b = root[i], root[i + step]
            if a != b:
                links.append((i, i + step))
                first, last = np.searchsorted(keys, keys[i]), np.searchsorted(keys, keys[i], "right")
                group = root[first:last]
                group[group == max(a, b)] = min(a, b)
    pairs = np.array(links, np.int64).reshape(-1, 2)
    return prints[pairs[:, 0]], prints[pairs[:, 1]]


def split_large_groups(keyed: DataFrame, group_size: int) -> DataFrame:
    """``keyed`` (``key``, ``simhash``) with keys of more than ``group_size`` rows cut into smaller ones.

    The rows of such a key are dealt into chunks, and each two chunks get a key
    of their own.  All pairs still meet, but in many tasks of bounded size."""
    chunks = F.ceil(F.col("count") / group_size).cast("int")
    large = checkpointed(keyed.groupBy("key").count().filter(F.col("count") > group_size).select("key", chunks.alias("chunks")))
    own = F.pmod(F.xxhash64("simhash"), F.col("chunks")).cast("int")
    others = F.array_remove(F.sequence(F.lit(0), F.col("chunks") - 1), own)
    pairs = F.transform(others, lambda other: F.xxhash64("key", F.least(own, other), F.greatest(own, other)))
    keys = F.when(F.col("chunks").isNull(), F.array("key")).otherwise(pairs)
    return keyed.join(broadcast_if_small(large), "key", "left").select(F.explode(keys).alias("key"), "simhash")


def near_links(prints: DataFrame, max_distance: int = 3, group_size: int = 10_000) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct fingerprints ``simhash`` within ``max_distance`` bits.

    No task compares more than about twice ``group_size`` fingerprints at once."""
    def run(batches):
        held_keys, held_prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)

        def linked(keys, prints):
            a, b = link_group(keys, prints, max_distance)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            keys = np.concatenate((held_keys, batch.column(0).to_numpy()))
            prints = np.concatenate((held_prints, batch.column(1).to_numpy().view(np.uint64)))
            if not len(keys):
                continue
            whole = int(np.searchsorted(keys, keys[-1]))  # the last key may go on in the next batch
            if whole:
                yield linked(keys[:whole], prints[:whole])
            held_keys, held_prints = keys[whole:], prints[whole:]
        if len(held_keys):
            yield linked(held_keys, held_prints)

    keyed = prints.select(F.explode(F.array(*block_keys("simhash", max_distance))).alias("key"), "simhash")
    return split_large_groups(keyed, group_size).repartition("key").sortWithinPartitions("key").mapInArrow(run, "a long, b long")


def near_duplicate_groups(prints: DataFrame, doc_id: str = "doc_id", max_distance: int = 3) -> DataFrame:
    """``simhash``, ``component_id`` and ``first_simhash`` for every distinct fingerprint of ``prints``.

    ``prints`` holds ``doc_id`` and ``simhash``.  Documents belong together when
    a chain of fingerprints, each within ``max_distance`` bits of the next,
    connects them.  ``component_id`` is the smallest id in the group (null if it
    has none) and ``first_simhash`` the smallest fingerprint under that id."""
    distinct = checkpointed(prints.groupBy("simhash").agg(F.min(doc_id).alias("id")))
    components = connected_components(near_links(distinct, max_distance))
    members = distinct.join(components, distinct["simhash"] == components["node"], "left").select(
        "simhash", "id", F.coalesce("component", "simhash").alias("component"))
    first = F.min(F.struct(F.col("id").isNull(), "id", "simhash"))
    groups = members.groupBy("component").agg(first.alias("first"))
    return members.join(groups, "component").select(
        "simhash", F.col("first.id").alias("component_id"), F.col("first.simhash").alias("first_simhash"))


def drop_near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle_words: int = 3,
                         max_distance: int = 3) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates, the one with the smallest id.

    Rows with equal ids and fingerprints count as copies of each other.  Null
    and empty texts share the fingerprint 0 and form a group.  A group without
    any id keeps one row.  An empty table stays empty."""
    prints = checkpointed(fingerprint_texts(docs, text, "simhash", shingle_words, [doc_id])
                          .withColumnRenamed(doc_id, "id"))
    groups = near_duplicate_groups(prints, "id", max_distance)
    chosen = groups.filter("simhash = first_simhash").select(
        F.col("simhash").alias("_chosen"), F.col("component_id").alias("_component"))
    marked = fingerprint_texts(docs, text, "_simhash", shingle_words)
    return (marked.join(chosen, (F.col("_simhash") == F.col("_chosen")) & F.col(doc_id).eqNullSafe(F.col("_component")))
            .dropDuplicates(["_simhash"]).select(*docs.columns))
