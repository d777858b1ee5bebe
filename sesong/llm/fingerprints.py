"""Document fingerprints by locally consistent parsing.

A text is cut into phrases where its own symbols say so, never at fixed
offsets.  Deterministic coin tossing compares each symbol with its left
neighbour and keeps the lowest bit in which they differ; after a few rounds
every symbol has one of few labels, and phrases begin at the labels' local
minima.  Each phrase gets a name (a hash of its symbols), the names form the
next, about three times shorter sequence, and so on.  Equal passages therefore
get equal names, except for the few phrases at their edges, wherever they
stand.  The fingerprint is a small sketch of the set of phrase names.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sesong.llm.columns import with_computed
from sesong.llm.text_arrays import Texts, mix

SLOTS = 128
LEVELS = (2, 3, 4, 5)


def _shifted(x: np.ndarray, starts: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The left neighbours; ``first`` stands in where a text begins."""
    left = np.empty_like(x)
    left[1:] = x[:-1]
    left[starts] = first
    return left


def _toss(x: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Twice the position of the lowest bit that differs from the left neighbour, plus that bit.

    Neighbours that differ get labels that differ."""
    differs = x ^ _shifted(x, starts, ~x[starts])
    lowest = differs & (~differs + x.dtype.type(1))
    position = np.frexp(lowest.astype(np.float64))[1] - 1
    bit = (x & lowest) != 0
    return (2 * position + bit).astype(np.uint8)


_pairs = np.arange(65536, dtype=np.uint32)
_left, _right = (_pairs >> 8).astype(np.uint8), (_pairs & 255).astype(np.uint8)
_low = (_left ^ _right) & (~(_left ^ _right) + np.uint8(1))
#: The toss for every pair of bytes, by 256 * left + right.
SMALL_TOSS = (2 * np.maximum(np.frexp(_low.astype(np.float64))[1] - 1, 0) + ((_right & _low) != 0)).astype(np.uint8)


def _toss_small(x: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return SMALL_TOSS[(_shifted(x, starts, ~x[starts]).astype(np.uint16) << 8) | x]


def _merge_runs(names: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One symbol for each run of equal symbols, named by symbol and length."""
    new = names != _shifted(names, starts, ~names[starts])
    at = np.flatnonzero(new)
    lengths = np.diff(np.append(at, len(names)))
    merged = names[at].astype(np.uint64)
    long = lengths > 1
    merged[long] = mix(merged[long] + lengths[long].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    return merged, np.searchsorted(at, starts)


def next_level(names: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The phrase names of each text's symbols, and where each text's phrases begin."""
    names, starts = _merge_runs(names, starts)
    labels = _toss(names, starts)
    for _ in range(3):
        labels = _toss_small(labels, starts)
    right = np.empty_like(labels)
    right[:-1] = labels[1:]
    right[np.append(starts[1:], len(labels)) - 1] = 255
    begins = (labels < _shifted(labels, starts, np.uint8(0))) & (labels < right)
    begins[starts] = True
    at = np.flatnonzero(begins)
    place = np.arange(len(names)) - np.repeat(at, np.diff(np.append(at, len(names))))
    parts = mix(names + place.astype(np.uint64) * np.uint64(0xA0761D6478BD642F))
    return mix(np.add.reduceat(parts, at)), np.searchsorted(at, starts)


def sketch(texts: Texts, slots: int = SLOTS, levels: tuple[int, ...] = LEVELS) -> np.ndarray:
    """A row of ``slots`` bytes per text: in each slot the least of the names that fall there, or 0.

    An empty text has zeros only."""
    least = np.full(len(texts) * slots, np.iinfo(np.uint64).max, np.uint64)
    filled = np.flatnonzero(np.diff(texts.offsets))
    names, starts = texts.data, texts.offsets[:-1][filled]
    for level in range(1, max(levels) + 1 if len(filled) else 0):
        names, starts = next_level(names, starts)
        if level in levels:
            owner = np.repeat(filled, np.diff(np.append(starts, len(names))))
            keys = mix(names + np.uint64(level))
            np.minimum.at(least, owner * slots + (keys % np.uint64(slots)).astype(np.int64), keys >> np.uint64(8))
    found = least != np.iinfo(np.uint64).max
    values = np.where(found, 1 + mix(least) % np.uint64(255), 0)
    return values.astype(np.uint8).reshape(len(texts), slots)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The estimated share of common phrases, 0 to 1, for each pair of sketch rows; 1 for two empty texts.

    Equal sketches give exactly 1; the share that chance would make equal is taken off."""
    used = ((a != 0) | (b != 0)).sum(1)
    equal = ((a == b) & (a != 0)).sum(1)
    share = np.where(used, equal / np.maximum(used, 1), 1.0)
    return np.clip((share - 1 / 255) / (1 - 1 / 255), 0, 1)


def _sketches(column: pa.Array) -> np.ndarray:
    rows = [sketch(texts) for texts in Texts.of(column).slices()]
    return np.concatenate(rows) if rows else np.zeros((0, SLOTS), np.uint8)


def _binary(rows: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in rows], pa.binary())


def _rows(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint8).reshape(len(column), SLOTS)


def fingerprint_documents(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with a binary column ``name``, the sketch of each whole text.

    Equal texts have equal fingerprints; a null text counts as empty.  A column
    that already has this name is replaced."""
    return with_computed(docs, text, f"{name} binary", lambda column: [_binary(_sketches(column))])


def compare_fingerprints(docs: DataFrame, one: str, other: str, name: str) -> DataFrame:
    """``docs`` with a column ``name``: the ``likeness`` of two fingerprint columns."""
    @F.pandas_udf("double")
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(likeness(_rows(a), _rows(b)))

    return docs.withColumn(name, compare(one, other))


def followed_by(docs: DataFrame, key: str, columns: list[str], prefix: str = "next_",
                keys: DataFrame | None = None) -> DataFrame:
    """``docs`` with the ``columns`` of the row that follows by descending ``key``; the first follows the last.

    The range of keys is cut into many parts of like size, each ordered on its
    own; the first row of a part also joins the part before it, so no task has
    to see the whole order.  Null keys come last, and equal keys are ordered by
    ``columns``.  A single row follows itself.  ``keys`` may hold the same keys in
    a table that is cheaper to read, where columns of ``docs`` are computed."""
    keys = docs if keys is None else keys
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = keys.select(F.percentile_approx(key, [i / parts for i in range(1, parts)], 100 * parts)).first()[0]
    cuts = np.unique(np.array(cuts or [], np.int64))

    def part_of(values: pd.Series) -> np.ndarray:
        known = values.notna().to_numpy()
        values = values.fillna(0).to_numpy(np.int64)
        return np.where(known, len(cuts) - np.searchsorted(cuts, values), len(cuts) + 1)

    @F.pandas_udf("long")
    def part(values: pd.Series) -> pd.Series:
        return pd.Series(part_of(values))

    rows = keys.select(key).groupBy(part(key).alias("part")).agg(F.max(key).alias("head")).orderBy("part").collect()
    heads = {row["part"]: row["head"] for row in rows}
    before = {row["part"]: rows[i - 1]["part"] for i, row in enumerate(rows)}

    @F.pandas_udf("array<long>")
    def places(values: pd.Series) -> pd.Series:
        own = part_of(values)
        return pd.Series([[p, before[p]] if pd.isna(k) or k == heads[p] else [p] for p, k in zip(own, values)])

    order = [F.col("_copy"), F.col(key).desc_nulls_last(), *columns]
    window = Window.partitionBy("_part").orderBy(*order)
    return (docs.select("*", F.posexplode(places(key)).alias("_copy", "_part"))
            .select("*", *(F.lead(c).over(window).alias(prefix + c) for c in columns))
            .filter("_copy = 0").drop("_copy", "_part"))
