"""Pack tokenised documents into training sequences of fixed length with little padding.

This is the cutting-stock problem, solved by column generation.  Documents
longer than a sequence are cut into whole sequences and a rest.  The pieces'
lengths are counted in classes of a few tokens; short pieces of equal length
are tied into bundles that fill a class exactly.  A linear program finds how often to use which
pattern of classes, and a knapsack recurrence prices new patterns until none
improves the program.  The pattern counts are rounded down, and the few pieces
left over are packed first-fit.  All of that works on a histogram of bounded
size.  Pieces are then ranked within their class, in parallel, and a piece's
rank tells its sequence.
"""

from __future__ import annotations

import base64
import json
import math
import os
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WIDTH = 8
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_encoder(ranks: str):
    """A byte-pair encoder from a rank file: per line a token's bytes in base 64 and its id.

    Tokens outside the ranks, such as an end-of-text mark, are the ``added_tokens``
    of the tokenizer's JSON file, which has the same name but for the ending."""
    import tiktoken

    with open(ranks, "rb") as lines:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(f"{os.path.splitext(ranks)[0]}.json", encoding="utf-8") as described:
        added = {token["content"]: token["id"] for token in json.load(described)["added_tokens"]}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens=added)


_encoders: dict = {}


def cut_documents(docs: DataFrame, ranks: str, capacity: int = 2048, end_id: int = 1, text: str = "text",
                  key: str = "doc_id") -> DataFrame:
    """The pieces of every document's tokens: ``doc_id, start, length, doc_tokens, ids``.

    A document's tokens are those of its whole text, then ``end_id``; a null
    text counts as empty, so it has that one token.  ``ids`` holds a piece's
    tokens as little-endian 32-bit integers, and ``start`` counts the tokens
    before it.  ``ranks`` is the path of the tokenizer's rank file."""
    schema = StructType().add("doc_id", docs.schema[key].dataType)
    for name, kind in (("start", "long"), ("length", "long"), ("doc_tokens", "long"), ("ids", "binary")):
        schema = schema.add(name, kind)

    def run(batches):
        if ranks not in _encoders:
            _encoders[ranks] = load_encoder(ranks)
        encode = partial(_encoders[ranks].encode, allowed_special="all")
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                rows, starts, lengths, totals, ids = [], [], [], [], []
                for row, value in enumerate(part.column(1)):
                    tokens = np.array(encode(value.as_py() or "") + [end_id], "<u4")
                    for start in range(0, len(tokens), capacity):
                        piece = tokens[start:start + capacity]
                        rows.append(row)
                        starts.append(start)
                        lengths.append(len(piece))
                        totals.append(len(tokens))
                        ids.append(piece.tobytes())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()),
                     pa.array(lengths, pa.int64()), pa.array(totals, pa.int64()), pa.array(ids, pa.binary())],
                    names=schema.names)

    return docs.select(key, text).mapInArrow(run, schema)


def best_pattern(values: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of ``sizes`` within ``capacity``: its value and how often it has each size."""
    best = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    order = np.argsort(sizes, kind="stable")
    sizes, values = sizes[order], values[order]
    fitting = np.searchsorted(sizes, np.arange(capacity + 1), "right")
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        if n := fitting[room]:
            worth = best[room - sizes[:n]] + values[:n]
            top = int(worth.argmax())
            if worth[top] > best[room]:
                best[room], choice[room] = worth[top], top
    pattern = np.zeros(len(sizes))
    room = capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[order[choice[room]]] += 1
            room -= sizes[choice[room]]
    return float(best[capacity]), pattern


def solve_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (rows) and how often to use each, fractions included, to cover ``demand`` with fewest sequences.

    A revised simplex method whose columns come from ``best_pattern``."""
    patterns = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1 / np.diag(patterns))
    amounts = inverse @ demand
    while True:
        prices = inverse.sum(0)
        value, pattern = best_pattern(prices, sizes, capacity)
        if value <= 1 + 1e-6:
            return patterns, amounts
        change = inverse @ pattern
        ratios = np.where(change > 1e-9, amounts / np.where(change > 1e-9, change, 1), np.inf)
        leaves = int(ratios.argmin())
        step = max(ratios[leaves], 0.0)
        amounts = np.maximum(amounts - step * change, 0)
        amounts[leaves] = step
        inverse[leaves] /= change[leaves]
        others = np.arange(len(change)) != leaves
        inverse[others] -= np.outer(change[others], inverse[leaves])
        patterns[leaves] = pattern


def plan_sequences(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[dict[int, int], int]]:
    """Patterns (how many pieces of each size) and their whole counts, which use up ``demand`` exactly."""
    if not len(sizes):
        return []
    plan, left = [], demand.astype(np.int64)
    for pattern, amount in zip(*solve_patterns(sizes, demand.astype(float), capacity)):
        pattern = pattern.astype(np.int64)
        used = pattern > 0
        count = min(int(amount + 1e-6), int((left[used] // pattern[used]).min())) if used.any() else 0
        if count:
            plan.append(({int(sizes[i]): int(pattern[i]) for i in np.flatnonzero(used)}, count))
            left -= count * pattern
    rooms: list[int] = []
    bins: list[dict[int, int]] = []
    for i in np.argsort(-sizes):
        for _ in range(int(left[i])):
            size = int(sizes[i])
            place = next((k for k, room in enumerate(rooms) if room >= size), None)
            if place is None:
                place = len(rooms)
                rooms.append(capacity)
                bins.append({})
            rooms[place] -= size
            bins[place][size] = bins[place].get(size, 0) + 1
    return plan + [(pattern, 1) for pattern in bins]


def _spreading_step(count: int) -> int:
    """A step that visits ``count`` places once each and puts neighbours far apart."""
    step = max(min(int(count * 0.618), 1 << 20), 1)
    while math.gcd(step, count) > 1:
        step += 1
    return step


def assign_sequences(pieces: DataFrame, capacity: int = 2048, width: int = WIDTH) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in a sequence of at most ``capacity`` tokens.

    ``pieces`` has ``doc_id``, ``start`` and ``length`` (1 to ``capacity``) and may
    have more columns.  Lengths are planned in units of ``width`` tokens, which
    bounds the plan.  Pieces of up to 8 units are planned in bundles of equally
    long ones, which take whole units, so that no padding comes from rounding up.
    Repeated rows are packed as often as they occur, and apart from each other
    where there are enough other pieces; an empty table gives an empty one."""
    parts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    short = min(8 * width, capacity // width)
    length = F.col("length")
    classed = pieces.withColumn("_class", F.when(length <= short, -length).otherwise(F.ceil(length / width))).withColumn(
        "_part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(parts)))  # a short piece's class is its length, negated
    counts = classed.groupBy("_class", "_part").agg(F.count("*").alias("_rows"))
    histogram = sorted((row["_class"], row["n"]) for row in counts.groupBy("_class").agg(F.sum("_rows").alias("n")).collect())

    # Each class takes up stretches of items of a size in units: (first rank, number of items, size, first item).
    demand: dict[int, int] = {}
    items: dict[int, list[tuple[int, int, int, int]]] = {}
    for kind, count in histogram:
        together = width // math.gcd(kind, width)  # so many pieces of a short length take whole units
        bundled = count // together * together if kind < 0 and count >= 8 * together else 0
        single = -(kind // width) if kind < 0 else kind
        items[kind] = []
        for first, rows, per, size in ((0, bundled, together, -kind * together // width), (bundled, count - bundled, 1, single)):
            if rows:
                items[kind].append((first, rows // per, size, demand.get(size, 0)))
                demand[size] = demand.get(size, 0) + rows // per
    steps = {size: _spreading_step(count) for size, count in demand.items()}
    sizes = sorted(demand)
    plan = plan_sequences(np.array(sizes, np.int64), np.array([demand[size] for size in sizes], np.int64), capacity // width)

    # For each size, in order: the first item that a pattern takes, how many a sequence takes, its first sequence.
    slots: dict[int, list[tuple[int, int, int]]] = {size: [] for size in sizes}
    placed_items = dict.fromkeys(slots, 0)
    sequences = 0
    for pattern, count in plan:
        for size, per in pattern.items():
            slots[size].append((placed_items[size], per, sequences))
            placed_items[size] += per * count
        sequences += count
    tables = {size: np.array(rows, np.int64).T for size, rows in slots.items()}

    @F.pandas_udf("long")
    def sequence_of(classes: pd.Series, ranks: pd.Series) -> pd.Series:
        found = np.zeros(len(classes), np.int64)
        classes, ranks = classes.to_numpy(), ranks.to_numpy()
        for kind in np.unique(classes):
            of_kind = np.flatnonzero(classes == kind)
            stretch = np.searchsorted([first for first, *_ in items[kind]], ranks[of_kind], "right") - 1
            for i, (first, number, size, first_item) in enumerate(items[kind]):
                rows = of_kind[stretch == i]
                item = (first_item + (ranks[rows] - first) % number) * steps[size] % demand[size]
                starts, per, sequence = tables[size]
                at = np.searchsorted(starts, item, "right") - 1
                found[rows] = sequence[at] + (item - starts[at]) // per[at]
        return pd.Series(found)

    earlier = Window.partitionBy("_class").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("_class", "_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    own = F.row_number().over(Window.partitionBy("_class", "_part").orderBy("doc_id", "start"))
    ranked = classed.join(before, ["_class", "_part"]).withColumn("_rank", F.col("_before") + own - 1)
    placed = ranked.withColumn("sequence_id", sequence_of("_class", "_rank"))
    order = Window.partitionBy("sequence_id").orderBy(F.desc("_class"), "_rank")
    offset = F.coalesce(F.sum("length").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return placed.withColumn("offset", offset).select(*pieces.columns, "sequence_id", "offset")
