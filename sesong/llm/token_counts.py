"""Count the tokens of texts of any length, cutting very long ones into overlapping chunks.

A chunk's encoding may go wrong where the text was cut, so two neighbours are
spliced at a boundary that both encodings have and that any encoding must have:
the tokenizer splits texts between a word and what follows it, and merges
nothing across such a place.  If an overlap holds no such boundary, the text is
cut again with wider chunks and overlaps, in the end into a single one.  Chunks
are dealt over all tasks, so a huge document does not keep one task busy.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sesong.llm.columns import with_computed
from sesong.llm.packing import load_encoder
from sesong.llm.storage import broadcast_if_small, checkpointed

#: Places where the tokenizer always splits: between a letter or digit and anything else, and between punctuation and a space.
STABLE = regex.compile(r"(?<=[\p{L}\p{N}])(?![\p{L}\p{N}])|(?<=\p{P})(?= )")

_encoders: dict = {}


def _encoder(ranks: str):
    """The encoder of a rank file, loaded once per worker."""
    if ranks not in _encoders:
        _encoders[ranks] = load_encoder(ranks)
    return _encoders[ranks]


def cut_text(text: str, chunk: int, overlap: int) -> list[tuple[int, str]]:
    """Starts and texts of chunks of at most ``chunk`` characters, each sharing ``overlap`` with the next."""
    last = max(len(text) - overlap, 1)
    return [(start, text[start:start + chunk]) for start in range(0, last, chunk - overlap)]


def stable_boundaries(ranks: str, piece: str, overlap: int) -> tuple[int, list[tuple[int, int]], list[tuple[int, int]]]:
    """A chunk's number of tokens, and the stable boundaries in its first and last ``overlap`` characters.

    Each boundary has its place in characters and the number of tokens before it."""
    encoder = _encoder(ranks)
    tokens = encoder.decode_tokens_bytes(encoder.encode(piece, allowed_special="all"))
    ends = np.cumsum(list(map(len, tokens)))

    def within(start: int, stop: int) -> list[tuple[int, int]]:
        places = [m.start() for m in STABLE.finditer(piece, start, stop) if start < m.start() < stop]
        before = len(piece[:start].encode())
        found = []
        for place in places:
            before += len(piece[start:place].encode())
            start = place
            token = int(np.searchsorted(ends, before))
            if token < len(ends) and ends[token] == before:  # not inside an added token
                found.append((place, token + 1))
        return found

    return len(ends), within(0, overlap), within(len(piece) - overlap, len(piece))


def count_long_texts(texts: DataFrame, ranks: str, chunk: int, overlap: int) -> DataFrame:
    """``key`` and ``n_tokens`` of every distinct ``key`` of ``texts`` (``key``, ``text``; equal keys have equal texts).

    ``overlap`` is longer than any added token and at most half of ``chunk``."""
    def cut(batches):
        for batch in batches:
            for key, text in zip(*map(pa.Array.to_pylist, batch.columns)):
                starts, pieces = zip(*cut_text(text, chunk, overlap))
                yield pa.RecordBatch.from_pydict({"key": [key] * len(starts), "joint": range(len(starts)), "start": starts,
                                                  "piece": pieces, "last": [start == starts[-1] for start in starts]})

    def encode(batches):
        # A chunk adds its tokens; at a joint the tokens before the boundary count for the earlier chunk only.
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                total, first, final = stable_boundaries(ranks, row["piece"], overlap)
                key, joint, start = row["key"], row["joint"], row["start"]
                rows.append((key, None, None, total))
                if joint:
                    rows += [(key, joint, start + place, -tokens) for place, tokens in first] or [(key, joint, None, None)]
                if not row["last"]:
                    rows += [(key, joint + 1, start + place, tokens - total) for place, tokens in final] or [(key, joint + 1, None, None)]
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], schema=found)

    found = pa.schema([("key", pa.string()), ("joint", pa.int64()), ("place", pa.int64()), ("tokens", pa.int64())])
    done = None
    while True:
        chunks = (texts.select("key", "text").mapInArrow(cut, "key string, joint long, start long, piece string, last boolean")
                  .dropDuplicates(["key", "joint"]))
        rows = chunks.mapInArrow(encode, "key string, joint long, place long, tokens long")
        shared = rows.groupBy("key", "joint", "place").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("sides"))
        # Both neighbours must have the boundary; the sum over a joint's first one corrects the total.
        usable = F.col("joint").isNull() | (F.col("place").isNotNull() & (F.col("sides") == 2))
        joints = shared.groupBy("key", "joint").agg(F.min_by("tokens", F.when(usable, F.coalesce("place", F.lit(0)))).alias("tokens"))
        counts = checkpointed(joints.groupBy("key").agg(F.sum("tokens").alias("n_tokens"), F.every(F.col("tokens").isNotNull()).alias("aligned")))
        whole = counts.filter("aligned").select("key", "n_tokens")
        done = whole if done is None else done.union(whole)
        failed = counts.filter("not aligned").select("key")
        if failed.isEmpty():
            return done
        texts = texts.join(broadcast_if_small(failed), "key", "left_semi")
        chunk, overlap = 8 * chunk, 8 * overlap


def count_tokens(docs: DataFrame, ranks: str, text: str = "text", chunk: int = 1 << 14, overlap: int = 256) -> DataFrame:
    """``docs`` with ``n_tokens``, the number of tokens of each whole text.

    ``ranks`` is the path of the tokenizer's rank file.  Texts of more than
    ``chunk`` bytes are cut up; equal ones are counted once.  A null text counts
    as empty and has no tokens.  A column of ``docs`` named ``n_tokens`` gives way."""
    def compute(column):
        encoder = _encoder(ranks)
        return [pa.array([len(encoder.encode(value.as_py() or "", allowed_special="all")) for value in column], pa.int64())]

    docs = docs.select([f"`{name}`" for name in docs.columns if name.lower() != "n_tokens"])
    long = F.coalesce(F.octet_length(text), F.lit(0)) > chunk
    short = with_computed(docs.filter(~long), text, "n_tokens long", compute)
    key = F.sha2(text, 256)
    counts = count_long_texts(docs.filter(long).select(key.alias("key"), F.col(text).alias("text")), ranks, chunk, overlap)
    counts = broadcast_if_small(counts.select(F.col("key").alias("_key"), "n_tokens"))
    return short.unionByName(docs.filter(long).join(counts, key == F.col("_key")).drop("_key"))
