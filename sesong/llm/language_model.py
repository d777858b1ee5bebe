"""An interpolated modified Kneser-Ney n-gram model, counted in Spark and scored from memory-mapped arrays.

Counting tasks add up the n-grams they see and send them on in buckets by the
word before the last.  All contexts of an n-gram end with that word and all its
shorter forms contain it, so one task of the next stage counts every order of
most n-grams; those of very frequent words are spread over all buckets, and a
third stage completes what is known of their contexts, together with the counts
of single words.  Both stages write arrays sorted by hash to the shared folder:
single words by all 64 bits of it, longer n-grams by some 50 bits.
Scoring tasks map these files and look up a slice of documents at a time; the
machine's page cache holds what is in use, not the workers.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sesong.llm.columns import with_computed
from sesong.llm.storage import sample_texts
from sesong.llm.text_arrays import Texts, pair_hash
from sesong.session import checkpoint_root

START, END = np.uint64(1), np.uint64(2)
BUFFERED_TOKENS = 3_000_000
SCORED_BYTES = 4 << 20


def token_grams(texts: Texts, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """For every token the ``order - 1`` tokens before it and itself, oldest first, and its document.

    Tokens are the hashes of the lower-cased words and an end after each
    document's last; what would lie before the first is the start."""
    texts = texts.lowered()
    documents = texts.word_documents
    sizes = texts.totals(documents) + 1
    tokens = np.full(len(documents) + len(texts), END)
    tokens[np.arange(len(documents)) + documents] = texts.word_hashes
    place = np.arange(len(tokens)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    grams = [tokens]
    for back in range(1, order):
        earlier = np.full(len(tokens), START)
        later = np.flatnonzero(place >= back)
        earlier[later] = tokens[later - back]
        grams.insert(0, earlier)
    return grams, np.repeat(np.arange(len(texts)), sizes)


def gram_hash(words: list[np.ndarray]) -> np.ndarray:
    """A hash of each sequence of words, given as columns; that of a single word is its own."""
    return reduce(lambda later, word: pair_hash(word, later), reversed(words))


def bucket_of(words: np.ndarray, buckets: int) -> np.ndarray:
    return (((words >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)).astype(np.int64)


def gram_bucket(grams: list[np.ndarray], frequent: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each n-gram: that of the word before the last, or of the last two words if that one is ``frequent``."""
    before = grams[-2]
    return bucket_of(np.where(np.isin(before, frequent), gram_hash(grams[-2:]), before), buckets)


def frequent_words(docs: DataFrame, buckets: int, text: str = "text", sample_rows: int = 1000) -> np.ndarray:
    """The words that precede more tokens than a bucket's even share, by a sample of ``sample_rows`` texts.

    They only decide where n-grams are counted, not what is counted."""
    (before, _), _ = token_grams(Texts.of(pa.array(sample_texts(docs, text, sample_rows) or [""], pa.string())), 2)
    words, counts = np.unique(before, return_counts=True)
    return words[counts * buckets > len(before)]


def _summed(keys: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct keys in order, a place where each stood, and the columns' sums per key."""
    order = np.argsort(keys)
    new = np.ones(len(keys), bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    first = np.flatnonzero(new)
    return keys[order[first]], order[first], *(np.add.reduceat(c[order], first) if len(first) else c for c in columns)


def _narrow(array: np.ndarray) -> np.ndarray:
    """The same whole numbers in the smallest type that holds them."""
    return array.astype(np.min_scalar_type(int(array.max(initial=0))))


def _packed(array: np.ndarray) -> bytes:
    """The numbers, compressed with their first bytes together, then their second bytes and so on."""
    array = np.ascontiguousarray(_narrow(array)).ravel()
    lanes = array.view(np.uint8).reshape(-1, array.itemsize).T
    return array.dtype.str.encode() + array.nbytes.to_bytes(8, "little") + pa.compress(lanes.tobytes(), "zstd", asbytes=True)


def _unpacked(value: bytes) -> np.ndarray:
    kind, size = np.dtype(value[:3].decode()), int.from_bytes(value[3:11], "little")
    lanes = np.frombuffer(pa.decompress(value[11:], size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(lanes.reshape(kind.itemsize, -1).T).view(kind).ravel()


def _write(folder: str, name: str, array: np.ndarray) -> None:
    """Save an array; a repeated or parallel attempt of the same task replaces it by an equal file."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    attempt = f"{path}/.{name}-{uuid.uuid4().hex}"
    with store.open_output_stream(attempt) as out:
        np.lib.format.write_array(out, np.ascontiguousarray(array), allow_pickle=False)
    store.move(attempt, f"{path}/{name}.npy")


_mapped: dict[tuple[str, str], np.ndarray] = {}


def _read(folder: str, name: str) -> np.ndarray:
    """The array, memory-mapped; from a store that can't be mapped it is copied to an unnamed local file first."""
    if (folder, name) not in _mapped:
        store, path = fs.FileSystem.from_uri(folder)
        path = f"{path}/{name}.npy"
        if store.get_file_info(path).type == fs.FileType.NotFound:  # nothing fell into this bucket
            return np.zeros(0, np.uint64)
        if isinstance(store, fs.LocalFileSystem):
            _mapped[folder, name] = np.load(path, mmap_mode="r")
        else:
            handle, local = tempfile.mkstemp(suffix=".npy")
            with store.open_input_stream(path) as source, os.fdopen(handle, "wb") as target:
                while block := source.read(1 << 24):
                    target.write(block)
            _mapped[folder, name] = np.load(local, mmap_mode="r")
            os.unlink(local)
    return _mapped[folder, name]


SPREAD = np.uint64(0x9E3779B97F4A7C15)
KEYS_PER_CELL = 8


def _cell_and_rest(keys: np.ndarray, bits: int, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """The cell of each spread key, its first ``bits`` bits, and what is compared within the cell: all bits or the next 32."""
    rest = keys if kind == np.uint64 else (keys >> np.uint64(32 - bits)).astype(np.uint32)
    return (keys >> np.uint64(64 - bits)).astype(np.int64), rest


def _write_table(folder: str, name: str, keys: np.ndarray, values: np.ndarray, exact: bool = False) -> None:
    """Save a row of ``values`` for each key; few rows differ, so each is saved once and the keys point to it.

    Keys are sorted within cells.  Unless ``exact``, 32 bits of a key are kept
    beside its cell: a strange key then passes for a stored one about once in
    500 million times."""
    keys = keys * SPREAD
    order = np.argsort(keys)
    bits = min(max(1, (len(keys) // KEYS_PER_CELL).bit_length()), 32)
    cells, rest = _cell_and_rest(keys[order], bits, np.dtype(np.uint64 if exact else np.uint32))
    _, first, row = np.unique(gram_hash(list(values.astype(np.uint64).T)), return_index=True, return_inverse=True)
    _write(folder, f"{name}-cells", _narrow(np.searchsorted(cells, np.arange((1 << bits) + 1))))
    _write(folder, f"{name}-rows", _narrow(row[order]))
    _write(folder, f"{name}-values", _narrow(values[first]))
    _write(folder, name, rest)


def _read_rows(folder: str, name: str, keys: np.ndarray, width: int) -> np.ndarray:
    """The row of ``width`` values of each key; zeros where a key isn't stored."""
    found = np.zeros((len(keys), width), np.int64)
    stored = _read(folder, name)
    if not len(stored):
        return found
    starts = _read(folder, f"{name}-cells")
    cell, rest = _cell_and_rest(keys * SPREAD, (len(starts) - 1).bit_length() - 1, stored.dtype)
    at, end = starts[cell].astype(np.int64), starts[cell + 1].astype(np.int64)
    last = end
    while (at < end).any():  # halve what is left of all cells at once
        middle = (at + end) // 2
        before = (at < end) & (stored[np.minimum(middle, len(stored) - 1)] < rest)
        at, end = np.where(before, middle + 1, at), np.where(before, end, np.minimum(middle, end))
    hit = np.flatnonzero((at < last) & (stored[np.minimum(at, len(stored) - 1)] == rest))
    found[hit] = _read(folder, f"{name}-values")[_read(folder, f"{name}-rows")[at[hit]]]
    return found


def _count_grams(order: int, buckets: int, frequent: np.ndarray):
    """Send the n-grams of some documents to their buckets, as places in a list of the words that occur there."""
    schema = pa.schema([("bucket", pa.int64()), ("words", pa.binary()), ("places", pa.binary()), ("n", pa.binary())])

    def flush(parts):
        grams = [np.concatenate(column) for column in zip(*parts)]
        _, first, counts = _summed(gram_hash(grams), np.ones(len(grams[0]), np.int64))
        grams = [column[first] for column in grams]
        bucket = gram_bucket(grams, frequent, buckets)
        half = np.uint64(32)  # equal contexts side by side take less room
        order = np.argsort(grams[-2] >> half << half | grams[0] >> half)
        order = order[np.argsort(_narrow(bucket)[order], kind="stable")]
        cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
        rows = []
        for i in np.flatnonzero(np.diff(cuts)):
            rows_of_bucket = order[cuts[i]:cuts[i + 1]]
            words, places = np.unique(np.concatenate([column[rows_of_bucket] for column in grams]), return_inverse=True)
            rows.append({"bucket": i, "words": _packed(np.diff(words, prepend=np.uint64(0))), "places": _packed(places), "n": _packed(counts[rows_of_bucket])})
        return pa.RecordBatch.from_pylist(rows, schema)

    def run(batches):
        parts, size = [], 0
        for batch in batches:
            for texts in Texts.of(batch.column(0)).slices():
                parts.append(token_grams(texts, order)[0])
                size += len(parts[-1][0])
                if size >= BUFFERED_TOKENS:
                    yield flush(parts)
                    parts, size = [], 0
        if size:
            yield flush(parts)

    return run


#: What is stored of a word or context: how often it occurs, how many words it follows, and of the
#: n-grams that it begins the sum of their counts and how many are counted once, twice and more often.
COUNT, PRECEDED, FOLLOWED = 0, 1, slice(2, 6)
STORED = 6
#: The columns ``FOLLOWED`` of most contexts of two and more words: one n-gram, counted once.  They
#: aren't stored, since the context itself is a stored n-gram, and something follows all that were seen.
FOLLOWED_ONCE = np.array([1, 1, 0, 0])


def _counts_of_counts(counts: np.ndarray) -> list[int]:
    """How many counts are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist()


def _followed(contexts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct contexts, where each first stood, and the columns ``FOLLOWED`` of each."""
    keys, first, *sums = _summed(contexts, counts, *(of.astype(np.int64) for of in (counts == 1, counts == 2, counts > 2)))
    return keys, first, np.stack(sums, 1)


def _store_grams(folder: str, order: int, buckets: int, frequent: np.ndarray):
    """Write a bucket's n-grams and contexts of every order; pass on what the rows of single words need to know of them.

    The first row carries the counts of counts, from two words up."""
    schema = pa.schema([("bucket", pa.int64()), ("keys", pa.binary()), ("stored", pa.binary()),
                        ("counted", pa.list_(pa.int64()))])

    def run(key, table):
        bucket = key[0].as_py()
        parts, counts = [], []
        for row in table.select(["words", "places", "n"]).to_pylist():
            words = np.cumsum(_unpacked(row["words"]), dtype=np.uint64)
            parts.append(words[_unpacked(row["places"])].reshape(order, -1))
            counts.append(_unpacked(row["n"]).astype(np.int64))
        grams = list(np.concatenate(parts, 1))
        hashes, first, counts = _summed(gram_hash(grams), np.concatenate(counts))
        grams = [column[first] for column in grams]

        passed, counted = [], []

        def pass_on(keys, columns, values):
            stored = np.zeros((len(keys), STORED), np.int64)
            stored[:, columns] = values
            passed.append((keys, stored))

        words, _, seen = _summed(grams[-2], counts)
        pass_on(words, COUNT, seen)
        while (size := len(grams)) > 1:
            _write_table(folder, f"grams-{size}-{bucket}", hashes, counts[:, None])
            counted = _counts_of_counts(counts) + counted
            contexts, first, followed = _followed(gram_hash(grams[:-1]), counts)
            later = np.isin(grams[-2][first], frequent) | (size == 2)
            pass_on(contexts[later], FOLLOWED, followed[later])
            if size > 2:
                kept = ~later & (followed != FOLLOWED_ONCE).any(1)
                _write_table(folder, f"contexts-{size}-{bucket}", contexts[kept], followed[kept])
            grams = grams[1:]  # a shorter n-gram counts the different words before it
            hashes, first, counts = _summed(gram_hash(grams), np.ones(len(grams[0]), np.int64))
            grams = [column[first] for column in grams]
        pass_on(hashes, PRECEDED, counts)

        keys, stored = (np.concatenate(x) for x in zip(*passed))
        keys, _, stored = _summed(keys, stored)
        cuts = np.searchsorted(bucket_of(keys, buckets), np.arange(buckets + 1))
        rows = [{"bucket": i, "keys": _packed(keys[cuts[i]:cuts[i + 1]]), "stored": _packed(stored[cuts[i]:cuts[i + 1]])}
                for i in np.flatnonzero(np.diff(cuts))]
        rows[0]["counted"] = counted
        return pa.Table.from_pylist(rows, schema)

    return run


def _store_words(folder: str, order: int):
    """Write a bucket's words and the contexts that end with frequent words; return its part of the model's totals."""
    def run(key, table):
        keys, stored, counted = [], [], np.zeros(4 * (order - 1), np.int64)
        for row in table.select(["keys", "stored", "counted"]).to_pylist():
            keys.append(_unpacked(row["keys"]).astype(np.uint64))
            stored.append(_unpacked(row["stored"]).astype(np.int64).reshape(-1, STORED))
            counted += row["counted"] or 0
        keys, _, stored = _summed(np.concatenate(keys), np.concatenate(stored))
        kept = stored[:, [COUNT, PRECEDED]].any(1) | (stored[:, FOLLOWED] != FOLLOWED_ONCE).any(1)
        _write_table(folder, f"words-{key[0].as_py()}", keys[kept], stored[kept], exact=True)
        seen, preceded = stored[:, COUNT], stored[:, PRECEDED]
        totals = [seen.sum(), (preceded > 0).sum(), seen[keys == START].sum(), preceded.sum()]
        return pa.table({"totals": [[*map(int, totals), *_counts_of_counts(preceded), *counted.tolist()]]},
                        pa.schema([("totals", pa.list_(pa.int64()))]))

    return run


def discounts(ones: int, twos: int, threes: int, fours: int) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and more, from how many counts are 1, 2, 3 and 4."""
    ones, twos, threes = max(ones, 1), max(twos, 1), max(threes, 1)
    y = ones / (ones + 2 * twos)
    return np.clip([0, 1 - 2 * y * twos / ones, 2 - 3 * y * threes / twos, 3 - 4 * y * fours / threes], 0, [0, 1, 2, 3])


class Model(NamedTuple):
    """Where a model's arrays are, its totals, and for each order the discounts for counts of 0, 1, 2 and more."""

    folder: str
    buckets: int
    tokens: int
    words: int
    documents: int
    types: int
    discounts: np.ndarray
    reserve: float
    frequent: np.ndarray

    @property
    def order(self) -> int:
        return len(self.discounts)


def train(docs: DataFrame, text: str = "text", order: int = 3, bucket_bytes: int = 16 << 20) -> Model:
    """Count the n-grams of up to ``order`` (2 or more) words of all ``docs`` and store the model in the shared checkpoint folder.

    Null texts count as empty: they consist of an end.  A bucket, which one
    worker holds in memory, gets the n-grams of about ``bucket_bytes`` of text,
    or of less where that gives every core some."""
    if order < 2:
        raise ValueError(f"order must be 2 or more, not {order}")
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    buckets = max(2 * spark.sparkContext.defaultParallelism, 1 + size // bucket_bytes)
    folder = f"{checkpoint_root(spark)}/ngrams-{uuid.uuid4().hex}"
    frequent = frequent_words(docs, buckets, text)
    grams = docs.select(text).mapInArrow(_count_grams(order, buckets, frequent),
                                         "bucket long, words binary, places binary, n binary")
    words = grams.groupBy("bucket").applyInArrow(_store_grams(folder, order, buckets, frequent),
                                                 "bucket long, keys binary, stored binary, counted array<long>")
    parts = words.groupBy("bucket").applyInArrow(_store_words(folder, order), "totals array<long>")
    tokens, distinct, documents, types, *counted = parts.agg(
        *(F.coalesce(F.sum(F.get("totals", F.lit(i))), F.lit(0)) for i in range(4 + 4 * order))).first()
    less = np.array([discounts(*counted[i:i + 4]) for i in range(0, 4 * order, 4)])
    kinds = np.array([counted[0], counted[1], distinct - counted[0] - counted[1]])
    reserve = float(less[0, 1:] @ kinds / types) if types else 1.0
    return Model(folder, buckets, tokens, distinct, documents, types, less, reserve, frequent)


def _lookup(model: Model, file: str, keys: np.ndarray, buckets: np.ndarray, width: int) -> np.ndarray:
    """What is stored of ``keys``, a row of ``width`` numbers each; zeros where a key isn't stored."""
    found = np.zeros((len(keys), width), np.int64)
    order = np.argsort(_narrow(buckets), kind="stable")
    cuts = np.searchsorted(buckets[order], np.arange(model.buckets + 1))
    for i in np.flatnonzero(np.diff(cuts)):
        rows = order[cuts[i]:cuts[i + 1]]
        found[rows] = _read_rows(model.folder, f"{file}-{i}", keys[rows], width)
    return found


def _lookup_contexts(model: Model, contexts: list[np.ndarray]) -> np.ndarray:
    """The columns ``FOLLOWED`` of each context of two or more words."""
    keys, last = gram_hash(contexts), contexts[-1]
    later = np.isin(last, model.frequent)
    found = np.zeros((len(keys), 4), np.int64)
    found[later] = _lookup(model, "words", keys[later], bucket_of(keys[later], model.buckets), STORED)[:, FOLLOWED]
    found[~later] = _lookup(model, f"contexts-{len(contexts) + 1}", keys[~later], bucket_of(last[~later], model.buckets), 4)
    return found


def _discounted(counts: np.ndarray, less: np.ndarray) -> np.ndarray:
    return np.maximum(counts - less[np.minimum(counts, 3)], 0)


def token_scores(model: Model, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every token its probability after the tokens before it, its count in training, and its document."""
    grams, documents = token_grams(texts, model.order)
    words, back = np.unique(np.append(grams[-1], START), return_inverse=True)
    known = _lookup(model, "words", words, bucket_of(words, model.buckets), STORED)
    back, start = back[:-1], back[-1]
    single = _discounted(known[:, PRECEDED], model.discounts[0]) / max(model.types, 1) + model.reserve / (model.words + 1)
    chance = single[back]
    for size in range(2, model.order + 1):
        part, less = grams[-size:], model.discounts[size - 1]
        buckets = gram_bucket(part, model.frequent, model.buckets)
        counts = _lookup(model, f"grams-{size}", gram_hash(part), buckets, 1)[:, 0]
        if size == 2:
            followed = known[np.where(part[0] == START, start, np.roll(back, 1)), FOLLOWED]
        else:  # the context is the shorter n-gram that ends one token earlier, or only starts
            followed = _lookup_contexts(model, part[:-1])
            known_context = np.where(part[-2] == START, model.documents, np.roll(shorter, 1)) > 0
            followed[known_context & (followed[:, 0] == 0)] = FOLLOWED_ONCE
        shorter = counts
        seen = np.maximum(followed[:, 0], 1)
        chance = np.where(followed[:, 0] > 0, (_discounted(counts, less) + followed[:, 1:] @ less[1:] * chance) / seen, chance)
    return chance, np.where(grams[-1] == END, model.documents, known[back, COUNT]), documents


def score_documents(docs: DataFrame, model: Model, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_tokens``, ``n_known``, ``score``, ``perplexity`` and ``base_score`` of each whole text.

    ``score`` is the model's log10 probability of the text with its end, and
    ``base_score`` that of single words with one added to every count.  A null
    text counts as empty.  Words the model hasn't seen share a small reserve."""
    def compute(column):
        parts = [[np.zeros(0)] for _ in range(5)]
        for texts in Texts.of(column).slices(SCORED_BYTES):
            chance, counts, documents = token_scores(model, texts)
            tokens = np.bincount(documents, minlength=len(texts))
            score = np.bincount(documents, np.log10(chance), len(texts))
            base = np.log10((counts + 1) / (model.tokens + model.words + 1))
            for part, values in zip(parts, (tokens, np.bincount(documents, counts > 0, len(texts)), score,
                                            10 ** np.minimum(-score / tokens, 300),
                                            np.bincount(documents, base, len(texts)))):
                part.append(values)
        return [pa.array(np.concatenate(part)) for part in parts]

    return with_computed(docs, text, "n_tokens long, n_known long, score double, perplexity double, base_score double",
                         compute, keep)
