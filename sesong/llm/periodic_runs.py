"""Find stretches of text that repeat the same words over and over.

The search builds a dictionary of basic factors: names for all word sequences
of length 1, 2, 4, 8 and so on, equal sequences having equal names.  A sequence
whose next occurrence starts within its own length overlaps or touches it, and
such occurrences form an arithmetic progression.  Its step is proposed as the
period of a run, which goes on as long as the following sequences recur at the
same distance.  Sequences that occur once in a document drop out, so ordinary
prose is done after a few lengths.
"""

from __future__ import annotations

from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sesong.llm.columns import with_computed

SLICE_WORDS = 1 << 18


def find_runs(names: np.ndarray, least: int = 6, repeats: int = 4) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, lengths and smallest periods of all runs in a sequence of word ``names`` (not negative, below 2 ** 31).

    A run repeats its period at least ``repeats`` times, has at least ``least``
    words, and can't be extended without breaking the period.  ``repeats`` is 3
    or more: then some power of two at least as long as the period, but less
    than twice as long, still recurs within the run, so each run is found at
    that length alone.  At a sequence as long as the period or longer, the next
    occurrence within the run is exactly one period away."""
    if repeats < 3:
        raise ValueError("runs need at least 3 repeats")
    found = []
    names = names.copy()
    alive = np.arange(len(names))
    width = 1
    while len(alive) and repeats * (width // 2 + 1) <= len(names):
        alive = alive[np.argsort(names[alive], kind="stable")]
        same = names[alive[1:]] == names[alive[:-1]]
        step = np.diff(alive)
        near = same & (step > width // 2) & (step <= width)
        starts, steps = alive[:-1][near], step[near]
        order = np.argsort(starts)
        starts, steps = starts[order], steps[order]
        new = np.ones(len(starts), bool)
        new[1:] = (np.diff(starts) != 1) | (np.diff(steps) != 0)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(starts))[:len(first)] - 1
        lengths = starts[last] - starts[first] + width + steps[first]
        found.append(np.stack((starts[first], lengths, steps[first])))

        # Names of twice the length: a pair of names, where both halves recur.
        recurs = np.append(same, False) | np.append(False, same)
        ranks = np.cumsum(np.append(True, ~same)) - 1
        names[:] = -1
        names[alive[recurs]] = ranks[recurs]
        alive = np.sort(alive[recurs])
        alive = alive[alive + width < len(names)]
        alive = alive[names[alive + width] >= 0]
        pairs = names[alive] * len(names) + names[alive + width]
        names[alive] = np.unique(pairs, return_inverse=True)[1]
        width *= 2
    starts, lengths, periods = np.concatenate(found, 1) if found else np.zeros((3, 0), np.int64)
    long = lengths >= np.maximum(least, repeats * periods)
    order = np.lexsort((periods[long], starts[long]))
    return starts[long][order], lengths[long][order], periods[long][order]


def _slices(texts: pa.Array):
    """Groups of documents as lists of words, with about ``SLICE_WORDS`` words each."""
    group, size = [], 0
    for text in texts:
        group.append(text.as_py().split())  # bytes split at ASCII white space alone
        size += len(group[-1])
        if size >= SLICE_WORDS:
            yield group
            group, size = [], 0
    if group:
        yield group


def mark_runs(docs: DataFrame, text: str = "text", least: int = 6, repeats: int = 4, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``word_runs`` and ``collapsed``, the text with each run cut down to its first period.

    ``word_runs`` lists ``start``, ``length`` and ``period`` of every run in
    words, by start, then period; words are separated by white space and counted
    from 0.  ``collapsed`` joins the words that remain by single spaces.  A null
    text counts as empty: it has no runs and collapses to an empty text."""
    def compute(column):
        counts, runs, collapsed = [], [], []
        for group in _slices(column.cast(pa.large_binary()).fill_null(b"")):
            offsets = np.cumsum([0, *map(len, group)])
            # A word's name is the place where its document first has it, so documents share no names.
            names = np.fromiter((name for words, offset in zip(group, offsets) for name in map({}.setdefault, words, count(int(offset)))),
                                np.int64, offsets[-1])
            starts, lengths, periods = find_runs(names, least, repeats)
            document = np.searchsorted(offsets, starts, "right") - 1
            counts.append(np.bincount(document, minlength=len(group)))
            runs.append(np.stack((starts - offsets[document], lengths, periods)))
            edges = np.zeros(len(names) + 1, np.int64)
            np.add.at(edges, starts + periods, 1)
            np.add.at(edges, starts + lengths, -1)
            kept = np.cumsum(edges)[:-1] == 0
            collapsed += [b" ".join(words if kept[a:b].all() else compress(words, kept[a:b]))
                          for words, a, b in zip(group, offsets, offsets[1:])]
        ends = np.cumsum(np.concatenate([[0], *counts])).astype(np.int32)
        fields = [pa.array(part) for part in (np.concatenate(runs, 1) if runs else np.zeros((3, 0), np.int64))]
        spans = pa.StructArray.from_arrays(fields, ["start", "length", "period"])
        return [pa.ListArray.from_arrays(pa.array(ends), spans), pa.array(collapsed, pa.binary())]

    return with_computed(docs, text, "word_runs array<struct<start: long, length: long, period: long>>, collapsed string",
                         compute, keep)
