"""Heuristic quality rules, applied as a cascade that stops at a document's first failure.

Each rule's cost and rejection rate are estimated on a small sample.  The rule
that rejects most per second runs first, and each further rule sees only the
documents that passed the ones before.  The order changes the work, never the
verdict: a document is kept when no rule rejects it.
"""

from __future__ import annotations

import sys
import time
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sesong.llm.columns import with_computed
from sesong.llm.storage import sample_texts
from sesong.llm.text_arrays import SPACE, Texts, mix, pair_hash

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
CHARACTERS = [chr(i) for i in range(sys.maxunicode + 1)]
CAPITAL = np.fromiter(map(str.isupper, CHARACTERS), bool)
LETTER = np.fromiter(map(str.isalpha, CHARACTERS), bool)
del CHARACTERS
#: Characters of scripts that put no spaces between words, with their punctuation: Thai to Burmese, Khmer,
#: Tai, Balinese, Javanese, Chinese and Japanese.
UNSPACED = np.zeros(sys.maxunicode + 1, bool)
for first, last in ((0x0E00, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19FF), (0x1A20, 0x1AAF), (0x1B00, 0x1B7F),
                    (0x2E80, 0x312F), (0x3190, 0x9FFF), (0xA980, 0xA9FF), (0xAA60, 0xAADF), (0xF900, 0xFAFF),
                    (0xFE30, 0xFE4F), (0xFF00, 0xFFEF), (0x1AFF0, 0x1B16F), (0x20000, 0x3FFFF)):
    UNSPACED[first:last + 1] = True
NOT_CONTINUATION = np.ones(256, bool)
NOT_CONTINUATION[128:192] = False


def character_count(texts: Texts, *tables: np.ndarray) -> list[np.ndarray]:
    """How many characters each document has that a table marks by code point, for each of the ``tables``."""
    data = texts.data
    starts = np.flatnonzero(data >= 0xC0)  # the first bytes of the characters beyond ASCII
    a, b, c, d = (data[np.minimum(starts + k, len(data) - 1)].astype(np.int64) & 63 for k in range(4))
    lead = data[starts]
    codes = np.select([lead < 0xE0, lead < 0xF0], [(a & 31) << 6 | b, (a & 15) << 12 | b << 6 | c],
                      (a & 7) << 18 | b << 12 | c << 6 | d)
    counts = []
    for table in tables:
        marked = np.concatenate((table[:128], np.zeros(128, bool)))[data]
        marked[starts] = table[np.minimum(codes, sys.maxunicode)]
        counts.append(texts.byte_totals(marked))
    return counts


def word_count(texts: Texts) -> np.ndarray:
    return texts.totals(texts.word_documents)


def word_characters(texts: Texts) -> np.ndarray:
    """Code points that are part of a word."""
    return texts.byte_totals((NOT_CONTINUATION & ~SPACE)[texts.data])


def symbol_count(texts: Texts) -> np.ndarray:
    return texts.byte_totals(SYMBOLS[texts.data])


def repeated_lines(texts: Texts) -> np.ndarray:
    """Lines that hold a word and equal an earlier line of their document."""
    starts, ends = texts.runs(texts.data != 10)
    words = np.zeros(len(texts.data) + 1, np.int64)
    words[texts.words[0] + 1] = 1
    words = np.cumsum(words)
    filled = words[ends] > words[starts]
    documents = texts.document_of(starts[filled])
    keys = texts.hashes(starts[filled], ends[filled]) + mix(documents.astype(np.uint64))
    _, first = np.unique(keys, return_index=True)
    again = np.ones(len(keys), bool)
    again[first] = False
    return texts.totals(documents[again])


def repeated_words(texts: Texts) -> np.ndarray:
    """Words inside any three-word window that occurs at least twice in their document."""
    hashes, documents = texts.word_hashes, texts.word_documents
    if len(hashes) < 3:
        return np.zeros(len(texts), np.int64)
    inside = np.flatnonzero(documents[:-2] == documents[2:])
    windows = pair_hash(pair_hash(hashes[inside], hashes[inside + 1]), hashes[inside + 2])
    windows += mix(documents[inside].astype(np.uint64))
    order = np.argsort(windows)
    equal = windows[order[1:]] == windows[order[:-1]]
    repeated = np.zeros(len(inside), bool)
    repeated[order[1:][equal]] = repeated[order[:-1][equal]] = True
    covered = np.zeros(len(hashes), bool)
    for k in range(3):
        covered[inside[repeated] + k] = True
    return texts.totals(documents[covered])


class Rule(NamedTuple):
    """A rule's name and the test that marks the documents it rejects."""

    name: str
    rejects: Callable[[Texts], np.ndarray]


def _few_words(texts: Texts) -> np.ndarray:
    return word_count(texts) < 50


def _repetitive(texts: Texts) -> np.ndarray:
    return 100 * repeated_words(texts) > 50 * word_count(texts)


def _symbols(texts: Texts) -> np.ndarray:
    return 10 * symbol_count(texts) > word_count(texts)


def _exclaiming(texts: Texts) -> np.ndarray:
    return 5 * texts.byte_totals(texts.data == 33) > word_count(texts)


def _shouting(texts: Texts) -> np.ndarray:
    capitals, letters = character_count(texts, CAPITAL, LETTER)
    return 2 * capitals > letters


def _long_words(texts: Texts) -> np.ndarray:
    unspaced, = character_count(texts, UNSPACED)
    return word_characters(texts) - unspaced > 15 * word_count(texts)


def _copied_lines(texts: Texts) -> np.ndarray:
    starts, _ = texts.runs(texts.data != 10)
    return 2 * repeated_lines(texts) > texts.totals(texts.document_of(starts))


DEFAULT_RULES = (
    Rule("fewer than 50 words", _few_words),
    Rule("more than half of the words in repeated three-word windows", _repetitive),
    Rule("more than one symbol per ten words", _symbols),
    Rule("more than one exclamation mark per five words", _exclaiming),
    Rule("mostly capital letters", _shouting),
    Rule("mean word longer than 15 characters", _long_words),
    Rule("more than half of the lines repeated", _copied_lines),
)


FACTS = {
    "n_words": word_count, "word_chars": word_characters, "n_symbols": symbol_count,
    "n_dup_lines": repeated_lines, "n_repeat_words": repeated_words,
}


def passes(texts: Texts, rules: Sequence[Rule]) -> np.ndarray:
    """The positions of the documents that no rule rejects; each rule sees only what the earlier ones left."""
    left = np.arange(len(texts))
    for rule in rules:
        if not len(left):
            break
        good = ~rule.rejects(texts)
        left, texts = left[good], texts.take(good)
    return left


def order_rules(docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, text: str = "text",
                sample_rows: int = 400) -> list[Rule]:
    """``rules`` by rejections per second on a sample of ``sample_rows`` documents, the best first.

    The sample only sets the order of the work; all documents are judged."""
    sample = Texts.of(pa.array(sample_texts(docs, text, sample_rows), pa.string()))
    gains = []
    for rule in rules:
        fresh = Texts(sample.data, sample.offsets)  # without the word positions that an earlier rule has computed
        began = time.perf_counter()
        rejected = int(rule.rejects(fresh).sum())
        gains.append(rejected / (time.perf_counter() - began))
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: -gains[i])]


def judge_documents(docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, text: str = "text",
                    facts: bool = False) -> DataFrame:
    """``docs`` with a column ``kept``: false if any rule rejects the document.

    With ``facts``, the counts that the rules rest on come along: ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``; the
    text itself stays out of the result.  A null text counts as empty, which
    has no words and is rejected for it.  Repeated rows get equal verdicts, an
    empty table gives an empty one, and columns of these names are replaced."""
    ordered = order_rules(docs, rules, text)
    counts = FACTS if facts else {}

    def compute(column):
        columns = {name: [] for name in (*counts, "kept")}
        for texts in Texts.of(column).slices():
            for name, count in counts.items():
                columns[name].append(count(texts))
            kept = np.zeros(len(texts), bool)
            kept[passes(texts, ordered)] = True
            columns["kept"].append(kept)
        return [pa.array(np.concatenate(parts) if parts else []) for parts in columns.values()]

    fields = ", ".join([f"{name} long" for name in counts] + ["kept boolean"])
    return with_computed(docs, text, fields, compute, [c for c in docs.columns if c != text] if facts else None)


def keep_good_documents(docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with their own columns."""
    ordered = order_rules(docs, rules, text)

    def run(batches):
        for batch in batches:
            kept = np.zeros(len(batch), bool)
            done = 0
            for texts in Texts.of(batch.column(text)).slices():
                kept[done + passes(texts, ordered)] = True
                done += len(texts)
            yield batch.filter(pa.array(kept))

    return docs.mapInArrow(run, docs.schema)
