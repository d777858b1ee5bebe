"""Periodic runs, token counts of long texts and importance resampling against brute-force versions."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sesong.llm import periodic_runs, resampling, token_counts
from tests.llm.conftest import table


def plain_runs(words, least=6, repeats=4):
    """All runs by trying every period at every start."""
    found = set()
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, repeats * period):
                span = words[start:end]
                if not any(span[p:] == span[:-p] for p in range(1, period)):
                    found.add((start, end - start, period))
            start = end - period + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("repeats", [3, 4])
def test_runs_equal_brute_force(repeats):
    rng = random.Random(1)
    for _ in range(600):
        words = []
        for _ in range(rng.randrange(6)):
            unit = [rng.randrange(rng.choice((2, 3, 50))) for _ in range(rng.randrange(1, 12))]
            words += (unit * rng.randrange(1, 9))[:rng.randrange(1, 80)]
        found = periodic_runs.find_runs(np.array(words, np.int64), repeats=repeats)
        assert list(zip(*(part.tolist() for part in found))) == plain_runs(words, repeats=repeats), words


def test_runs_of_documents(spark, odd, empty, monkeypatch):
    monkeypatch.setattr(periodic_runs, "SLICE_WORDS", 50)
    texts = ["a b " * 5, "a b c", "b " * 3, "b " * 4 + "b b c d", "x\ty\nx y x y x y z z z z z z", "z é é  é é  é é  é é "]
    for row in periodic_runs.mark_runs(table(spark, texts)).collect():
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", row["text"]) if w]
        runs = plain_runs(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(run) for run in row["word_runs"]] == runs
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)
    marked = {row["doc_id"]: row for row in periodic_runs.mark_runs(odd).collect()}
    assert marked[2]["word_runs"] == [] and marked[2]["collapsed"] == "" and marked[5]["collapsed"] == "long"
    assert [tuple(run) for run in marked[5]["word_runs"]] == [(0, 40_000, 1)]
    assert periodic_runs.mark_runs(empty).count() == 0


def test_token_counts_of_spliced_chunks(spark, odd, empty, ranks):
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(ranks.replace(".tiktoken", ".json"))
    rng = random.Random(2)
    parts = ["word", " it's", "'re", "  ", "\n\n", " 漢字漢字", "é", "!?!", " 1234", "<|endoftext|>", "<|endof", "é", "x" * 90, " ", "\x1c", "。"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(400))) for _ in range(150)] + [" " * 900, "ab" * 2000, "", texts_end(rng)]
    counted = token_counts.count_tokens(table(spark, texts + texts[:9]), ranks, chunk=100, overlap=40).collect()
    assert len(counted) == len(texts) + 9
    for row in counted:
        assert row["n_tokens"] == len(library.encode(row["text"], add_special_tokens=False)), row["text"]
    rows = token_counts.count_tokens(odd.withColumn("N_Tokens", F.lit("taken")), ranks).collect()
    assert len(rows) == 11 and all((r["n_tokens"] == 0) == (not r["text"]) for r in rows)
    assert token_counts.count_tokens(empty, ranks).count() == 0


def texts_end(rng):
    """A long text whose only places to splice lie far apart."""
    return " ".join("".join(rng.choices("abcdef", k=700)) for _ in range(9))


def test_resampling_equals_brute_force(spark, odd, empty):
    rng = random.Random(3)

    def text(vocabulary):
        return " ".join(rng.choice(vocabulary) for _ in range(rng.randrange(60)))

    vocabulary = [f"{c}W{i}é" for i in range(40) for c in "aB"]
    texts = [text(vocabulary) for _ in range(400)] + [None, "", "--"]
    targets = [text(vocabulary[:20]) for _ in range(30)]

    def features(value):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), value or ""))
        return len(words), [zlib.crc32(" ".join(words[i:i + k]).encode()) % 1000 for k in (1, 2, 3) for i in range(len(words) - k + 1)]

    corpus, target = (Counter(b for value in values for b in features(value)[1]) for values in (texts, targets))
    total, wanted = sum(corpus.values()), sum(target.values())
    expected = {}
    for i, value in enumerate(texts, 1):
        words, buckets = features(value)
        weight = sum(math.floor(1000 * math.log((target[b] + 1) * (total + 1000) / ((corpus[b] + 1) * (wanted + 1000)))) for b in buckets)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        expected[i] = [words, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))]
    long = sorted((i for i in expected if expected[i][0] >= 20), key=lambda i: (-expected[i][3], i))
    ranks = {i: rank for rank, i in enumerate(long[:30 * len(long) // 100], 1)}
    benchmark = spark.createDataFrame([(t,) for t in targets], "text string")
    drawn = resampling.resample(table(spark, texts), benchmark, percent=30, buckets=1000).collect()
    assert {r["doc_id"]: (r["n_features"], r["weight"], r["score"], r["rank"]) for r in drawn} == {
        i: (*row[1:], ranks.get(i)) for i, row in expected.items()}
    assert resampling.resample(odd, odd, percent=100).filter("rank is not null").count() == 4  # three prose texts and a long one
    assert resampling.resample(empty, empty).count() == 0


def test_highest_scores_with_many_ties(spark):
    rng = random.Random(4)
    rows = [(rng.choice([None, *range(20)]), rng.choice((-5, 0, 0, 0, 10 ** 12))) for _ in range(300)]
    scored = spark.createDataFrame(rows, "doc_id long, score long").coalesce(3)
    order = sorted(rows, key=lambda row: (-row[1], row[0] is None, row[0] or 0))
    for n in (0, 200, 999):
        drawn = resampling.draw_highest(scored, n).collect()
        ranked = sorted((row for row in drawn if row["rank"]), key=lambda row: row["rank"])
        assert [row["rank"] for row in ranked] == list(range(1, min(n, 300) + 1)) and len(drawn) == 300
        assert [(row["doc_id"], row["score"]) for row in ranked] == order[:n]
