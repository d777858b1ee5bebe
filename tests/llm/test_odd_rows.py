"""Every operator gives odd rows and empty tables a defined result."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sesong.llm import (
    fingerprints, language_model, licenses, mixing, packing, personal_data, quality_model, quality_rules, simhash,
    url_filter,
)


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def test_fingerprints(odd, empty):
    marked = fingerprints.fingerprint_documents(odd)
    rows = marked.collect()
    assert len(rows) == 11 and len({bytes(r["fingerprint"]) for r in rows if r["text"] and r["text"][:4] == "word"}) == 1
    assert {bytes(r["fingerprint"]) for r in rows if not r["text"]} == {bytes(fingerprints.SLOTS)}
    assert fingerprints.followed_by(marked, "doc_id", ["text", "fingerprint"]).count() == 11
    assert fingerprints.followed_by(fingerprints.fingerprint_documents(empty), "doc_id", ["text"]).count() == 0


def test_quality_rules(odd, empty):
    judged = quality_rules.judge_documents(odd, facts=True).collect()
    assert [r["kept"] for r in judged if r["n_words"] == 200] == [True] * 3
    assert not any(r["kept"] for r in judged if r["n_words"] != 200)
    assert quality_rules.keep_good_documents(odd).columns == odd.columns
    assert quality_rules.keep_good_documents(empty).count() == 0


def test_near_duplicates(odd, empty):
    kept = simhash.drop_near_duplicates(odd).collect()
    # One row for the prose, one for all texts without words, and one for each other text.
    assert sum(r["text"] is not None and r["text"].startswith("word") for r in kept) == 1
    assert [r["doc_id"] for r in kept if not (r["text"] or "").strip()] == [2]
    assert len(kept) == 6
    assert simhash.drop_near_duplicates(empty).count() == 0


def test_personal_data(odd, empty):
    assert personal_data.find_personal_data(odd).filter(F.size("spans") > 0).count() == 0
    assert personal_data.redact_documents(odd).exceptAll(odd).count() == 0
    assert personal_data.redact_documents(empty).count() == 0


def test_mixing(odd, empty):
    for docs, rows in ((odd, 11), (empty, 0)):
        sized = docs.withColumn("size", mixing.word_count())
        targets = mixing.share_out(mixing.source_sizes(sized).withColumn("weight", F.lit(1)), share=2.0)
        targets = mixing.closest_draws(sized, targets)
        assert mixing.with_copies(docs, targets).count() == rows
        assert mixing.mix_documents(docs, targets).columns == docs.columns
        clashing = docs.withColumn("target", F.lit("own")).withColumn("copies", F.lit("own"))
        assert mixing.mix_documents(clashing, targets).filter("target <> 'own' or copies <> 'own'").count() == 0


def test_packing(odd, empty, ranks):
    pieces = packing.assign_sequences(packing.cut_documents(odd, ranks))
    assert pieces.select("doc_id", "start", "doc_tokens").filter("doc_id = 2").first()["doc_tokens"] == 1
    assert pieces.agg(F.sum("length")).first()[0] == pieces.filter("start = 0").agg(F.sum("doc_tokens")).first()[0]
    assert packing.assign_sequences(packing.cut_documents(empty, ranks)).count() == 0


def test_language_model(odd, empty):
    for training in (odd, empty):
        model = language_model.train(training)
        scores = language_model.score_documents(odd, model).collect()
        assert len(scores) == 11 and all(r["score"] <= 1e-9 and r["n_tokens"] >= 1 for r in scores)
    assert "Score" not in language_model.score_documents(odd, model).columns


def test_quality_model(odd, empty):
    labels = odd.select("doc_id", (F.col("doc_id") % 2).alias("label"))
    for docs in (odd, empty):
        model = quality_model.train(docs, labels)
        assert quality_model.score_documents(odd, model).filter("score between 0 and 1").count() == 11


def test_licenses(odd, empty):
    found = by_id(licenses.find_licenses(odd))
    assert found[2]["n_words"] == 0 and found[2]["places"] == [] and found[1]["n_words"] == 200
    assert licenses.find_licenses(empty).count() == 0


def test_urls(spark):
    pages = spark.createDataFrame([(1, None), (2, "no address"), (3, "http://"), (4, "HTTP://A.Org?x#y"), (4, "http://b.org/p")],
                                  "page_id long, url string").withColumn("Verdict", F.lit("taken"))
    blocked = spark.createDataFrame([("b.org",), (None,)], "key string")
    rows = url_filter.judge_urls(pages, {"a.org/": "block"}, blocked).collect()
    assert [r["verdict"] for r in sorted(rows, key=lambda r: (r["page_id"], r["host"]))] == ["allow"] * 4 + ["block"]
    assert url_filter.judge_urls(pages.limit(0), {}, blocked).count() == 0


@pytest.mark.parametrize("table", ["odd", "empty"])
def test_every_pipeline_stage(spark, request, table, scratch):
    docs = request.getfixturevalue(table)
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        result = stage(spark, docs, scratch)
        assert i == len(corpus_pipeline.STAGES) - 1 or result.columns == docs.columns
        result.write.parquet(f"{scratch}/{i}")
