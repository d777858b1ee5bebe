"""Licence notices in texts: exact phrases, and notices that resemble a template.

The second is an exact set-similarity join.  A text matches a template if some
window of consecutive words, little longer than the template, holds at least the
given share of the template's words; line breaks don't matter.  Texts are cut
into overlapping passages, so that every window lies whole in one of them.
Words are ordered by how many documents have them, rare ones first.  A passage
with a match must then hold one of the first few words of the template (the
prefix), must have enough words, and must have enough of them left after the
first common one.  Few passages pass these filters, and only their windows are
compared word by word, at last in the template's order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sesong.llm.storage import broadcast_if_small, checkpointed

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SEPARATOR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: How many words may stand between those of a template, as in "under the terms of the MIT license".
INSERTED = 3
#: A passage begins every so many words.
STRIDE = 64

#: Phrases that name a licence, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Customary notices, and the label of the licence they state.
TEMPLATES = {
    "this work is licensed under the gnu general public license version 3": "gpl-3.0",
    "this program is free software you can redistribute it and or modify it under the terms of the "
    "gnu general public license as published by the free software foundation": "gpl",
    "licensed under the apache license version 2 0": "apache-2.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by-4.0",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and "
    "associated documentation files": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2.0",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "spdx license identifier agpl": "agpl",
    "spdx license identifier apache 2 0": "apache-2.0",
    "spdx license identifier bsd": "bsd",
    "spdx license identifier gpl": "gpl",
    "spdx license identifier lgpl": "lgpl",
    "spdx license identifier mit": "mit",
    "spdx license identifier mpl 2 0": "mpl-2.0",
}


def words_of(text: Column) -> Column:
    """The words of a text: runs of ASCII letters and digits and of all characters beyond ASCII."""
    return F.array_remove(F.split(text, SEPARATOR), "")


def phrase_places(words: Column, phrase: list[str]) -> Column:
    """Where in ``words`` the words of ``phrase`` stand one after the other."""
    starts = F.when(F.size(words) >= len(phrase), F.sequence(F.lit(0), F.size(words) - len(phrase))).otherwise(
        F.array().cast("array<int>"))

    def stands(i: Column) -> Column:
        here = F.get(words, i) == phrase[0]
        for k, word in enumerate(phrase[1:], 1):
            here = here & (F.get(words, i + k) == word)
        return here

    return F.filter(starts, stands)


def _finder(phrase: list[str]):
    return lambda words: phrase_places(words, phrase)


def _strings(values) -> Column:
    return F.array(*map(F.lit, values))


def passages(words: Column, longest: int) -> Column:
    """``words`` cut into overlapping arrays; each window of up to ``longest`` words lies whole in one of them."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - 1, F.lit(0)), F.lit(STRIDE))
    return F.transform(starts, lambda i: F.slice(words, i + 1, STRIDE + longest - 1))


def words_in_order(words: Column, notice: Column) -> Column:
    """How many of the ``notice``'s words stand in ``words`` in the notice's order (the longest common subsequence)."""
    def step(best: Column, word: Column) -> Column:
        # best[j] is the result for the notice's first j + 1 words and the words so far.
        longer = F.transform(notice, lambda other, j: F.when(other == word, F.coalesce(F.get(best, j - 1), F.lit(0)) + 1)
                             .otherwise(F.get(best, j)))
        # The lambda's argument stands for the array, which is then computed once.
        return F.flatten(F.transform(F.array(longer), lambda row: F.transform(
            row, lambda _, j: F.array_max(F.slice(row, F.lit(1), j + 1)))))

    return F.array_max(F.aggregate(words, F.transform(notice, lambda _: F.lit(0)), step))


def matching_templates(docs: DataFrame, scanned: DataFrame, templates: dict[str, str], share: float) -> DataFrame:
    """``text_key``, ``labels`` and ``score`` of the documents with a window that matches a template.

    ``scanned`` has each document's ``text_key`` and ``common``, its words that
    occur in any template.  ``score`` is the largest share of a template's words
    found in one window in the template's order."""
    found = {row["word"]: row["n"] for row in
             scanned.select(F.explode("common").alias("word")).groupBy("word").agg(F.count("*").alias("n")).collect()}
    rank = {word: i for i, word in enumerate(sorted({w for t in templates for w in t.split()},
                                                    key=lambda w: (found.get(w, 0), w)))}
    index, prefix, possible, longest = [], set(), F.lit(False), 1
    for template, label in templates.items():
        ordered = sorted(set(template.split()), key=rank.get)
        need = math.ceil(share * len(ordered) - 1e-9)
        length = len(template.split()) + INSERTED
        longest = max(longest, length)
        possible = possible | (F.size(F.array_intersect("common", _strings(ordered))) >= need)
        for place, word in enumerate(ordered[:len(ordered) - need + 1]):
            index.append((word, place, label, ordered, template.split(), need, length))
            prefix.add(word)
    index = F.broadcast(docs.sparkSession.createDataFrame(  # a row for each word of the templates at most
        index, "word string, place int, label string, template array<string>, notice array<string>, need int, length int"))

    vocabulary = _strings(sorted(rank, key=rank.get))
    likely = scanned.filter(possible).select(F.col("text_key").alias("_key"))
    # A text is split once: the lambda's argument stands for its words.
    cut = F.flatten(F.transform(F.array(words_of(F.lower("text"))), lambda words: passages(words, longest)))
    parts = (docs.join(broadcast_if_small(likely.distinct()), F.col("text_key") == F.col("_key"), "left_semi")
             .select("text_key", F.explode(cut).alias("passage"))
             .select("text_key", "passage", F.array_intersect(vocabulary, "passage").alias("words"))
             .filter(F.arrays_overlap("words", _strings(sorted(prefix)))))
    pairs = parts.select("*", F.posexplode("words").alias("at", "word")).join(index, "word")
    left = F.least(F.size("words") - F.col("at"), F.size("template") - F.col("place"))
    near = pairs.filter((F.size("words") >= F.col("need")) & (left >= F.col("need"))).filter(
        F.size(F.array_intersect("words", "template")) >= F.col("need"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("passage") - F.col("length") + 1, F.lit(1)))
    windows = F.transform(starts, lambda i: F.slice("passage", i, F.col("length")))
    enough = F.filter(windows, lambda window: F.size(F.array_intersect(window, "template")) >= F.col("need"))
    ordered = F.array_max(F.transform(enough, lambda window: words_in_order(window, F.col("notice"))))
    matches = near.select("text_key", "label", "notice", F.explode(F.array(ordered)).alias("ordered")).withColumn(
        "score", F.col("ordered") / F.size("notice"))
    return matches.filter(F.col("score") >= share - 1e-9).groupBy("text_key").agg(
        F.collect_set("label").alias("labels"), F.max("score").alias("score"))


def find_licenses(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", phrases: dict[str, str] = PHRASES,
                  templates: dict[str, str] = TEMPLATES, share: float = 0.9) -> DataFrame:
    """``doc_id``, ``n_words``, ``places``, ``phrase_labels``, ``template_labels`` and ``score`` for every row.

    ``places`` lists where the ``phrases`` begin, counted in words.  ``score`` is
    1 for a document with a phrase, otherwise the best match of a few consecutive
    words with a template, and 0 without one that reaches ``share``.  A null text counts as
    empty; repeated rows get equal results."""
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text")).withColumn(
        "text_key", F.xxhash64("doc_id", "text"))
    known = sorted({word for notice in (*phrases, *templates) for word in notice.split()})
    # A text is split once: the lambda's argument stands for the words, and the generator for its results.
    facts = F.transform(F.array(words_of(F.lower("text"))), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"), F.array_intersect(words, _strings(known)).alias("common")))
    scanned = docs.select("doc_id", "text_key", "text", F.inline(facts))
    none = F.array().cast("array<int>")
    columns = []
    for i, phrase in enumerate(phrases):
        parts = phrase.split()
        possible = F.size(F.array_intersect("common", _strings(parts))) == len(set(parts))
        exact = F.array(words_of(F.translate("text", CAPITALS, SMALL)))
        places = F.flatten(F.transform(exact, _finder(parts)))
        columns.append(F.when(possible, places).otherwise(none).alias(f"places_{i}"))
    scanned = checkpointed(scanned.select("doc_id", "text_key", "n_words", "common", *columns))
    matches = broadcast_if_small(matching_templates(docs, scanned, templates, share))
    names = [F.when(F.size(f"places_{i}") > 0, F.lit(label)) for i, label in enumerate(phrases.values())]
    return scanned.join(matches, "text_key", "left").select(
        "doc_id", "n_words", F.array_sort(F.concat(*(f"places_{i}" for i in range(len(phrases))))).alias("places"),
        F.array_sort(F.array_distinct(F.array_compact(F.array(*names)))).alias("phrase_labels"),
        F.array_sort(F.coalesce("labels", F.array().cast("array<string>"))).alias("template_labels"),
        F.when(F.coalesce(*names).isNotNull(), 1.0).otherwise(F.coalesce("score", F.lit(0.0))).alias("score"))
