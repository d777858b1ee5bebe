"""Suggestions for names that the dictionary lacks, against a comparison of every pair."""

import random
import unicodedata

from sesong.operators.lookup import closest_entries, near_entries
from tests.conftest import DICT_SCHEMA


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        diagonal, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            diagonal, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, diagonal + (x != y))
    return row[-1]


def form(name):
    return unicodedata.normalize("NFC", name).strip().lower()


def expected(name, entries):
    f = form(name)
    known = [(form(e.name_no), e) for e in entries if e.name_no is not None and form(e.name_no)]
    begins = [(len(k), e.row_no, k, e) for k, e in known if (f + " ").startswith(k + " ")]
    if begins:
        _, _, k, e = max(begins, key=lambda b: b[:2])
    else:
        _, _, k, e = min(((distance(f, k), -e.row_no, k, e) for k, e in known), key=lambda b: b[:2])
    return e.name_no, e.name_en or None, distance(f, k)


def test_beginnings_ties_and_an_empty_dictionary(spark):
    # Invented names.
    rows = [(1, "1", "Kake", "Cake", None), (2, "2", "Kake stor", "Large cake", None), (3, "3", "kake STOR ", "", None),
            (4, "4", "Øl", "Beer", None), (5, "5", "  ", "Blank", None), (6, "6", None, "None", None)]
    names = spark.createDataFrame([("Kake stor sommer",), ("Kaker",), ("Al",), (" ",)], "Category string")
    dictionary = spark.createDataFrame(rows, DICT_SCHEMA)
    got = {r[0]: tuple(r)[1:] for r in closest_entries(names, dictionary).collect()}
    assert got == {"Kake stor sommer": ("kake STOR ", None, 7), "Kaker": ("Kake", "Cake", 1), "Al": ("Øl", "Beer", 1),
                   " ": ("Øl", "Beer", 2)}
    assert [tuple(r)[1:] for r in closest_entries(names, dictionary.limit(0)).collect()] == [(None, None, None)] * 4


def test_segment_index_finds_every_near_pair_and_few_others(spark):
    rng = random.Random(1)
    entries = {"".join(rng.choices("abcå", k=rng.randrange(1, 14))) for _ in range(150)}
    names = {"".join(c for c in e if rng.random() > 0.1) + "".join(rng.choices("abcå", k=rng.randrange(3))) for e in entries} | {""}
    frames = [spark.createDataFrame([(x,) for x in xs], f"{column} string") for xs, column in ((names, "_form"), (entries, "_entry"))]
    for edits in (1, 3):
        got = {tuple(row) for row in near_entries(*frames, edits).select("_form", "_entry", "distance").collect()}
        assert got == {(n, e, distance(n, e)) for n in names for e in entries if distance(n, e) <= edits}
