import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PROSE = " ".join(f"word{i} of the {i * 7 % 100}th line" for i in range(40))


def table(spark, texts, schema=SCHEMA):
    """Documents with these texts, ids from 1."""
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts, 1)], schema)


@pytest.fixture(scope="session")
def odd(spark):
    """Made-up rows with nulls in every column, repeated rows, empty and very long texts, and names that clash."""
    rows = [(1, PROSE, "en", "web", 1), (1, PROSE, "en", "web", 1), (2, None, None, None, None), (None, PROSE, "en", "a", 1),
            (None, None, None, None, None), (3, "", "en", "web", 0), (4, " \t\n", "en", "a", 3), (5, "long " * 40_000, "en", "a", 0),
            (6, "x" * 150_000, "en", "b", 0), (7, "9" * 50_000 + " @ +1", "en", "b", 0), (8, "é ü ñ 漢字", "xx", "b", 0)]
    rows = [(*row, "taken") for row in rows]
    return spark.createDataFrame(rows, SCHEMA + ", Score string")


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
