"""Intermediate tables in the folder that the cluster's machines share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sesong.session import checkpoint_root


def checkpointed(df: DataFrame) -> DataFrame:
    """``df``, computed now and read back from the shared checkpoint folder, whatever executors are lost."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(f"{checkpoint_root(df.sparkSession)}/llm-{uuid.uuid4().hex}")
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, max_bytes: int = 8 << 20) -> DataFrame:
    """``df`` marked for broadcast if its rows, measured as JSON text, take at most ``max_bytes``.

    A larger table is returned as it is, and Spark joins it by a shuffle."""
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df


def sample_texts(docs: DataFrame, text: str = "text", rows: int = 400, max_bytes: int = 1 << 16) -> list[str]:
    """The first ``rows`` texts of at most ``max_bytes`` each, to plan the work by; only a few files are read for them."""
    return [row[0] for row in docs.select(text).filter(F.octet_length(text) <= max_bytes).take(rows)]
