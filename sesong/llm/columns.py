"""Run a batch function over a DataFrame and attach what it returns as columns."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def with_computed(df: DataFrame, source: str, fields: str, compute: Callable[[pa.Array], Sequence[pa.Array]],
                  keep: Sequence[str] | None = None) -> DataFrame:
    """``df`` with the columns ``fields`` (a DDL string) that ``compute`` makes of column ``source``.

    ``compute`` gets one Arrow array per batch and returns one array per field.
    ``keep`` names the columns of ``df`` to return, all by default.  A kept
    column whose name equals a new one, in whatever case, gives way to it."""
    added = StructType.fromDDL(fields)
    new = {name.lower() for name in added.names}
    kept = [name for name in (df.columns if keep is None else keep) if name.lower() not in new]
    needed = kept + [source] * (source not in kept)
    schema = StructType([df.schema[name] for name in kept] + added.fields)
    types = [pa.field("x", _arrow_type(f.dataType)).type for f in added.fields]

    def run(batches):
        for batch in batches:
            arrays = [a.cast(t) for a, t in zip(compute(batch.column(source)), types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(name) for name in kept] + arrays, names=schema.names)

    return df.select(*(f"`{name}`" for name in needed)).mapInArrow(run, schema)


def _arrow_type(kind):
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(kind)
