"""Columns computed from Arrow batches of whole rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def with_batch_columns(df: DataFrame, fields: str, setup: Callable[[], Callable[[pa.RecordBatch], list]],
                       keep: list[str] | None = None) -> DataFrame:
    """Append the columns ``fields`` (a schema string) that a function makes from each Arrow batch.

    ``setup`` runs once per task and returns that function, which gives one
    array per field. ``keep`` names the input columns to pass on (default all);
    a new column takes the place of an input column of the same name.
    """
    added = T._parse_datatype_string(fields)
    new = {f.name.lower() for f in added}
    kept = [f for f in df.schema if f.name.lower() not in new and (keep is None or f.name in keep)]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = setup()
        for batch in batches:
            if batch.num_rows:
                arrays = [batch.column(batch.schema.get_field_index(n)) for n in names]
                yield pa.RecordBatch.from_arrays(arrays + list(make(batch)), names + added.names)

    return df.mapInArrow(run, T.StructType(kept + list(added)))
