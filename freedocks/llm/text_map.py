"""Adding columns computed from a text column, in bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Bytes of text handled at once; a longer single text is handled alone.
PART_BYTES = 4_000_000


def parts(batch: pa.RecordBatch, text_column: str, limit: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts hold about ``limit`` bytes at most."""
    lengths = pc.binary_length(batch.column(text_column)).fill_null(0).to_pylist()
    start = size = 0
    for i, length in enumerate(lengths):
        if i > start and size + length > limit:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += length
    if start < len(lengths):
        yield batch.slice(start)


def map_texts(docs: DataFrame, text_column: str, added: str, prepare: Callable[[], Callable[[list], Iterable[tuple]]]) -> DataFrame:
    """``docs`` with the columns ``added`` (a DDL string), which replace columns of the same name.

    ``prepare`` runs once per task and returns a function that gives one tuple
    of new values for each text of a list, nulls included.
    """
    new = StructType.fromDDL(added)
    kept = [c for c in docs.columns if c not in new.names]
    types = to_arrow_schema(new).types

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values_of = prepare()
        for batch in batches:
            for part in parts(batch, text_column):
                columns = zip(*values_of(part.column(text_column).to_pylist()), strict=True)
                arrays = [pa.array(values, kind) for values, kind in zip(columns, types, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(c) for c in kept] + arrays, names=kept + new.names)
        # Workers live on after the task; what Arrow has freed goes back to the system.
        pa.default_memory_pool().release_unused()

    return docs.mapInArrow(run, StructType([docs.schema[c] for c in kept] + new.fields))
