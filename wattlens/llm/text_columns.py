"""Columns computed from whole texts in Python, a slice of rows at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from wattlens.llm.words import slices


def add_text_columns(
    docs: DataFrame, added: T.StructType, compute: Callable[[pa.Array], list[pa.Array]], carry: list[str] | None = None
) -> DataFrame:
    """``docs`` with the columns ``added``, which ``compute`` makes from the ``text`` column.

    ``carry`` names the columns to keep (default: all); without ``text`` among them the
    texts are not sent back. Columns with the added names are replaced.
    """
    new = {name.lower() for name in added.names}
    kept = [name for name in (docs.columns if carry is None else carry) if name.lower() not in new]
    given = docs.select(*kept, *([] if "text" in kept else ["text"]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                columns = [*part.columns[: len(kept)], *compute(part.column("text"))]
                yield pa.RecordBatch.from_arrays(columns, [*kept, *added.names])

    return given.mapInArrow(run, T.StructType([*given.schema.fields[: len(kept)], *added.fields]))
