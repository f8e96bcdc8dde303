"""Adding columns that Python computes from a text column, a block of rows at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from eventflow.llm.words import text_blocks


def add_text_columns(documents: DataFrame, added: str, compute: Callable[[pa.Array], list[pa.Array]], text: str = "text", block_bytes: int = 1 << 20) -> DataFrame:
    """The documents with the columns ``added``, which replace columns of the same names.

    ``compute`` gets the texts of some rows and returns an array for each added column; the texts have
    about ``block_bytes`` together, or are a single longer one.
    """
    new = StructType.fromDDL(added)
    old = documents.select([documents[c] for c in documents.columns if c not in new.names])
    names = old.columns + new.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text, block_bytes):
            yield pa.RecordBatch.from_arrays([*block.columns, *compute(block[text])], names)

    return old.mapInArrow(run, StructType(old.schema.fields + new.fields))
