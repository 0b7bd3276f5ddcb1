"""Reading the corpus tables, and making several rows of a text."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_key(id_col: str = "doc_id", text_col: str = "text") -> F.Column:
    """Identity of a document: its id and a hash of its text.

    Rows that share an id but not the text stay apart; rows equal in both are one document.
    A struct compares null ids as equal, so documents without an id join like any other.
    """
    return F.struct(F.col(id_col).alias("doc_id"), F.hash(text_col).alias("text_hash"))


def expand_texts(df: DataFrame, make: Callable[[str | None], tuple], columns: str, text_col: str = "text") -> DataFrame:
    """Several rows per text: ``make`` returns equally long arrays or lists, one per column of ``columns``.

    The other columns of ``df`` are repeated beside them. Texts are handled a few at a time,
    so memory follows the longest texts and not the size of a partition.
    """
    carried = [c for c in df.columns if c != text_col]
    added = T.StructType.fromDDL(columns)
    schema = T.StructType([df.schema[c] for c in carried] + added.fields)

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                some = batch.slice(start, 256)
                made = [make(text) for text in some.column(text_col).to_pylist()]
                rows = np.repeat(np.arange(len(made)), [len(values[0]) for values in made])
                values = [np.concatenate(column) if isinstance(column[0], np.ndarray) else [v for part in column for v in part]
                          for column in zip(*made)]
                yield pa.RecordBatch.from_arrays([some.column(c).take(pa.array(rows)) for c in carried]
                                                 + [pa.array(v) for v in values], names=schema.names)

    return df.select(*carried, text_col).mapInArrow(expand, schema)
