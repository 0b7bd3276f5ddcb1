"""Replaying rows in order, group by group, where each may change what the next ones meet."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # workers need not have this library installed


def known(value) -> bool:
    """Whether a value from pandas is there: missing ones are None or not equal to themselves."""
    return value is not None and value == value


def replayed(rows: DataFrame, order: list[Column | str], new_state: Callable[[], object], schema: str) -> DataFrame:
    """Take the rows of each ``group`` in ``order`` and return what becomes of them.

    Every group gets a state of its own from ``new_state``. The method ``take`` of that gets one row after
    the other and returns a dict of values of ``schema``, or None for a row that only changes the
    state. Rows stream through, so a task holds one state and no group as a whole.
    """
    names = StructType.fromDDL(schema).names

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, state = object(), None
        for batch in batches:
            done = []
            for row in batch.astype(object).itertuples(index=False):
                if row.group != group:
                    group, state = row.group, new_state()
                result = state.take(row)
                if result is not None:
                    done.append(result)
            found = pd.DataFrame(done, columns=names, dtype=object)
            yield found.where(found.notna(), None)

    return rows.repartition("group").sortWithinPartitions("group", *order).mapInPandas(run, schema)
