"""Write tiny hand-made ledgers (every table, missing columns null) for tests."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import SparkSession

from leasebook.schemas import SCHEMAS


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def m(value) -> Decimal:
    return Decimal(str(value)).quantize(Decimal("0.01"))


def write_ledger(spark: SparkSession, folder: str, tables: dict[str, list[dict]]) -> str:
    """Write every ledger table under ``folder``; tables not given are written empty."""
    for name, schema in SCHEMAS.items():
        rows = [tuple(row.get(f.name) for f in schema.fields) for row in tables.get(name, [])]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder


def uid(prefix: int, n: int) -> str:
    """uuid-shaped id for test rows."""
    return f"{prefix:08x}-0000-4000-8000-{n:012x}"
