"""Widening key-value records into a table with one column per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_order(records: DataFrame, fields: str, order: Sequence[str]) -> list[str]:
    """Distinct keys in first-seen order: by record ``order``, then position in the record.

    Only the distinct keys (schema metadata, not rows) reach the driver.
    """
    keyed = records.select(*order, F.posexplode(F.map_keys(F.col(fields))).alias("_k_pos", "_key"))
    first = (keyed.groupBy("_key")
                  .agg(F.min(F.struct(*order, "_k_pos")).alias("_first"))
                  .orderBy("_first"))
    return [r["_key"] for r in first.select("_key").collect()]


def column_names(keys: Sequence[str], taken: Sequence[str]) -> list[str]:
    """Output names for keys, unique even under case-insensitive resolution."""
    used = {t.lower() for t in taken}
    names = []
    for k in keys:
        base = k if k != "" else "_blank"
        name, n = base, 1
        while name.lower() in used:
            n += 1
            name = f"{base}_{n}"
        used.add(name.lower())
        names.append(name)
    return names


def widen_records(records: DataFrame, keep: Sequence[str], fields: str = "fields",
                  order: Sequence[str] | None = None) -> DataFrame:
    """``keep`` columns plus one column per map key; absent keys are null."""
    keys = key_order(records, fields, list(order or keep))
    names = column_names(keys, keep)
    return records.select(*keep, *[F.col(fields)[k].alias(n) for k, n in zip(keys, names)])
