"""Lenient parsing of inclusion dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shapes of a date cell. The whole value must match; the date must exist.
_DASHED = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"          # 2019-6-7, 2019-06-07
_MONTH_NAME = r"^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}$"      # 7-Jun-2019
_SLASHED = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"          # 6/7/2019

SLASH_ORDERS = {"M/d": "M/d/yyyy", "d/M": "d/M/yyyy"}


def parse_inclusion_date(c: Column, slash_order: str = "M/d") -> Column:
    """Text to date; null when the value has no accepted shape or is not a real date.

    Only one slash order is ever tried, so a column never mixes readings.
    """
    if slash_order not in SLASH_ORDERS:
        raise ValueError(f"slash_order must be one of {sorted(SLASH_ORDERS)}")
    return (F.when(c.rlike(_DASHED), F.try_to_date(c, "yyyy-M-d"))
             .when(c.rlike(_MONTH_NAME), F.try_to_date(c, "d-MMM-yyyy"))
             .when(c.rlike(_SLASHED), F.try_to_date(c, SLASH_ORDERS[slash_order])))
