"""CSV export of a filtered view, named after the view's title."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame

# Writer options for plain RFC 4180 output: quotes doubled, a field quoted only
# when it holds the delimiter, a quote or a line break, nothing trimmed, and
# null and '' both written as an empty field.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}


def export_name(title: str) -> str:
    """File name of an export: title lower-cased, spaces to '_', plus '_data'."""
    return title.lower().replace(" ", "_") + "_data"


def write_csv(df: DataFrame, folder: str, title: str, order: Sequence[str] = ()) -> str:
    """Write ``df`` as CSV part files under ``folder/<export name>``; returns that path.

    Each part file carries the header row, so every part reads on its own.
    """
    path = os.path.join(folder, export_name(title))
    out = df.repartitionByRange(*order).sortWithinPartitions(*order) if order else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return path
