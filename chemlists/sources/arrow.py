"""Running a per-document Python decoder over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from chemlists.session import ship_package

# Output rows, and about how many bytes of them, are buffered before a batch is handed back to Spark.
FLUSH_ROWS = 4096
FLUSH_BYTES = 16_000_000


def arrow_type(dt: T.DataType) -> pa.DataType:
    """Arrow type for the Spark types decoders produce."""
    if isinstance(dt, T.StringType):
        return pa.string()
    if isinstance(dt, T.LongType):
        return pa.int64()
    if isinstance(dt, T.IntegerType):
        return pa.int32()
    if isinstance(dt, T.BooleanType):
        return pa.bool_()
    if isinstance(dt, T.BinaryType):
        return pa.binary()
    if isinstance(dt, T.DoubleType):
        return pa.float64()
    if isinstance(dt, T.ArrayType):
        return pa.list_(arrow_type(dt.elementType))
    if isinstance(dt, T.MapType):
        return pa.map_(arrow_type(dt.keyType), arrow_type(dt.valueType))
    if isinstance(dt, T.StructType):
        return pa.struct([pa.field(f.name, arrow_type(f.dataType)) for f in dt.fields])
    raise TypeError(f"unsupported decoder output type {dt}")


def _to_arrow(value, dt: T.DataType):
    """Python value (maps as dicts) to the shape pyarrow expects."""
    if value is None:
        return None
    if isinstance(dt, T.MapType):
        return list(value.items()) if isinstance(value, dict) else list(value)
    if isinstance(dt, T.ArrayType) and isinstance(dt.elementType, (T.MapType, T.StructType, T.ArrayType)):
        return [_to_arrow(v, dt.elementType) for v in value]
    if isinstance(dt, T.StructType):
        if isinstance(value, dict):
            return {f.name: _to_arrow(value.get(f.name), f.dataType) for f in dt.fields}
        return {f.name: _to_arrow(v, f.dataType) for f, v in zip(dt.fields, value)}
    return value


def _weight(value) -> int:
    """About how many bytes a decoded value takes."""
    if isinstance(value, (str, bytes)):
        return len(value)
    if isinstance(value, dict):
        return sum(len(k) + _weight(v) for k, v in value.items())
    return sum(map(_weight, value)) if isinstance(value, (list, tuple)) else 8


def decode_documents(df: DataFrame, inputs: Sequence[str], schema: T.StructType | str,
                     decode: Callable[..., Iterable[tuple]]) -> DataFrame:
    """Apply ``decode(*input_values)`` to every row; each call yields output tuples.

    Only the ``inputs`` columns are shipped to Python, so Catalyst prunes the
    scan to them. ``decode`` must be a module-level function (it is pickled to
    the executors) and must not raise on bad documents: it reports them in
    its output instead.
    """
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    fields = list(schema.fields)
    arrow_schema = pa.schema([pa.field(f.name, arrow_type(f.dataType)) for f in fields])
    names = list(inputs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cols: list[list] = [[] for _ in fields]

        def flush():
            arrays = [pa.array([_to_arrow(v, f.dataType) for v in col], type=arrow_schema.field(i).type)
                      for i, (col, f) in enumerate(zip(cols, fields))]
            for col in cols:
                col.clear()
            return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

        held = 0
        for batch in batches:
            for row in zip(*(batch.column(n) for n in names)):
                for out in decode(*(v.as_py() for v in row)):
                    for i, v in enumerate(out):
                        cols[i].append(v)
                    held += _weight(out)
                    if len(cols[0]) >= FLUSH_ROWS or held >= FLUSH_BYTES:
                        yield flush()
                        held = 0
        if cols and cols[0]:
            yield flush()

    ship_package(df.sparkSession)
    return df.select(*names).mapInArrow(run, schema)
