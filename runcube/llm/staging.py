"""Intermediate tables in the shared folder, and small row helpers."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from runcube.session import run_dir


def staged(df: DataFrame, name: str, **options) -> DataFrame:
    """Write ``df`` once to a fresh folder of the shared folder and read it back.

    What follows reads the table, so it is not computed again and a lost
    executor costs no more than the tasks that read it. ``options`` are the writer's.
    """
    path = run_dir(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_TYPES = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(),
          "binary": pa.binary(), "boolean": pa.bool_()}


def _arrow_type(name: str) -> pa.DataType:
    return pa.list_(_arrow_type(name[6:-1])) if name.startswith("array<") else _TYPES[name]


def batch(schema: StructType | str, *columns) -> pa.RecordBatch:
    """An Arrow batch of ``schema`` from one array or list per column.

    Tasks have no session to parse a schema with; plain ones ("id long, text
    string") can be given as text.
    """
    if isinstance(schema, str):
        wanted = pa.schema([(name, _arrow_type(kind)) for name, kind in (f.split() for f in schema.split(", "))])
    else:
        wanted = to_arrow_schema(schema)
    arrays = [c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, type=f.type)
              for c, f in zip(columns, wanted, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, names=wanted.names)
