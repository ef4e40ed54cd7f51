"""Helpers shared by the corpus operations: Arrow-batched column functions and stage tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattrise.session import scratch_root
from wattrise.sinks.files import write_and_read

#: Bytes handed to a column function at once, or one row if that is longer; bounds the
#: Python copies of long texts.
SLICE_BYTES = 1 << 20

OUTPUT_ROWS = 512

RowFunction = Callable[..., Iterable[tuple]]


def _arrays(rows: list[tuple], schema: pa.Schema) -> list[pa.Array]:
    columns = zip(*rows) if rows else [[] for _ in schema]
    return [pa.array(list(values), type=field.type) for values, field in zip(columns, schema)]


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """A batch in halves, and these in halves, until each part is small."""
    if batch.num_rows > 1 and batch.nbytes > SLICE_BYTES:
        middle = batch.num_rows // 2
        yield from slices(batch.slice(0, middle))
        yield from slices(batch.slice(middle))
    else:
        yield batch


def map_rows(df: DataFrame, start: Callable[[], RowFunction], schema: str) -> DataFrame:
    """Replace the rows of ``df`` by the tuples a function makes of them.

    ``start`` runs once in each task and returns the function, which gets one
    list per column of ``df`` for a slice of rows and yields output tuples.
    """
    out = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for part in slices(batch):
                rows = list(work(*(c.to_pylist() for c in part.columns)))
                yield pa.RecordBatch.from_arrays(_arrays(rows, out), schema=out)

    return df.mapInArrow(run, schema)


def stream_rows(df: DataFrame, run: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    """Pass each partition's rows, as tuples in their order, through a generator function.

    Holds one slice of input and up to ``OUTPUT_ROWS`` rows of output at a time, so a
    sorted partition can hold groups of any length.
    """
    out = to_arrow_schema(StructType.fromDDL(schema))

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in slices(batch))
        rows = run(row for part in parts for row in zip(*(c.to_pylist() for c in part.columns)))
        while some := list(islice(rows, OUTPUT_ROWS)):
            yield pa.RecordBatch.from_arrays(_arrays(some, out), schema=out)

    return df.mapInArrow(stream, schema)


def append_columns(df: DataFrame, inputs: list[str], start: Callable[[], RowFunction], schema: str) -> DataFrame:
    """Add the columns named in ``schema``, computed from the ``inputs`` columns.

    The function that ``start`` returns yields one tuple for each row, in order.
    A column of ``df`` that bears a new column's name (in any case) is replaced;
    all others pass through untouched.
    """
    new = StructType.fromDDL(schema)
    names = {n.lower() for n in new.names}
    kept = [c for c in df.columns if c.lower() not in names]
    extra = [f"__input_{k}" for k in range(len(inputs))]
    source = df.select(
        *(F.col(f"`{c}`") for c in kept),
        *(F.col(f"`{c}`").alias(alias) for c, alias in zip(inputs, extra)),
    )
    out_type = StructType([source.schema[c] for c in kept] + new.fields)
    out, added = to_arrow_schema(out_type), to_arrow_schema(new)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for part in slices(batch):
                columns = part.columns
                rows = list(work(*(c.to_pylist() for c in columns[len(kept) :])))
                arrays = [c.cast(f.type) for c, f in zip(columns[: len(kept)], out)] + _arrays(rows, added)
                yield pa.RecordBatch.from_arrays(arrays, schema=out)

    return source.mapInArrow(run, out_type)


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared checkpoint folder and read it back.

    Cuts the lineage with durable files, so a lost executor repeats only its own
    tasks of the step in hand, and gives the next join the table's true size.
    """
    spark = df.sparkSession
    return write_and_read(spark, df, scratch_root(spark, name))
