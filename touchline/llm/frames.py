"""Table readers, size-checked joins and batch helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A lookup table of at most so many rows is sent to every executor; a larger
#: one is joined by shuffling, where Spark splits skewed partitions.
BROADCAST_ROWS = 10_000


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def pages(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/pages.parquet")


def as_row(df: DataFrame, name: str = "row") -> Column:
    """All columns of a table as one struct, so that added columns can't clash with them."""
    return F.struct(*[df[f"`{c.replace('`', '``')}`"] for c in df.columns]).alias(name)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, computing ``value`` once though lambdas in ``body`` use it often."""
    return F.transform(F.array(value), body)[0]


def join_lookup(left: DataFrame, lookup: DataFrame, on: Column | list[str], how: str) -> DataFrame:
    """Join a lookup table that is expected to be small, after counting its rows.

    The lookup should be materialized: it is read twice.
    """
    small = lookup.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return left.join(F.broadcast(lookup) if small else lookup, on, how)


def map_texts(
    df: DataFrame, column: str, columns: Callable[[list[bytes]], list[pa.Array]], schema: str, rows: int = 256
) -> DataFrame:
    """Replace the last column, ``column``, by the columns computed from its texts.

    ``columns`` gets the UTF-8 bytes of up to ``rows`` texts (NULL as empty) and
    returns one Arrow array per new column.  Small blocks bound the memory that
    a task needs beside its input batch.  ``schema`` names the new columns.
    """
    kept = [c for c in df.columns if c != column]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                texts = [t or b"" for t in part.column(column).cast(pa.large_binary()).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in kept), *columns(texts)],
                    names=[*kept, *new],
                )

    fields = [f"`{c}` {df.schema[c].dataType.simpleString()}" for c in kept]
    new = [f.strip().split(" ")[0] for f in schema.split(",")]
    return df.select(*kept, column).mapInArrow(run, ", ".join([*fields, schema]))
