"""Utilities for reshaping DataFrames and controlling recomputation."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, coalesce, count, inline, raise_error
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


@contextmanager
def cached(rows: DataFrame, fill: bool = False) -> Iterator[DataFrame]:
    """Persist a DataFrame within a ``with`` block. Spark recomputes partitions on executor loss.

    Set ``fill`` to populate the cache eagerly if the first query scans the DataFrame twice;
    otherwise both scans might compute it.
    """
    rows.persist()
    try:
        if fill:
            rows.count()
        yield rows
    finally:
        rows.unpersist()


def observe_row_count(rows: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """Return the observed DataFrame and a function that gets the row count of its first action."""
    observation = Observation()
    return (
        rows.observe(observation, count("*").alias("rows")),
        lambda: observation.get["rows"],
    )


def expand_struct(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive struct as columns, evaluating it once per row.

    Predicate pushdown inlines a projected expression into every downstream filter that uses it.
    Passing the struct through a generator blocks that pushdown.
    """
    packed = rows.withColumn("_packed", struct)
    return packed.select(*rows.columns, inline(array("_packed")))


def repartition_small_scan(rows: DataFrame) -> DataFrame:
    """Repartition a scan evenly across all cores, unless it has more partitions than cores.

    Text compresses so well that a single Parquet row group can take minutes to parse.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if rows.rdd.getNumPartitions() <= parallelism
        else rows
    )


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Conform a DataFrame to a schema, matching fields by name recursively and casting numbers.

    Extra columns are dropped and missing nullable columns are filled with null. A null in a
    required column fails the job.
    """
    conformed_df = rows.to(schema.toNullable())
    not_null_checks = {
        field.name: coalesce(
            field.name, raise_error(f"required field {field.name} is null")
        )
        for field in schema
        if not field.nullable
    }
    return conformed_df.withColumns(not_null_checks)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], ddl: str
) -> DataFrame:
    """Create a small metadata DataFrame via Arrow, so reading it needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
