"""In-memory size estimates, used to decide whether a table can be broadcast.

File size is unreliable, since Parquet can compress repeated values by an arbitrary factor. Tables are
therefore measured as they are written, which needs no extra job. Only tables never written are scanned.
"""

from __future__ import annotations

import time
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass, field
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from blotter.functions.text import quote_identifier

WORD_BYTES = 8

# Input up to this size on disk is small enough for a single task.
_SINGLE_PARTITION_FILE_BYTES = 2**20
# Timeout for observed metrics. They arrive on Spark's listener bus, which drops events when overloaded.
_OBSERVATION_SECONDS = 5

_written_sizes: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()
# Cache of recent size measurements, each valid for a specific query plan and set of input files.
_measurements: deque[_SizeMeasurement] = deque(maxlen=256)
_measurements_lock = Lock()


def write_and_measure(
    df: DataFrame, write: Callable[[DataFrame], None], only: Column | None = None
) -> int | None:
    """Write `df` and return the in-memory bytes of the rows matching `only`, or None if the metric times out."""
    observation = Observation()
    row_bytes = _row_bytes(df)
    total_bytes = F.coalesce(
        F.sum(row_bytes if only is None else F.when(only, row_bytes)), F.lit(0)
    )
    write(df.observe(observation, total_bytes.alias("bytes")))
    future = observation._jo.future()
    deadline = time.monotonic() + _OBSERVATION_SECONDS
    while not future.isCompleted():
        if time.monotonic() > deadline:
            return None
        time.sleep(0.002)
    return observation.get["bytes"]


def with_known_size(table: DataFrame, size_bytes: int | None) -> DataFrame:
    """Record the size from `write_and_measure` for a table read back from storage."""
    if size_bytes is not None:
        _written_sizes[table] = size_bytes
    return table


def estimate_memory_bytes(table: DataFrame) -> int:
    """Estimate a table's in-memory size. If unknown, it is measured once per query plan and set of input files."""
    if table in _written_sizes:
        return _written_sizes[table]
    key = (
        table.semanticHash(),
        hash(frozenset(table.inputFiles())),
        get_input_bytes(table),
    )
    with _measurements_lock:
        measurement = next(
            (cached for cached in _measurements if cached.is_of(key, table)), None
        )
        if measurement is None:
            _measurements.append(measurement := _SizeMeasurement(key, table))
    return measurement.size()


def is_stored(table: DataFrame) -> bool:
    """Return whether a table is known to be read directly from the files it was written to."""
    return table in _written_sizes


def is_empty(table: DataFrame) -> bool:
    """Return whether a table has no rows. Triggers no Spark job if its size was recorded on write."""
    return _written_sizes[table] == 0 if table in _written_sizes else table.isEmpty()


def get_input_bytes(table: DataFrame) -> int:
    """Return the total stored size of a table's inputs, without triggering a Spark job."""
    scans = table._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(scans.apply(index).stats().sizeInBytes()))
        for index in range(scans.size())
    )


def coalesce_if_small_input(df: DataFrame) -> DataFrame:
    """Coalesce to one partition if the input files total at most a megabyte, so aggregation needs no shuffle."""
    return df.coalesce(1) if get_input_bytes(df) <= _SINGLE_PARTITION_FILE_BYTES else df


@dataclass
class _SizeMeasurement:
    """A table's size, computed lazily by the first caller and shared across threads."""

    key: tuple
    table: DataFrame
    known_size: int | None = None
    lock: Lock = field(default_factory=Lock)

    def is_of(self, key: tuple, table: DataFrame) -> bool:
        return (
            self.key == key
            and self.table.sparkSession is table.sparkSession
            and self.table.sameSemantics(table)
        )

    def size(self) -> int:
        with self.lock:
            if self.known_size is None:
                size_df = coalesce_if_small_input(self.table).select(
                    F.sum(_row_bytes(self.table))
                )
                self.known_size = size_df.collect()[0][0] or 0
            return self.known_size


def _row_bytes(df: DataFrame) -> Column:
    """Estimate row size as one word of overhead, one word per column, and any variable-length data."""
    size_exprs = [
        _content_bytes(quote_identifier(column.name), column.dataType)
        for column in df.schema
    ]
    return F.expr(_total_bytes_sql(1 + len(size_exprs), size_exprs))


def _content_bytes(expr: str, dtype: DataType) -> str | None:
    """Return SQL for the size of a value's variable-length data, or None for fixed-width types."""
    if isinstance(dtype, (StringType, BinaryType)):
        return f"octet_length({expr})"
    if isinstance(dtype, StructType):
        size_exprs = [
            _content_bytes(f"{expr}.{quote_identifier(child.name)}", child.dataType)
            for child in dtype
        ]
        return _total_bytes_sql(len(size_exprs), size_exprs)
    if isinstance(dtype, MapType):
        entry_type = (
            StructType().add("key", dtype.keyType).add("value", dtype.valueType)
        )
        return _content_bytes(f"map_entries({expr})", ArrayType(entry_type))
    if isinstance(dtype, ArrayType):
        item_bytes = _total_bytes_sql(1, [_content_bytes("item", dtype.elementType)])
        if "item" not in item_bytes:
            return f"array_size({expr}) * ({item_bytes})"
        return f"aggregate({expr}, 0L, (total, item) -> total + {item_bytes})"
    return None


def _total_bytes_sql(num_words: int, size_exprs: list[str | None]) -> str:
    return " + ".join(
        [
            f"{num_words * WORD_BYTES}L",
            *[f"coalesce({expr}, 0)" for expr in size_exprs if expr],
        ]
    )
