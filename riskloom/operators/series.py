"""Single-pass ``mapInArrow`` processing of per-ticker daily series, for recurrences that window functions can't express.

``groupBy("ticker").applyInPandas`` would make one Python call for each of millions of short series. Instead, Spark
partitions and sorts the rows, and each Arrow batch of many contiguous series is processed with a few vectorised
calls. A task holds one batch and one incomplete series in memory, and a series has at most one row per day.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ROW_NO = "_row_no"


def ticker_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by date."""
    return Window.partitionBy("ticker").orderBy("date")


class SeriesBatch:
    """A batch of complete ticker series, each stored contiguously and sorted by date."""

    def __init__(self, table: pa.Table):
        self.table = table
        # For each row, store its zero-based index within its series and the length of that series.
        self.position = table[_ROW_NO].to_numpy().astype(np.int64) - 1
        series_lengths = np.diff(np.flatnonzero(self.position == 0), append=len(table))
        self.length = np.repeat(series_lengths, series_lengths)

    def __getitem__(self, column: str) -> np.ndarray:
        """Return a double column as a NumPy array, with nulls as NaN."""
        return self.table[column].to_numpy()

    def seed(self, name: str) -> np.ndarray:
        """Return ``seed_<name>``, which initialises a moving average where a series resumes, or all NaN if absent."""
        return (
            self[f"seed_{name}"]
            if f"seed_{name}" in self.table.column_names
            else np.full(len(self.table), np.nan)
        )


@dataclass(frozen=True)
class Step:
    """A vectorised computation that adds ``columns``, declared as Spark DDL.

    ``compute`` returns one array per output column, followed by one per ``state`` column (moving averages that are not
    otherwise output). NaN is converted to null.
    """

    columns: str
    compute: Callable[[SeriesBatch], tuple[np.ndarray, ...]]
    state: str = ""


def with_steps(df: DataFrame, *steps: Step, with_state: bool = False) -> DataFrame:
    """Add each step's columns to a DataFrame keyed by ticker and date. A step can read the output of earlier steps."""
    step_ddls = (
        f"{step.columns}, {step.state}" if with_state and step.state else step.columns
        for step in steps
    )
    step_schemas = [StructType.fromDDL(ddl) for ddl in step_ddls]
    arrow_steps = [
        (step.compute, to_arrow_schema(fields))
        for step, fields in zip(steps, step_schemas, strict=True)
    ]

    def apply_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _align_batches_to_series(batches):
            series = SeriesBatch(table)
            for compute, fields in arrow_steps:
                for field, values in zip(
                    fields, compute(series)[: len(fields)], strict=True
                ):
                    column = pa.array(values, field.type, from_pandas=True)
                    series.table = series.table.append_column(field, column)
            yield from series.table.drop_columns(_ROW_NO).to_batches()

    output_schema = StructType(
        [*df.schema, *(field for fields in step_schemas for field in fields)]
    )
    numbered = df.withColumn(_ROW_NO, F.row_number().over(ticker_window()))
    return numbered.sortWithinPartitions("ticker", "date").mapInArrow(
        apply_steps, output_schema
    )


def _align_batches_to_series(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rechunk Arrow batches at series boundaries so that no series is split across tables."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_series_start = len(batch) - batch[_ROW_NO][-1].as_py()
        if last_series_start > 0 or (last_series_start == 0 and buffer):
            yield pa.Table.from_batches(
                [*buffer, batch.slice(0, last_series_start)]
            ).combine_chunks()
            buffer = []
        buffer.append(batch.slice(max(last_series_start, 0)))
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()
