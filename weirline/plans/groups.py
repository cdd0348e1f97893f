"""Apply Python functions to sorted groups without loading a whole group into memory."""

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, nullcontext
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

OUTPUT_BATCH_ROWS = 4_096


def map_sorted_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    input_columns: Sequence[str],
    function: Callable[[tuple, Iterator], Iterable[tuple]],
    schema: StructType,
    task_lifecycle: Callable[[], AbstractContextManager] = nullcontext,
) -> DataFrame:
    """Call ``function(key, group)`` for each group and return the tuples it yields as a DataFrame.

    Spark shuffles and sorts, spilling to disk if needed. Rows are then streamed in Arrow batches as
    named tuples of ``keys`` and ``input_columns``, whereas ``applyInPandas`` would load the whole group.
    """
    column_names = list(dict.fromkeys([*keys, *input_columns]))
    get_key = itemgetter(slice(len(keys)))
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        make_row = namedtuple("Member", column_names)._make
        input_rows = (
            row
            for batch in batches
            for row in map(make_row, zip(*map(to_list, batch.columns)))
        )
        results = (
            result
            for key, group in groupby(input_rows, get_key)
            for result in function(key, group)
        )
        with task_lifecycle():
            while chunk := list(islice(results, OUTPUT_BATCH_ROWS)):
                yield pa.record_batch(
                    [list(column) for column in zip(*chunk)], schema=arrow_schema
                )

    return (
        rows.repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
        .select(*column_names)
        .mapInArrow(process_partition, schema)
    )


def to_list(column: pa.Array) -> list:
    """Return the same list as ``column.to_pylist()``, several times faster, by converting leaf arrays in bulk."""
    data_type = column.type
    if column.null_count == len(column):
        return [None] * len(column)
    if pa.types.is_string(data_type) or pa.types.is_binary(data_type):
        return column.to_numpy(zero_copy_only=False).tolist()
    if column.null_count:
        non_null_values = iter(to_list(column.drop_null()))
        return [
            next(non_null_values) if is_valid else None
            for is_valid in to_list(column.is_valid())
        ]
    if pa.types.is_integer(data_type) or pa.types.is_boolean(data_type):
        return column.to_numpy(zero_copy_only=False).tolist()
    if pa.types.is_struct(data_type):
        field_names = [field.name for field in data_type]
        return [
            dict(zip(field_names, values))
            for values in zip(*map(to_list, column.flatten()))
        ]
    if pa.types.is_list(data_type):
        elements = iter(to_list(column.flatten()))
        return [
            list(islice(elements, length)) for length in to_list(column.value_lengths())
        ]
    return column.to_pylist()
