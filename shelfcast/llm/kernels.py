"""Apply NumPy and Arrow kernels to a single column in size-limited batches."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.functions.values import ColumnOrName, as_column
from shelfcast.sources.scratch import ship_package

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20
CHUNK_ELEMENTS = 2**20

# Takes an array of strings or lists and returns one sequence per output column.
Kernel = Callable[[pa.Array], Sequence]


def whole_text(text: ColumnOrName) -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(as_column(text).cast("string"), F.lit("")))


def apply_kernel(
    df: DataFrame, input_col: Column, kernel: Kernel, schema: str
) -> DataFrame:
    """Append the columns of ``schema``, computed from ``input_col`` without a shuffle.

    Only ``input_col`` is sent to Python. The kernel is broadcast with any model it is bound to, so
    the caller must limit the model's size. Workers reuse the kernel and its caches across tasks.
    Each call receives about a million bytes or list elements, or a single larger value.
    """
    spark = df.sparkSession
    output_schema = StructType.fromDDL(schema)
    prepare_workers(spark)
    kernel_bc = spark.sparkContext.broadcast(kernel)
    fields = list(to_arrow_schema(output_schema))

    @F.arrow_udf(output_schema)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in _iter_chunks(batch):
                columns = map(_cast_to_field, kernel_bc.value(chunk), fields)
                yield pa.StructArray.from_arrays(list(columns), fields=fields)

    # Use a generator expression: Spark would duplicate a projected UDF in each filter on its output.
    temp_names = {f"{name}_{uuid.uuid4().hex}": name for name in output_schema.names}
    result_df = df.select("*", F.inline(F.array(run(input_col))).alias(*temp_names))
    return result_df.drop(*output_schema.names).withColumnsRenamed(temp_names)


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to workers and limit the Arrow batch size unless already configured."""
    ship_package(spark)
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, from 0 to the total length."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of the bytes between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return exact integer prefix sums along the first axis, with a leading zero."""
    totals = np.zeros((len(values) + 1, *values.shape[1:]), np.int64)
    np.cumsum(values, axis=0, out=totals[1:])
    return totals


def _iter_chunks(batch: pa.Array) -> Iterator[pa.Array]:
    length_fn = (
        pc.list_value_length if pa.types.is_nested(batch.type) else pc.binary_length
    )
    chunk_ids = (
        prefix_sums(length_fn(batch).fill_null(0).to_numpy())[1:] // CHUNK_ELEMENTS
    )
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (batch[start:stop] for start, stop in pairwise([*starts, len(batch)]))


def _cast_to_field(values: Sequence, field: pa.Field) -> pa.Array:
    return (
        values.cast(field.type)
        if isinstance(values, pa.Array)
        else pa.array(values, field.type)
    )
