"""Apply vectorised kernels to a column in slices, to bound Python worker memory."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from paywheel.llm.arrays import iter_slices
from paywheel.llm.columns import temp_column_name

Kernel = Callable[[pa.Array], Sequence[pa.Array | np.ndarray]]

# Small enough for a slice's intermediate arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 18


def apply_kernel(
    df: DataFrame,
    values: Column,
    kernel: Kernel,
    schema: str,
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``kernel`` to each slice of ``values``, without a shuffle.

    Only ``values`` is sent to the Python workers, and each task gets its own copy of ``kernel``.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(output_schema))

    @F.arrow_udf(output_schema)
    def kernel_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_slices(batch, slice_size):
                columns = [
                    pa.array(column).cast(field.type)
                    for column, field in zip(kernel(chunk), arrow_fields)
                ]
                yield pa.StructArray.from_arrays(columns, fields=arrow_fields)

    # Mark the UDF nondeterministic, or Spark inlines it into downstream filters on its result and evaluates it twice.
    result_col = temp_column_name()
    df = df.withColumn(result_col, kernel_udf.asNondeterministic()(values))
    return df.withColumns(
        {name: F.col(result_col)[name] for name in output_schema.names}
    ).drop(result_col)


class MemoizedFunction:
    """Per-task cache that evaluates an expensive string function only on cache misses.

    The cache is cleared when it exceeds ``max_bytes``, which affects performance but not results.
    """

    def __init__(self, func: Callable[[pa.Array], pa.Array], max_bytes: int = 32 << 20):
        self._function, self._max_bytes = func, max_bytes
        self._known = pa.array([], pa.string())
        self._results = func(self._known)

    def __call__(self, strings: pa.Array) -> pa.Array:
        if self._known.nbytes + self._results.nbytes > self._max_bytes:
            self._known, self._results = self._known[:0], self._results[:0]
        # Dictionary encoding orders values by first occurrence, so cached strings keep their indices.
        n_cached = len(self._known)
        encoded = pc.dictionary_encode(pa.concat_arrays([self._known, strings]))
        self._known = encoded.dictionary
        self._results = pa.concat_arrays(
            [self._results, self._function(self._known[n_cached:])]
        )
        return self._results.take(encoded.indices[n_cached:])
