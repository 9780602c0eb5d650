"""Column expressions that the text operators share."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ROWS_PER_CHUNK = 256
_SLICE_BYTES = 2**23


def sanitize_text(column: str) -> Column:
    """A text that Python can decode: empty for null, and with U+FFFD for bytes that are not UTF-8."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def text_bytes(column: str) -> Column:
    """A text as UTF-8, empty for null. Python lower-cases and splits bytes by ASCII alone."""
    return F.coalesce(column, F.lit("")).cast("binary")


def words(column: str) -> Column:
    """The stretches between ASCII white space. A null text has none."""
    return F.regexp_extract_all(F.coalesce(column, F.lit("")), F.lit(WORD_PATTERN), 0)


def bind_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute a value once for an expression that uses it many times, also from within lambdas."""
    return F.transform(F.array(value), lambda computed: use(computed))[0]


def map_values(values: Column, start: Callable[[], Callable], returns: str) -> Column:
    """Apply a function to values that arrive in Arrow batches. ``start`` builds the function once per task.

    Only a few hundred values are Python objects at any time, and no other column leaves the JVM.
    """
    result_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(result_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = start()
        for batch in batches:
            for first in range(0, len(batch), _ROWS_PER_CHUNK):
                yield pa.array(
                    [
                        function(value)
                        for value in batch.slice(first, _ROWS_PER_CHUNK).to_pylist()
                    ],
                    arrow_type,
                )

    return F.arrow_udf(apply, result_type)(values)


def map_text_batches(
    texts: Column,
    start: Callable[[], Callable],
    returns: str,
    slice_bytes: int = _SLICE_BYTES,
) -> Column:
    """Like :func:`mapped`, for a function from an Arrow array of about ``slice_bytes`` of texts to another array."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = start()
        for batch in batches:
            yield from (
                function(batch[rows]) for rows in slices_by_size(batch, slice_bytes)
            )

    return F.arrow_udf(apply, returns)(texts)


def slices_by_size(texts: pa.Array, slice_bytes: int = _SLICE_BYTES) -> list[slice]:
    """Consecutive ranges of whole texts with about so many bytes each."""
    numbers = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // slice_bytes
    )
    _, firsts, sizes = np.unique(numbers, return_index=True, return_counts=True)
    return [
        slice(first, first + size)
        for first, size in zip(firsts.tolist(), sizes.tolist())
    ]


def pack_input_columns(rows: DataFrame, **working: Column) -> DataFrame:
    """The input's columns as the struct ``row``, beside working columns whose names can thus not clash with them."""
    return rows.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in working.items())
    )


def unpack_input_columns(rows: DataFrame, **added: Column) -> DataFrame:
    """Undo :func:`packed` and add columns. One that has the name of an input column takes its place."""
    names = {name.lower(): name for name in added}
    fields = rows.schema["row"].dataType.names
    columns = {
        names.get(name.lower(), name): F.col("row")[name] for name in fields
    } | added
    return rows.select([value.alias(name) for name, value in columns.items()])
