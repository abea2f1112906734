"""Column functions that run Python over Arrow batches."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf


def batch_function(start: Callable[[], Callable[..., pa.Array]], returns: str, columns: int = 1) -> Callable[..., Column]:
    """Column function whose set-up runs once per task.

    ``start()`` loads what the task needs and returns a function from one Arrow
    array per argument to an array of the same length.
    """
    def one(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(start(), batches)

    def several(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        apply = start()
        for batch in batches:
            yield apply(*batch)

    return arrow_udf(one if columns == 1 else several, returns)


def utf8(text: str | Column) -> Column:
    """A text column as UTF-8 bytes, which Python splits and hashes faster."""
    return (F.col(text) if isinstance(text, str) else text).cast("string").cast("binary")
