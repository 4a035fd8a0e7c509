"""Column functions that run Python on whole texts, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import _parse_datatype_string

ROWS_TOGETHER = 500  # values that are Python objects at a time

# What the words of a text are separated by; bytes.split() splits at exactly these.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def batch_function(result: str, function: Callable[[list], list]) -> Callable[[Column], Column]:
    """A column function that applies ``function`` to lists of a column's values.

    ``result`` is the Spark type it returns for each value, as DDL; a struct is returned as a
    dict. It counts as non-deterministic, so that Spark runs it once per row however often the
    result is used.
    """

    def apply(column: Column) -> Column:
        kind = _parse_datatype_string(result)
        arrow = to_arrow_type(kind)

        def run(values: pa.Array) -> pa.Array:
            pa.default_memory_pool().release_unused()  # of the batch before: workers share the executor's memory
            slices = (values.slice(first, ROWS_TOGETHER).to_pylist() for first in range(0, len(values), ROWS_TOGETHER))
            return pa.concat_arrays([pa.array([], arrow), *(pa.array(function(rows), type=arrow) for rows in slices)])

        return F.arrow_udf(run, returnType=kind).asNondeterministic()(column)

    return apply


def text_function(result: str, function: Callable) -> Callable[[Column], Column]:
    """The same for a ``function`` of one value."""
    return batch_function(result, lambda values: [function(value) for value in values])


def words(text: str | None) -> list[bytes]:
    """The words of a text: runs of anything but ASCII white space, as UTF-8."""
    return (text or "").encode().split()
