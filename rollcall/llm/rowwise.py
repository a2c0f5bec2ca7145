"""Add columns that Python computes from one text column."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

#: Texts handled at a time, so that memory follows the texts and not Spark's batches.
TEXTS_AT_ONCE = 256


def with_text_columns(df: DataFrame, text: str, added: dict[str, str],
                      start: Callable[[], Callable[[list[str]], tuple]]) -> DataFrame:
    """Append the columns ``added`` (name -> SQL type) to every row of ``df``.

    ``start`` runs once in each task and returns a function from a list of texts
    to one sequence of values per new column.  A null text is passed as an empty
    one.  Columns of ``df`` that have a new column's name are replaced.
    """
    names = {name.lower() for name in added}
    own = df.select([F.col(f"`{c}`") for c in df.columns if c.lower() not in names])
    schema = own.withColumns({name: F.lit(None).cast(kind) for name, kind in added.items()}).schema
    types = [to_arrow_type(schema[name].dataType) for name in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                texts = [t or "" for t in part.column(part.schema.get_field_index(text)).to_pylist()]
                new = [pa.array(values, kind) for values, kind in zip(compute(texts), types)]
                yield pa.RecordBatch.from_arrays([*part.columns, *new], [*part.schema.names, *added])

    return own.mapInArrow(run, schema)
