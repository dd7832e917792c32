"""Apply a user-defined batch transformation to a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lmfeed.functions.sql import quoted
from lmfeed.operators.partitioning import repartition_if_needed
from lmfeed.session import ship_package
from lmfeed.settings import require_positive

MAP_BATCH_SIZE = 128


def map_batches(
    df: DataFrame,
    transform: Callable[[dict[str, list]], Mapping[str, Sequence]],
    schema: StructType | str,
    batch_size: int = MAP_BATCH_SIZE,
    remove_columns: Sequence[str] = (),
    input_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Apply ``transform`` to batches of at most ``batch_size`` rows.

    ``transform`` takes a mapping from column names to lists of values and returns such a mapping
    for the columns of ``schema``. Input columns pass through unless they are in ``remove_columns``
    or are replaced by a new column of the same name. With no passthrough columns, ``transform``
    may return any number of rows. Spark cannot infer which columns it reads: list them in
    ``input_columns`` so that the other removed columns are pruned from the scan.
    """
    require_positive(batch_size=batch_size)
    transform_cols = list(df.columns if input_columns is None else input_columns)
    unknown_cols = sorted({*remove_columns, *transform_cols} - {*df.columns})
    if unknown_cols:
        raise ValueError(f"no columns {unknown_cols} among {df.columns}")
    added_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(added_schema)
    passthrough_cols = [
        name
        for name in df.columns
        if name not in {*remove_columns, *added_schema.names}
    ]

    def apply_transform(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for record_batch in record_batches:
            for start in range(0, record_batch.num_rows, batch_size):
                batch = record_batch.slice(start, batch_size)
                result = transform(batch.select(transform_cols).to_pydict())
                columns = {name: batch[name] for name in passthrough_cols}
                columns |= {
                    field.name: pa.array(result[field.name], field.type)
                    for field in arrow_schema
                }
                lengths = {name: len(values) for name, values in columns.items()}
                if len(set(lengths.values())) > 1:
                    raise ValueError(
                        f"the transformation left unequal columns: {lengths}"
                    )
                yield pa.record_batch(columns)

    ship_package(df.sparkSession)
    pruned_df = df.select(
        *(
            quoted(name)
            for name in df.columns
            if name in {*transform_cols, *passthrough_cols}
        )
    )
    result_schema = StructType(
        [*(df.schema[name] for name in passthrough_cols), *added_schema]
    )
    return repartition_if_needed(pruned_df).mapInArrow(apply_transform, result_schema)
