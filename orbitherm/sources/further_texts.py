"""Unpack the extra columns of staged rows on the executors, one column at a time.

Each row stores its extra values in one string, `further_texts`, and their column names in another,
`further_names`. Both are delimited by newlines, which no field can contain, and are null if there
are no extra columns. This is several times cheaper to store and read than a map with an entry per
cell.
"""

import sys
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from orbitherm.functions.csv import NULL_VALUES

STORED_COLUMNS = ("further_names", "further_texts")

# Values that match a pattern can be cast to the same types as its example value.
_PATTERNS_BY_EXAMPLE = {"0.0": r"\A[+-]?\d+\.\d*\z", "0": r"\A[+-]?\d{1,18}\z"}


def count_value_patterns(df: DataFrame) -> DataFrame:
    """Count cells (`n`) castable to the same types as `text`, by `feed`, `split` and extra `name`.

    Rows with a null `name` hold a table's row count. Counts are partial and must be summed.
    """

    def count_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group_key in batch["place"].unique():
                group = batch.filter(pc.equal(batch["place"], group_key))
                names = [None]
                texts = [pa.nulls(1, pa.string())]
                counts = [[len(group)]]
                for name, values in _iter_extra_columns(group):
                    remaining = values.drop_null()
                    for example, pattern in _PATTERNS_BY_EXAMPLE.items():
                        unmatched = remaining.filter(
                            pc.invert(pc.match_substring_regex(remaining, pattern))
                        )
                        texts.append(pa.array([example]))
                        counts.append([len(remaining) - len(unmatched)])
                        remaining = unmatched
                    distinct_values, value_counts = remaining.value_counts().flatten()
                    texts.append(distinct_values)
                    counts.append(value_counts.to_numpy())
                    names += [name] * (len(_PATTERNS_BY_EXAMPLE) + len(distinct_values))
                yield pa.record_batch(
                    {
                        "feed": pa.repeat(group["feed"][0], len(names)),
                        "split": pa.repeat(group["split"][0], len(names)),
                        "name": pa.array(names, pa.string()),
                        "text": pa.concat_arrays(texts),
                        "n": np.concatenate(counts),
                    }
                )

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    keyed_df = df.selectExpr(
        "feed", "split", "feed || '/' || split AS place", *STORED_COLUMNS
    )
    return keyed_df.mapInArrow(
        count_patterns, "feed string, split string, name string, text string, n bigint"
    )


def expand_to_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Replace the packed strings with `value_0`, `value_1`, etc., one per entry in `column_types`.

    Each column's values must be castable to its given type.
    """
    passthrough_df = df.drop(*STORED_COLUMNS)
    if not column_types:
        return passthrough_df
    arrow_types = {
        name: dtype if dtype == "double" else "string"
        for name, dtype in column_types.items()
    }
    placeholders = [
        f"{dtype}(NULL) AS value_{i}" for i, dtype in enumerate(arrow_types.values())
    ]
    schema = passthrough_df.selectExpr("*", *placeholders).schema
    column_names = schema.names

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            extra_columns, null_array = dict(_iter_extra_columns(batch)), pa.nulls(
                len(batch)
            )
            values = [
                extra_columns.get(name, null_array).cast(dtype)
                for name, dtype in arrow_types.items()
            ]
            yield pa.record_batch(
                [*batch.drop_columns(STORED_COLUMNS).columns, *values],
                names=column_names,
            )

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    cast_exprs = [
        f"{dtype}(value_{i}) AS value_{i}"
        for i, dtype in enumerate(column_types.values())
    ]
    return df.mapInArrow(expand_batches, schema).selectExpr(
        *passthrough_df.columns, *cast_exprs
    )


def _iter_extra_columns(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Array]]:
    """Yield the name and string values of each extra column in a batch, null where missing."""
    headers = batch["further_names"].dictionary_encode()
    num_headers = len(headers.dictionary)
    positions_by_name = {}
    for header_index, header in enumerate(
        headers.dictionary.cast(pa.binary()).to_pylist()
    ):
        for position, name in enumerate(header.decode(errors="replace").split("\n")):
            if name not in positions_by_name:
                positions_by_name[name] = np.full(num_headers + 1, -1)
            positions_by_name[name][header_index] = position
    header_indices = headers.indices.fill_null(num_headers).to_numpy()
    fields = pc.split_pattern(batch["further_texts"], "\n")
    row_offsets = fields.offsets.to_numpy()[:-1]
    flat_values = fields.values
    is_missing = pc.is_in(flat_values, pa.array(NULL_VALUES)).to_numpy(
        zero_copy_only=False
    )
    for name, position_by_header in positions_by_name.items():
        position = position_by_header[header_indices]
        flat_indices = row_offsets + position
        yield name, flat_values.take(
            pa.array(flat_indices, mask=(position < 0) | is_missing[flat_indices])
        )
