"""Split CSV lines into fields for staging, one Arrow batch at a time on the executors.

SQL expressions allocate several objects for every field of a line. Here a batch's fields share one
array, and only the declared fields and one packed string of extra fields become row values.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from orbitherm.functions.csv import split_fields


def cut_fields(lines_df: DataFrame, num_declared: int) -> DataFrame:
    """Split `raw_line`, replacing `layout` with `whole`, `further_texts`, `place_<n>`, `field_<n>`.

    A layout is a space-separated list of the header's column count, the positions of the
    `num_declared` declared columns (-1 if absent), and the positions of the extra columns. `whole`
    is true if the line has the same number of fields as the header.
    """
    placeholders = ["boolean(NULL) AS whole", "string(NULL) AS further_texts"]
    for index in range(num_declared):
        placeholders += [
            f"int(NULL) AS place_{index}",
            f"string(NULL) AS field_{index}",
        ]
    schema = lines_df.selectExpr("* EXCEPT (layout)", *placeholders).schema
    column_names = schema.names

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            passthrough_columns = batch.drop_columns(["layout", "unquoted"]).columns
            yield pa.record_batch(
                [*passthrough_columns, *_iter_field_arrays(batch, num_declared)],
                names=column_names,
            )

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    use_fast_path = """NOT contains(raw_line, '"') AND is_valid_utf8(raw_line)"""
    unquoted_expr = rf"if({use_fast_path}, NULL, concat_ws('\n', {split_fields('raw_line')})) AS unquoted"
    return lines_df.selectExpr("*", unquoted_expr).mapInArrow(parse_batches, schema)


def _iter_field_arrays(batch: pa.RecordBatch, num_declared: int) -> Iterator[pa.Array]:
    packed_fields = pc.coalesce(
        batch["unquoted"], pc.replace_substring(batch["raw_line"], ",", "\n")
    )
    fields = pc.split_pattern(packed_fields, "\n")
    row_offsets = fields.offsets.to_numpy()
    field_counts = fields.value_lengths().to_numpy()
    layouts = batch["layout"].dictionary_encode()
    parsed_layouts = pc.split_pattern(layouts.dictionary, " ").cast(
        pa.list_(pa.int32())
    )

    def get_layout_element(index: int) -> np.ndarray:
        return pc.list_element(parsed_layouts, index).take(layouts.indices).to_numpy()

    def take_fields(row_indices: np.ndarray, positions: np.ndarray) -> pa.Array:
        is_missing = (positions < 0) | (positions >= field_counts[row_indices])
        return fields.values.take(
            pa.array(row_offsets[row_indices] + positions, mask=is_missing)
        )

    extra_positions = pc.list_slice(parsed_layouts, 1 + num_declared).take(
        layouts.indices
    )
    extra_values = take_fields(
        extra_positions.value_parent_indices().to_numpy(),
        extra_positions.values.to_numpy(),
    )
    yield pa.array(field_counts == get_layout_element(0))
    yield pc.binary_join(
        pa.ListArray.from_arrays(extra_positions.offsets, extra_values.fill_null("")),
        "\n",
    )
    for index in range(num_declared):
        positions = get_layout_element(1 + index)
        yield pa.array(positions)
        yield take_fields(np.arange(len(batch)), positions)
