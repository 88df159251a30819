"""Handing packed windows to numpy inside tasks, many at a time."""

import sys
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from orbitherm.functions.numeric import TOLERANCE
from orbitherm.models import trees
from orbitherm.models.windows import (
    MAX_ROWS,
    WINDOW_KEYS,
    holdout_positions,
    collect_window_samples,
)

# Enough to make the cost of a numpy call small, while a batch's arrays stay at a few megabytes.
_BATCH_WINDOWS = 96

_KEYS_DDL = "craft_id bigint, chunk bigint, window_no int, start_bin bigint"
_HOLDOUT_MASKS = np.array(
    [
        np.isin(np.arange(MAX_ROWS), holdout_positions(n_rows))
        for n_rows in range(MAX_ROWS + 1)
    ]
)


class WindowBatch(NamedTuple):
    """Windows padded to `MAX_ROWS` rows; a padding row is marked in neither `fit` nor `holdout`.

    `x` is standardised with each window's `mean` and `scale`. `follows` marks the windows that come
    right after their craft's previous one.
    """

    bin_start: np.ndarray
    x: np.ndarray
    y: np.ndarray
    fit: np.ndarray
    holdout: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    follows: np.ndarray

    def rmse(self, predicted: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return np.sqrt(np.mean((predicted - self.y) ** 2, axis=-1, where=rows))


def standardise(x: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Features as the learners get them."""
    scaled = (x - mean) / scale
    return np.where(np.abs(scaled) < TOLERANCE, 0, scaled)


def map_windows(
    window_rows: DataFrame, function: Callable[[WindowBatch], dict], schema: str
) -> DataFrame:
    """One row per window: its keys, and the columns that `function` returns for its batch."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _BATCH_WINDOWS):
                windows = batch.slice(offset, _BATCH_WINDOWS)
                keys = {name: windows[name] for name in WINDOW_KEYS}
                yield pa.record_batch({**keys, **function(_to_window_batch(windows))})

    register_pickle_by_value(function.__module__)
    in_order = collect_window_samples(window_rows).sortWithinPartitions(
        "craft_id", "window_no"
    )
    return in_order.mapInArrow(apply, f"{_KEYS_DDL}, {schema}")


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """A flat array cut into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def register_pickle_by_value(module: str) -> None:
    """Send a module's code along with its tasks, so that executors need not have it installed."""
    for name in (module, __name__, trees.__name__):
        cloudpickle.register_pickle_by_value(sys.modules[name])


def _to_window_batch(windows: pa.RecordBatch) -> WindowBatch:
    samples = windows["samples"]
    sizes = samples.value_lengths().to_numpy()
    present = np.arange(MAX_ROWS) < sizes[:, None]
    flat = samples.flatten()

    def padded(values: np.ndarray) -> np.ndarray:
        result = np.zeros((*present.shape, *values.shape[1:]), values.dtype)
        result[present] = values
        return result

    x = padded(flat.field("x").flatten().to_numpy().reshape(len(flat), -1))
    holdout = _HOLDOUT_MASKS[sizes]
    fit = present & ~holdout
    origin = np.take_along_axis(x, fit.argmax(axis=1)[:, None, None], 1)
    over_fit = {"axis": 1, "where": fit[:, :, None], "keepdims": True}
    mean = origin + np.mean(x - origin, **over_fit)
    deviation = np.sqrt(np.mean((x - mean) ** 2, **over_fit))
    scale = np.where(deviation == 0, 1, deviation)
    bin_start, y = (padded(flat.field(name).to_numpy()) for name in ("bin_start", "y"))
    consecutive = (np.diff(windows["craft_id"]) == 0) & (
        np.diff(windows["window_no"]) == 1
    )
    follows = np.append(False, consecutive)
    x = standardise(x, mean, scale)
    return WindowBatch(bin_start, x, y, fit, holdout, mean, scale, follows)
