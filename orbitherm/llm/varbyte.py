"""Lemire's Stream VByte encoding for 32-bit integers, with separate control and data streams.

Each integer takes one to four little-endian data bytes. A control byte stores the lengths of four
integers, two bits each, least significant bits first. Decoding is branchless: it uses lookup
tables indexed by control byte.
"""

import numpy as np

_CODES = np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3
_LENGTHS = _CODES + 1
_GROUP_BYTES = _LENGTHS.sum(axis=1)
_OFFSETS = _LENGTHS.cumsum(axis=1) - _LENGTHS
_MASKS = ((1 << 8 * _LENGTHS) - 1).astype(np.uint32)
_USED_BYTES = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)


def control_size(count: int) -> int:
    return -(-count // 4)


def encode(values: np.ndarray) -> tuple[bytes, bytes]:
    """The control bytes and the data bytes. The last group of four is filled up with zeros."""
    padded = np.zeros(4 * control_size(len(values)), "<u4")
    padded[: len(values)] = values
    codes = sum((padded >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    data = padded.view(np.uint8).compress(_USED_BYTES.take(control, axis=0).ravel())
    return control.tobytes(), data.tobytes()


def decode(control: bytes, data: bytes, count: int) -> np.ndarray:
    """Decode `count` integers. The control and data streams must have consistent lengths."""
    control_bytes = np.frombuffer(control, np.uint8).astype(np.intp)
    group_sizes = _GROUP_BYTES.take(control_bytes)
    if len(control_bytes) != control_size(count) or group_sizes.sum() != len(data):
        raise ValueError("The control bytes do not describe the data bytes")
    offsets = (
        _OFFSETS.take(control_bytes, axis=0)
        + (group_sizes.cumsum() - group_sizes)[:, None]
    )
    uint32_view = np.ndarray(len(data), "<u4", data + bytes(4), strides=1)
    return (uint32_view.take(offsets) & _MASKS.take(control_bytes, axis=0)).ravel()[
        :count
    ]
