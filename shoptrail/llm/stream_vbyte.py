"""Byte-aligned variable-length integer encoding with separate control bytes (Stream VByte, Lemire et al., 2018).

Each value uses one to four little-endian data bytes. A control byte stores the lengths of four values in two bits
each, least significant bits first, so a 256-row lookup table gives the positions of all data bytes in a group.
"""

import numpy as np

GROUP = 4

_BYTE_LENGTHS = (np.arange(256)[:, None] >> 2 * np.arange(GROUP) & 3) + 1
# For each control byte: the mask and count of stored bytes among the 16 bytes of its four 32-bit values.
_BYTE_MASKS = (np.arange(4) < _BYTE_LENGTHS[:, :, None]).reshape(256, 16)
DATA_BYTES = _BYTE_LENGTHS.sum(axis=1)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode uint32 values as control bytes and data bytes. The input length must be a multiple of ``GROUP``."""
    values = np.ascontiguousarray(values, "<u4")
    length_codes = (
        (values > 0xFF).view(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    ).reshape(-1, GROUP)
    control = (
        length_codes[:, 0]
        | length_codes[:, 1] << 2
        | length_codes[:, 2] << 4
        | length_codes[:, 3] << 6
    )
    return control, values.view(np.uint8).take(_data_byte_indices(control))


def decode(control: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Decode the output of ``encode`` back into uint32 values."""
    values = np.zeros(GROUP * len(control), "<u4")
    values.view(np.uint8)[_data_byte_indices(control)] = data
    return values


def _data_byte_indices(control: np.ndarray) -> np.ndarray:
    return np.flatnonzero(_BYTE_MASKS.take(control, axis=0))
