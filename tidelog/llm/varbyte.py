"""Stream VByte codec: 32-bit integers in one to four bytes each, with lengths stored separately.

Each control byte stores `length - 1` for four integers, two bits each, starting from the least
significant bits. Data bytes are little-endian. See Lemire, Kurz and Rupp, "Stream VByte" (2018).
"""

import numpy as np

_SHIFTS = np.array([0, 2, 4, 6], np.uint8)

# Lookup tables indexed by control byte: the lengths, offsets and bit masks of its four integers.
_LENGTHS = (np.arange(256)[:, None] >> _SHIFTS & 3) + 1
_STARTS = _LENGTHS.cumsum(axis=1) - _LENGTHS
_MASKS = ((1 << 8 * _LENGTHS) - 1).astype("<u4")
_GROUP_BYTES = _LENGTHS.sum(axis=1)
_USED_BYTES = _MASKS.view(np.uint8) > 0


def get_control_length(count: int) -> int:
    return (count + 3) // 4


def encode(values: np.ndarray) -> tuple[bytes, bytes]:
    """Encode integers as control bytes and data bytes, zero-padding the last group of four."""
    groups = np.zeros((get_control_length(len(values)), 4), "<u4")
    groups.ravel()[: len(values)] = values
    length_codes = sum((groups >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = sum(length_codes[:, i] << shift for i, shift in enumerate(_SHIFTS))
    byte_mask = _USED_BYTES.take(control, axis=0).ravel()
    return (
        control.tobytes(),
        groups.view(np.uint8).ravel().compress(byte_mask).tobytes(),
    )


def decode(control: bytes, data: bytes, count: int) -> np.ndarray:
    """Decode the first `count` integers. Raise ValueError if the lengths are inconsistent."""
    keys = np.frombuffer(control, np.uint8)
    group_sizes = _GROUP_BYTES.take(keys)
    if len(keys) != get_control_length(count) or group_sizes.sum() != len(data):
        raise ValueError("control bytes and data bytes don't agree")
    offsets = _STARTS.take(keys, axis=0)
    offsets += (group_sizes.cumsum() - group_sizes)[:, None]
    uint32_view = np.ndarray(len(data), "<u4", data + bytes(4), strides=1)
    return (uint32_view.take(offsets) & _MASKS.take(keys, axis=0)).ravel()[:count]
