"""Variable-byte encoding of 32-bit integers, with separate control and data streams.

Each value takes one to four little-endian data bytes. Its length minus one takes two bits of a
control byte, low bits first, as in Stream VByte (Lemire, Kurz and Rupp, 2018). Data bytes have no
continuation bits, so a lookup table gives four lengths per control byte and decoding is branchless.
Sequences are encoded in batches, and each one starts at a new control byte.
"""

from __future__ import annotations

import numpy as np

from postflow.llm.batches import sizes_to_offsets, sums

# Row c holds the four lengths encoded by control byte c.
LENGTHS = ((np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1).astype(np.uint8)
VALUE_MASKS = np.array([(1 << 8 * length) - 1 for length in range(5)], np.uint32)


def _compute_control_layout(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the two-bit control slots that hold a length, and each sequence's control byte offset."""
    counts = np.diff(offsets)
    control_offsets = sizes_to_offsets((counts + 3) // 4)
    slot_mask = np.ones(4 * control_offsets[-1], bool)
    for padding in range(1, 4):
        slot_mask[4 * control_offsets[1:][-counts % 4 >= padding] - padding] = False
    return slot_mask, control_offsets


def encode(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """Encode the sequences delimited by ``offsets`` into control and data streams, each with its own offsets."""
    values = values.astype("<u4")
    extra_bytes = (
        (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    )
    slot_mask, control_offsets = _compute_control_layout(offsets)
    codes = np.zeros(len(slot_mask), np.uint8)
    codes[slot_mask] = extra_bytes
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    byte_mask = (VALUE_MASKS[1:] & 0x01010101).astype("<u4")[extra_bytes].view(bool)
    data = values.view(np.uint8)[byte_mask]
    data_offsets = offsets + sizes_to_offsets(sums(extra_bytes, offsets))
    return (control, control_offsets), (data, data_offsets)


def decode(control: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Decode all sequences into a flat array. As in ``encode``, ``offsets`` count values rather than bytes."""
    slot_mask, _ = _compute_control_layout(offsets)
    if len(slot_mask) != 4 * len(control):
        raise ValueError("the control bytes do not fit the number of ids")
    lengths = LENGTHS.view(np.uint32).ravel()[control].view(np.uint8)[slot_mask]
    byte_offsets = sizes_to_offsets(lengths)
    if byte_offsets[-1] != len(data):
        raise ValueError("the data bytes do not fit the control bytes")
    padded = np.concatenate([data, np.zeros(4, np.uint8)])
    return (
        np.ndarray(len(data), "<u4", padded, strides=(1,))[byte_offsets[:-1]]
        & VALUE_MASKS[lengths]
    )
