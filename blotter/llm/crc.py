"""Vectorised CRC-32 for arrays of byte strings.

Distinct strings of equal length form the rows of a matrix, and one table lookup per column updates
all their checksums. Matrix width is capped at `_BLOCK_BYTES`: longer strings are split into blocks
whose checksums are then combined, which works because a CRC is linear.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from blotter.llm.batches import to_flat_bytes, run_ids_and_positions

# The polynomial used by zlib, PNG and Ethernet, in reflected bit order.
_POLYNOMIAL = np.uint32(0xEDB88320)
_ALL_ONES = np.uint32(0xFFFFFFFF)
_BLOCK_BYTES = 64


def crc32(values: pa.Array) -> np.ndarray:
    """Return the zlib-compatible CRC-32 of each value. `values` must not contain nulls."""
    encoded = values.dictionary_encode()
    data, offsets = to_flat_bytes(encoded.dictionary)
    block_counts, widths = np.divmod(np.diff(offsets), _BLOCK_BYTES)

    registers = np.full(len(widths), _ALL_ONES)
    for width in np.flatnonzero(np.bincount(widths)):
        indices = np.flatnonzero(widths == width)
        registers[indices] = _advance_registers(
            registers[indices], sliding_window_view(data, width)[offsets[indices]]
        )
    if block_counts.any():
        value_ids, positions = run_ids_and_positions(block_counts)
        _combine_block_checksums(
            registers,
            value_ids,
            sliding_window_view(data, _BLOCK_BYTES)[
                offsets[value_ids] + widths[value_ids] + positions * _BLOCK_BYTES
            ],
        )
    return (registers ^ _ALL_ONES)[encoded.indices.to_numpy()]


def _advance_registers(registers: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Advance each CRC register over the bytes in its row of `matrix`."""
    for column in matrix.T:
        registers = _BYTE_TABLE[registers.astype(np.uint8) ^ column] ^ (registers >> 8)
    return registers


def _combine_block_checksums(
    registers: np.ndarray, value_ids: np.ndarray, blocks: np.ndarray
) -> None:
    """Update each value's register in place with its full blocks, in order.

    Processing a block is equivalent to processing a block of zeros and XORing in the block's own checksum.
    """
    state = registers.tolist()
    table0, table1, table2, table3 = _ZERO_BLOCK_TABLES
    for i, block_crc in zip(
        value_ids.tolist(),
        _advance_registers(np.zeros(len(blocks), np.uint32), blocks).tolist(),
    ):
        crc = state[i]
        state[i] = (
            block_crc
            ^ table0[crc & 255]
            ^ table1[crc >> 8 & 255]
            ^ table2[crc >> 16 & 255]
            ^ table3[crc >> 24]
        )
    registers[:] = state


def _build_byte_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> 1) ^ (table & 1) * _POLYNOMIAL
    return table


_BYTE_TABLE = _build_byte_table()
# Lookup tables that advance a register over a block of zeros, one for each of the register's four bytes.
_ZERO_BLOCK_TABLES = [
    _advance_registers(
        np.arange(256, dtype=np.uint32) << shift,
        np.zeros((256, _BLOCK_BYTES), np.uint8),
    ).tolist()
    for shift in (0, 8, 16, 24)
]
