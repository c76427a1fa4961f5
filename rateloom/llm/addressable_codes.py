"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): variable-length integer encoding with random access.

Level 0 stores the lowest bits of every value, level 1 the next bits of the values that need more, and so on. Each
level has a continuation bitmap that flags the values that extend to the next level. A value's index on the next level
is its rank, the number of set bits before its own, which a rank directory provides in constant time.

Binary layout (little-endian, each section padded to 8 bytes): the number of levels (u64); for each level its chunk
width and chunk count (u64 each) and its bit-packed chunks; then, except on the last level, the bitmap in whole 512-bit
blocks and the number of set bits before each block (u32).
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

DEFAULT_WIDTHS = (8, 4, 4, 8, 8)

_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS


def validate_widths(widths: Sequence[int]) -> None:
    if not set(widths) <= {1, 2, 4, 8} or sum(widths) < 32:
        raise ValueError(
            "Chunks must be 1, 2, 4 or 8 bits wide and add up to at least 32"
        )


def encode_numbers(values: np.ndarray, widths: Sequence[int] = DEFAULT_WIDTHS) -> bytes:
    """Encode unsigned integers of up to 32 bits using the given chunk widths. Unused levels are omitted."""
    validate_widths(widths)
    remaining, sections, num_levels = values, [], 0
    for width in widths:
        num_levels += 1
        byte_groups = _pad_to_multiple(
            remaining.astype(np.uint8) & (2**width - 1), 8 // width
        ).reshape(-1, 8 // width)
        chunks = sum(column << (i * width) for i, column in enumerate(byte_groups.T))
        sections += [np.array([width, len(remaining)], "<u8"), chunks]
        has_more = remaining >= 2**width
        if not has_more.any():
            break
        bitmap = np.packbits(
            _pad_to_multiple(has_more, _BLOCK_BITS), bitorder="little"
        ).view("<u8")
        popcounts = np.bitwise_count(bitmap).reshape(-1, _BLOCK_WORDS).sum(axis=1)
        sections += [bitmap, (popcounts.cumsum() - popcounts).astype("<u4")]
        remaining = remaining.compress(has_more) >> width
    return b"".join(
        _pad_to_multiple(section.view(np.uint8), 8).tobytes()
        for section in [np.array([num_levels], "<u8"), *sections]
    )


class _Level(NamedTuple):
    width: int
    size: int
    chunks: np.ndarray
    bitmap: np.ndarray
    ranks: np.ndarray

    def chunks_at(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self.width
        return (
            (self.chunks[bit_offsets >> 3] >> (bit_offsets & 7)) & (2**self.width - 1)
        ).astype(np.uint32)

    def goes_on(self, indices: np.ndarray) -> np.ndarray:
        return ((self.bitmap.view(np.uint8)[indices >> 3] >> (indices & 7)) & 1).astype(
            bool
        )

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Count the set bits before each index: the rank directory entry plus a popcount within the block."""
        blocks, bit_offsets = np.divmod(indices, _BLOCK_BITS)
        mask_widths = np.clip(
            bit_offsets[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64
        ).astype(np.uint64)
        masked_words = self.bitmap.reshape(-1, _BLOCK_WORDS)[blocks] & ~(
            ~np.uint64(0) << mask_widths
        )
        return self.ranks[blocks] + np.bitwise_count(masked_words).sum(
            axis=1, dtype=np.int64
        )


class AddressableCodes:
    """A lazily decoded, zero-copy view of encoded integers in any buffer, such as a memory-mapped file."""

    def __init__(self, buffer, offset: int = 0):
        def read_section(dtype: str, count: int) -> np.ndarray:
            nonlocal offset
            section = np.frombuffer(buffer, dtype, count, offset)
            offset += section.nbytes + -section.nbytes % 8
            return section

        self._levels = []
        for remaining_levels in reversed(range(read_section("<u8", 1).item())):
            width, size = read_section("<u8", 2).tolist()
            chunks = read_section("u1", (size * width + 7) // 8)
            num_blocks = (
                (size + _BLOCK_BITS - 1) // _BLOCK_BITS if remaining_levels else 0
            )
            self._levels.append(
                _Level(
                    width,
                    size,
                    chunks,
                    read_section("<u8", num_blocks * _BLOCK_WORDS),
                    read_section("<u4", num_blocks),
                )
            )

    def __len__(self) -> int:
        return self._levels[0].size

    def take(self, positions: Sequence[int]) -> np.ndarray:
        """Return the values at ``positions``. Each costs one chunk read and one rank query per level it spans."""
        indices = np.asarray(positions, np.int64)
        if ((indices < 0) | (indices >= len(self))).any():
            raise IndexError(f"Positions must be from 0 to {len(self) - 1}")
        values = np.zeros(len(indices), np.uint32)
        active_rows = np.arange(len(indices))
        shift = 0
        for level in self._levels:
            values[active_rows] |= level.chunks_at(indices) << shift
            if len(level.bitmap):
                has_more = level.goes_on(indices)
                active_rows = active_rows[has_more]
                indices = level.rank(indices[has_more])
                shift = shift + level.width
        return values

    def decode(self) -> np.ndarray:
        """Decode all values in order. No rank queries are needed, since each level stores chunks in bitmap order."""
        high_bits = None
        for level in reversed(self._levels):
            columns = [
                (level.chunks >> shift) & (2**level.width - 1)
                for shift in range(0, 8, level.width)
            ]
            values = np.column_stack(columns).ravel()[: level.size].astype(np.uint32)
            if high_bits is not None:
                continuation_bits = np.unpackbits(
                    level.bitmap.view(np.uint8), count=level.size, bitorder="little"
                )
                values[np.flatnonzero(continuation_bits.view(bool))] |= (
                    high_bits << level.width
                )
            high_bits = values
        return high_bits


def _pad_to_multiple(values: np.ndarray, multiple: int) -> np.ndarray:
    return np.pad(values, (0, -len(values) % multiple))
