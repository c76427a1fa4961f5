"""Word shingling and hashing. A word is a run of bytes without ASCII whitespace, as returned by ``bytes.split``."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash

# Fibonacci hashing multiplier: an odd constant, 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_utf8_texts(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text as UTF-8 bytes, treating nulls as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def shingles(words: Sequence[bytes], width: int) -> Iterator[bytes]:
    """Yield every run of ``width`` consecutive words, joined by spaces.

    Input shorter than ``width`` yields a single shingle, and empty input yields none.
    """
    return map(
        b" ".join, zip(*(words[offset:] for offset in range(min(width, len(words)))))
    )


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` hashes, built by repeatedly doubling the window."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        prefix_hashes = hashes[:-step] * _HASH_MULTIPLIER + np.uint64(current_width)
        hashes = (
            prefix_hashes ^ (prefix_hashes >> np.uint64(29))
        ) * _HASH_MULTIPLIER + hashes[step:]
        current_width += step
    return hashes
