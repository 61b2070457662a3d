"""Words of UTF-8 text as 64-bit hashes, computed on whole arrays of bytes."""

from __future__ import annotations

import numpy as np

BLOCK_BYTES = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))

# Bytes inside words: everything but ASCII white space, and letters and digits
# only (all bytes of characters beyond ASCII count as letters).
NOT_SPACE = np.array([not (b == 0x20 or 0x09 <= b <= 0x0D) for b in range(256)])
LETTERS_DIGITS = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits; distinct values stay distinct."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


# A value per byte, equal for both cases of A-Z.
_VALUES = mixed(np.array([ord(chr(b).lower()) if b < 128 else b for b in range(256)], np.uint64) + np.uint64(1000))
_UP, _DOWN = _powers(_BASE, BLOCK_BYTES), _powers(_INVERSE, BLOCK_BYTES)


def word_hashes(text: bytes | None, inside: np.ndarray = NOT_SPACE) -> np.ndarray:
    """One hash per word, in order; A-Z and a-z give the same hash.

    A word is a longest run of bytes that ``inside`` admits.  Its hash is a
    polynomial in its bytes, taken from running sums, so the cost is a few array
    operations per block of text and no loop over words.
    """
    if not text:
        return np.empty(0, np.uint64)
    data = np.frombuffer(text, np.uint8)
    parts, at = [], 0
    while at < len(data):
        block = data[at : at + BLOCK_BYTES]
        word = inside[block]
        if at + len(block) < len(data) and word[-1] and not word.all():
            # End the block with its last complete word.
            cut = len(block) - int(np.argmin(word[::-1]))
            block, word = block[:cut], word[:cut]
        up, down = _UP, _DOWN
        if word.all() and at + len(block) < len(data):
            # One word longer than a block: take it whole.
            rest = inside[data[at:]]
            end = len(rest) if rest.all() else int(np.argmin(rest))
            block, word = data[at : at + end], rest[:end]
            up, down = _powers(_BASE, end), _powers(_INVERSE, end)
        turns = np.flatnonzero(np.diff(word, prepend=False, append=False))
        first, last = turns[::2], turns[1::2]
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(_VALUES[block] * up[: len(block)], out=sums[1:])
        parts.append(mixed((sums[last] - sums[first]) * down[first]))
        at += len(block)
    return parts[0] if len(parts) == 1 else np.concatenate(parts)
