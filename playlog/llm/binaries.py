"""Arrays as compact binaries, so that one row of a shuffle carries many values."""

from __future__ import annotations

import numpy as np
import zstandard


def packed(*arrays: np.ndarray) -> bytes:
    """Arrays as one compressed binary, bytes of equal weight together."""
    planes = [np.ascontiguousarray(a).view(np.uint8).reshape(len(a), a.dtype.itemsize).T.tobytes() for a in arrays]
    return zstandard.ZstdCompressor(level=1).compress(b"".join(planes))


def unpacked(data: bytes, n: int, kinds: list[str]) -> list[np.ndarray]:
    """The arrays of ``packed``: ``n`` values of each of the ``kinds``."""
    raw, out, at = zstandard.ZstdDecompressor().decompress(data), [], 0
    for kind in kinds:
        size = np.dtype(kind).itemsize * n
        planes = np.frombuffer(raw, np.uint8, size, at).reshape(-1, n).T
        out.append(np.ascontiguousarray(planes).view(kind).ravel() if n else np.empty(0, kind))
        at += size
    return out
