"""Words of a text as every operator of this package reads them.

A word is a run of characters other than space and the control characters
``\\t \\n \\v \\f \\r``.  Texts are handled as UTF-8 bytes, where
``bytes.split()`` separates at exactly these six characters.
"""

from __future__ import annotations

import ctypes
import gc
import re

import numpy as np
import pyarrow as pa
import xxhash

# The same definition for Spark's regular expression functions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Entries after which a per-worker cache of pure function values starts anew.
CACHE_ENTRIES = 250_000


def release_memory() -> None:
    """Hand unused memory back to the system.

    Python workers outlive their tasks and keep what these have freed, which the
    next job in the same container then lacks.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not every C library has it
    if trim is not None:
        trim(0)


def utf8(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Texts of an Arrow string column as bytes; null becomes empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


class WordHashes(dict):
    """Cache from a word to its 64-bit hash, filled on first use."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > CACHE_ENTRIES:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(hashes: np.ndarray, more: np.ndarray) -> np.ndarray:
    """Hash of a sequence extended by one element (order matters)."""
    mixed = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) + more
    return mixed ^ (mixed >> np.uint64(29))


def pack_numbers(values: np.ndarray) -> bytes:
    """Bytes of equal significance side by side, which compresses sorted or small numbers well."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def unpack_numbers(packed: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(packed, np.uint8).reshape(size, -1).T.copy().view(kind).ravel()


# Spaces next to other white space do not separate sections.
_RAGGED = re.compile(r"\s |\s$| \s|^\s")


def sections(text: str) -> list[str]:
    """A text cut before every single space between visible characters.

    Byte-level vocabularies always begin a new piece there, so the sections'
    tokens are the text's tokens.
    """
    if _RAGGED.search(text):
        cuts = [m.start() for m in re.finditer(r"(?<=\S) (?=\S)", text)]
        return [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)])]
    first, *rest = text.split(" ")
    return [first, *(" " + word for word in rest)]
