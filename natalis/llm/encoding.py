"""Token ids of whole texts under a byte-level vocabulary.

Such vocabularies always begin a new piece at a space that follows a visible
character, so a text's ids are the ids of the parts between these spaces.  Words
repeat, and a worker looks most parts up instead of encoding them again.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import cached_property

import tiktoken
from tokenizers import Tokenizer

from natalis.llm.words import CACHE_ENTRIES

# The split pattern of byte-level vocabularies, as their publishers state it.
PIECE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LONG_PART = 10_000  # characters

_DOUBLE_SPACES = "  ", "\n ", "\t "
_RARE_SPACES = [c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n\t"]
_CUT = re.compile(r"(?<=\S) ")


def byte_letters() -> dict[str, int]:
    """Letters that stand for bytes in a vocabulary file.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def parts_between_spaces(text: str) -> list[str]:
    """The text cut at, and without, every space that follows a visible character."""
    if any(s in text for s in _DOUBLE_SPACES) or any(s in text for s in _RARE_SPACES):
        return _CUT.split(text)
    return text.split(" ")


class TextEncoder(dict):
    """Encodes texts; as a dict, the ids of the words seen so far after a space.

    Ids are packed as little-endian unsigned 32-bit integers.
    """

    def __init__(self, vocabulary: str):
        super().__init__()
        given, letters = json.loads(vocabulary), byte_letters()
        self.special = special = {t["content"]: t["id"] for t in given.get("added_tokens", [])}
        # Pieces merge in the order of their ids.
        ranks = {bytes(letters[c] for c in token): i for token, i in given["model"]["vocab"].items()
                 if token not in special}
        self.encoding = tiktoken.Encoding("corpus", pat_str=PIECE_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.vocabulary = vocabulary

    @cached_property
    def patient(self) -> Tokenizer:
        """Slower, but its pattern matcher takes runs of any length."""
        return Tokenizer.from_str(self.vocabulary)

    def encode_part(self, text: str) -> bytes:
        if len(text) >= LONG_PART:
            ids = self.patient.encode(text, add_special_tokens=False).ids
        elif any(special in text for special in self.special):
            ids = self.encoding.encode(text, allowed_special="all")
        else:
            ids = self.encoding.encode_ordinary(text)
        return array("I", ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        packed = self[word] = self.encode_part(" " + word)
        return packed

    def encode(self, text: str) -> bytes:
        if len(self) > CACHE_ENTRIES:
            self.clear()
        first, *rest = parts_between_spaces(text)
        return self.encode_part(first) + b"".join(map(self.__getitem__, rest))


_encoders: dict[int, TextEncoder] = {}


def shared_encoder(vocabulary: str) -> TextEncoder:
    """The worker's encoder of a vocabulary, with the words it has seen in earlier tasks."""
    key = hash(vocabulary)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TextEncoder(vocabulary)
    return _encoders[key]
