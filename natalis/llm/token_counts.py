"""Token counts by a compiled byte-pair transducer.

A byte-pair vocabulary is compiled, state by state as texts need it, into a
deterministic transducer over bytes.  Each transition is annotated with the
change it makes to the number of tokens, so counting a word is a walk that adds
annotations and builds no token list.

Why it is finite: the last token of every prefix of a word is fixed by the last
token before it and by the rule that two neighbours must stay two tokens when
encoded together.  What the future needs is therefore only the set of positions
where a token may still be open, each with the token before it.

A long text is counted in chunks.  Each chunk counts what lies between its first
and its last sure border of tokens and hands on the text outside; neighbouring
chunks join there, pairwise, and count what they joined.
"""

from __future__ import annotations

import gc
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalis.llm.words import sections

# The split pattern of byte-level vocabularies, as their publishers state it.
PIECE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 1 << 16
# Compiled states after which a worker compiles anew, to bound its memory.
MAX_STATES = 150_000
# Counts of words and sections that a worker keeps at most.
CACHE_ENTRIES = 250_000
NEVER = 1 << 60


def _byte_letters() -> dict[str, int]:
    """Letters that stand for bytes in the vocabulary file.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Transducer:
    """Counts the tokens of one piece (a match of :data:`PIECE_PATTERN`)."""

    def __init__(self, vocabulary: str):
        model = json.loads(vocabulary)["model"]
        letters = _byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.merges = {(as_bytes(a), as_bytes(b)): rank for rank, (a, b) in enumerate(pairs)}
        tokens = {bytes([b]) for b in range(256)} | {a + b for a, b in self.merges}
        # Trie over the tokens: child[node, byte], and the token that ends in a node.
        self.child: dict[tuple[int, int], int] = {}
        self.token: dict[int, bytes] = {}
        nodes = 1
        for token in tokens:
            node = 0
            for byte in token:
                step = self.child.setdefault((node, byte), nodes)
                nodes += step == nodes
                node = step
            self.token[node] = token
        self.neighbours: dict[tuple[bytes, bytes], bool] = {}
        self.halves: dict[bytes, tuple[bytes, bytes]] = {}
        self.edges: dict[tuple[bytes, int], list[tuple[bytes, int]]] = {}
        self._restart()

    def _restart(self) -> None:
        start = ((0, b"", 0),)
        self.states = {start: 0}
        self.keys = [start]
        self.steps: list[dict[int, tuple[int, int]]] = [{}]

    def encode(self, text: bytes) -> list[bytes]:
        """Plain byte-pair encoding: merge the best-ranked pair until none is left."""
        parts = [text[i:i + 1] for i in range(len(text))]
        while len(parts) > 1:
            rank, at = min((self.merges.get(pair, NEVER), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == NEVER:
                break
            self.halves.setdefault(parts[at] + parts[at + 1], (parts[at], parts[at + 1]))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """Parts that stand at one end of a token while it is built, with the rank that merges each away."""
        known = self.edges.get((token, side))
        if known is None:
            known, part = [(token, NEVER)], token
            while len(part) > 1:
                if part not in self.halves:
                    self.encode(part)
                halves = self.halves[part]
                part = halves[side]
                known.append((part, self.merges[halves]))
            self.edges[token, side] = known
        return known

    def _follows(self, before: bytes, token: bytes) -> bool:
        """Whether ``token`` stays one token after ``before`` (or at the start of a piece).

        Merges happen in rank order, the leftmost first.  The two stay apart
        unless parts at their common border merge before either is merged away.
        """
        known = self.neighbours.get((before, token))
        if known is None:
            if before:
                known = not any(
                    (rank := self.merges.get((left, right), NEVER)) < left_goes and rank <= right_goes and rank < NEVER
                    for left, left_goes in self._edge(before, 1) for right, right_goes in self._edge(token, 0))
            else:
                known = self.encode(token) == [token]
            self.neighbours[before, token] = known
        return known

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        """Target state and change of the token count for one byte."""
        still_open, found = [], None
        for node, before, count in self.keys[state]:
            node = self.child.get((node, byte))
            if node is None:
                continue
            still_open.append((node, before, count))
            token = self.token.get(node)
            if found is None and token is not None and self._follows(before, token):
                found = token, count + 1
        last, change = found
        key = tuple((node, before, count - change) for node, before, count in still_open) + ((0, last, 0),)
        target = self.states.setdefault(key, len(self.keys))
        if target == len(self.keys):
            self.keys.append(key)
            self.steps.append({})
        self.steps[state][byte] = target, change
        return target, change

    def count(self, piece: bytes) -> int:
        if len(self.keys) > MAX_STATES:
            self._restart()
        state = total = 0
        steps = self.steps
        for byte in piece:
            state, change = steps[state].get(byte) or self._compile(state, byte)
            total += change
        return total


class TextCounter(dict):
    """Counts whole texts; as a dict, the counts of the sections seen so far.

    A section runs from one single space between visible characters to the
    next.  Pieces never cross such a space, so sections count independently.
    """

    def __init__(self, vocabulary: str):
        super().__init__()
        self.transducer = Transducer(vocabulary)
        self.pieces = regex.compile(PIECE_PATTERN)
        self.piece_counts: dict[str, int] = {}
        special = [t["content"] for t in json.loads(vocabulary).get("added_tokens", [])]
        self.special = re.compile("|".join(map(re.escape, special))) if special else None

    def __missing__(self, section: str) -> int:
        count = 0
        for piece in self.pieces.findall(section):
            known = self.piece_counts.get(piece)
            if known is None:
                known = self.piece_counts[piece] = self.transducer.count(piece.encode())
            count += known
        self[section] = count
        return count

    def chunk_map(self, chunk: str) -> tuple[str, int | None, str]:
        """The map of a chunk: open text up to its first sure boundary, tokens counted, open text at its end.

        A chunk without a sure boundary is all open: its count is None.
        """
        parts = sections(chunk)
        if len(parts) == 1:
            return chunk, None, ""
        return parts[0], sum(map(self.__getitem__, parts[1:-1])), parts[-1]

    def compose(self, left: tuple, right: tuple) -> tuple:
        """The map of two adjacent chunks from the maps of each."""
        (head, count, tail), (next_head, next_count, next_tail) = left, right
        if count is None:
            joined = self.chunk_map(head + next_head)
            if next_count is None:
                return joined
            if joined[1] is None:
                return head + next_head, next_count, next_tail
            return joined[0], joined[1] + self[joined[2]] + next_count, next_tail
        middle = self.chunk_map(tail + next_head)
        inner = (0, middle[0]) if middle[1] is None else (self[middle[0]] + middle[1], middle[2])
        if next_count is None:
            return head, count + inner[0], inner[1]
        return head, count + inner[0] + self[inner[1]] + next_count, next_tail

    def count(self, text: str) -> int:
        """Tokens of a text; a special token's string counts as that one token."""
        if len(self) > CACHE_ENTRIES:
            self.clear()
        if len(self.piece_counts) > CACHE_ENTRIES:
            self.piece_counts.clear()
        parts = self.special.split(text) if self.special else [text]
        return len(parts) - 1 + sum(self._count_plain(part) for part in parts if part)

    def _count_plain(self, text: str) -> int:
        maps = [self.chunk_map(text[i:i + CHUNK_CHARS]) for i in range(0, len(text), CHUNK_CHARS)]
        while len(maps) > 1:
            pairs = [self.compose(a, b) for a, b in zip(maps[::2], maps[1::2])]
            maps = pairs + maps[len(pairs) * 2:]
        head, count, tail = maps[0]
        return self[head] + (0 if count is None else count + self[tail])


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every document, in one pass without a shuffle.

    ``tokenizer`` is the path of a byte-level vocabulary in JSON form, readable
    where the job is started.  A null text is empty: no bytes, no tokens.
    Repeated rows are counted each; other columns are ignored.
    """
    with open(tokenizer, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The compiled states are many small objects without cycles; searching them for garbage doubles the time.
        gc.disable()
        counter = TextCounter(vocabulary.value)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            counts = np.fromiter((counter.count(t) if t else 0 for t in texts), np.int64, len(texts))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts)],
                names=["doc_id", "n_bytes", "n_tokens"])

    narrow = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    kind = narrow.schema["doc_id"].dataType.simpleString()
    return (narrow.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
