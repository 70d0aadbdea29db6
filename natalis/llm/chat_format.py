"""Chat formatting with a loss mask aligned to token offsets.

A conversation is rendered whole and encoded once.  The encoder reports which
characters each token covers, and the spans of the turns to learn from are
matched with the sorted token offsets by binary search, so the mask follows the
text that the model will see and not a second encoding of its parts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer, pre_tokenizers


@dataclass(frozen=True)
class ChatTemplate:
    """``turn role text end`` for each turn, with control strings escaped in roles and texts.

    ``reserved`` names further control strings that texts may not contain as
    such, because other templates or the vocabulary give them a meaning.  The
    escape puts a backslash after a control string's first character, one more
    where there are some already, so it can always be undone.
    """

    turn: str = "<|turn|>"
    text: str = "<|text|>"
    end: str = "<|end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    _escape: re.Pattern = field(init=False, repr=False, compare=False)
    _unescape: re.Pattern = field(init=False, repr=False, compare=False)

    def __post_init__(self):
        controls = (*self.markers, *self.reserved)
        if any(a[0] in b[1:] or b[1:2] in ("", "\\") for a in controls for b in controls):
            raise ValueError("a control string's first character may not occur later in a control string")
        # Runs of backslashes between the first character and the rest.
        pattern = "|".join(rf"({re.escape(c[0])}\\*)(?={re.escape(c[1:])})" for c in controls)
        object.__setattr__(self, "_escape", re.compile(pattern))
        object.__setattr__(self, "_unescape", re.compile(pattern.replace(r"\\*)", r"\\*)\\")))

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.turn, self.text, self.end

    def escape(self, text: str) -> str:
        return self._escape.sub(lambda m: m[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return self._unescape.sub(lambda m: m[0][:-1], text)

    def render(self, turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
        """The whole conversation and the span of each turn's text in it."""
        parts, spans, at = [], [], 0
        for role, text in turns:
            head, body = f"{self.turn}{self.escape(role)}{self.text}", self.escape(text)
            spans.append((at + len(head), at + len(head) + len(body)))
            parts += head, body, self.end
            at = spans[-1][1] + len(self.end)
        return "".join(parts), spans

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """The turns of a rendered conversation."""
        turns = [part.removesuffix(self.end).split(self.text) for part in formatted.split(self.turn)[1:]]
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]


def load_encoder(vocabulary: str, template: ChatTemplate):
    """Tokenizer whose markers are single tokens, so that no token crosses a turn's border."""
    encoder = Tokenizer.from_str(vocabulary)
    # Offsets then cover every character, leading spaces too.
    encoder.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, trim_offsets=False)
    encoder.add_special_tokens([AddedToken(marker, normalized=False) for marker in template.markers])
    return encoder


def mask_tokens(offsets: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """True for tokens that lie in one of the sorted, disjoint character spans."""
    mask = np.zeros(len(offsets), bool)
    if len(offsets) and spans:
        bounds = np.array(spans)
        first = np.searchsorted(offsets[:, 0], bounds[:, 0], "left")
        last = np.searchsorted(offsets[:, 1], bounds[:, 1], "right")
        for a, b in zip(first, last):
            mask[a:b] = True
    return mask


def masked_texts(formatted: str, offsets: np.ndarray, mask: np.ndarray, template: ChatTemplate) -> list[str]:
    """The runs of text under the mask, unescaped: what a model learns to write."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8)))
    return [template.unescape(formatted[offsets[a, 0]:offsets[b - 1, 1]]) for a, b in zip(edges[::2], edges[1::2])]


FORMATTED = ("formatted string, input_ids array<int>, token_starts array<int>, token_ends array<int>, "
             "loss_mask array<boolean>")


def format_chats(turns: DataFrame, tokenizer: str, template: ChatTemplate = ChatTemplate(),
                 learn_from: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per conversation: its text, token ids, character offsets and loss mask.

    Takes ``conv_id, turn, role, text``; other columns are ignored.  Rows are
    ordered by turn, ties by role and text, nulls first; repeated rows are
    turns of their own.  A null role or text is empty.  Conversations without
    an id form one conversation.  A conversation is one training example, so
    it has to fit in a row, as its tokens have to fit in a model's context.
    ``tokenizer`` is a path readable where the job is started.
    """
    with open(tokenizer, encoding="utf-8") as file:
        vocabulary = turns.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(vocabulary.value, template)
        for batch in batches:
            rendered = []
            for rows in batch.column("turns").to_pylist():
                text, spans = template.render([(r["role"] or "", r["text"] or "") for r in rows])
                rendered.append((text, [s for s, r in zip(spans, rows) if r["role"] in learn_from]))
            ids, starts, ends, masks = [], [], [], []
            for text, spans in rendered:
                # One at a time: an encoding takes far more memory than the arrays kept of it.
                encoded = encoder.encode(text, add_special_tokens=False)
                offsets = np.array(encoded.offsets, np.int32).reshape(-1, 2)
                ids.append(np.array(encoded.ids, np.int32))
                starts.append(offsets[:, 0])
                ends.append(offsets[:, 1])
                masks.append(mask_tokens(offsets, spans))
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array([text for text, _ in rendered], pa.string()),
                 *(pa.array(column, pa.list_(pa.int32())) for column in (ids, starts, ends)),
                 pa.array(masks, pa.list_(pa.bool_()))],
                names=["conv_id", "formatted", "input_ids", "token_starts", "token_ends", "loss_mask"])

    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    kind = whole.schema["conv_id"].dataType.simpleString()
    return whole.mapInArrow(encode, f"conv_id {kind}, {FORMATTED}")
