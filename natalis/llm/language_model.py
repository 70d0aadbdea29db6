"""Log probabilities of texts under a language model of the corpus.

A text is a sequence of lower-cased words and an end.  The probability of a word
is the mean of two: what a causal self-attention model, which sees the subwords
before it, gives its subwords and the end of the word after them, and the word's
share of all training texts.  The first knows the context and can spell new
words; the second knows rare words that a small model forgets.  Over all possible
next words, neither adds up to more than one.

The attention model learns from every subword of the training texts.  Each task
fits it to its own texts, and after each pass all go on from the mean of what
they learnt, so the work is spread however large the corpus is.

Words are counted in blocks while the texts are scored, and the counts meet by
ranges of the words' hashes, so a word in every document sends one number per
block.  Each block gets back the counts of its own words.
"""

from __future__ import annotations

import copy
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalis.llm.attention import MEMBERS, SLOTS, STRIDE, Attention, Trainer
from natalis.llm.encoding import TextEncoder, shared_encoder
from natalis.llm.words import CACHE_ENTRIES, WordHashes, pack_numbers, unpack_numbers, utf8
from natalis.session import checkpoint_dir

PASSES = 2  # of the attention model over the training texts
LEARN_TOKENS = 1 << 18  # subwords whose batches are learnt in random order
LEAST_PACE = 0.02  # of learning, for tasks with more subwords than others
SLICE = 1 << 12  # numbers of the model that are averaged together
BLOCK_WORDS = 1 << 19
PART_BYTES = 1 << 25  # of text whose words share a range of hashes
END = b" "  # no word holds a space
END_SLOT, RARE_SLOT = 0, 1  # RARE_SLOT: rare subwords that begin a word
TEAM = 256  # tasks whose models are averaged first
LEAST = -300.0  # a smaller probability adds nothing to that of the counts


def begins_word(encoder: TextEncoder) -> np.ndarray:
    """Whether each subword starts with a space, as every word's first one does and no other."""
    encoding = encoder.encoding
    known = {*encoding.token_byte_values(), *(s.encode() for s in encoding.special_tokens_set)}
    starts = np.zeros(encoding.n_vocab, bool)
    starts[[encoding.encode_single_token(token) for token in known if token.startswith(b" ")]] = True
    return starts


@dataclass
class Slots:
    """The model's slot of every subword, for frequent ones a slot of their own.

    The end of a text and subwords that begin a word come first and fill whole
    classes; one slot of either kind stands for the rare ones, which are equally
    likely within it.
    """

    of: np.ndarray
    word_classes: int
    frequencies: np.ndarray  # per slot, -1 where it is not used
    rare: dict[int, float]  # log number of the subwords that share a slot

    @staticmethod
    def assign(counts: np.ndarray, starts: np.ndarray, ends: int) -> Slots:
        frequent = np.argsort(-counts, kind="stable")[:SLOTS - MEMBERS - 3]
        frequent = np.sort(frequent[counts[frequent] > 0])
        own = np.isin(np.arange(len(counts)), frequent)
        first, later = frequent[starts[frequent]], frequent[~starts[frequent]]
        classes = -(-(len(first) + 2) // MEMBERS)
        rare_later = classes * MEMBERS
        of = np.where(starts, RARE_SLOT, rare_later).astype(np.uint16)
        of[first], of[later] = np.arange(2, 2 + len(first)), np.arange(rare_later + 1, rare_later + 1 + len(later))
        frequencies = np.full(SLOTS, -1, np.int64)
        frequencies[[END_SLOT, RARE_SLOT, rare_later]] = ends, counts[starts & ~own].sum(), counts[~starts & ~own].sum()
        frequencies[of[frequent]] = counts[frequent]
        return Slots(of, classes, frequencies, {slot: math.log10(max(1, (kind & ~own).sum()))
                                                for slot, kind in ((RARE_SLOT, starts), (rare_later, ~starts))})


class Subwords(dict):
    """The slots of each word's subwords in the model, packed; filled as words are seen."""

    def __init__(self, encoder: TextEncoder, slots: Slots):
        super().__init__({END: np.uint16([END_SLOT]).tobytes()})
        self.encoder, self.slot_of = encoder, slots.of

    def __missing__(self, word: bytes) -> bytes:
        ids = np.frombuffer(self.encoder.encode_part(" " + word.decode()), np.uint32)
        packed = self[word] = self.slot_of[ids].tobytes()
        return packed

    def of(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Slots of all words, and how many each has."""
        if len(self) > CACHE_ENTRIES:
            self.clear()
            self[END] = np.uint16([END_SLOT]).tobytes()
        packed = list(map(self.__getitem__, words))
        return np.frombuffer(b"".join(packed), np.uint16), np.fromiter(map(len, packed), np.int64, len(packed)) // 2


def words_of(text: bytes) -> list[bytes]:
    return [*text.lower().split(), END]


def model_input(slots: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
    """Slots, depths and following slots with every text padded to whole windows, and where its tokens are.

    ``lengths`` counts the tokens of each text, its end included.
    """
    padded = -(-lengths // STRIDE) * STRIDE
    begins, padded_begins = np.cumsum(lengths) - lengths, np.cumsum(padded) - padded
    depth = np.arange(len(slots)) - np.repeat(begins, lengths)
    at = depth + np.repeat(padded_begins, lengths)
    columns = np.zeros((3, padded.sum()), np.int64)
    columns[:, at] = np.concatenate([[END_SLOT], slots[:-1]]) if len(slots) else slots, depth, slots
    return *columns, at


def subword_scores(model: Attention, slots: np.ndarray, lengths: np.ndarray, chunk: int = 1 << 15) -> np.ndarray:
    """Log probabilities, for every token of texts that lie end to end, of the token and of any that begins a word."""
    before, depth, following, at = model_input(slots, lengths)
    scores = np.empty((2, len(before)), np.float32)
    for start in range(0, len(before), chunk):
        first = max(0, start - STRIDE)  # the half window before the chunk is context
        part = slice(first, start + chunk)
        scores[:, start:start + chunk] = model.log10(before[part], depth[part], following[part])[:, start - first:]
    return scores[:, at]


def word_scores(model: Attention, slots: Slots, subwords: np.ndarray, sizes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Log probability of every word of texts that lie end to end, given the words before it.

    ``sizes`` counts the subwords of each word and ``lengths`` the words of each
    text, its end included.  A word is known to begin, and after its subwords
    another has to begin, or it would be a longer word.
    """
    begins, ends = np.cumsum(sizes) - sizes, np.cumsum(lengths)
    scores, begin = subword_scores(model, subwords, np.add.reduceat(sizes, ends - lengths))
    for slot, number in slots.rare.items():
        scores -= np.float32(number) * (subwords == slot)
    begin = begin[begins]
    after = np.append(begin[1:], np.float32(0))
    after[ends - 1] = 0  # nothing follows the end of a text
    return np.add.reduceat(scores, begins) - begin + after


def _count_subwords(texts: DataFrame, vocabulary: str) -> tuple[np.ndarray, int, int]:
    """How often each subword occurs in all texts, the number of texts, and that of the tasks that read them."""

    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, words, read = shared_encoder(shared.value), Counter(), 0
        counts = np.zeros(encoder.encoding.n_vocab, np.int64)

        def add() -> None:
            ids = [np.frombuffer(encoder.encode_part(" " + word.decode()), np.uint32) for word in words]
            times = np.repeat(np.fromiter(words.values(), np.int64, len(words)), list(map(len, ids)))
            np.add.at(counts, np.concatenate([np.zeros(0, np.uint32), *ids]), times)
            words.clear()

        for batch in batches:
            for text in utf8(batch.column("text")):
                words.update(text.lower().split())
                read += 1
                if len(words) > CACHE_ENTRIES:
                    add()
        add()
        if read:
            found = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([-1, *found], pa.int64()), pa.array([read, *counts[found]], pa.int64())],
                                             names=["subword", "n"])

    found = texts.mapInArrow(count, "subword long, n long").groupBy("subword").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("tasks")).toArrow().sort_by("subword")
    subwords, n, tasks = (found.column(name).to_numpy() for name in ("subword", "n", "tasks"))
    counts = np.zeros(shared_encoder(vocabulary).encoding.n_vocab, np.int64)
    counts[subwords[1:]] = n[1:]
    return counts, *(int(column[0]) if len(column) else 0 for column in (n, tasks))


LEARNT = "slice int, team int, task int, tokens long, numbers binary"


def _average(rows: pa.Table) -> pa.Table:
    """The mean of one slice of what some tasks learnt, by the subwords they learnt from."""
    rows = rows.sort_by("task")  # sums of fractions depend on their order
    numbers = np.stack([np.frombuffer(n, np.float32) for n in rows.column("numbers").to_pylist()])
    tokens = rows.column("tokens").to_numpy()
    mean = np.average(numbers, axis=0, weights=tokens).astype(np.float32)
    return pa.table({**{name: rows.column(name)[:1] for name in ("slice", "team", "task")},
                     "tokens": [int(tokens.sum())], "numbers": pa.array([mean.tobytes()], pa.binary())})


def fit_model(texts: DataFrame, vocabulary: str) -> tuple[Attention, Slots]:
    """The attention model, learnt from whole texts, and its slots."""
    counts, ends, tasks = _count_subwords(texts, vocabulary)
    slots = Slots.assign(counts, begins_word(shared_encoder(vocabulary)), ends)
    trainer, total = Trainer(slots.frequencies, slots.word_classes), counts.sum() + ends
    for done in range(PASSES if tasks else 0):
        shared = texts.sparkSession.sparkContext.broadcast((vocabulary, slots, trainer))
        learnt = texts.mapInArrow(_learn(shared, done, total / tasks), LEARNT)
        # Teams of tasks first, so that no slice of the model is gathered from all tasks at once.
        teams = learnt.groupBy("slice", "team").applyInArrow(_average, LEARNT)
        slices = teams.groupBy("slice").applyInArrow(_average, LEARNT).toArrow().sort_by("slice")
        trainer.resume(np.frombuffer(b"".join(slices.column("numbers").to_pylist()), np.float32))
    return trainer.model, slots


def _learn(shared: Broadcast, done: int, expected: float):
    """A task's part in a pass after ``done`` others, with about ``expected`` subwords."""
    def pace(seen: int) -> float:
        return max(LEAST_PACE, 1 - (done + min(1, seen / expected)) / PASSES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, slots, trainer = shared.value
        subwords, trainer, task = Subwords(shared_encoder(vocabulary), slots), copy.deepcopy(trainer), TaskContext.get().partitionId()
        rng, parts, size, seen = np.random.default_rng([done, task]), [], 0, 0

        def learn() -> None:
            lengths = np.array([len(p) for p in parts], np.int64)
            trainer.learn(*model_input(np.concatenate(parts), lengths)[:3], rng, (pace(seen), pace(seen + size)))

        for batch in batches:
            for text in utf8(batch.column("text")):
                parts.append(subwords.of(words_of(text))[0])
                size += len(parts[-1])
                if size >= LEARN_TOKENS:
                    learn()
                    parts, size, seen = [], 0, seen + size
        if parts:
            learn()
        if seen + size:
            numbers = trainer.numbers()
            slices = [numbers[at:at + SLICE].tobytes() for at in range(0, len(numbers), SLICE)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(slices)), pa.int32()), pa.array([task // TEAM] * len(slices), pa.int32()),
                 pa.array([task] * len(slices), pa.int32()),
                 pa.array([seen + size] * len(slices), pa.int64()), pa.array(slices, pa.binary())],
                names=["slice", "team", "task", "tokens", "numbers"])
    return run


def _range_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Number of the range that holds a hash; ranges follow each other as the hashes do."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _sum_counts(rows: pa.Table) -> pa.Table:
    """The corpus counts of each block's words in one range of hashes; the first row has the range's totals."""
    hashes = [np.frombuffer(h, np.uint64) for h in rows.column("words").to_pylist()]
    counts = np.concatenate([unpack_numbers(c, np.int64) for c in rows.column("counts").to_pylist()])
    _, group = np.unique(np.concatenate(hashes), return_inverse=True)
    total = np.bincount(group, counts).astype(np.int64)
    split = np.split(total[group], np.cumsum([len(h) for h in hashes])[:-1])
    others = [0] * (len(hashes) - 1)
    return pa.table({"block": rows.column("block"), "part": rows.column("part"),
                     "counts": pa.array([pack_numbers(c) for c in split], pa.binary()),
                     "tokens": pa.array([int(total.sum()), *others]), "types": pa.array([int((total > 0).sum()), *others])})


def _score_block(tokens: int, types: int, share: float):
    def run(block: pa.Table, found: pa.Table) -> pa.Table:
        unpack = lambda name, kind: unpack_numbers(zstandard.decompress(block.column(name)[0].as_py()), kind)
        counts = np.concatenate([unpack_numbers(c, np.int64) for c in found.sort_by("part").column("counts").to_pylist()])
        codes, lengths = unpack("codes", np.uint32), block.column("lengths")[0].values.to_numpy()
        begins = np.cumsum(lengths) - lengths
        base = (np.log10(counts + 1) - math.log10(tokens + types + 1))[codes]
        context = unpack("scores", np.float16).astype(np.float64)
        mixed = np.log10(share * 10 ** context + (1 - share) * counts[codes] / max(1, tokens))
        return pa.table({
            "doc_id": block.column("doc_ids")[0].values, "held_out": block.column("held_out")[0].values, "n_tokens": lengths,
            "n_known": np.add.reduceat((counts > 0)[codes].astype(np.int64), begins),
            "base_score": np.add.reduceat(base, begins), "score": np.add.reduceat(mixed, begins)})
    return run


def score_texts(docs: DataFrame, held_out: Column, tokenizer: str, share: float = 0.5) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` of every document.

    Learns from the documents that are not ``held_out`` (null: held out).
    ``score`` is the log10 probability of the text; ``share`` is the attention
    model's part in it.  ``base_score`` takes each word's count plus one over
    all tokens, types and one.  A null or empty text is an end alone; repeated
    rows are scored each; other columns are ignored.  ``tokenizer`` is the path
    of a byte-level vocabulary in JSON form, readable where the job is started.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    texts = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(True)).alias("held_out"))
    parts = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES + 1
    with open(tokenizer, encoding="utf-8") as file:
        vocabulary = file.read()
    # Fewer tasks learn more each, so small texts are not split among many weak models.
    learnt = fit_model(texts.where("NOT held_out AND text IS NOT NULL").select("text").coalesce(parts), vocabulary)
    shared = spark.sparkContext.broadcast((vocabulary, *learnt))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, model, slots = shared.value
        subwords, hasher, number = Subwords(shared_encoder(vocabulary), slots), WordHashes(), 0

        def block(ids: list, held: list, texts: list[list[bytes]]) -> pa.RecordBatch:
            words = [word for text in texts for word in text]
            lengths = np.array([len(text) for text in texts], np.int64)
            scores = word_scores(model, slots, *subwords.of(words), lengths)
            scores = np.maximum(scores, LEAST).astype(np.float16)
            different, codes = np.unique(hasher.of(words), return_inverse=True)
            counts = np.bincount(codes, np.repeat(~np.array(held), lengths), len(different)).astype(np.int64)
            bounds = np.searchsorted(_range_of(different, parts), np.arange(parts + 1))
            ranges = [(p, a, b) for p, (a, b) in enumerate(zip(bounds, bounds[1:])) if b > a]
            rows = [{"part": p, "words": different[a:b].tobytes(), "counts": pack_numbers(counts[a:b])} for p, a, b in ranges]
            rows.append({"doc_ids": ids, "held_out": held, "lengths": lengths,
                         "codes": zstandard.compress(pack_numbers(codes.astype(np.uint32)), 1),
                         "scores": zstandard.compress(pack_numbers(scores), 1)})
            name = (TaskContext.get().partitionId() << 32) + number
            return pa.RecordBatch.from_pylist([{"block": name, **row} for row in rows], schema=pa.schema([
                ("block", pa.int64()), ("part", pa.int32()), ("words", pa.binary()), ("counts", pa.binary()),
                ("doc_ids", pa.list_(id_type)), ("held_out", pa.list_(pa.bool_())), ("lengths", pa.list_(pa.int64())),
                ("codes", pa.binary()), ("scores", pa.binary())]))

        ids, held, words, size, id_type = [], [], [], 0, pa.int64()
        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            for doc_id, out, text in zip(batch.column("doc_id").to_pylist(), batch.column("held_out").to_pylist(),
                                         utf8(batch.column("text"))):
                ids.append(doc_id)
                held.append(out)
                words.append(words_of(text))
                size += len(words[-1])
                if size >= BLOCK_WORDS:
                    yield block(ids, held, words)
                    ids, held, words, size, number = [], [], [], 0, number + 1
        if ids:
            yield block(ids, held, words)

    kind = docs.schema["doc_id"].dataType.simpleString()
    blocks = texts.mapInArrow(read, f"block long, part int, words binary, counts binary, doc_ids array<{kind}>, "
                                    "held_out array<boolean>, lengths array<long>, codes binary, scores binary").checkpoint()
    found = blocks.where("part IS NOT NULL").select("block", "part", "words", "counts").groupBy("part").applyInArrow(
        _sum_counts, "block long, part int, counts binary, tokens long, types long").checkpoint()
    tokens, types = found.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("types"), F.lit(0))).first()
    scored = blocks.where("part IS NULL").drop("part", "words", "counts").groupBy("block").cogroup(
        found.select("block", "part", "counts").groupBy("block")).applyInArrow(
        _score_block(tokens, types, share),
        f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                         "base_score", "score")
