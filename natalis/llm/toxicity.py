"""Toxic spans by a linear-chain conditional random field.

Labels say which documents are toxic, not where.  Words, or beginnings of words,
that occur in toxic documents far more often than chance allows mark the tokens
to learn from.  The field then learns weights for words and their beginnings
and how toxic tokens follow one another.  Its forward-backward marginals tell for
every token how likely it is toxic; they give the offending spans and, through
two figures per document, its score.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PREFIXES = (4, 5, 6)
LETTERS = re.compile(r"[^\W\d_]+")
SPAN = 50  # tokens of a training sequence
MAX_EXAMPLES = 12_000  # labelled documents to learn from


def token_features(word: str) -> list[str]:
    """The lower-cased letters of a token, and how they begin."""
    found = LETTERS.search(word.lower())
    letters = found[0] if found else ""
    return [letters, *(letters[:n] + "~" for n in PREFIXES if len(letters) > n)]


def feature_keys(word: str) -> list[int]:
    """Hashes that stand for the features of a token."""
    return [xxhash.xxh64_intdigest(feature) for feature in token_features(word)]


@dataclass
class Field:
    """Weights of a two-state chain: per feature, for being toxic, for each change of state, and of the score."""

    weights: dict[int, float]
    bias: float
    moves: np.ndarray
    score: np.ndarray

    def emission(self, word: str) -> float:
        return self.bias + sum(self.weights.get(key, 0.0) for key in feature_keys(word))


def marginals(emissions: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each token is toxic, and the expected changes of state, for padded sequences.

    ``emissions`` is sequences x tokens.  Messages are kept as odds of toxic
    against clean, which needs no scaling.
    """
    rows, width = emissions.shape
    factor, move = np.exp(np.clip(emissions, -30, 30)), np.exp(moves)
    inside = np.arange(width) < lengths[:, None]
    forward, backward = np.ones((width, rows)), np.ones((width, rows))
    for t in range(width):
        into = (move[0, 1] + forward[t - 1] * move[1, 1]) / (move[0, 0] + forward[t - 1] * move[1, 0]) if t else 1.0
        forward[t] = into * factor[:, t]
    for t in range(width - 2, -1, -1):
        after = factor[:, t + 1] * backward[t + 1]
        backward[t] = np.where(inside[:, t + 1], (move[1, 0] + after * move[1, 1]) / (move[0, 0] + after * move[0, 1]), 1)
    odds = (forward * backward).T
    pairs = np.zeros((2, 2))
    if width > 1:
        before, after = forward[:-1].T, (factor.T[1:] * backward[1:]).T
        joint = np.array([[np.full_like(before, move[0, 0]), after * move[0, 1]],
                          [before * move[1, 0], before * after * move[1, 1]]])
        pairs = (joint / joint.sum(axis=(0, 1)) * inside[:, 1:]).sum(axis=(2, 3))
    return odds / (1 + odds) * inside, pairs


def number_features(texts: Iterable[str]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Word numbers of every text, feature numbers of every word, and the key of every feature and whether it can mark.

    Feature 0 stands for none, and so does each feature of the last word, which
    occurs in no text.  Words of one or two letters are too short to mark a text
    as toxic.
    """
    words: dict[str, int] = {}
    docs = [np.fromiter((words.setdefault(w, len(words)) for w in text.split()), np.int32) for text in texts]
    keys = np.zeros((len(words) + 1, 1 + len(PREFIXES)), np.uint64)
    long = np.ones(keys.shape, bool)
    for row, word in enumerate(words):
        known = feature_keys(word)
        keys[row, :len(known)] = known
        long[row, 0] = len(token_features(word)[0]) > 2
    words.clear()
    distinct, features = np.unique(keys, return_inverse=True)
    features = features.reshape(keys.shape).astype(np.int32)
    can_mark = np.ones(len(distinct), bool)
    can_mark[features[~long]] = can_mark[0] = False
    return docs, features, distinct, can_mark


def mark_features(docs: list[np.ndarray], features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Features found in toxic documents beyond chance (log-likelihood ratio) and hardly in others."""
    seen, hits = np.zeros((2, int(features.max()) + 1))
    for doc, label in zip(docs, toxic):
        present = np.unique(features[doc])
        seen[present] += 1
        hits[present] += label
    rate = toxic.mean()
    misses, share = seen - hits, hits / np.maximum(seen, 1)
    gain = hits * np.log(np.maximum(share, rate) / rate) + misses * np.log(np.maximum(1 - share, 1e-9) / (1 - rate))
    return (share > max(0.8, rate)) & (2 * gain > 24)  # one in a million by chance


def training_spans(docs: list[np.ndarray], features: np.ndarray, marked: np.ndarray) -> tuple[np.ndarray, ...]:
    """Words, labels and lengths of every span with a marked token, and of one more span per document."""
    marks, none = marked[features].any(axis=1), len(features) - 1
    spans, lengths = [], []
    for doc in docs:
        padded = np.pad(doc, (0, -len(doc) % SPAN), constant_values=none).reshape(-1, SPAN)
        chosen = marks[padded].any(axis=1)
        chosen[len(doc) // (2 * SPAN):len(doc) // (2 * SPAN) + 1] = True
        spans.append(padded[chosen])
        lengths.append(np.minimum(SPAN, len(doc) - SPAN * np.flatnonzero(chosen)))
    words = np.concatenate(spans)
    return words, marks[words].astype(float), np.concatenate(lengths)


def fit_field(texts: Iterable[str], toxic: np.ndarray, steps: int = 60, decay: float = 1e-4) -> Field:
    """Train on labelled documents; without both labels the field finds nothing toxic."""
    docs, features, keys, can_mark = number_features(texts)
    moves, score = np.zeros((2, 2)), np.array([-3.0, 0.0, 0.0])
    marked = can_mark & (len(toxic) > 0 and 0 < toxic.mean() < 1 and mark_features(docs, features, toxic))
    if not marked.any():
        return Field({}, -10.0, moves, score)
    words, labels, lengths = training_spans(docs, features, marked)
    used, columns = np.unique(np.append(0, features[words]), return_inverse=True)
    columns = columns[1:].reshape(*words.shape, -1)
    inside = np.arange(SPAN) < lengths[:, None]
    states = labels.astype(int)
    seen = np.array([[((states[:, :-1] == a) & (states[:, 1:] == b) & inside[:, 1:]).sum() for b in (0, 1)]
                     for a in (0, 1)])
    weights, bias = np.zeros(len(used)), -3.0
    sums = [np.full_like(weights, 1e-8), 1e-8, np.full((2, 2), 1e-8)]
    for _ in range(steps):  # gradient ascent with a step size per weight
        weights[0] = 0
        chances, pairs = marginals(bias + weights[columns].sum(axis=2), lengths, moves)
        missing = (labels - chances) * inside
        slope = np.bincount(columns.ravel(), np.repeat(missing.ravel(), columns.shape[2]), len(weights))
        for k, (target, g) in enumerate(((weights, slope - decay * len(words) * weights), (None, missing.sum()),
                                         (moves, seen - pairs))):
            sums[k] = sums[k] + g * g
            step = 0.5 * g / np.sqrt(sums[k])
            if target is None:
                bias += step
            else:
                target += step
    weights[0] = 0
    known = np.abs(weights) > 1e-3
    field = Field(dict(zip(keys[used[known]].tolist(), weights[known].tolist())), float(bias), moves, score)
    every = np.zeros(len(keys))
    every[used] = weights * known
    emissions = bias + every[features].sum(axis=1)
    figures = np.array([summary(c) for at in range(0, len(docs), 500)
                        for c in tag_emissions([emissions[doc] for doc in docs[at:at + 500]], moves)])
    for _ in range(300):  # logistic regression of the label on the two figures
        slope = figures.T @ (toxic - 1 / (1 + np.exp(-figures @ field.score)))
        curve = (figures.T * np.exp(-np.abs(figures @ field.score)).clip(1e-4, 0.25)) @ figures + 0.1 * np.eye(3)
        field.score += 0.5 * np.linalg.solve(curve, slope - 0.1 * field.score)
    return field


def summary(chances: np.ndarray) -> tuple[float, float, float]:
    """Constant, expected toxic tokens (at most 3 count) and the surest one.

    Unlikely tokens are left out, or the sum over a very long clean text would
    pass for a toxic token.
    """
    likely = chances[chances > 0.2]
    return (1.0, min(3.0, float(likely.sum())), float(chances.max())) if len(chances) else (1.0, 0.0, 0.0)


def tag(field: Field, texts: list[str]) -> list[np.ndarray]:
    """Probability of being toxic for each token of each whole text."""
    cache: dict[str, float] = {}
    emissions = []
    for text in texts:
        words = text.split()
        for word in words:
            if word not in cache:
                cache[word] = field.emission(word)
        emissions.append(np.fromiter(map(cache.__getitem__, words), float, len(words)))
    return tag_emissions(emissions, field.moves)


def tag_emissions(emissions: list[np.ndarray], moves: np.ndarray, cells: int = 400_000) -> list[np.ndarray]:
    """The marginals of sequences of any length, given what speaks for each token being toxic."""
    result: list[np.ndarray] = [np.zeros(0)] * len(emissions)
    order = sorted((i for i in range(len(emissions)) if len(emissions[i])), key=lambda i: len(emissions[i]))
    while order:
        # Texts of similar length share a padded block of bounded size.
        width = len(emissions[order[-1]])
        group, order = order[-max(1, cells // width):], order[:-max(1, cells // width)]
        padded = np.zeros((len(group), width))
        for row, i in enumerate(group):
            padded[row, :len(emissions[i])] = emissions[i]
        lengths = np.array([len(emissions[i]) for i in group])
        chances, _ = marginals(padded, lengths, moves)
        for row, i in enumerate(group):
            result[i] = chances[row, :lengths[row]]
    return result


def toxic_spans(text: str, chances: np.ndarray, limit: float = 0.5) -> list[dict[str, int]]:
    """Character offsets of runs of tokens that are more likely toxic than not."""
    spans: list[dict[str, int]] = []
    if (chances > limit).any():
        adjacent = False
        for token, chance in zip(re.finditer(r"\S+", text), chances):
            if chance > limit and adjacent:
                spans[-1]["end"] = token.end()
            elif chance > limit:
                spans.append({"start": token.start(), "end": token.end()})
            adjacent = chance > limit
    return spans


def choose_examples(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_EXAMPLES) -> DataFrame:
    """``text, label`` of at most ``max_rows`` labelled documents, chosen by a hash of the id.

    ``labels`` has ``doc_id`` and ``label``.  The choice needs no text, and as it is
    small, the documents are read where they lie: only chosen texts are moved.
    """
    chosen = (labels.where("doc_id IS NOT NULL AND label IS NOT NULL").select("doc_id", "label")
              .orderBy(F.xxhash64("doc_id", "label"), "doc_id", "label").limit(max_rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def labelled_sample(labelled: DataFrame, max_rows: int) -> tuple[Iterable[str], np.ndarray]:
    """Texts and labels of at most ``max_rows`` labelled documents, chosen by a hash of the text."""
    rows = (labelled.where("label IS NOT NULL").select(F.coalesce("text", F.lit("")).alias("text"), "label")
            .orderBy(F.xxhash64("text", "label")).limit(max_rows).toArrow())
    return (text.as_py() for text in rows.column("text")), rows.column("label").to_numpy().astype(float)


def score_toxicity(docs: DataFrame, labelled: DataFrame, max_rows: int = MAX_EXAMPLES, threshold: float = 0.7) -> DataFrame:
    """Every document with ``score, predicted, spans`` beside its given columns.

    ``labelled`` has ``text`` and ``label`` (1: toxic); at most ``max_rows`` of
    its rows are learnt from.  The score is a probability; ``spans`` holds the
    offending character offsets.  Whole texts are read; null and empty texts
    get the score of a text without toxic tokens.  Repeated rows are scored
    each; given columns of the added names are replaced.
    """
    docs = docs.drop("score", "predicted", "spans")
    field = docs.sparkSession.sparkContext.broadcast(fit_field(*labelled_sample(labelled, max_rows)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            tagged = tag(field.value, texts)
            figures = np.array([summary(c) for c in tagged]).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(1 / (1 + np.exp(-figures @ field.value.score))),
                 pa.array([toxic_spans(t, c) for t, c in zip(texts, tagged)],
                          pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                names=[*batch.schema.names, "score", "spans"])

    span = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))
    scored = docs.mapInArrow(score, T.StructType([
        *docs.schema.fields, T.StructField("score", T.DoubleType()), T.StructField("spans", span)]))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
