"""Quality rules judged per host.

One bad page says little about a site; the share of a site's pages that fail
says much.  Every document is measured against a few rules, failures are
counted per host, and each host's failure rate is shrunk towards the corpus
rate by a beta prior fitted to all hosts, so that a host with three pages is
not condemned by two of them.  Documents then inherit their host's verdict.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalis.llm.words import utf8
from natalis.session import checkpoint_dir

# Per rule: the documents that fail it.  The first two also reject a document
# by itself.
RULES = {
    "too_short": "n_words < 50",
    "repeats_itself": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > 3 * n_words",
    "repeats_lines": "n_dup_lines > 0 AND 10 * n_dup_lines > 3 * n_lines",
}
BASE_RULES = ("too_short", "repeats_itself")
# Shrunk failure rate above which a host is rejected.
MAX_HOST_RATE = 0.5

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
_SYMBOLS = b"#*$%&|<>"


def count_repeated_words(words: list[bytes], size: int = 3) -> int:
    """Words that lie in a window of ``size`` words found at least twice in the text."""
    n = len(words) - size + 1
    if n < 2:
        return 0
    codes: dict[bytes, int] = {}
    ids = np.fromiter((codes.setdefault(w, len(codes)) for w in words), np.int64, len(words))
    windows = ids[:n]
    for shift in range(1, size):
        # Window codes stay below the text's length, so the product cannot overflow.
        windows = np.unique(windows * len(codes) + ids[shift:shift + n], return_inverse=True)[1]
    repeated = np.bincount(windows)[windows] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(size):
        covered[shift:shift + n] |= repeated
    return int(covered.sum())


def measure_text(text: bytes, n_chars: int) -> tuple[int, ...]:
    """The values of :data:`MEASURES` for one text of ``n_chars`` code points."""
    words = text.split()
    white = len(text) - sum(map(len, words))
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), n_chars - white, len(text) - len(text.translate(None, _SYMBOLS)),
            len(lines), len(lines) - len(set(lines)), count_repeated_words(words))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text = batch.column("text")
        chars = pc.fill_null(pc.utf8_length(text), 0).to_pylist()
        rows = np.array([measure_text(t, n) for t, n in zip(utf8(text), chars)], np.int64).reshape(-1, len(MEASURES))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("host"), *(pa.array(column) for column in rows.T)],
            names=["doc_id", "host", *MEASURES])


def beta_prior(totals: dict[str, float]) -> tuple[float, float]:
    """Beta prior of host failure rates by the method of moments.

    ``totals`` holds sums over hosts: ``hosts``, ``n`` documents, ``f``
    failures, ``nn`` = sum of n², ``ff`` = sum of f²/n.  With no spread beyond
    chance, or a single host, the prior is as strong as 1000 documents.
    """
    n, hosts = totals["n"] or 0, totals["hosts"] or 0
    rate = min(max((totals["f"] or 0) / n, 1e-6), 1 - 1e-6) if n else 0.5
    spread = ((totals["ff"] or 0) - n * rate * rate) / (rate * (1 - rate)) if n else 0
    room = n - (totals["nn"] or 0) / n - (hosts - 1) if n else 0
    within = (spread - (hosts - 1)) / room if room > 0 else 0
    strength = 1 / min(max(within, 1e-3), 0.5) - 1
    return rate * strength, (1 - rate) * strength


def judge_hosts(measured: DataFrame) -> DataFrame:
    """``host, n_docs, host_kept`` and one shrunk rate per rule."""
    per_host = measured.groupBy("host").agg(
        F.count(F.lit(1)).alias("n"), *(F.count_if(F.expr(rule)).alias(name) for name, rule in RULES.items()))
    sums = per_host.agg(*(
        F.struct(F.count(F.lit(1)).alias("hosts"), F.sum("n").alias("n"), F.sum(name).alias("f"),
                 F.sum(F.col("n").cast("double") * F.col("n")).alias("nn"),
                 F.sum(F.col(name).cast("double") * F.col(name) / F.col("n")).alias("ff")).alias(name)
        for name in RULES)).first()
    rates = []
    for name in RULES:
        alpha, beta = beta_prior(sums[name].asDict())
        rates.append(((F.col(name) + F.lit(alpha)) / (F.col("n") + F.lit(alpha + beta))).alias(f"{name}_rate"))
    judged = per_host.select("host", F.col("n").alias("n_docs"), *rates)
    return judged.withColumn("host_kept", F.greatest(*(F.col(f"{name}_rate") for name in RULES)) <= MAX_HOST_RATE)


def apply_host_rules(docs: DataFrame, host: str = "source") -> DataFrame:
    """Measures and verdict of every document, one row each.

    Takes ``doc_id, text`` and the column that names the host; other columns
    are ignored.  Returns ``doc_id, host``, :data:`MEASURES`, ``base_failed``,
    the host's rates and ``host_kept``, and ``kept``.  A null text has no words
    and fails as too short; documents without a host share one verdict;
    repeated rows are judged and returned each; an empty table gives none.
    """
    narrow = docs.select("doc_id", F.col(host).cast("string").alias("host"), "text")
    schema = f"doc_id {narrow.schema['doc_id'].dataType.simpleString()}, host string, " \
        + ", ".join(f"{name} long" for name in MEASURES)
    checkpoint_dir(docs.sparkSession)
    # The measures are a few numbers per text; storing them saves reading every text twice.
    measured = narrow.mapInArrow(_measure, schema).checkpoint()
    hosts = judge_hosts(measured).withColumnRenamed("host", "judged_host")
    base_failed = F.expr(" OR ".join(f"({RULES[name]})" for name in BASE_RULES))
    return (measured.join(hosts, F.col("host").eqNullSafe(F.col("judged_host")), "left").drop("judged_host")
            .withColumn("base_failed", base_failed)
            .withColumn("kept", ~F.col("base_failed") & F.col("host_kept")))
