"""Quality classifier without hand labels.

Several rough rules vote on each text: good, bad or no opinion. Expectation-maximisation finds from their agreement alone
how accurate each one is, which turns every pattern of votes into a probability that the text is good. These
probabilities are the labels from which a linear scorer over hashed word shapes learns.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hierstat.llm.common import as_bytes, map_batches, read_table
from hierstat.llm.linear import BUCKETS, Rows, bucket_sets, fit, sigmoid

#: Texts, about, that the scorer learns from. The rules' accuracies come from the votes on all texts.
SAMPLE_TEXTS = 12_000
#: A text with this score or more is of good quality.
THRESHOLD = 0.5
CACHE_WORDS = 500_000

BAD, NONE, GOOD = 0, 1, 2

_SHAPE = ((re.compile(rb"[A-Z]+"), b"A"), (re.compile(rb"[a-z\x80-\xff]+"), b"a"), (re.compile(rb"[0-9]+"), b"0"))


#: Chances of the votes bad, none and good on a bad and on a good text that are assumed at first: of a rule that looks for
#: a fault, and of the one that looks for sentences.
FAULT = np.array([[0.2, 0.799, 0.001], [0.01, 0.989, 0.001]])
SENTENCES = np.array([[0.001, 0.6, 0.399], [0.001, 0.3, 0.699]])
#: Weight of these assumptions beside the votes, as a share of all texts, and the share of good texts at first.
PRIOR, GOOD_SHARE = 0.1, 0.8

_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SYMBOLS = b"!#$%&*|~^<>{}=@_+\\"


def votes(tokens: list[bytes]) -> list[int]:
    """Votes of all rules on a text, given as its words with their punctuation.

    Most rules look for one fault each and have no opinion on texts without it. The last one looks for whole sentences.
    """
    n = len(tokens)
    if not n:
        return [BAD, NONE, NONE, NONE, NONE, NONE, NONE]
    text, different = b" ".join(tokens), len(set(tokens))
    letters = len(text) - len(text.translate(None, _CAPITALS + _CAPITALS.lower()))
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    symbols = len(text) - len(text.translate(None, _SYMBOLS))
    most = max(Counter(tokens).values()) if n >= 20 else 0
    ends = sum(t.endswith((b".", b"?")) for t in tokens)
    faults = [
        letters < len(text) / 4,
        capitals > 0.4 * letters,
        symbols > 0.2 * n,
        symbols > 0.05 * len(text),
        most > 0.2 * n,
        n >= 20 and different < 0.4 * n ** 0.9,
    ]
    return [BAD if fault else NONE for fault in faults] + [GOOD if 0.02 * n <= ends <= 0.5 * n else NONE]


def estimate_accuracies(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[float, np.ndarray]:
    """Share of good texts, and for each class and rule the chance of each vote, from the votes alone.

    ``patterns`` has a row of votes for each different pattern, ``counts`` how many texts gave it. Each round takes the
    probabilities that follow from the chances so far, and from those the chances again.
    """
    seen, total = np.eye(3)[patterns], counts.sum()
    start = np.stack([FAULT] * (patterns.shape[1] - 1) + [SENTENCES], axis=1)
    share, chance = GOOD_SHARE, start
    for _ in range(rounds):
        good = posterior(patterns, share, chance)
        weights = np.stack([counts * (1 - good), counts * good])
        chance = np.einsum("kp,prv->krv", weights, seen) + PRIOR * total * start
        chance /= (weights.sum(1) + PRIOR * total)[:, None, None]
        share = float(np.clip(counts @ good / total, 0.01, 0.99))
    return share, chance


def posterior(patterns: np.ndarray, share: float, chance: np.ndarray) -> np.ndarray:
    """Probability that a text with these votes is good."""
    rule = np.arange(patterns.shape[1])
    bad, good = (np.log(chance[k][rule, patterns]).sum(1) for k in (0, 1))
    return sigmoid(good - bad + np.log(share / (1 - share)))


def shape_bucket(token: bytes) -> int:
    for pattern, sign in _SHAPE:
        token = pattern.sub(sign, token)
    return zlib.crc32(token)


class Shapes:
    """Buckets for how often each word shape, and each repetition of a word, occurs in a text, by powers of two of its share."""

    def __init__(self):
        self.known: dict[bytes, int] = {}

    def buckets(self, tokens: list[bytes]) -> np.ndarray:
        if len(self.known) > CACHE_WORDS:
            self.known.clear()
        counts = Counter(tokens)
        shapes: Counter[int] = Counter()
        for token, n in counts.items():
            if (shape := self.known.get(token)) is None:
                shape = self.known[token] = shape_bucket(token)
            shapes[shape] += n
        shapes[1] = len(tokens) - len(counts)
        shapes[2] = max(counts.values(), default=0)
        total = max(1, len(tokens))
        return np.array(sorted({1 + (s * 31 + max(-8, int(np.log2(n / total)))) % (BUCKETS - 1) for s, n in shapes.items() if n}), np.int32)


def cast_votes(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """How many texts gave each pattern of votes: ``pattern`` (a digit for each rule) and ``texts``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter("".join(map(str, votes((t or b"").split()))) for t in as_bytes(batch.column(0)))
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["pattern", "texts"])

    return map_batches(docs.select(text_col), run, "pattern string, texts long").groupBy("pattern").agg(F.sum("texts").alias("texts"))


def learn_quality(docs: DataFrame, text_col: str = "text", sample: int = SAMPLE_TEXTS) -> np.ndarray:
    """Weights of the scorer. An empty table gives zero weights, and so a score of 0.5 for everything."""
    seen = cast_votes(docs, text_col).toPandas().sort_values("pattern")
    if seen.empty:
        return np.zeros(BUCKETS)
    patterns, counts = np.array([[*map(int, p)] for p in seen["pattern"]]), seen["texts"].to_numpy(float)
    share, chance = estimate_accuracies(patterns, counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shapes = Shapes()
        for batch in batches:
            tokens = [(t or b"").split() for t in as_bytes(batch.column(0))]
            label = posterior(np.array([votes(t) for t in tokens]).reshape(-1, patterns.shape[1]), share, chance)
            yield pa.RecordBatch.from_arrays([pa.array(label), pa.array([shapes.buckets(t) for t in tokens], pa.list_(pa.int32()))], ["label", "buckets"])

    part = min(1.0, sample / counts.sum())
    drawn = docs.where(F.pmod(F.coalesce(F.xxhash64(text_col), F.lit(0)), F.lit(1_000_003)) < part * 1_000_003).select(text_col)
    found = map_batches(drawn, run, "label double, buckets array<int>").toArrow()
    return fit(Rows.of(bucket_sets(found["buckets"])), found["label"].to_numpy(), sparsity=1e-4)


def score_quality(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id`` and its quality ``score`` from 0 to 1; null texts score like empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shapes, weight = Shapes(), shared.value
        for batch in batches:
            scores = [weight[0] + weight[shapes.buckets((t or b"").split())].sum() for t in as_bytes(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sigmoid(np.array(scores, float)))], ["doc_id", "score"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return map_batches(rows, run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the documents themselves: score, and whether it is good enough to keep."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(docs, learn_quality(docs)).select("doc_id", "score", (F.col("score") >= THRESHOLD).alias("kept"))
