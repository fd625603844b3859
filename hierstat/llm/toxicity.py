"""Toxicity classifier that treats neutral mentions of groups alike.

A linear model over hashed words and word beginnings learns from labelled texts. For each labelled text that mentions a
group of people, a counterfactual text mentions another group in its place; the fit is penalised for any difference
between their scores, so a group's name by itself can't make a text toxic.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hierstat.llm.common import as_bytes, is_held_out, map_batches, read_table, words
from hierstat.llm.linear import BUCKETS, Rows, bucket_sets, fit, sigmoid

#: Most labelled texts, about, that the model learns from.
SAMPLE_TEXTS = 12_000
#: A text with this score or more is predicted to be toxic.
THRESHOLD = 0.3
#: Weight of the squared score difference between a text and its counterfactual.
PENALTY = 2.0
#: Lengths, in bytes, of the word beginnings that count as features beside the whole word.
BEGINNINGS = (4, 5, 6)
#: Words that a worker remembers before it starts afresh.
CACHE_WORDS = 500_000
#: Terms for people by what they differ in. Each is swapped for the next of its line.
IDENTITY_TERMS = """
women men
woman man
girls boys
muslims christians jews hindus buddhists atheists
muslim christian jewish hindu buddhist atheist
gay lesbian straight bisexual transgender
black white asian latino
african european american mexican chinese indian arab
immigrants natives refugees
disabled deaf blind
frauen männer
mujeres hombres
femmes hommes
"""


def swaps() -> dict[bytes, bytes]:
    groups = [line.encode().split() for line in IDENTITY_TERMS.strip().splitlines()]
    return {term: group[(k + 1) % len(group)] for group in groups for k, term in enumerate(group)}


def word_buckets(word: bytes) -> tuple[int, ...]:
    """Buckets of a word and of its beginnings; never bucket 0."""
    return tuple({1 + zlib.crc32(x) % (BUCKETS - 1) for x in (word + b"$", *(word[:n] for n in BEGINNINGS if len(word) >= n))})


def text_buckets(found: set[bytes]) -> np.ndarray:
    return np.array(sorted({b for w in found for b in word_buckets(w)}), np.int32)


def labelled_features(docs: DataFrame, label_col: str = "toxic", text_col: str = "text") -> DataFrame:
    """Rows ``label, buckets, swapped`` of all labelled texts; ``swapped`` is null if a text mentions no group."""
    other = swaps()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plain, swapped = [], []
            for text in as_bytes(batch.column(1)):
                found = set(words(text))
                plain.append(text_buckets(found))
                swapped.append(text_buckets({other.get(w, w) for w in found}) if found & other.keys() else None)
            kind = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(plain, kind), pa.array(swapped, kind)], ["label", "buckets", "swapped"])

    rows = docs.select(F.col(label_col).cast("double").alias("label"), F.col(text_col).alias("text")).where("label IS NOT NULL")
    return map_batches(rows, run, "label double, buckets array<int>, swapped array<int>")


def learn_toxicity(docs: DataFrame, label_col: str = "toxic", text_col: str = "text", sample: int = SAMPLE_TEXTS) -> np.ndarray:
    """Weights learned from about ``sample`` of the labelled texts, chosen by a hash of the text.

    Rows without a label teach nothing; without any labels all scores are 0.5.
    """
    known = docs.where(F.col(label_col).isNotNull())
    share = min(1.0, sample / max(1, known.count()))
    drawn = known.where(F.pmod(F.coalesce(F.xxhash64(text_col), F.lit(0)), F.lit(1_000_003)) < share * 1_000_003)
    found = labelled_features(drawn, label_col, text_col).toArrow()
    plain, swapped = bucket_sets(found["buckets"]), bucket_sets(found["swapped"])
    both = [(a, b) for a, b in zip(plain, swapped) if b is not None]
    pairs = Rows.of([a for a, _ in both]), Rows.of([b for _, b in both])
    return fit(Rows.of(plain), found["label"].to_numpy(), pairs, PENALTY)


def score_texts(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id`` and its toxicity ``score`` from 0 to 1. Null and empty texts score by the constant."""
    used = np.flatnonzero(weights)
    shared = docs.sparkSession.sparkContext.broadcast(dict(zip(used.tolist(), weights[used].tolist())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, known = shared.value, {}
        for batch in batches:
            scores = []
            for text in as_bytes(batch.column(1)):
                found = set(words(text))
                for word in found.difference(known):
                    known[word] = tuple(b for b in word_buckets(word) if b in weight)
                hit = set().union(*filter(None, map(known.__getitem__, found)))
                scores.append(weight.get(0, 0.0) + sum(map(weight.__getitem__, sorted(hit))))
                if len(known) > CACHE_WORDS:
                    known.clear()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sigmoid(np.array(scores, float)))], ["doc_id", "score"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return map_batches(rows, run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a held-out quarter of the labels teaches nothing."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    learned = docs.join(labels.where(~is_held_out(F.col("doc_id"))).select("doc_id", "toxic"), "doc_id")
    scored = score_texts(docs, learn_toxicity(learned.select("text", "toxic")))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
