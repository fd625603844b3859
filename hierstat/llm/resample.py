"""Draw the documents of a corpus that most resemble a target text collection.

Every run of one or two words counts as a feature and is hashed into a bucket. A bucket gains by being more common in the
target than in the corpus; a document's weight is the mean gain of its features. Random noise, fixed by the document's id,
is added to the weight, so that taking the highest scores draws without replacement in proportion to the weights.

The checksum of a run of words follows from the checksums and lengths of its words. A dictionary of the distinct words,
each between two blanks, therefore holds just these two numbers, an Aho-Corasick automaton over it reports them for the
words of a text in turn, and neighbouring words are combined without looking at their letters again.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hierstat.llm.common import WORD_BYTES, as_bytes, map_batches, numbered, read_table, written

BUCKETS = 10_000
LONGEST_RUN = 2
LEAST_WORDS = 20
PERCENT = 25
SEED = 7

#: Bytes of text that share one dictionary; longer texts are scanned in parts, cut between words.
PART_BYTES = 4 << 20
#: Longer words stand in the dictionary under a short name.
LONGEST_KEY = 64

_LONG_WORD = re.compile(rb"[^ ]{%d,}" % (LONGEST_KEY + 1))
_ALL_ONES = 0xFFFFFFFF


def _shift_tables() -> np.ndarray:
    """What 2**k further zero bytes make of each byte of a checksum, for k from 0 to 31."""
    value = np.arange(256, dtype=np.uint32)
    one = [[zlib.crc32(b"\0", (v << 8 * j) ^ _ALL_ONES) ^ _ALL_ONES for v in range(256)] for j in range(4)]
    tables = [np.array(one, np.uint32)]
    while len(tables) < 32:
        tables.append(np.stack([_shift(tables[-1], _shift(tables[-1], value << np.uint32(8 * j))) for j in range(4)]))
    return np.stack(tables)


def _shift(table: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    return table[0][crcs & 255] ^ table[1][crcs >> 8 & 255] ^ table[2][crcs >> 16 & 255] ^ table[3][crcs >> 24]


_SHIFTS = _shift_tables()


def joined_crc(first: np.ndarray, second: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Checksums of texts put together from two parts, given those of the parts and the lengths of the second ones."""
    moved = first.copy()
    for k in range(int(lengths.max(initial=0)).bit_length()):
        rows = np.flatnonzero(lengths >> k & 1)
        moved[rows] = _shift(_SHIFTS[k], moved[rows])
    return moved ^ second


def scan_words(parts: list[bytes]) -> Iterator[np.ndarray]:
    """The payloads, length << 32 | checksum, of the words of each part in turn; words are separated by blanks."""
    words = set().union(*(part.split() for part in parts))
    if not words:
        yield from (np.zeros(0, np.int64) for _ in parts)
        return
    names = {word: b"\1%d" % k for k, word in enumerate(words) if len(word) > LONGEST_KEY}
    found = ahocorasick.Automaton()
    for word in words:
        found.add_word(f" {names.get(word, word).decode('latin-1')} ", len(word) << 32 | zlib.crc32(word))
    found.make_automaton()
    for part in parts:
        if names:
            part = _LONG_WORD.sub(lambda word: names[word[0]], part)
        yield np.array([payload for _, payload in found.iter(f" {part.decode('latin-1')} ")], np.int64)


def text_payloads(texts: list[bytes | None]) -> list[np.ndarray]:
    """The payloads of the words of each text."""
    found: list[list[np.ndarray]] = [[] for _ in texts]
    held, size = [], 0

    def scan() -> None:
        for (k, _), payloads in zip(held, scan_words([part for _, part in held])):
            found[k].append(payloads)

    for k, text in enumerate(texts):
        plain, start = (text or b"").translate(WORD_BYTES), 0
        while start < len(plain):
            end = plain.find(b" ", start + PART_BYTES)
            end = len(plain) if end < 0 else end
            held.append((k, plain[start:end]))
            size, start = size + end - start, end
            if size >= PART_BYTES:
                scan()
                held, size = [], 0
    scan()
    return [np.concatenate([np.zeros(0, np.int64), *parts]) for parts in found]


def feature_buckets(texts: list[bytes | None], longest: int, buckets: int) -> tuple[np.ndarray, list[bytes]]:
    """Number of words of each text, and the buckets of all its runs of up to ``longest`` words."""
    payloads = text_payloads(texts)
    sizes = np.array([len(x) for x in payloads], np.int64)
    every = np.concatenate([np.zeros(0, np.int64), *payloads])
    crcs, lengths = (every & _ALL_ONES).astype(np.uint32), every >> 32
    kind, blank = np.min_scalar_type(buckets - 1), np.uint32(zlib.crc32(b" "))
    runs, levels = crcs, [(crcs % buckets).astype(kind)]
    for k in range(1, longest):  # runs over the end of a text are made too, and left out below
        runs = joined_crc(_shift(_SHIFTS[0], runs[:-1]) ^ blank, crcs[k:], lengths[k:])
        levels.append((runs % buckets).astype(kind))
    ends = np.cumsum(sizes)
    return sizes, [
        b"".join(level[end - size : max(end - size, end - k)].tobytes() for k, level in enumerate(levels))
        for end, size in zip(ends.tolist(), sizes.tolist())
    ]


def text_features(docs: DataFrame, id_col: str, text_col: str, longest: int, buckets: int) -> DataFrame:
    """A written table of ``doc_id, n_words, n_features`` and ``buckets``, which holds small integers as bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = np.min_scalar_type(buckets - 1).itemsize
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                sizes, found = feature_buckets(as_bytes(part.column(1)), longest, buckets)
                counts = pa.array([len(x) // width for x in found], pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes), counts, pa.array(found, pa.binary())], ["doc_id", "n_words", "n_features", "buckets"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return written(map_batches(rows, run, f"doc_id {kind}, n_words long, n_features long, buckets binary"), "features")


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features of the whole table fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, kind = np.zeros(buckets, np.int64), np.min_scalar_type(buckets - 1)
        for batch in batches:
            for held in as_bytes(batch.column(0)):
                total += np.bincount(np.frombuffer(held, kind), minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    sums = map_batches(features.select("buckets"), run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts[sums["bucket"]] = sums["n"]  # a row for each bucket
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of how much more common each bucket is in the target, each count being one higher."""
    size, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([
        math.floor(1000 * math.log((t + 1.0) * (all_corpus + size) / ((s + 1.0) * (all_target + size))))
        for s, t in zip(corpus.tolist(), target.tolist())
    ], np.int64)


def noise(doc_id: Column, seed: int) -> Column:
    """1000 times a Gumbel variable that depends on the seed and the document's id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def draw_like(
    docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, longest: int = LONGEST_RUN,
    buckets: int = BUCKETS, seed: int = SEED, id_col: str = "doc_id", text_col: str = "text", target_col: str = "text",
) -> DataFrame:
    """Draw ``percent`` of the documents of at least ``least_words`` words, likelier the more they resemble ``target``.

    One row per document, drawn or not: ``doc_id, n_words, n_features, weight, score, rank``. ``rank`` counts the drawn ones
    from 1, by falling score and rising id, and is null for the others. Null and empty texts have no features and weight 0.
    Rows with equal ids get equal noise; equal rows are ranked in the order they were read, null ids after all others of
    their score. An empty target makes every bucket that is common in the corpus lose. No documents give no rows.
    """
    features = text_features(docs, id_col, text_col, longest, buckets)
    wanted = text_features(target.select(F.lit(0).alias("_id"), F.col(target_col).alias("_text")), "_id", "_text", longest, buckets)
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(bucket_counts(features, buckets), bucket_counts(wanted, buckets)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = np.min_scalar_type(buckets - 1)
        for batch in batches:
            sums = np.array([gains.value[np.frombuffer(x, kind)].sum() for x in as_bytes(batch.column(3))], np.int64)
            weights = sums // np.maximum(batch.column(2).to_numpy(), 1)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(weights)], ["doc_id", "n_words", "n_features", "weight"])

    kind = features.schema["doc_id"].dataType.simpleString()
    weighed = map_batches(features, weigh, f"doc_id {kind}, n_words long, n_features long, weight long")
    scored = written(weighed.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)).withColumn("row", F.monotonically_increasing_id()), "scored")
    able = F.col("n_words") >= least_words
    drawn = percent * scored.where(able).count() // 100
    order = [F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("row")]
    ranked = numbered(scored.where(able).withColumn("all", F.lit(0)).repartitionByRange(*order).sortWithinPartitions(*order), "all", "before")
    columns = ["doc_id", "n_words", "n_features", "weight", "score"]
    return ranked.select(*columns, F.when(F.col("before") < drawn, F.col("before") + 1).alias("rank")).unionByName(
        scored.where(~able).select(*columns, F.lit(None).cast("long").alias("rank"))
    )


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a quarter of the documents, likelier the more their words resemble the benchmark's."""
    drawn = draw_like(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
