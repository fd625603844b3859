"""Language identification by compression.

A text is compressed once for each language with a dictionary of raw text in that language. It costs fewest bytes in its
own language. If the two smallest results lie close together, the text is rejected.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hierstat.llm.common import as_bytes, filter_rows, is_held_out, map_batches, read_table, words

UNKNOWN = "und"
#: Texts sampled for each language's dictionary, about, and the most bytes that one of them and all of them give.
SAMPLE_TEXTS = 600
EXCERPT_BYTES = 1_000
DICTIONARY_BYTES = 32_768
#: A text is compressed in parts of so many bytes, so that the dictionary counts as much at its end as at its start.
PART_BYTES = 4_096
#: A text of fewer bytes is compressed in several rotations, since one of them tells languages apart by a few bytes only.
SHORT_BYTES = 256
#: Matches of four bytes count already: most words are short.
SETTINGS = {
    "strategy": zstandard.STRATEGY_GREEDY, "min_match": 4, "window_log": 18, "hash_log": 17, "chain_log": 17, "write_content_size": False,
}
#: Least share of the second smallest size that the smallest must save. Nearly all texts in a learned language save more;
#: other languages and random letters fit all dictionaries about equally badly.
LEAST_MARGIN = 0.03

_LETTER = re.compile(r"[^\W\d_]")


class LanguageModel:
    """Compressors with one raw-content dictionary for each language."""

    def __init__(self, samples: dict[str, bytes]):
        self.names = sorted(samples)
        self.compress = []
        for name in self.names:
            settings = zstandard.ZstdCompressionParameters(**SETTINGS)
            data = zstandard.ZstdCompressionDict(samples[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(compression_params=settings)
            self.compress.append(zstandard.ZstdCompressor(dict_data=data, compression_params=settings).compress)

    def classify(self, text: bytes | None) -> tuple[str, float, float]:
        """Language, score from 0 to 1, and margin. A text without letters is ``und`` with score and margin 0."""
        if not text or not self.names:
            return UNKNOWN, 0.0, 0.0
        plain = b" ".join(words(text))
        if not _LETTER.search(text.decode()):
            return UNKNOWN, 0.0, 0.0
        if len(plain) < SHORT_BYTES:
            parts = [plain[k:] + b" " + plain[:k] for k in range(0, len(plain), max(1, len(plain) // 8))]
        else:
            parts = [plain[k : k + PART_BYTES] for k in range(0, len(plain), PART_BYTES)]
        sizes = [sum(len(press(part)) for part in parts) for press in self.compress]
        best = min(sizes)
        second = sorted(sizes)[1] if len(sizes) > 1 else 2 * best
        weights = [math.exp((best - size) / (1 + 0.02 * best)) for size in sizes]
        return self.names[sizes.index(best)], 1 / sum(weights), (second - best) / second


def learn_languages(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> dict[str, bytes]:
    """Dictionary text of each language, from a bounded sample of the labelled texts.

    The sample takes about ``SAMPLE_TEXTS`` texts of each language by a hash of the text, and an excerpt from the middle
    of each. Rows without a language or a text teach nothing.
    """
    known = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang IS NOT NULL AND text <> ''")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return {}
    shares = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, SAMPLE_TEXTS / n))))
    drawn = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < shares[F.col("lang")] * 1_000_003)
    middle = F.greatest(F.lit(1), (F.length("text") / 2 - EXCERPT_BYTES / 2).cast("int"))
    samples: dict[str, list[bytes]] = defaultdict(list)
    for row in drawn.select("lang", F.substring("text", middle, F.lit(EXCERPT_BYTES)).alias("text")).orderBy(F.xxhash64("text")).collect():
        samples[row.lang].append(b" ".join(words(row.text.encode())))
    return {lang: b" ".join(texts)[:DICTIONARY_BYTES] for lang, texts in samples.items()}


_models: dict[int, LanguageModel] = {}


def _model_of(shared) -> LanguageModel:
    if shared.id not in _models:
        _models.clear()
        _models[shared.id] = LanguageModel(shared.value)
    return _models[shared.id]


class _Shared:
    """Samples sent to the executors, and a key for the model that a worker builds from them."""

    def __init__(self, spark: SparkSession, samples: dict[str, bytes]):
        self.id = hash((spark.sparkContext.applicationId, *sorted(samples.items())))
        self.sent = spark.sparkContext.broadcast(samples)

    @property
    def value(self) -> dict[str, bytes]:
        return self.sent.value


def identify(docs: DataFrame, samples: dict[str, bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, lang_pred, score, accepted``.

    ``lang_pred`` is ``und`` for null texts, texts without letters, and if nothing was learned. ``accepted`` is false for
    those and for texts with a narrow margin.
    """
    shared = _Shared(docs.sparkSession, samples)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model_of(shared)
        for batch in batches:
            found = [model.classify(t) for t in as_bytes(batch.column(1))]
            langs, scores, margins = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0), "lang_pred": pa.array(langs, pa.string()), "score": pa.array(scores, pa.float64()),
                "accepted": pa.array([m >= LEAST_MARGIN for m in margins], pa.bool_()),
            })

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return map_batches(rows, run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, accepted boolean")


def drop_unidentified(docs: DataFrame, samples: dict[str, bytes], text_col: str = "text") -> DataFrame:
    """The documents whose language is clear, with all their columns."""
    shared = _Shared(docs.sparkSession, samples)
    return filter_rows(docs, text_col, lambda texts: [_model_of(shared).classify(t)[2] >= LEAST_MARGIN for t in texts])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a held-out quarter of them teaches nothing."""
    docs = read_table(spark, data_dir, "documents")
    samples = learn_languages(docs.where(~is_held_out(F.col("doc_id"))))
    return identify(docs, samples).select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "accepted")
