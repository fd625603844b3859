"""Token ids in files of directly addressable codes.

A document's ids are cut into bytes. Level 0 has the lowest byte of every id; a bitmap marks the ids that go on, and
only those have a byte in the next level, and so forth. A rank directory beside each bitmap counts the marks before
every 512th position, so any one token is read with a look at a few bytes and no block is decoded for it.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hierstat.llm.common import as_bytes, map_batches, read_table, written
from hierstat.llm.pieces import read_model

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
#: Positions between two entries of a rank directory.
RANK_STEP = 512
#: Words whose ids a worker remembers before it starts afresh.
CACHE_WORDS = 1_000_000
#: Texts that are encoded together.
CHUNK = 2048

#: The visible characters by which byte-level tokenizers write bytes that have none of their own, in order from U+0100.
_HIDDEN = [*range(33), *range(127, 161), 173]
BYTE_SIGNS = {byte: 256 + k for k, byte in enumerate(_HIDDEN)}

#: Tokenizer settings under which words can be encoded one by one.
SPLITS_WORDS = {
    "normalizer": {"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"},
    ]},
    "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "behavior": "Removed", "invert": True,
         "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
    ]},
}
_NONE = np.zeros(0, np.uint32)

Level = tuple[bytes, bytes, bytes]


def pack(ids: np.ndarray) -> list[Level]:
    """Levels of (bytes, continuation bitmap, rank directory); no ids give no levels."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest):
        more = rest > 255
        marks = np.add.reduceat(more, np.arange(0, len(more), RANK_STEP), dtype=np.uint32)
        ranks = np.concatenate([[0], np.cumsum(marks)[:-1]]).astype("<u4")
        levels.append((rest.astype(np.uint8).tobytes(), np.packbits(more, bitorder="little").tobytes(), ranks.tobytes()))
        rest = rest[more] >> 8
    return levels


def unpack(levels: list[Level]) -> np.ndarray:
    """All ids of a document."""
    above = np.zeros(0, np.uint32)
    for codes, bitmap, _ in reversed(levels):
        here = np.frombuffer(codes, np.uint8).astype(np.uint32)
        more = np.unpackbits(np.frombuffer(bitmap, np.uint8), count=len(here), bitorder="little").view(bool)
        here[more] |= above << 8
        above = here
    return above


def token_at(levels: list[Level], position: int) -> int:
    """One token, read through the rank directories."""
    token = 0
    for depth, (codes, bitmap, ranks) in enumerate(levels):
        token |= codes[position] << 8 * depth
        if not bitmap[position >> 3] >> (position & 7) & 1:
            break
        first = position // RANK_STEP
        before = int.from_bytes(bitmap[first * RANK_STEP // 8 : position // 8 + 1], "little")
        before &= (1 << position - first * RANK_STEP) - 1
        position = int.from_bytes(ranks[4 * first : 4 * first + 4], "little") + before.bit_count()
    return token


class WordIds:
    """Ids of whole texts by a byte-pair tokenizer.

    With settings as in ``SPLITS_WORDS`` no token holds white space, letters and digits are split from most punctuation, and
    ASCII letters lose their case. Texts are then cut into words, and each different word is encoded once. With any other
    settings, and where a text may name special tokens, the library encodes the text as it is.
    """

    def __init__(self, tokenizer: bytes):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # each task has one core
        self.tokenizer = Tokenizer.from_str(tokenizer.decode())
        settings = json.loads(tokenizer)
        self.by_word = all(settings.get(key) == value for key, value in SPLITS_WORDS.items())
        self.special = [re.escape(x["content"].encode()) for x in settings["added_tokens"]]
        self.words: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes | None]) -> list[np.ndarray]:
        """The ids of each text; null has none."""
        named = re.compile(b"|".join(self.special), re.IGNORECASE).search if self.special else lambda text: None
        whole = [k for k, text in enumerate(texts) if text and (not self.by_word or named(text))]
        found = self._by_word([None if not text or k in {*whole} else text for k, text in enumerate(texts)]) if self.by_word else [_NONE] * len(texts)
        for k, coded in zip(whole, self.tokenizer.encode_batch_fast([texts[k].decode() for k in whole], add_special_tokens=False)):
            found[k] = np.array(coded.ids, np.uint32)
        return found

    def _by_word(self, texts: list[bytes | None]) -> list[np.ndarray]:
        plain = pc.ascii_lower(pa.array(texts, pa.large_binary()).cast(pa.large_string()).fill_null(""))
        words = pc.ascii_split_whitespace(pc.replace_substring_regex(plain, r"([a-z0-9])([.,;:!?*#$%&|]+)", r"\1 \2"))
        coded = words.flatten().dictionary_encode()
        different = coded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
        if len(self.words) > CACHE_WORDS:
            self.words.clear()
        self._learn([word for word in different if word not in self.words])
        ids = [self.words[word] for word in different]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        every, starts, at = np.frombuffer(b"".join(ids), np.uint32), np.cumsum(sizes) - sizes, coded.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes[at])])
        tokens = every[np.arange(ends[-1]) + np.repeat(starts[at] - ends[:-1], sizes[at])]
        return np.split(tokens, ends[words.offsets.to_numpy()[1:-1] - words.offsets[0].as_py()]) if texts else []

    def _learn(self, words: list[bytes]) -> None:
        """Encode new words; lower-case letters alone need nothing but the tokenizer's merges."""
        merges, others = self.tokenizer.model.tokenize, []
        for word in words:
            if word.isalpha():
                self.words[word] = array("I", [x.id for x in merges(word.decode())]).tobytes()
            elif (text := word.decode()).isalpha() and text.islower() and is_normalized("NFC", text):
                self.words[word] = array("I", [x.id for x in merges(word.decode("latin-1").translate(BYTE_SIGNS))]).tobytes()
            else:
                others.append(word)
        coded = self.tokenizer.encode_batch_fast([word.decode() for word in others], add_special_tokens=False)
        self.words.update(zip(others, (array("I", x.ids).tobytes() for x in coded)))


_encoders: dict[int, WordIds] = {}


def encoder_of(tokenizer: bytes) -> WordIds:
    """This process's encoder, so that tasks in one worker share what it remembers."""
    key = zlib.crc32(tokenizer)
    if key not in _encoders:
        _encoders[key] = WordIds(tokenizer)
    return _encoders[key]


def write_tokens(docs: DataFrame, tokenizer: bytes, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, add ``end_id``, write the files in ascending order of the id, and return them as a table.

    One row per document: ``file`` and ``file_start`` (ids before it in that file), ``doc_id``, ``n_tokens``, ``levels``.
    Null texts count as empty and hold the end id alone. Null ids come first; rows with equal ids follow by text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, file, total = encoder_of(shared.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK):
                part, starts, counts, coded = batch.slice(at, CHUNK), [], [], []
                for ids in encoder.encode(as_bytes(part.column(1))):
                    starts.append(total)
                    counts.append(len(ids) + 1)
                    total += len(ids) + 1
                    coded.append([dict(zip(("codes", "bitmap", "ranks"), x)) for x in pack(np.append(ids, end_id))])
                yield pa.RecordBatch.from_pydict({
                    "file": pa.array([file] * len(counts), pa.int32()), "file_start": pa.array(starts, pa.int64()), "doc_id": part.column(0),
                    "n_tokens": pa.array(counts, pa.int64()), "levels": pa.array(coded, pa.list_(pa.struct([(x, pa.binary()) for x in ("codes", "bitmap", "ranks")]))),
                })

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    schema = f"file int, file_start long, doc_id {kind}, n_tokens long, levels array<struct<codes binary, bitmap binary, ranks binary>>"
    return written(map_batches(ordered, run, schema), "tokens")


def read_tokens(files: DataFrame) -> DataFrame:
    """What the files hold, one row per document: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it, over all files; the checksum is over 32-bit little-endian ids.
    """
    totals = files.groupBy("file").agg(F.sum("n_tokens").alias("tokens"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    firsts = totals.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("first"))  # a row for each file

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [zlib.crc32(unpack([tuple(x.values()) for x in levels]).astype("<u4").tobytes()) for levels in batch.column(3).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    placed = files.join(F.broadcast(firsts), "file").select("doc_id", (F.col("first") + F.col("file_start")).alias("start"), "n_tokens", "levels")
    kind = files.schema["doc_id"].dataType.simpleString()
    return map_batches(placed, run, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")


def tokens_at(files: DataFrame, wanted: DataFrame) -> DataFrame:
    """Single tokens of written files: the rows of ``wanted(doc_id, position)`` with ``token``, read through the directories.

    Positions start at 0 and include the end id; ``token`` is null beyond the document. Ids without a document give no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                token_at([tuple(x.values()) for x in levels], at) if at is not None and 0 <= at < size else None
                for at, size, levels in zip(*(c.to_pylist() for c in batch.columns[1:]))
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found, pa.int64())], ["doc_id", "position", "token"])

    kind = files.schema["doc_id"].dataType.simpleString()
    rows = wanted.select("doc_id", F.col("position").cast("long").alias("position")).join(files.select("doc_id", "n_tokens", "levels"), "doc_id")
    return map_batches(rows, run, f"doc_id {kind}, position long, token long")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token files of all documents and report from them where each document lies."""
    return read_tokens(write_tokens(read_table(spark, data_dir, "documents"), read_model(None, TOKENIZER)))
