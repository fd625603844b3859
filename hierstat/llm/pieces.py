"""SentencePiece encoding that keeps offsets, and decoding.

A text is normalised with the model's own compiled character map: at each position the longest prefix that the map
holds is replaced, anything else is copied. While it does so, the normaliser records from which byte of the text each
normalised byte comes. The pieces cover the normalised text without gaps, so their lengths, summed up and looked up in
that record, give every piece's span of bytes in the original text.
"""

from __future__ import annotations

import hashlib
import os
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hierstat.llm.common import map_batches, read_table

MODEL = "piece_bpe_32k.model"
#: Words whose pieces a worker remembers before it starts afresh.
CACHE_WORDS = 400_000
#: Longer words are encoded without being remembered.
CACHE_CHARS = 40
SPACE = "▁"


class CharMap:
    """Longest-prefix replacement by a compiled character map: a double-array trie and its replacement strings."""

    def __init__(self, compiled: bytes):
        size = struct.unpack("<I", compiled[:4])[0] if compiled else 0
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self.strings = compiled[4 + size :]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length of the longest prefix of ``text[at:]`` in the map, and what replaces it."""
        if not self.units:
            return None
        unit, node, best = self.units[0], 0, None
        node ^= _offset(unit)
        for end in range(at, len(text)):
            node ^= text[end]
            unit = self.units[node]
            if unit & 0x800000FF != text[end]:
                break
            node ^= _offset(unit)
            if unit >> 8 & 1:
                start = self.units[node] & 0x7FFFFFFF
                best = end + 1 - at, self.strings[start : self.strings.index(0, start)]
        return best


def _offset(unit: int) -> int:
    return unit >> 10 << ((unit & 0x200) >> 6)


class PieceEncoder:
    """Encodes and decodes with one model; ids are those of the library without sampling, begin or end ids."""

    def __init__(self, model: bytes):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2 as proto

        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        spec = proto.ModelProto.FromString(model)
        rules = spec.normalizer_spec
        self.map = CharMap(rules.precompiled_charsmap)
        self.prefix, self.trims = rules.add_dummy_prefix, rules.remove_extra_whitespaces
        pieces = [(p.piece, p.type) for p in spec.pieces]
        byte = proto.ModelProto.SentencePiece.BYTE
        self.lengths = np.array([1 if kind == byte else len(piece.encode()) for piece, kind in pieces], np.int64)
        self.unknown = self.library.unk_id()
        # Words can be encoded one by one if no piece joins the end of a word to a following space.
        inner = any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece, _ in pieces)
        self.by_word = self.prefix and not (self.trims or self.map.units or inner) and spec.trainer_spec.byte_fallback
        self.space = self.library.piece_to_id(SPACE)
        self.cache: dict[str, list[int]] = {}

    def ids(self, text: str) -> list[int]:
        if not self.by_word or not text:
            return self.library.encode(text)
        if len(self.cache) > CACHE_WORDS:
            self.cache.clear()
        text = text.replace(SPACE, " ")
        cache, out = self.cache, []
        parts = text.split(" ") if "  " not in text and text[-1] != " " and text[0] != " " else [
            part[1:] for part in re.findall(" +[^ ]*", " " + text)
        ]
        for part in parts:
            found = cache.get(part)
            if found is None:
                found = self.library.encode(part) if part else [self.space]
                if len(part) <= CACHE_CHARS:
                    cache[part] = found
            out += found
        return out

    def normalise(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised text, and for each of its bytes and its end the byte of ``text`` that it comes from."""
        if self.map.units:
            return self._replace(text)
        raw = np.frombuffer(text, np.uint8)
        width = np.where(raw == 32, 3, 1)
        source = np.repeat(np.arange(len(raw)), width)
        lead = [0, 0, 0] if self.prefix and text else []
        return (SPACE * bool(lead)).encode() + text.replace(b" ", SPACE.encode()), np.concatenate([lead, source, [len(raw)]]).astype(np.int64)

    def _replace(self, text: bytes) -> tuple[bytes, np.ndarray]:
        out, source, at = bytearray(), [], 0
        while at < len(text):
            size, new = self.map.longest(text, at) or (0, b"")
            if not size:
                size = 1 + (text[at] >= 0xC0) + (text[at] >= 0xE0) + (text[at] >= 0xF0)
                new = text[at : at + size]
            if self.trims and new == b" " and (not out or out[-1] == 32):
                new = b""
            out += new
            source += [at] * len(new)
            at += size
        while self.trims and out and out[-1] == 32:
            del out[-1], source[-1]
        if self.prefix and out:
            out, source = b" " + out, [source[0], *source]
        raw = np.frombuffer(bytes(out), np.uint8)
        end = np.repeat(np.array(source, np.int64), np.where(raw == 32, 3, 1)) if len(raw) else np.zeros(0, np.int64)
        return bytes(out).replace(b" ", SPACE.encode()), np.append(end, len(text))

    def encode(self, text: str) -> tuple[list[int], np.ndarray]:
        """Ids, and the byte of the text at which each piece begins, followed by the end of the text.

        Piece k covers the bytes from entry k to entry k + 1. A space that the model adds before a text covers none.
        """
        ids = self.ids(text)
        normal, source = self.normalise(text.encode())
        sizes = self.lengths[ids] if ids else np.zeros(0, np.int64)
        if self.unknown in ids:
            sizes = self._with_unknown(ids, normal)
        return ids, source[np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)]

    def _with_unknown(self, ids: list[int], normal: bytes) -> np.ndarray:
        """Piece lengths of a text with characters that the model lacks; an unknown piece reaches to the next known one."""
        pieces = self.library.encode(normal.decode()[self.prefix :].replace(SPACE, " "), out_type=str)
        return np.array([len(p.encode()) for p in pieces], np.int64)

    def decode(self, ids: list[int]) -> str:
        return self.library.decode(ids)


_encoders: dict[int, PieceEncoder] = {}


def encoder_of(model: bytes) -> PieceEncoder:
    """This process's encoder of a model, so that tasks in one worker share what it remembers."""
    key = zlib.crc32(model)
    if key not in _encoders:
        _encoders[key] = PieceEncoder(model)
    return _encoders[key]


def read_model(folder: str | None, name: str) -> bytes:
    """A tokenizer file, by default from the folder that ``TOKENIZER_DIR`` names, as the driver sees it."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_pieces(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, its ``ids``, and the ``starts`` of their spans in the UTF-8 text with its end.

    A null text is encoded like an empty one: no ids. Repeated rows give a row each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids, starts = zip(*(encoder.encode(t or "") for t in part.column(1).to_pylist()))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column(0), "ids": pa.array(ids, pa.list_(pa.int32())), "starts": pa.array(starts, pa.list_(pa.int64())),
                })

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return map_batches(rows, run, f"doc_id {kind}, ids array<int>, starts array<long>")


def piece_digests(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What ``encode_pieces`` finds, as digests: one row per document for comparing tokenised corpora.

    ``doc_id, n_tokens, ids_sha256`` (decimal ids joined by commas), ``decoded_sha256`` (the text decoded from the ids)
    and ``starts_crc32`` (span starts as little-endian 64-bit integers). Null texts count as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(shared.value)
        decimal = [str(k) for k in range(len(encoder.lengths))].__getitem__
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                ids, starts = encoder.encode(text or "")
                rows.append((
                    len(ids), hashlib.sha256(",".join(map(decimal, ids)).encode()).hexdigest(),
                    hashlib.sha256(encoder.decode(ids).encode()).hexdigest(), zlib.crc32(starts.astype("<i8").tobytes()),
                ))
            counts, coded, decoded, spans = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0), "n_tokens": pa.array(counts, pa.int64()), "ids_sha256": pa.array(coded, pa.string()),
                "decoded_sha256": pa.array(decoded, pa.string()), "starts_crc32": pa.array(spans, pa.int64()),
            })

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return map_batches(rows, run, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string, starts_crc32 long")


def tokenised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as digests."""
    return piece_digests(read_table(spark, data_dir, "documents"), read_model(None, MODEL))
