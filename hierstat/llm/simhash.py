"""Near duplicates by SimHash, searched with a hierarchical index in Gray order.

Fingerprints that differ in few bits agree in some of their blocks of bits, so each fingerprint is sent to a few groups,
one for each choice of an equal block and of an equal part of the remaining bits. Within a group the fingerprints are
sorted by their rank in the Gray code, which puts similar bit patterns side by side. Runs of them form leaves, runs of
leaves form nodes, and so on; the bits in which all members of a node agree move up into it. A search walks down from the
top, adds up the differences from these shared bits, and leaves a whole node as soon as they exceed the distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hierstat.llm.common import as_bytes, map_batches, read_table, written
from hierstat.llm.components import connected_components

SHINGLE_WORDS = 3
DISTANCE = 3
SEED = 42
#: Members of a node: fingerprints of a leaf, or nodes of the level below.
FAN_OUT = 16
#: Pairs of a fingerprint and an index entry that a search may hold at once.
SEARCH_PAIRS = 4 << 20

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)[:, ::-1].astype(np.int64)


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Bits that are set in over half the hashes of a text's shingles; zero without words."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    shingles = zip(*(words[k:] for k in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64)
    octets = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
    if len(octets) < 200:
        ones = np.unpackbits(octets, axis=1, bitorder="little").sum(0)
    else:
        ones = np.concatenate([np.bincount(octets[:, k], minlength=256) @ _BITS for k in range(8)])
    return int.from_bytes(np.packbits(2 * ones > len(octets), bitorder="little").tobytes(), "little")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each 64-bit pattern in the Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ codes >> np.uint64(shift)
    return codes


class GrayIndex:
    """Hierarchical index over different fingerprints in Gray order."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes[np.argsort(gray_rank(codes))]
        every, some = self.codes, self.codes
        levels = [(np.full(len(codes), ~np.uint64(0)), self.codes)]
        while len(every) > 1:
            starts = np.arange(0, len(every), FAN_OUT)
            every, some = np.bitwise_and.reduceat(every, starts), np.bitwise_or.reduceat(some, starts)
            levels.append((~(every ^ some), every))
        # Each level keeps only the shared bits that its parents don't have yet.
        self.levels = []
        for depth, (shared, pattern) in enumerate(levels):
            above = levels[depth + 1][0][np.arange(len(shared)) // FAN_OUT] if depth + 1 < len(levels) else np.uint64(0)
            self.levels.append((shared & ~above, pattern))

    def near(self, first: int, last: int, distance: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (i, j), i < j, of positions at most ``distance`` bits apart, for i from ``first`` to before ``last``."""
        query = np.arange(first, min(last, len(self.codes)))
        node = np.zeros(len(query), np.int64)
        apart = np.zeros(len(query), np.int64)
        for depth in range(len(self.levels) - 1, -1, -1):
            shared, pattern = self.levels[depth]
            apart = apart + np.bitwise_count((self.codes[query] ^ pattern[node]) & shared[node])
            ends = np.minimum((node + 1) * FAN_OUT**depth, len(self.codes))
            near = (apart <= distance) & (ends > query + 1)
            query, node, apart = query[near], node[near], apart[near]
            if depth:
                width = len(self.levels[depth - 1][0])
                node = (node[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
                query, apart = np.repeat(query, FAN_OUT), np.repeat(apart, FAN_OUT)
                query, node, apart = query[node < width], node[node < width], apart[node < width]
        return query, node


def spanning_links(codes: np.ndarray, distance: int = DISTANCE) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever is connected by differences of at most ``distance`` bits; fewer than there are codes."""
    if len(codes) == 2:
        near = np.bitwise_count(codes[:1] ^ codes[1:]) <= distance
        return codes[:1][near], codes[1:][near]
    index = GrayIndex(codes)
    root = np.arange(len(codes))
    together = max(1, SEARCH_PAIRS // len(codes))
    for first in range(0, len(codes), together):
        a, b = index.near(first, first + together, distance)
        while len(a):
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            a, b = a[low < high], b[low < high]
            np.minimum.at(root, high[low < high], low[low < high])
            while (root != root[root]).any():
                root = root[root]
    linked = np.flatnonzero(root != np.arange(len(codes)))
    return index.codes[linked], index.codes[root[linked]]


def fingerprints(docs: DataFrame, carry: list[str], id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Written rows ``row, doc_id, fingerprint, row_id``; ``row`` is a struct of the columns named in ``carry``."""
    rows = docs.select(F.struct(*carry).alias("row"), F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.array([fingerprint(t, shingle_words) for t in as_bytes(batch.column(2))], np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(codes.view(np.int64))], ["row", "doc_id", "fingerprint"])

    kinds = f"row {rows.schema['row'].dataType.simpleString()}, doc_id {rows.schema['doc_id'].dataType.simpleString()}"
    return written(map_batches(rows, run, f"{kinds}, fingerprint long").withColumn("row_id", F.monotonically_increasing_id()), "fingerprints")


def near_links(codes: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints at most ``distance`` bits apart; ``codes`` has each once.

    The 64 bits are cut into ``distance + 1`` blocks, of which one at least is equal in such a pair, and so are the other
    bits; a group shares one block and one part of the rest.
    """
    parts = distance + 1
    groups = []
    for block in np.array_split(np.arange(64), parts):
        rest = np.setdiff1d(np.arange(64), block)
        groups += [sum(1 << int(bit) for bit in (*block, *part)) for part in np.array_split(rest, parts)]
    masks = F.array(*(F.lit(mask - (1 << 64) if mask >> 63 else mask) for mask in groups))
    keyed = codes.select("fingerprint", F.posexplode(masks).alias("part", "mask")).select(
        "fingerprint", F.xxhash64("part", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("key")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            held = tuple(np.concatenate([old, new.to_numpy()]) for old, new in zip(held, batch.columns))
            last = np.searchsorted(held[0], held[0][-1]) if len(held[0]) else 0
            yield _search_groups(*(x[:last] for x in held), distance)
            held = tuple(x[last:] for x in held)
        yield _search_groups(*held, distance)

    grouped = keyed.select("key", "fingerprint").repartition("key").sortWithinPartitions("key")
    return map_batches(grouped, search, "a long, b long").distinct()


def _search_groups(keys: np.ndarray, codes: np.ndarray, distance: int) -> pa.RecordBatch:
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    sizes = np.diff(np.append(starts, len(keys)))
    found = [spanning_links(codes[s : s + n].view(np.uint64), distance) for s, n in zip(starts[sizes > 1], sizes[sizes > 1])]
    a, b = (np.concatenate([np.zeros(0, np.uint64), *side]).view(np.int64) for side in (zip(*found) if found else ((), ())))
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def near_groups(rows: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """For each fingerprint of ``rows(doc_id, row_id, fingerprint)``: ``component_id`` and ``keep_row``.

    They are the smallest id among all rows that a chain of links reaches, and the row that has it. Null ids come last;
    the first row read wins a tie.
    """
    first = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row_id")
    codes = rows.groupBy("fingerprint").agg(F.min(first).alias("first")).checkpoint()
    roots = connected_components(near_links(codes.select("fingerprint"), distance)).withColumnRenamed("node", "fingerprint")
    rooted = codes.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = rooted.groupBy("root").agg(F.min("first").alias("least"))
    return rooted.join(least, "root").select("fingerprint", F.col("least.doc_id").alias("component_id"), F.col("least.row_id").alias("keep_row"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and the smallest id of its group of near duplicates."""
    rows = fingerprints(read_table(spark, data_dir, "documents"), ["doc_id"]).select("doc_id", "row_id", "fingerprint")
    return rows.join(near_groups(rows), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group of near duplicates, with all its columns."""
    rows = fingerprints(docs, docs.columns, id_col, text_col)
    kept = near_groups(rows.select("doc_id", "row_id", "fingerprint")).select("keep_row").distinct()
    return rows.join(kept, F.col("row_id") == F.col("keep_row"), "left_semi").select("row.*")
