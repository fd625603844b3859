"""Exact duplicates by an extendible-hash index on shared files.

The texts are written once to shared files with a 64-bit hash of each. A directory maps the leading bits of a hash to a
bucket; as long as a bucket holds more than its share, it is split by one more bit, and the directory doubles when a
bucket needs more bits than it has. Every owner task takes a range of buckets, chains the texts that meet under one hash
and compares their bytes. Tasks merge equal texts before they send them, so a text with a billion copies reaches its
owner as a few rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hierstat.llm.common import map_batches, read_table, written

#: Bytes of text that a bucket may hold before it is split.
BUCKET_BYTES = 4 << 20
#: Leading bits of a hash that the directory may use; a bucket that these don't split keeps its chains.
MOST_BITS = 20


def split_buckets(held: np.ndarray, most: int) -> np.ndarray:
    """First hash prefix of every bucket, given the bytes under each of 2**n prefixes.

    Starts with one bucket; a bucket over ``most`` bytes splits in two by its next bit until none is, or no bit is left.
    """
    sums = np.concatenate([[0], np.cumsum(held)])
    width, starts, done = len(held), np.array([0]), []
    while len(starts):
        over = (sums[starts + width] - sums[starts] > most) & (width > 1)
        done.append(starts[~over])
        width //= 2
        starts = np.concatenate([starts[over], starts[over] + width])
    return np.sort(np.concatenate(done))


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", hash_bits: int = 64) -> tuple[DataFrame, DataFrame]:
    """The written rows, and their groups of equal texts.

    Texts are equal when identical after each run of ASCII white space has become one blank; null counts as empty. Rows:
    ``row_id, doc_id, text_sha256`` and the columns of ``docs`` in the struct ``row``. Groups, one row per different text:
    ``text_sha256, keep_row, keep_id, group_size``. The row with the smallest id stays; null ids come last, and of rows
    with equal ids the first one read stays.
    """
    def normal(text: Column) -> Column:
        return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")

    text = normal(F.col(text_col))
    rows = written(
        docs.select(
            F.struct(*docs.columns).alias("row"), F.col(id_col).alias("doc_id"), F.monotonically_increasing_id().alias("row_id"),
            F.sha2(text, 256).alias("text_sha256"), F.octet_length(text).alias("size"),
            F.shiftrightunsigned(F.xxhash64(text), 64 - hash_bits).alias("hash"),
        ),
        "texts",
    )
    prefix = F.shiftrightunsigned("hash", max(hash_bits - MOST_BITS, 0)).cast("int")
    held = rows.groupBy(prefix.alias("prefix")).agg(F.sum(F.col("size") + 16).alias("bytes")).toPandas()
    counts = np.zeros(1 << MOST_BITS, np.int64)
    counts[held["prefix"]] = held["bytes"]
    starts = split_buckets(counts, BUCKET_BYTES)
    directory = docs.sparkSession.sparkContext.broadcast(starts)
    owners = max(1, min(len(starts), int(counts.sum() // BUCKET_BYTES) + 1))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each different text of a batch, with the number of its owner."""
        for batch in batches:
            table = pa.Table.from_batches([batch]).append_column("at", pa.array(np.arange(batch.num_rows)))
            codes = table["text"].combine_chunks().dictionary_encode().indices
            order = np.lexsort((table["row_id"].to_numpy(), _rank(table["doc_id"]), codes.to_numpy()))
            code = codes.to_numpy()[order]
            first = np.flatnonzero(np.concatenate([[True], code[1:] != code[:-1]])) if len(code) else np.zeros(0, np.int64)
            best = table.take(pa.array(order[first]))
            sizes = np.diff(np.append(first, len(code)))
            bucket = np.searchsorted(directory.value, best["hash"].to_numpy().view(np.uint64) >> np.uint64(max(hash_bits - MOST_BITS, 0)), "right") - 1
            owner = bucket * owners // len(directory.value)
            out = best.select(["hash", "text", "text_sha256", "doc_id", "row_id"])
            out = out.append_column("n", pa.array(sizes, pa.int64())).append_column("owner", pa.array(owner, pa.int32()))
            yield from out.to_batches()

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Groups of equal bytes in each chain of texts under one hash; rows come sorted by hash."""
        last, chain = None, {}
        for batch in batches:
            out = []
            for key, text, sha, doc, row, n in zip(*(c.to_pylist() for c in batch.columns[:6])):
                if key != last:
                    out += chain.values()
                    last, chain = key, {}
                if entry := chain.get(text):  # found by its place in the chain, confirmed byte by byte
                    entry[3] += n
                    if (doc is None, doc, row) < (entry[2] is None, entry[2], entry[1]) if doc != entry[2] else row < entry[1]:
                        entry[1:3] = row, doc
                else:
                    chain[text] = [sha, row, doc, n]
            yield _groups(out, batch.schema.field("doc_id").type)
        if chain:
            yield _groups([*chain.values()], batch.schema.field("doc_id").type)

    sent = map_batches(rows.select("hash", normal(F.col("row")[text_col]).alias("text"), "text_sha256", "doc_id", "row_id"), merge, f"hash long, text string, text_sha256 string, doc_id {kind}, row_id long, n long, owner int")
    owned = sent.repartitionById(owners, F.col("owner")).sortWithinPartitions("hash")
    groups = map_batches(owned, own, f"text_sha256 string, keep_row long, keep_id {kind}, group_size long")
    return rows.select("row", "row_id", "doc_id", "text_sha256"), written(groups, "groups")


def _rank(ids: pa.ChunkedArray) -> np.ndarray:
    """Ranks of a batch's ids, null last."""
    import pyarrow.compute as pc

    return pc.rank(ids, sort_keys="ascending", null_placement="at_end", tiebreaker="dense").to_numpy()


def _groups(found: list[list], kind: pa.DataType) -> pa.RecordBatch:
    shas, rows, ids, sizes = zip(*found) if found else ((), (), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(shas, pa.string()), pa.array(rows, pa.int64()), pa.array(ids, kind), pa.array(sizes, pa.int64())],
        ["text_sha256", "keep_row", "keep_id", "group_size"],
    )


def copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of equal texts: which one stays, and how many there are."""
    rows, groups = find_copies(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return rows.join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", (F.col("row_id") == F.col("keep_row")).alias("kept"), "text_sha256"
    )


def drop_copies(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """One document of each group of equal texts, with all its columns."""
    rows, groups = find_copies(docs, id_col, text_col)
    return rows.join(groups, F.col("row_id") == F.col("keep_row"), "left_semi").select("row.*")
