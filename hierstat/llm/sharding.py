"""Shards of equal size that keep linked documents together, by balanced label propagation.

Every document starts in a shard of its own luck. In each round the documents of a link look where most of their neighbours
are and ask to move there; a shard lets in what its quota has room for, counting what leaves it. Documents without links
take the places that remain, so all shards end with the same number of documents, give or take one.

What moves are blocks, the documents of one link in one shard, so no pairs are formed and no join key holds more rows than a
small part of a shard. The few links that are larger than that get their shards beforehand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hierstat.llm.common import map_batches, numbered, read_table, written

SHARDS = 40
#: Links with more than this part of a shard are placed first; there are at most 8 of them for each shard.
LARGE = 8
#: Rounds of moves; links that are still split then stay so.
ROUNDS = 12


def quotas(n_docs: int, shards: int) -> np.ndarray:
    """Documents of each shard, at most one apart."""
    return n_docs // shards + (np.arange(shards) < n_docs % shards)


def place_large(sizes: dict[bytes, int], room: np.ndarray) -> list[tuple[bytes, float, float, int]]:
    """Shares of the largest links: (link, from, to, shard), the shares of a link running from 0 to 1.

    A link goes whole into the fullest shard that can take it. If none can, it fills the emptiest ones in turn.
    """
    room, found = room.astype(float), []
    for link, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        placed = 0.0
        while placed < size:
            fits = np.flatnonzero(room >= size - placed)
            shard = fits[np.argmin(room[fits])] if len(fits) else np.argmax(room)
            part = size - placed if len(fits) or room[shard] <= 0 else float(room[shard])
            found.append((link, placed / size, (placed + part) / size, int(shard)))
            room[shard] -= part
            placed += part
    return found


def admissions(load: np.ndarray, flow: np.ndarray, room: np.ndarray) -> np.ndarray:
    """The share of those who want to enter that each shard lets in, so that none ends with more than it has room for.

    ``flow[i, j]`` documents want to move from i to j. What may leave depends on the other shards' shares, so all start at
    one and are lowered until they agree.
    """
    share = np.ones(len(load))
    for _ in range(1000):
        free = room - load + flow @ share
        lower = np.minimum(share, np.clip(free / np.maximum(flow.sum(0), 1), 0, 1))
        if np.allclose(lower, share, atol=1e-4):
            break
        share = lower
    return share


def _share_of(*columns: Column | str) -> Column:
    """A number from 0 to below 1 that is fixed by the values of the columns."""
    return F.xxhash64(*columns).bitwiseAND(F.lit((1 << 30) - 1)) / F.lit(float(1 << 30))


def propagate(linked: DataFrame, room: np.ndarray, rounds: int = ROUNDS) -> DataFrame:
    """Move the documents of ``linked``, with columns ``link`` and ``shard``, until links are whole or rounds run out."""
    shards, shut = len(room), room < 0.1 * room.max()
    for turn in range(rounds):
        blocks = written(linked.groupBy("link", "shard").agg(F.count("*").alias("n")), "blocks")
        load = np.zeros(shards)
        for row in blocks.groupBy("shard").agg(F.sum("n").alias("n")).collect():
            load[row.shard] = row.n
        is_shut, others = F.get(F.lit(shut.tolist()), F.col("shard")), np.flatnonzero(~shut).tolist()
        most = Window.partitionBy("link").orderBy(is_shut, F.desc("n"), F.xxhash64("link", "shard", F.lit(turn)))  # a row for each shard at most
        elsewhere = F.get(F.lit(others), (F.xxhash64("link", F.lit(turn)).bitwiseAND(F.lit((1 << 30) - 1)) % len(others)).cast("int"))
        target = F.when(F.first(is_shut).over(most), elsewhere).otherwise(F.first("shard").over(most))
        split = F.count("*").over(Window.partitionBy("link")) > 1
        wishes = written(blocks.select("*", target.alias("to"), split.alias("split")).where("split and shard != to").drop("split"), "wishes")
        flow = np.zeros((shards, shards))
        for row in wishes.groupBy("shard", "to").agg(F.sum("n").alias("n")).collect():
            flow[row.shard, row["to"]] = row.n
        if not flow.any():
            break
        share = admissions(load, flow, room)
        moves = wishes.where(_share_of("link", F.lit(~turn)) < F.get(F.lit(share.tolist()), F.col("to"))).select("link", "shard", "to")
        moved = linked.join(moves, ["link", "shard"], "left").withColumn("shard", F.coalesce("to", "shard"))
        linked = written(moved.select(*linked.columns), "linked")
        shut |= share < 0.5
        if shut.all():
            shut = share < share.max()
    return linked


def assign_shards(docs: DataFrame, link_col: str = "link", shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """The rows of ``docs`` with ``shard``, from 0, and ``slot``, their place in it, from 0 without gaps.

    Rows with equal values in ``link_col``, text or binary, are linked and share a shard where its size allows; null links
    nothing. Shards differ by one row at most. Repeated rows count each time, and fewer rows than shards leave some empty.
    Result columns replace columns of the same names.
    """
    columns = [c for c in docs.columns if c not in ("shard", "slot")]
    packed = docs.select(F.struct(*columns).alias("doc"), F.col(link_col).cast("binary").alias("link"), F.monotonically_increasing_id().alias("row"))
    start = (_share_of("row") * shards).cast("int")
    rows = written(packed.withColumn("shard", start), "rows")
    quota = quotas(rows.count(), shards)
    sizes = written(rows.where("link is not null").groupBy("link").count().where("count > 1"), "sizes")
    most = max(int(quota.max()) // LARGE, 1)
    large = {bytes(r.link): r["count"] for r in sizes.where(F.col("count") > most).collect()}  # at most 8 for each shard
    shares = place_large(large, quota * 0.99)
    taken = np.zeros(shards)
    for link, low, high, shard in shares:
        taken[shard] += (high - low) * large[link]

    plan = F.broadcast(rows.sparkSession.createDataFrame(shares, "link binary, low double, high double, to int"))
    at = _share_of("row", F.lit("place"))
    first = rows.join(plan, (rows["link"] == plan["link"]) & (at >= F.col("low")) & (at < F.col("high"))).select("doc", rows["link"], "row", F.col("to").alias("shard"))
    rest = rows.join(plan.select("link").distinct(), "link", "left_anti").select(*rows.columns)
    small = sizes.where(F.col("count") <= most).select("link")
    linked = propagate(written(rest.join(small, "link").select(*rows.columns), "linked"), quota - taken, rounds)
    loose = rest.join(small, "link", "left_anti").select(*rows.columns).withColumn("shard", F.lit(shards))
    return seated(first.unionByName(linked).unionByName(loose), quota, columns)


def seated(rows: DataFrame, quota: np.ndarray, columns: list[str]) -> DataFrame:
    """Give every row its final place: ``shard`` is a wish, or the number of shards for rows that go anywhere.

    Rows beyond a shard's quota go where there is room, as those without a wish do.
    """
    shards = len(quota)
    placed = numbered(rows.select("doc", "shard"), "shard", "place")
    held = np.zeros(shards + 1, np.int64)
    for row in rows.groupBy("shard").count().collect():
        held[row.shard] = row["count"]
    limit = np.append(quota, 0)
    kept = np.minimum(held, limit)
    spare = held - kept
    before = np.cumsum(spare) - spare  # numbers of the rows that go anywhere, by the shard they wished for
    gaps = np.cumsum(quota - kept[:-1])

    def seat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wish, place = (c.to_numpy() for c in batch.columns[1:])
            number = before[wish] + place - limit[wish]
            free = np.minimum(np.searchsorted(gaps, number, "right"), shards - 1)
            stays = place < limit[wish]
            slot = np.where(stays, place, kept[free] + number - (gaps - quota + kept[:-1])[free])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.where(stays, wish, free).astype(np.int32)), pa.array(slot)], ["doc", "shard", "slot"])

    kind = placed.schema["doc"].dataType.simpleString()
    return map_batches(placed, seat, f"doc {kind}, shard int, slot long").select(*(F.col("doc")[c].alias(c) for c in columns), "shard", "slot")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of equally many, documents with equal texts together."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.sha2(text, 256).alias("link")
    )
    placed = assign_shards(docs)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
