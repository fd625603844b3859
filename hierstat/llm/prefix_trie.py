"""The prefix tree of a collection of conversations: which opening turns they share, and what sharing them saves.

Every sequence of first turns is known by a digest, which follows from the digest of the sequence before it and the next
turn. A count-min sketch counts the digests. Where its estimate is one, the sequence occurs once: that node and all nodes
below it belong to one conversation, and their rows are made on the spot. Only sequences that may occur again are shuffled,
to be grouped exactly. Texts never leave the task that reads them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hierstat.llm.common import as_bytes, map_batches, written

#: Sequences are polynomials in the digests of their turns, taken modulo a prime, so parts of one can be put together.
PRIME = (1 << 127) - 1
POINT = int.from_bytes(hashlib.sha256(b"conversation prefix").digest()[:15], "big")
#: Digest of the empty sequence, which is the root.
ROOT = (1).to_bytes(16, "big")

#: Cells of the sketch for each turn, and the most cells it may have: one bit each, so 32 MB reach the tasks at most.
#: Beyond that more sequences that occur once are grouped exactly; the result is the same.
CELLS_PER_TURN = 8
MOST_CELLS = 1 << 28

_NO_ENDS = hashlib.sha256(b"").hexdigest()


def turn_digests(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """A written table of ``conv_id, turn, said, n_chars``: a digest of role and text, and the text's code points.

    Null roles and texts count as empty. Turns without a conversation are left out.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    said = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    rows = turns.where(F.col(id_col).isNotNull())
    return written(
        rows.select(F.col(id_col).cast("long").alias("conv_id"), F.col(turn_col).alias("turn"), F.substring(said, 1, 16).alias("said"), F.length(text).cast("long").alias("n_chars")),
        "turns",
    )


def sequences(turns: DataFrame) -> DataFrame:
    """A written table with a row for each turn: ``conv_id, depth, digest, parent, n_chars, ends``.

    ``digest`` stands for all turns up to this one, ``parent`` for those before it; ``ends`` marks the last turn. Turns are
    dealt to tasks in order, and a conversation may span many of them: each task digests its stretch, and stretches are
    then joined by the values at their ends, of which there is one for each task.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        conv, value, depth, held = None, 1, 0, None
        for batch in chain((b for b in batches if b.num_rows), [None]):
            if held:  # a turn is the last one if another conversation follows
                ids = held[0]
                ends = [*map(int.__ne__, ids, ids[1:]), batch is None or batch.column(0)[0].as_py() != ids[-1]]
                columns = pa.array([part] * len(ids), pa.int32()), pa.array(ids), *(pa.array(x) for x in held[1:]), pa.array(ends)
                yield pa.RecordBatch.from_arrays([*columns], ["part", "conv_id", "depth", "digest", "parent", "n_chars", "ends"])
            if batch is None:
                return
            depths, values, before = [], [], []
            for now, said in zip(ids := batch.column(0).to_pylist(), as_bytes(batch.column(1))):
                if now != conv:
                    conv, value, depth = now, 1, 0
                before.append(value.to_bytes(16, "big"))
                value, depth = (value * POINT + int.from_bytes(said, "big")) % PRIME, depth + 1
                values.append(value.to_bytes(16, "big"))
                depths.append(depth)
            held = ids, depths, values, before, batch.column(2).to_pylist()

    order = ["conv_id", "turn", "said", "row"]
    ordered = turns.withColumn("row", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    schema = "part int, conv_id long, depth long, digest binary, parent binary, n_chars long, ends boolean"
    stretches = written(map_batches(ordered.select("conv_id", "said", "n_chars"), digest, schema), "stretches")

    starts, open_ends = _borders(stretches)
    split = np.array(sorted({conv for conv, *_ in starts.values()} | {*open_ends.values()}), np.int64)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not np.isin(batch.column(1).to_numpy(), split).any():
                yield batch
                continue
            rows = []
            for part, conv, depth, value, parent, chars, ends in zip(*(c.to_pylist() for c in batch.columns)):
                first, earlier, start = starts.get(part, (None, 0, 1))
                if first == conv:
                    value, parent = _after(start, value, depth), _after(start, parent, depth - 1)
                    depth += earlier
                rows.append((part, conv, depth, value, parent, chars, ends and open_ends.get(part) != conv))
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), batch.schema)], batch.schema.names)

    return written(map_batches(stretches, join, schema).drop("part"), "sequences")


def _after(start: int, digest: bytes, depth: int) -> bytes:
    """Digest of ``depth`` turns that follow those with the value ``start``, given their digest as a sequence of their own."""
    return ((int.from_bytes(digest, "big") + (start - 1) * pow(POINT, depth, PRIME)) % PRIME).to_bytes(16, "big")


def _borders(stretches: DataFrame) -> tuple[dict[int, tuple[int, int, int]], dict[int, int]]:
    """Where conversations go over the end of a part.

    For each part that starts within a conversation: that conversation, its turns in earlier parts and the value of their
    digest. For each part that ends within one: that conversation.
    """
    starts, open_ends, before = {}, {}, None
    at_end = F.max_by(F.struct("depth", "digest"), F.struct("conv_id", "depth")).alias("end")
    for row in stretches.groupBy("part").agg(F.min("conv_id").alias("first"), F.max("conv_id").alias("last"), at_end).orderBy("part").collect():
        depth, digest = row.end.depth, bytes(row.end.digest)
        if before and before[1] == row.first:
            open_ends[before[0]] = row.first
            starts[row.part] = before[1:]
            if row.last == row.first:
                depth, digest = depth + before[2], _after(before[3], digest, depth)
        before = row.part, row.last, depth, int.from_bytes(digest, "big")
    return starts, open_ends


def cells_of(digest: str, cells: int) -> list[Column]:
    """The digest's cell in each of the two rows of a sketch, counted from 1."""
    half = cells // 2
    return [F.xxhash64(digest, F.lit(row)).bitwiseAND(F.lit(half - 1)) + row * half + 1 for row in (0, 1)]


def crowded_cells(digests: DataFrame, cells: int) -> np.ndarray:
    """A bit for each cell of the sketch: whether it has counted more than one digest."""
    counted = digests.select(F.explode(F.array(*cells_of("digest", cells))).alias("cell")).groupBy("cell").count().where("count > 1")
    blocks = counted.groupBy(F.bitmap_bucket_number("cell").alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits"))
    bitmap = np.zeros((cells + 32767) // 32768 * 4096, np.uint8)
    for block, bits in blocks.collect():
        bitmap[(block - 1) * 4096 : block * 4096] = np.frombuffer(bits, np.uint8)
    return bitmap


def screened(rows: DataFrame) -> DataFrame:
    """The sequences with ``alone`` and ``parent_alone``: whether the sketch proves that this one, or its parent, occurs once."""
    cells = 1 << min(max((CELLS_PER_TURN * rows.count()).bit_length(), 16), MOST_CELLS.bit_length() - 1)
    crowded = rows.sparkSession.sparkContext.broadcast(crowded_cells(rows, cells))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, c, d = (x.to_numpy() - 1 for x in batch.columns[-4:])
            once = [~(crowded.value[x >> 3] >> (x & 7) & crowded.value[y >> 3] >> (y & 7) & 1).astype(bool) for x, y in ((a, b), (c, d))]
            once[1] &= batch.column(1).to_numpy() > 1  # the root belongs to all
            marks = [pa.array(once[0] | once[1]), pa.array(once[1])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-4], *marks], [*batch.schema.names[:-4], "alone", "parent_alone"])

    known = rows.select("*", *(c.alias(f"_{k}") for k, c in enumerate(cells_of("digest", cells) + cells_of("parent", cells))))
    return written(map_batches(known, look_up, "conv_id long, depth long, digest binary, parent binary, n_chars long, ends boolean, alone boolean, parent_alone boolean"), "screened")


def ends_digests(ends: DataFrame) -> DataFrame:
    """``digest, ends_sha256``: the hash of the ids of the conversations that end there, rising and comma-joined.

    Tasks join the ids of their range; only these texts are sent on to where a node's hash is taken, piece by piece.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = [(digest, [conv for _, conv in rows]) for digest, rows in groupby(zip(*(c.to_pylist() for c in batch.columns)), itemgetter(0))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([d for d, _ in groups], pa.binary()), pa.array([x[0] for _, x in groups], pa.int64()), pa.array([",".join(map(str, x)) for _, x in groups], pa.string())],
                ["digest", "first", "ids"],
            )

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, None
        for batch in batches:
            done = []
            for digest, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if digest == last:
                    state.update(f",{ids}".encode())
                else:
                    done += [(last, state.hexdigest())] if state else []
                    last, state = digest, hashlib.sha256(ids.encode())
            yield _hashes(done)
        yield _hashes([(last, state.hexdigest())] if state else [])

    order = ["digest", "conv_id"]
    pieces = map_batches(ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order), join, "digest binary, first long, ids string")
    return map_batches(pieces.repartition("digest").sortWithinPartitions("digest", "first"), finish, "digest binary, ends_sha256 string")


def _hashes(found: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([d for d, _ in found], pa.binary()), pa.array([h for _, h in found], pa.string())], ["digest", "ends_sha256"])


def subtree_sums(nodes: DataFrame) -> DataFrame:
    """``digest, n_leaves, saved_tokens`` summed over each node's subtree, from ``digest, parent, leaves, saved``.

    In round k every node passes its sums to the ancestor 2**k above it, so a path of a million turns needs 20 rounds.
    """
    sums = nodes.select("digest", "leaves", "saved")
    above = nodes.where("parent is not null").select("digest", F.col("parent").alias("to"))
    while not above.isEmpty():
        passed = above.join(sums, "digest").groupBy(F.col("to").alias("digest")).agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        more = [(F.col(c) + F.coalesce(F.col(f"more_{c}"), F.lit(0))).alias(c) for c in ("leaves", "saved")]
        sums = written(sums.join(passed, "digest", "left").select("digest", *more), "sums")
        next_hop = above.select(F.col("digest").alias("to"), F.col("to").alias("then"))
        above = written(above.where(F.col("to") != F.lit(ROOT)).join(next_hop, "to").select("digest", F.col("then").alias("to")), "above")
    return sums.select("digest", F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"))


def prefix_nodes(turns: DataFrame, without_turns: DataFrame | None = None) -> DataFrame:
    """The nodes of the prefix tree of conversations, given ``conv_id, turn, said, n_chars`` from ``turn_digests``.

    Turns are ordered by ``turn``, null first; equal values by their digest. ``without_turns`` holds ids, ``conv_id``, of
    conversations that have no turns: they end at the root. One row per node: ``conv_id``, the smallest of the conversations
    that start with its turns; ``depth``, the number of turns; ``parent_conv_id``, the parent's ``conv_id``, null for the
    root; ``n_convs``, ``n_children``; ``n_leaves``, nodes without children in its subtree; ``saved_tokens``, the code points
    that storing every node of the subtree once saves; ``ends_sha256``, the hash of the ids that end at the node. No
    conversations give no rows. Repeated turns count each time.
    """
    rows = screened(sequences(turns))
    everyone = rows.where("depth = 1").select("conv_id")
    at_root = rows.where("depth = 0").select("conv_id") if without_turns is None else without_turns.where("conv_id is not null").select("conv_id")
    smallest, n_convs = everyone.unionByName(at_root).agg(F.min("conv_id"), F.count("*")).first()
    no_parent = F.lit(None).cast("binary")
    root = rows.sparkSession.range(1 if n_convs else 0).select(
        F.lit(0).cast("long").alias("depth"), F.lit(ROOT).alias("digest"), no_parent.alias("parent"), F.lit(smallest).cast("long").alias("conv_id"),
        F.lit(n_convs).cast("long").alias("n_convs"), F.lit(0).cast("long").alias("n_chars"),
    )
    shared = rows.where("not alone")
    grouped = shared.groupBy("depth", "digest").agg(
        F.first("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("n_chars").alias("n_chars")
    )
    nodes = written(root.unionByName(grouped), "nodes")
    branches = rows.where("alone and not parent_alone")  # tops of the tails
    children = nodes.where("depth > 0").select("parent", F.lit(0).alias("tail")).unionByName(branches.select("parent", F.lit(1).alias("tail")))
    children = children.groupBy(F.col("parent").alias("digest")).agg(F.count("*").alias("n_children"), F.sum("tail").alias("tails"))
    ends = ends_digests(shared.where("ends").select("digest", "conv_id").unionByName(at_root.select(F.lit(ROOT).alias("digest"), "conv_id")))
    full = written(
        nodes.join(children, "digest", "left").join(ends, "digest", "left").select(
            *nodes.columns, F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), F.coalesce("ends_sha256", F.lit(_NO_ENDS)).alias("ends_sha256"),
            F.coalesce("tails", F.lit(1)).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("n_chars")).alias("saved"),
        ),
        "nodes",
    )
    counted = full.join(subtree_sums(full), "digest")

    tail = [
        F.lit(1).cast("long").alias("n_convs"), F.when(F.col("ends"), 0).otherwise(1).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"),
        F.lit(0).cast("long").alias("saved_tokens"), F.when(F.col("ends"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(F.lit(_NO_ENDS)).alias("ends_sha256"),
    ]
    names = ["conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    below = counted.select("parent", *names).unionByName(branches.select("parent", "conv_id", "depth", *tail))
    parents = nodes.select(F.col("digest").alias("parent"), F.col("conv_id").alias("found"))
    result = [
        below.where("depth > 1").join(parents, "parent", "left").select(*names, F.coalesce("found", "conv_id").alias("parent_conv_id")),
        below.where("depth <= 1").select(*names, F.when(F.col("depth") == 1, F.lit(smallest)).cast("long").alias("parent_conv_id")),
        rows.where("parent_alone").select("conv_id", "depth", *tail, F.col("conv_id").alias("parent_conv_id")),
    ]
    return result[0].unionByName(result[1]).unionByName(result[2]).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    )


def prefix_tree(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The nodes of the prefix tree of a table of turns; see ``prefix_nodes`` and ``turn_digests``."""
    return prefix_nodes(turn_digests(turns, id_col, turn_col, role_col, text_col))
