"""Secret scan with corpus-wide ownership.

Patterns find candidates in each text. Whether one is a live credential shows only in the whole corpus: an example from
some manual is pasted into texts of many owners, a live key stays with one. So the hashes of all candidates are counted by
owner and text, and the values that look random and whose texts one owner has all are marked as live. Mirrored copies of a
text are one text: they say nothing about who uses the value.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hierstat.llm.common import map_batches, read_table, written

#: Least information in a character of a live value, in bits, by its own letter frequencies.
LEAST_ENTROPY = 2.5
#: Different texts that may hold a live value; one that more of them repeat is an example, even if a single owner has them all.
MOST_TEXTS = 10
#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "live")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")


def candidates(text: str) -> list[tuple[int, int, int, str, int]]:
    """Kind, start, end, value and start of the value of each match that is long enough."""
    found = [(0, *m.span(), m[2], m.start(2)) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(1, *m.span(), m[0], m.start()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(2, *m.span(), m[0], m.start()) for m in _HEX.finditer(text)]
    return found


def looks_random(value: str) -> bool:
    """Letters and digits mixed, and spread as evenly as in generated keys."""
    counts = Counter(value).values()
    bits = -sum(n / len(value) * math.log2(n / len(value)) for n in counts)
    return bits >= LEAST_ENTROPY and bool(re.search(r"\d", value)) and bool(re.search("[A-Za-z]", value))


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source") -> DataFrame:
    """Written rows ``doc_id, owner, text_hash, row_id, found``: the candidates of every text with a hash of their values.

    Texts without candidates have no ``text_hash``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("at", pa.int32()), ("to", pa.int32()), ("value", pa.string()), ("random", pa.bool_())]))
        for batch in batches:
            texts = batch.column(2).to_pylist()
            rows = [
                [dict(start=start, kind=k, end=end, at=at, to=at + len(v), value=hashlib.sha256(v.encode()).hexdigest(), random=looks_random(v))
                 for k, start, end, v, at in candidates(text or "")]
                for text in texts
            ]
            hashes = pa.array([hashlib.sha256(t.encode()).hexdigest() if found else None for t, found in zip(texts, rows)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], hashes, pa.array(rows, kind)], ["doc_id", "owner", "text_hash", "found"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(owner_col).alias("owner"), F.col(text_col).alias("text"))
    kinds = ", ".join(f"{name} {rows.schema[name].dataType.simpleString()}" for name in ("doc_id", "owner"))
    found = map_batches(rows, run, f"{kinds}, text_hash string, found array<struct<start int, kind int, end int, at int, to int, value string, random boolean>>")
    return written(found.withColumn("row_id", F.monotonically_increasing_id()), "candidates")


def ownership(found: DataFrame) -> DataFrame:
    """For each candidate value, how many ``owners`` and different ``texts`` have it, and whether it looks ``live``.

    A live value has an owner with all of its texts, whoever else mirrors them, and stands in ``MOST_TEXTS`` of them at most.
    Unknown owners count as one owner.
    """
    each = found.select("owner", "text_hash", F.explode("found").alias("x")).select("x.value", "x.random", "owner", "text_hash").distinct()
    texts = each.select("value", "text_hash").distinct().groupBy("value").agg(F.count("*").alias("texts"))
    held = each.groupBy("value", "owner").agg(F.count("*").alias("held"), F.first("random").alias("random"))
    values = held.groupBy("value").agg(F.count("*").alias("owners"), F.max("held").alias("held"), F.first("random").alias("random"))
    live = F.col("random") & (F.col("held") == F.col("texts")) & (F.col("texts") <= MOST_TEXTS)
    return values.join(texts, "value").select("value", "owners", "texts", live.alias("live"))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source") -> DataFrame:
    """One row per document: ``doc_id`` and ``spans``, an array of ``start, kind, end``, sorted.

    Kinds are numbered as in ``KINDS``; a live value has a span of its own beside the match that holds it. Positions count
    characters, the end is exclusive. Null texts have no spans; repeated rows count as one text.
    """
    found = find_candidates(docs, id_col, text_col, owner_col)
    live = ownership(found).where("live").select("value")
    spans = found.select("row_id", F.explode("found").alias("x")).select("row_id", "x.value", "x.at", "x.to").join(live, "value")
    marked = spans.groupBy("row_id").agg(F.collect_set(F.struct(F.col("at").alias("start"), F.lit(3).alias("kind"), F.col("to").alias("end"))).alias("live"))
    base = F.transform("found", lambda x: F.struct(x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end")))
    return found.join(marked, "row_id", "left").select("doc_id", F.array_sort(F.concat(base, F.coalesce("live", F.array()))).alias("spans"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, all spans, and a digest of those that the patterns alone give."""
    names = F.array(*map(F.lit, KINDS))

    def listed(spans):
        return F.concat_ws(",", F.transform(spans, lambda x: F.concat_ws(":", names[x["kind"]], x["start"], x["end"])))

    def count(kind: int):
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(listed(F.filter("spans", lambda x: x["kind"] < 3)).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"), count(3).alias("n_live"),
    )
