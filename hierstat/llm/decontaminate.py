"""Benchmark decontamination: find passages of test items in documents by Wu-Manber multi-pattern search.

The alphabet is words. A test item gives one pattern for each run of ``WINDOW`` consecutive words; an item of fewer
words gives one pattern. The search looks at the block of words that ends at a position: a shift table says how far it
may jump ahead, and where the jump is zero, the block's bucket lists the few patterns that are then compared word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hierstat.llm.common import as_bytes, filter_rows, map_batches, read_table, words

WINDOW = 10
#: Words in a block of the shift table.
BLOCK = 3
#: Test items are searched in sets of about so many bytes, so that the tables sent to the executors stay small.
SET_BYTES = 16 << 20

Pattern = tuple[bytes, ...]


class PatternTable:
    """Shift table and buckets of patterns that have the same number of words."""

    def __init__(self, patterns: dict[Pattern, set[str]]):
        self.length = len(next(iter(patterns)))
        self.block = min(BLOCK, self.length)
        self.furthest = self.length - self.block + 1
        self.shift: dict[Pattern, int] = {}
        self.buckets: dict[Pattern, list[tuple[list[bytes], set[str]]]] = defaultdict(list)
        for pattern, items in patterns.items():
            for end in range(self.block, self.length + 1):
                key = pattern[end - self.block : end]
                self.shift[key] = min(self.shift.get(key, self.furthest), self.length - end)
            self.buckets[pattern[self.length - self.block :]].append((list(pattern), items))

    def search(self, text: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """First word and items of every occurrence."""
        shift, furthest, block, length = self.shift.get, self.furthest, self.block, self.length
        end, n = length, len(text)
        while end <= n:
            key = tuple(text[end - block : end])
            if step := shift(key, furthest):
                end += step
                continue
            for pattern, items in self.buckets[key]:
                if text[end - length : end] == pattern:
                    yield end - length, items
            end += 1


def pattern_tables(items: Iterable[tuple[str, bytes | None]], window: int = WINDOW) -> list[PatternTable]:
    """A table for each pattern length that occurs; items without words have no pattern."""
    by_length: dict[int, dict[Pattern, set[str]]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        found = words(text)
        size = min(window, len(found))
        for start in range(len(found) - size + 1 if found else 0):
            by_length[size][tuple(found[start : start + size])].add(item)
    return [PatternTable(patterns) for patterns in by_length.values()]


def find_items(tables: list[PatternTable], text: list[bytes]) -> tuple[bytearray, set[str]]:
    """Which words lie in an occurrence (one byte a word), and the items that occur."""
    hit, found = bytearray(len(text)), set()
    for table in tables:
        for start, items in table.search(text):
            hit[start : start + table.length] = b"\1" * table.length
            found |= items
    return hit, found


def item_sets(benchmark: DataFrame, item_col: str, text_col: str, window: int) -> Iterator[list[PatternTable]]:
    """Pattern tables of the benchmark, in sets of bounded size; there is one set, perhaps empty, at least.

    An item without an id is searched like others and listed as ``null``.
    """
    items = benchmark.select(
        F.coalesce(F.col(item_col).cast("string"), F.lit("null")).alias("item"), F.col(text_col).alias("text")
    )
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sets = 1 + size // SET_BYTES
    for k in range(sets):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(sets)) == k).collect()
        yield pattern_tables(((r.item, r.text and r.text.encode()) for r in rows), window)


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW,
) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_hit, items`` (sorted ids of the test items that occur in it).

    A document word counts as hit if it lies in an occurrence of any pattern. Null and empty texts have no words. Rows
    that repeat are reported once each; an empty benchmark hits nothing.
    """
    spark = docs.sparkSession
    state = docs.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.lit(None).cast("binary").alias("hit"),
        F.array().cast("array<string>").alias("items"),
    )
    kind = state.schema["doc_id"].dataType.simpleString()
    sets = [spark.sparkContext.broadcast(tables) for tables in item_sets(benchmark, item_col, item_text_col, window)]
    for tables in sets[:-1]:
        state = map_batches(state, _search(tables, last=False), f"doc_id {kind}, text string, hit binary, items array<string>")
    return map_batches(state, _search(sets[-1], last=True), f"doc_id {kind}, n_words long, n_hit long, items array<string>")


def _search(tables, last: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A pass over the documents with one set of items. All but the last pass on texts and the words hit so far."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits, items = [], []
            before = zip(batch.column("hit").to_pylist(), batch.column("items").to_pylist())
            for text, (old_hit, old_items) in zip(as_bytes(batch.column("text")), before):
                hit, found = find_items(tables.value, words(text))
                if old_hit:
                    hit = bytes(map(max, hit, old_hit))
                hits.append(bytes(hit))
                items.append(sorted(found.union(old_items)))
            named = {"doc_id": batch.column("doc_id")}
            if last:
                named |= {"n_words": pa.array(map(len, hits), pa.int64()), "n_hit": pa.array((h.count(1) for h in hits), pa.int64())}
            else:
                named |= {"text": batch.column("text"), "hit": pa.array(hits, pa.binary())}
            yield pa.RecordBatch.from_pydict(named | {"items": pa.array(items, pa.list_(pa.string()))})

    return run


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document: words, words hit, and which test items occur."""
    found = find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """The documents in which no test item occurs, with all their columns."""
    for found in item_sets(benchmark, "item_id", "text", window):
        tables = docs.sparkSession.sparkContext.broadcast(found)
        docs = filter_rows(docs, text_col, lambda texts, t=tables: [not find_items(t.value, words(x))[1] for x in texts])
    return docs
