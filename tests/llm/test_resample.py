"""Drawing documents like a target, against a brute-force version."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np

from hierstat.llm import resample

SCHEMA = "doc_id long, text string, weight double"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, longest, buckets):
    words = WORD.findall(re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
    runs = [" ".join(words[k : k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % buckets for run in runs]


def expected(texts, target, percent, least, longest, buckets):
    found = [features(t, longest, buckets) for t in texts]
    s, t = (Counter(b for _, x in each for b in x) for each in (found, [features(x, longest, buckets) for x in target]))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)]
    rows = {}
    for k, (_, x) in enumerate(found):
        share = (int(hashlib.sha256(f"7:{k}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        weight = sum(gain[b] for b in x) // len(x) if x else 0
        rows[k] = [len(x), weight, weight + math.floor(-1000 * math.log(-math.log(share))), None]
    able = sorted((k for k, (n, _) in enumerate(found) if n >= least), key=lambda k: (-rows[k][2], k))
    for rank, k in enumerate(able[: percent * len(able) // 100]):
        rows[k][3] = rank + 1
    return rows


def test_draw_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(resample, "PART_BYTES", 50)  # texts span several dictionaries
    rng = np.random.default_rng(6)
    words = ["The", "cat", "CAT", "sät", "on2", "日本", "x" * 90, "y" * 300]
    texts = [" ,".join(rng.choice(words, rng.integers(0, 40))) for _ in range(80)] + [None, "", "!!", "cat"]
    target = ["the cat sät", None, "x" * 90 + " cat"]
    for longest in (1, 2, 3):
        docs = spark.createDataFrame([(k, t, 0.5) for k, t in enumerate(texts)], SCHEMA).repartition(3)
        drawn = resample.draw_like(docs, spark.createDataFrame([(t,) for t in target], "text string"), 40, 5, longest, 101)
        assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in drawn.collect()} == expected(texts, target, 40, 5, longest, 101)


def test_repeated_rows_and_missing_ids(spark):
    rows = [(1, "a b c", None)] * 3 + [(None, "a b c", None)] * 2
    drawn = resample.draw_like(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([], "text string"), 100, 1).collect()
    assert sorted(r["rank"] for r in drawn) == [1, 2, 3, 4, 5]
    none = spark.createDataFrame([], SCHEMA)
    assert resample.draw_like(none, none).count() == 0


def test_checksums_of_joined_texts():
    parts = [b"", b"a", b"bc" * 1000, b"\0" * 70_000]
    first, second = zip(*[(a, b) for a in parts for b in parts])
    crcs = [np.array([zlib.crc32(x) for x in side], np.uint32) for side in (first, second)]
    joined = resample.joined_crc(*crcs, np.array([len(x) for x in second]))
    assert joined.tolist() == [zlib.crc32(a + b) for a, b in zip(first, second)]
