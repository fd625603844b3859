"""Shards of equal size: their law, and how many links they cut."""

import numpy as np
import pytest

from hierstat.llm import sharding


def placed(spark, links, shards, **how):
    """Shard of every row, after checking that sizes differ by one at most and places have no gaps."""
    docs = spark.createDataFrame([(k, link, -1) for k, link in enumerate(links)], "doc_id long, link string, shard int")
    rows = sharding.assign_shards(docs, "link", shards, **how).collect()
    assert sorted(r.doc_id for r in rows) == [*range(len(links))]
    slots = [sorted(r.slot for r in rows if r.shard == s) for s in range(shards)]
    assert all(x == [*range(len(x))] for x in slots)
    sizes = [*map(len, slots)]
    assert max(sizes) - min(sizes) <= 1
    found = {}
    for row in rows:
        found.setdefault(row.link, set()).add(row.shard)
    return {link: len(where) for link, where in found.items() if link is not None}


def test_groups_stay_whole_and_a_huge_one_takes_few_shards(spark):
    links = ["huge"] * 700 + [f"g{k // 5}" for k in range(500)] + [f"only {k}" for k in range(700)] + [None] * 100
    cut = placed(spark, links, 10)
    assert cut.pop("huge") <= 5  # 200 rows a shard
    assert sum(n > 1 for n in cut.values()) <= 2


def test_moves_keep_to_the_quotas_when_every_document_is_linked(spark):
    """Nobody can move unless somebody else leaves; chance alone would leave 4 in 5 pairs split."""
    cut = placed(spark, [f"pair {k // 2}" for k in range(2000)], 5)
    assert np.mean([n > 1 for n in cut.values()]) < 0.1


@pytest.mark.parametrize("links", [[], ["a"], [None, None, "a", "a", ""]])
def test_fewer_rows_than_shards(spark, links):
    placed(spark, links, 8)


def test_admissions_leave_no_shard_overfull():
    rng = np.random.default_rng(3)
    flow = rng.integers(0, 50, (6, 6)) * (1 - np.eye(6))
    load = flow.sum(1) + 20
    room = np.full(6, load.sum() / 6 * 1.02)
    share = sharding.admissions(load, flow, room)
    after = load - flow @ share + flow.sum(0) * share
    assert share.max() > 0 and (after <= np.maximum(room, load) + 1).all()
