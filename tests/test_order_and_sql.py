"""Global order helpers against NumPy, and queries against their reference SQL in DuckDB."""

import math
import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from hierstat import jobs
from hierstat.operators import sql
from hierstat.plans.order import interpolated_quantiles, positions


def test_positions_ignore_partitioning(spark):
    # Made-up rows with heavy ties in the order key and one hot group.
    rows = [(g, i % 7, i) for g in ("a", "b") for i in range(500)] + [("hot", 1, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, k int, id int")
    want = None
    for parts in (1, 17):
        got = positions(df.repartition(parts), ["g"], ["k", "id"]).collect()
        mapping = {(r.g, r.id): r.position for r in got}
        if want is None:
            want = mapping
        assert mapping == want
    hot = sorted(want[("hot", i)] for i in range(3000))
    assert hot == list(range(1, 3001))


def test_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    vals = np.round(rng.normal(size=801), 1)
    df = spark.createDataFrame([("x", float(v)) for v in vals] + [("x", None)], "g string, v double")
    got = {r.prob: r.quantile for r in interpolated_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75]).collect()}
    for p in (0.25, 0.5, 0.75):
        assert got[p] == pytest.approx(float(np.quantile(vals, p)), abs=1e-12)


def _duck(sf_dir):
    con = duckdb.connect()
    for name in ("survey_responses", "candidate_scores", "org_units", "upload_lines"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(sf_dir, name)}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    return v


def _compare(spark_df, con, query, keys):
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=lambda t: tuple(str(x) for x in t))
    res = con.execute(query)
    cols = [d[0] for d in res.description]
    want_rows = res.fetchall()
    assert cols == spark_df.columns
    want = sorted((tuple(_norm(v) for v in r) for r in want_rows), key=lambda t: tuple(str(x) for x in t))
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert a == pytest.approx(b, rel=1e-6, abs=1e-9) if all(isinstance(x, float) for x in a if x is not None) else a == b


@pytest.mark.parametrize("name", ["dataset_summary", "unit_descriptives", "frequency_table",
                                  "describe_by_department", "replace_on_reupload"])
def test_reference_sql(spark, sf01, name):
    con = _duck(sf01)
    df = getattr(jobs, name)(spark, sf01)
    _compare(df, con, getattr(sql, name.upper()), None)
