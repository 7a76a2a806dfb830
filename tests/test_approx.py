"""Approximate queries stay within their stated error against exact brute-force answers."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest

from panelmart import jobs
from panelmart.plans import staging
from panelmart.sources import RawTables
from tests.conftest import data_root


@pytest.fixture(params=["sf0.01", "odd"])
def root(request) -> str:
    return os.path.join(data_root(), request.param)


def test_approx_district_count_within_bound(spark, root):
    est = jobs.approx_district_count(spark, root).toPandas()
    stg = jobs.stage_disease(spark, root).where("state_clean IS NOT NULL AND year IS NOT NULL").toPandas()
    exact = stg.groupby(["state_clean", "year"], dropna=False).agg(
        rows=("state_clean", "size"), n=("district_clean", "nunique")).reset_index()
    m = est.merge(exact, left_on=["state", "year"], right_on=["state_clean", "year"])
    assert len(m) == len(est) == len(exact)
    assert (m["rows_x"] == m["rows_y"]).all()
    assert ((m["district_count_estimate"] - m["n"]).abs() <= m["n"].map(lambda n: max(2, 0.05 * n))).all()


def test_approx_distinct_districts_by_year_within_bound(spark, root):
    est = jobs.approx_distinct_districts_by_year(spark, root).toPandas()
    stg = jobs.stage_disease(spark, root).where(
        "state_clean IS NOT NULL AND district_clean IS NOT NULL AND year IS NOT NULL").toPandas()
    exact = pd.DataFrame([
        {"year": y, "rows": len(g), "n": len(set(zip(g.state_clean, g.district_clean)))}
        for y, g in stg.groupby("year")
    ])
    m = est.merge(exact, on="year")
    assert len(m) == len(est) == len(exact)
    assert (m["rows_x"] == m["rows_y"]).all()
    assert ((m["districts_estimate"] - m["n"]).abs() <= m["n"].map(lambda n: max(2, 0.05 * n))).all()


def _position_ok(values: list[float], got: float, q: float) -> bool:
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    return any(v == got and abs((i + 1) - target) <= 0.01 * n for i, v in enumerate(values))


def test_approx_api_quantiles_positions(spark, root):
    est = jobs.approx_api_quantiles(spark, root).collect()
    stg = jobs.stage_disease(spark, root).where("year IS NOT NULL AND api IS NOT NULL AND NOT isnan(api)").toPandas()
    groups = {y: list(g.api) for y, g in stg.groupby("year")}
    assert len(est) == len(groups)
    for r in est:
        vals = groups[r.year]
        assert r.rows == len(vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _position_ok(vals, got, q), (r.year, q, got)


def test_approx_cause_rate_median_positions(spark, root):
    est = jobs.approx_cause_rate_median(spark, root).collect()
    cells = jobs.mortality_rates_by_sex(spark, root).where("both_sexes IS NOT NULL AND NOT isnan(both_sexes)").toPandas()
    groups = {k: list(g.both_sexes) for k, g in cells.groupby(["cause_code", "year"])}
    assert len(est) == len(groups)
    for r in est:
        vals = groups[(r.cause_code, r.year)]
        assert r.countries == len(vals)
        assert _position_ok(vals, r.median_rate, 0.5)


def test_stage_disease_reads_declared_schema(spark, sf001):
    raw = RawTables(spark, sf001).disease
    assert staging.stage_disease(raw).columns == [
        "state_clean", "district_clean", "facility_id", "year", "pf_cases_pct", "api", "aber", "spr", "afi",
        "raw_source"]
