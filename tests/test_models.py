"""Models on small hand-built raw rows with hand-worked expectations."""

from __future__ import annotations

import pytest

from panelmart.plans import  staging
from panelmart.sources.raw import DISEASE_SCHEMA, FACILITIES_SCHEMA, MORTALITY_SCHEMA

LABEL = "Calendar Year (Jan - Dec), {}"


def disease_rows(spark, rows):
    """rows: (State, District, year, api, spr, afi)"""
    data = [(s, d, LABEL.format(y) if y else None, "10", api, 5.0, spr, afi) for s, d, y, api, spr, afi in rows]
    return spark.createDataFrame(data, DISEASE_SCHEMA)


def facility_rows(spark, rows):
    """rows: (State, year, phc_rural, phc_urban, sub_rural, chc_rural)"""
    data = [("India", s, LABEL.format(y), sr, 0.0, pr, pu, None, None, None, cr, 0.0) for s, y, pr, pu, sr, cr in rows]
    return spark.createDataFrame(data, FACILITIES_SCHEMA)


def test_mortality_year_out_of_range_fails(spark):
    raw = spark.createDataFrame([("AAA", 2 ** 40, 10, "Malaria", "BTSX", 1.0, "1.5", 100.0)], MORTALITY_SCHEMA)
    with pytest.raises(Exception):
        staging.stage_mortality(raw).collect()


def test_mortality_keeps_unreadable_rate_and_drops_null(spark):
    raw = spark.createDataFrame(
        [("AAA", 2000, 10, "Malaria ", "btsx", 1.0, None, 1.0), ("AAA", 2000, 10, "Malaria ", "btsx", 1.0, "junk", 1.0),
         ("AAA", 2001, 10, "Malaria", "MLE", 1.0, "", 1.0)],
        MORTALITY_SCHEMA,
    )
    rows = staging.stage_mortality(raw).collect()
    assert [(r.year, r.value, r.raw_id, r.sex) for r in rows] == [
        (2000, None, "Malaria |AAA|2000", "btsx"), (2001, None, "Malaria|AAA|2001", "MLE")]
