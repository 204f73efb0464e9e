"""Cleaning steps on a small module table built here: repeated rows, NaN, infinities, empty and constant columns."""

from __future__ import annotations

import math

import pytest

from faultline.operators import clean as C

SCHEMA = "module_id bigint, dataset string, loc double, v_g double, empty double, flat double, sparse double, label int"
ROWS = [
    (1, "A", 1.0, 2.0, None, 5.0, None, 0),
    (1, "A", 1.0, 2.0, None, 5.0, None, 0),  # an exported copy
    (2, "A", float("nan"), 3.0, None, 5.0, None, 1),
    (3, "B", 4.0, float("inf"), None, 5.0, 1.0, 0),
    (4, "B", 10.0, -0.0, None, None, None, 0),
    (5, "B", -float("inf"), 0.0, None, 5.0, None, 1),
    (6, "C", 2.0, 1.0, None, 5.0, None, 0),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_dedupe_keeps_one_copy(raw):
    assert C.drop_duplicate_rows(raw).count() == 6


def test_null_non_finite(raw):
    got = {r["module_id"]: r for r in C.null_non_finite(raw).collect()}
    assert got[2]["loc"] is None and got[3]["v_g"] is None and got[5]["loc"] is None
    assert got[4]["loc"] == 10.0 and got[1]["dataset"] == "A"


def test_clean_table_drops_and_fills(raw):
    cleaned, plan = C.clean_table(raw)
    cols = cleaned.columns
    assert "empty" not in cols          # no value at all
    assert "sparse" not in cols         # 5 of 6 missing after dedup: above 80 percent
    assert "flat" not in cols           # one distinct value once filled
    assert {"module_id", "dataset", "label", "loc", "v_g"} <= set(cols)
    rows = {r["module_id"]: r for r in cleaned.collect()}
    assert len(rows) == 6
    # loc after dedup and nulling: 1, 4, 10, 2 -> median 3
    assert rows[2]["loc"] == 3.0 and rows[5]["loc"] == 3.0
    assert all(r["v_g"] is not None and not math.isnan(r["v_g"]) for r in rows.values())
