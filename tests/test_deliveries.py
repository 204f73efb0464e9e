"""The stored combined table after deliveries, against a fresh ingest of the folder as it then stands.

All files are made up for the test, the damaged ones deliberately.
"""

from __future__ import annotations

import os
from collections import Counter

import pytest
from faultline.sources import deliveries

F = "incoming/metrics/"


def header(*names, label="defects {false,true}", data=True):
    return [*[f"@attribute {n} numeric" for n in names], f"@attribute {label}", *(["@data"] if data else [])]


def table(spark, files: dict[str, list[str]]):
    rows = [(F + name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_path string, line_no long, line string")


def rows(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def rules(spark):
    return spark.createDataFrame([], "dataset string, label_column string, positive_token string")


OLD = {
    "JM1.arff": [*header("loc", "v(g)"), "1,2,true", "3,4,false"],
    "a.arff": [*header("v(g)", "loc"), "10,20,true", "10,20,true"],
    "b.arff": [*header("loc", "v(g)"), "5,5,false"],
    "c.arff": [*header("loc", "v(g)"), "6,6,false"],
    "d.arff": [*header("loc", "v(g)"), "7,7,true"],
}
NEW = {
    "a.arff": [*header("loc", "v(g)", label="bug {T,F}"), "8,8,T", "8,8,maybe", "8,x,T", "8"],
    "A.arff": [*header("loc", "v(g)"), "9,9,true"],
    "b.arff": [*header("loc", "v(g)", label="bug {T,F}", data=False), "1,1,T"],
    "c.arff": [*header("loc", "V(G)"), "1,1,true"],
    "d.arff": [*header("loc", "v(g)"), "1,1", "%"],
    "e.arff.tmp": [*header("loc", "v(g)"), "1,1,true"],
}


def test_canonical_file_sent_again_aligns_every_file_anew(spark, rules, tmp_path):
    path, old = str(tmp_path), table(spark, OLD)
    deliveries.start_table(path, old, rules)
    deliveries.apply_delivery(path, old, table(spark, {"JM1.arff": [*header("v(g)"), "4,true"]}), rules)
    got = deliveries.combined_table(spark, path)
    assert got.columns == ["v(g)", "label", "dataset"]
    assert rows(got) == Counter({(4, 1, "JM1"): 1, (10, 1, "A"): 2, (5, 0, "B"): 1, (6, 0, "C"): 1, (7, 1, "D"): 1})


def test_interrupted_delivery_changes_nothing(spark, rules, tmp_path):
    path, old = str(tmp_path), table(spark, OLD)
    deliveries.start_table(path, old, rules)
    before = rows(deliveries.combined_table(spark, path))
    spark.read.parquet(f"{path}/rows/delivery=0").limit(1).write.parquet(f"{path}/rows/delivery=1")
    assert rows(deliveries.combined_table(spark, path)) == before
    deliveries.apply_delivery(path, old, table(spark, NEW), rules)
    assert sum(rows(deliveries.combined_table(spark, path)).values()) == 4
