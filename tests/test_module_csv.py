"""Module tables saved as CSV."""

from __future__ import annotations

import math

import pytest

from faultline.sources.tables import read_module_csv, write_csv_table

# Dataset names made up to be hard to write as CSV.
NAMES = ["a,b", 'q"x"', '"', '""', "\\", 'a\\"b', "x\\", "l\nm", "l\r\nm", "l\rm", "\n", " pad ", "\t", " ", "", "NA", "NaN", "null", None, "#c", "é"]


def test_any_dataset_name_and_number_comes_back(spark, tmp_path):
    numbers = [1.5, None, math.nan, math.inf, -math.inf, 1e-300, -0.0, 123456789012345.67]
    rows = [(2**53 + i, name, numbers[i % len(numbers)], None, i % 2) for i, name in enumerate(NAMES)] * 2
    write_csv_table(spark.createDataFrame(rows, "module_id long, dataset string, `v(g)` double, empty double, label int"), str(tmp_path / "t"), 5)
    got = read_module_csv(spark, str(tmp_path / "t"))
    assert got.dtypes == [("module_id", "bigint"), ("dataset", "string"), ("v(g)", "double"), ("empty", "double"), ("label", "int")]
    expected = [(k, d, None if v is None or math.isnan(v) else v, e, y) for k, d, v, e, y in rows]
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, expected))


def test_yes_no_labels(spark, tmp_path):
    (tmp_path / "t.csv").write_text('module_id,loc,Defective\n1,2,Y\n2,NA,N\n3,,y\n4,1e3," Y"\n5,7,\n')
    assert [tuple(r) for r in read_module_csv(spark, str(tmp_path / "t.csv")).orderBy("module_id").collect()] == [
        (1, 2.0, 1), (2, None, 0), (3, None, 0), (4, 1000.0, 0), (5, 7.0, 0)]


def test_a_table_without_a_label_fails(spark, tmp_path):
    (tmp_path / "t.csv").write_text("module_id,loc\n1,2\n")
    with pytest.raises(ValueError, match="neither a column Defective nor a column label"):
        read_module_csv(spark, str(tmp_path / "t.csv"))
