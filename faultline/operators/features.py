"""Column roles: which columns are model features, the target, the key, or other."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


@dataclass(frozen=True)
class ColumnRoles:
    columns: list[tuple[str, str]]  # (name, role) in table order

    @property
    def features(self) -> list[str]:
        return [c for c, r in self.columns if r == "feature"]

    @property
    def other(self) -> list[str]:
        return [c for c, r in self.columns if r == "other"]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows, k = [], 0
        for i, (c, r) in enumerate(self.columns):
            fp = None
            if r == "feature":
                k += 1
                fp = k
            rows.append((c, i + 1, r, fp))
        return spark.createDataFrame(rows, "column_name string, position int, role string, feature_position int")


def column_roles(df: DataFrame, target: str = "label", key: str = "module_id") -> ColumnRoles:
    """Numeric non-target, non-key columns are features, in table order (names compared exactly)."""
    out = []
    for f in df.schema.fields:
        if f.name == target:
            role = "target"
        elif f.name == key:
            role = "key"
        elif isinstance(f.dataType, T.NumericType):
            role = "feature"
        else:
            role = "other"
        out.append((f.name, role))
    return ColumnRoles(out)
