"""Seeded, partition-independent pseudo-randomness.

Every random choice in the engine is a hash of ``(seed, purpose, key)``, so a
re-executed task (after a lost executor) reproduces exactly the same draws, and
results do not depend on partitioning or row order. MD5 is used because its
digest is identical in Spark and in SQL engines such as DuckDB, which lets the
split and the oversampler be checked against plain SQL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_hex(seed: int, purpose: str, key: Column) -> Column:
    """32-hex-digit MD5 of ``'<seed>:<purpose>:<key>'``; its string order is a uniform random order."""
    return F.md5(F.concat(F.lit(f"{seed}:{purpose}:"), key.cast("string")))


def hash_unit(seed: int, purpose: str, key: Column) -> Column:
    """Uniform draw in [0, 1) from the first 13 hex digits (52 bits) of the seeded MD5."""
    h = hash_hex(seed, purpose, key)
    return F.conv(F.substring(h, 1, 13), 16, 10).cast("double") / F.lit(float(1 << 52))


def hash_bucket(hex_col: Column, n_hex_digits: int) -> Column:
    """Integer prefix of a hash hex string: a uniform bucket in [0, 16**n_hex_digits)."""
    return F.conv(F.substring(hex_col, 1, n_hex_digits), 16, 10).cast("int")
