"""Seeded randomness that does not depend on partitioning.

``rand(seed)`` in Spark depends on how rows fall into partitions, so a rerun
on another cluster layout gives other values. Here every draw is a pure
function of a stream number and the row id: the first 8 hex digits of
``md5('<stream>:<id>')`` read as an integer and divided by 2^32, a value in
[0, 1). The same formula can be evaluated in any SQL engine.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform(stream: int | str, row_id: Column | str) -> Column:
    """Seeded value in [0, 1) for draw ``stream`` of row ``row_id``."""
    rid = F.col(row_id) if isinstance(row_id, str) else row_id
    digest = F.md5(F.concat(F.lit(f"{stream}:"), rid.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def cents(x: Column) -> Column:
    """floor(100x + 0.5) / 100: a generated double rounded to 2 places."""
    return F.floor(x * 100 + 0.5) / 100


def mills(x: Column) -> Column:
    """floor(1000x + 0.5) / 1000: a generated double rounded to 3 places."""
    return F.floor(x * 1000 + 0.5) / 1000


def lognormal(u_a: Column, u_b: Column, mu: float, sigma: float) -> Column:
    """exp(mu + sigma * z), with z standard normal by Box-Muller from two uniforms."""
    z = F.sqrt(-2 * F.log(1 - u_a)) * F.cos(2 * math.pi * u_b)
    return F.exp(mu + sigma * z)


def pick(labels: list[str], index: Column) -> Column:
    """labels[index], with index counted from 0."""
    return F.element_at(F.array(*[F.lit(x) for x in labels]), index.cast("int") + 1)
