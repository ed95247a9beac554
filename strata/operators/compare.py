"""Bag comparison of DataFrames in one distributed pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bag_difference(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows whose multiplicity differs between ``a`` and ``b`` (NULL equal to NULL), with the difference.

    Both sides are tagged +1 and -1 and summed per distinct row; the partial
    aggregate collapses repeated rows before the shuffle.
    """
    cols = a.columns
    tagged = a.select(*cols, F.lit(1).alias("_d")).unionByName(b.select(*cols, F.lit(-1).alias("_d")))
    return tagged.groupBy(*cols).agg(F.sum("_d").alias("_d")).filter(F.col("_d") != 0)


def same_bag(a: DataFrame, b: DataFrame) -> bool:
    """True when ``a`` and ``b`` hold exactly the same rows with the same multiplicities."""
    if [f.name for f in a.schema.fields] != [f.name for f in b.schema.fields]:
        return False
    return bag_difference(a, b).isEmpty()


def bag_sums(tagged: DataFrame, tag: str) -> DataFrame:
    """For each value of ``tag`` the number of its rows and sums of two 64-bit hashes of each row; only these sums are shuffled."""
    # A hash passes over NULLs, so which columns are NULL is hashed as well.
    row = [column for name in tagged.columns if name != tag for column in (F.col(name).isNull(), F.col(name))]
    hashed = tagged.select(tag, *[F.xxhash64(F.lit(seed), *row).alias(f"_hash_{seed}") for seed in (1, 2)])
    # Hashes are added up in pieces of at most 22 bits, whose sums stay within a long for any table.
    pieces = [F.shiftrightunsigned(f"_hash_{seed}", bits).bitwiseAND(F.lit(0x3FFFFF)) for seed in (1, 2) for bits in (0, 22, 44)]
    return hashed.groupBy(tag).agg(F.count("*"), *map(F.sum, pieces))


def same_bags(a: DataFrame, copies: list[DataFrame]) -> list[bool]:
    """For each of ``copies`` whether it holds exactly the rows of ``a``; every table is read once and no row is shuffled.

    Tables are compared by ``bag_sums``, so different ones pass as the same with a chance of
    about 1 in 2^128. ``same_bag`` compares the rows themselves.
    """
    cols, names = a.columns, [f.name for f in a.schema.fields]
    alike = [i for i, copy in enumerate(copies) if [f.name for f in copy.schema.fields] == names]
    if not alike:
        return [False] * len(copies)
    tagged = a.select(*cols, F.lit(-1).alias("_from"))
    for i in alike:
        tagged = tagged.unionByName(copies[i].select(*cols, F.lit(i).alias("_from")))
    found = {r[0]: tuple(r[1:]) for r in bag_sums(tagged, "_from").collect()}
    return [i in alike and found.get(i) == found.get(-1) for i in range(len(copies))]
