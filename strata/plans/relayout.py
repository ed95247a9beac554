"""Publish every dataset of a lakehouse in the format and codec that suits it best, found by trial."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from strata.operators.compare import same_bags
from strata.plans import medallion
from strata.plans.datasets import keep_report, publish
from strata.plans.evaluate import BENCHMARK_LAYOUTS, full_read_seconds, write_layout
from strata.session import scratch_root
from strata.sources.storage import Layout, guard_target, read_dataset
from strata.sources.tables import read_table

TRIALS_DDL = "format string, codec string, rows bigint, size_bytes bigint, write_s double, read_s double, chosen boolean"
#: A layout may take this many times the fastest layout's time to read.
SLACK = 1.1


def same_columns(a: DataFrame, b: DataFrame) -> bool:
    return a.dtypes == b.dtypes


def choose(trials: list[tuple]) -> int:
    """Which of ``trials`` (format, codec, rows, bytes, write seconds, read seconds) is smallest among those read nearly as fast as the fastest."""
    fastest = min(t[5] for t in trials)
    return min((t[3], t[0], t[1], n) for n, t in enumerate(trials) if t[5] <= SLACK * fastest)[3]


def try_layouts(dataset: DataFrame, root: str) -> list[tuple]:
    """Write ``dataset`` below ``root`` in six layouts, compare each with it, and mark the one to publish (last field)."""
    spark = dataset.sparkSession
    # Kept for the six writes, so that their times don't include decoding the present layout.
    rows = dataset.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows.count()
        trials, copies = [], []
        for fmt, codec in BENCHMARK_LAYOUTS:
            path = f"{root}/{fmt}_{codec}"
            write_s, _, size, count = write_layout(rows, path, Layout.of(fmt, codec))
            trials.append((fmt, codec, count, size, write_s, full_read_seconds(spark, path, fmt)))
            copies.append(read_dataset(spark, path, fmt))
        for trial, copy, same in zip(trials, copies, same_bags(rows, copies)):
            if not (same and same_columns(rows, copy)):
                raise RuntimeError(f"{root}: rows changed when written as {trial[0]} with {trial[1]}")
    finally:
        rows.unpersist()
    best = choose(trials)
    return [(*trial, n == best) for n, trial in enumerate(trials)]


def relayout(run: medallion.MedallionRun, spark: SparkSession, target: str, scratch: str) -> list[tuple]:
    """Publish the datasets of ``run`` below ``target``, each in its best layout; returns all trials with layer and dataset.

    The lakehouse of ``run`` stays as it is. Trial copies are written below ``scratch``.
    """
    guard_target(target, [run.root])
    out = []
    for stat in run.stats:
        source = read_dataset(spark, stat.path, stat.format)
        trials = try_layouts(source, f"{scratch}/{stat.layer}/{stat.dataset}")
        fmt, codec = next(t[:2] for t in trials if t[-1])
        published = publish(spark, source, f"{target}/{stat.layer}/{stat.dataset}", fmt, codec, [stat.path], scratch)
        if not (same_columns(source, published) and same_bags(source, [published])[0]):
            raise RuntimeError(f"{target}/{stat.layer}/{stat.dataset} differs from {stat.path}")
        out += [(stat.layer, stat.dataset, *t) for t in trials]
    return out


def relayout_lakehouse_job(spark: SparkSession, base: str) -> DataFrame:
    """Build the lakehouse, then publish it a second time with the best layout for every dataset; returns the trials."""
    root = scratch_root(spark, "relayout_lakehouse")
    run = medallion.run_medallion(spark, read_table(spark, base, "raw_sales"), read_table(spark, base, "shops"), f"{root}/lake")
    trials = relayout(run, spark, f"{root}/published", f"{root}/trials")
    return keep_report(spark, trials, f"layer string, dataset string, {TRIALS_DDL}", f"{root}/_report")
