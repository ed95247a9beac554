"""Run one job from the command line and show its first rows.

    python -m strata medallion.layer_report /data/raw
    python -m strata retail.customer_rfm_job /data/raw --rows 50

A job is ``<module>.<function>`` of a module under strata.plans,
strata.operators or strata.sources, taking (spark, base). Writing jobs put
their datasets below ``spark.checkpoint.dir``; pass ``--checkpoint-dir`` when
the cluster does not set it. The session is the one ``spark-submit`` configures;
``--master local[8]`` runs a job on one machine.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

PACKAGES = ("strata.plans", "strata.operators", "strata.sources")


def resolve(job: str):
    module, _, name = job.rpartition(".")
    for pkg in PACKAGES:
        try:
            mod = importlib.import_module(f"{pkg}.{module}")
        except ModuleNotFoundError:
            continue
        if hasattr(mod, name):
            return getattr(mod, name)
    raise SystemExit(f"no job {job!r} in {', '.join(PACKAGES)}")


def session(master: str | None) -> SparkSession:
    """The submitted session in UTC, with its own master unless one is given."""
    builder = SparkSession.builder.appName("strata").config("spark.sql.session.timeZone", "UTC")
    return (builder.master(master) if master else builder).getOrCreate()


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m strata", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function>, e.g. medallion.layer_report")
    parser.add_argument("base", help="folder holding the raw tables as <name>.parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    parser.add_argument("--checkpoint-dir", help="shared folder for written datasets, when the cluster sets none")
    parser.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[8]")
    args = parser.parse_args()
    spark = session(args.master)
    if args.checkpoint_dir:
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    resolve(args.job)(spark, args.base).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
