"""Dataset readers and writers with a chosen format, codec and level.

Codec names are normalized per format before anything is written:

- Parquet: none (also 'uncompressed'), snappy, lz4, zstd, gzip, brotli. 'lz4'
  is written as Parquet's LZ4_RAW codec, the one other readers recognize in the
  footer (the Hadoop-framed variant shows up as UNKNOWN elsewhere).
- ORC: none (also 'uncompressed'), snappy, lz4, zstd, zlib; 'gzip' means zlib.

A codec whose library is missing on the cluster (brotli, typically) is found
by a one-row trial write and reported as unsupported; it is never replaced by
another codec.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FORMATS = ("parquet", "orc")

PARQUET_CODECS = ("none", "snappy", "lz4", "zstd", "gzip", "brotli")
ORC_CODECS = ("none", "snappy", "lz4", "zstd", "zlib")

# Spelling of each codec as the writer's 'compression' option takes it.
_WRITER_NAME = {
    "parquet": {"none": "none", "snappy": "snappy", "lz4": "lz4_raw", "zstd": "zstd", "gzip": "gzip", "brotli": "brotli"},
    "orc": {"none": "none", "snappy": "snappy", "lz4": "lz4", "zstd": "zstd", "zlib": "zlib"},
}

# Writer options that set a codec level, and the levels each accepts.
_LEVEL_OPTION = {
    ("parquet", "zstd"): ("parquet.compression.codec.zstd.level", range(1, 23)),
    ("parquet", "gzip"): ("zlib.compress.level", range(0, 10)),
    ("orc", "zstd"): ("orc.compression.zstd.level", range(1, 23)),
}

# Hadoop's zlib level names, by level.
_ZLIB_LEVEL_NAMES = [
    "NO_COMPRESSION", "BEST_SPEED", "TWO", "THREE", "FOUR", "FIVE", "SIX", "SEVEN", "EIGHT", "BEST_COMPRESSION",
]


class UnsupportedCodec(ValueError):
    """The format has no such codec, or the cluster lacks its library."""


class UnsupportedLevel(ValueError):
    """The writer takes no level for this format and codec."""


def normalize_format(fmt: str) -> str:
    f = fmt.strip().lower()
    if f not in FORMATS:
        raise UnsupportedCodec(f"unknown format {fmt!r}; expected one of {FORMATS}")
    return f


def normalize_codec(fmt: str, codec: str | None) -> str:
    """The canonical codec label for ``fmt``: 'uncompressed' is 'none', 'lz4_raw' is 'lz4', ORC 'gzip' is 'zlib'."""
    f = normalize_format(fmt)
    c = (codec or "none").strip().lower().replace(" ", "")
    c = {"uncompressed": "none", "lz4_raw": "lz4", "lz4raw": "lz4"}.get(c, c)
    if f == "orc" and c == "gzip":
        c = "zlib"
    if f == "parquet" and c == "zlib":
        c = "gzip"
    if c not in _WRITER_NAME[f]:
        raise UnsupportedCodec(f"{f} has no codec {codec!r}")
    return c


def writer_codec(fmt: str, codec: str) -> str:
    """The name the writer's 'compression' option takes for a canonical codec."""
    f = normalize_format(fmt)
    return _WRITER_NAME[f][normalize_codec(f, codec)]


def level_options(fmt: str, codec: str, level: int | None) -> dict[str, str]:
    """Writer options for a codec level; raises UnsupportedLevel rather than ignore one."""
    if level is None:
        return {}
    f, c = normalize_format(fmt), normalize_codec(fmt, codec)
    if (f, c) not in _LEVEL_OPTION:
        raise UnsupportedLevel(f"the {f} writer takes no level for codec {c}")
    key, allowed = _LEVEL_OPTION[(f, c)]
    if level not in allowed:
        raise UnsupportedLevel(f"level {level} is out of range for {f} {c}")
    value = _ZLIB_LEVEL_NAMES[level] if key == "zlib.compress.level" else str(level)
    return {key: value}


@dataclass(frozen=True)
class Layout:
    """A storage layout: format, canonical codec and optional level."""

    format: str
    codec: str
    level: int | None = None

    @staticmethod
    def of(fmt: str, codec: str, level: int | None = None) -> "Layout":
        return Layout(normalize_format(fmt), normalize_codec(fmt, codec), level)

    @property
    def label(self) -> str:
        return f"{self.format}_{self.codec}" + ("" if self.level is None else f"_l{self.level}")


def same_or_inside(path: str, other: str) -> bool:
    a, b = path.rstrip("/") + "/", other.rstrip("/") + "/"
    return a.startswith(b) or b.startswith(a)


def input_roots(df: DataFrame) -> list[str]:
    """The root folders of all files that ``df`` reads, from its analyzed plan."""
    leaves, roots = df._jdf.queryExecution().analyzed().collectLeaves(), []
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        if leaf.getClass().getSimpleName() == "LogicalRelation" and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation":
            paths = leaf.relation().location().rootPaths()
            roots += [paths.apply(k).toString() for k in range(paths.size())]
    return roots


def plain_file_path(column: str = "_metadata.file_path") -> Column:
    """A scanned file's path without URL escapes, as file listings spell it."""
    return F.url_decode(F.replace(F.col(column), F.lit("+"), F.lit("%2B")))


def guard_target(target: str, sources: tuple[str, ...] | list[str] = ()) -> None:
    """Refuse a target folder that is, holds or lies inside one of the input paths."""
    for src in sources:
        if src and same_or_inside(_strip_scheme(target), _strip_scheme(src)):
            raise ValueError(f"target {target!r} overlaps input {src!r}")


def _strip_scheme(p: str) -> str:
    """Local paths compare without their 'file:' scheme and with one leading slash."""
    return re.sub(r"^file:/*", "/", p) if p.startswith("file:") else p


def write_dataset(
    df: DataFrame,
    path: str,
    fmt: str,
    codec: str,
    level: int | None = None,
    mode: str = "overwrite",
    sources: tuple[str, ...] | list[str] = (),
    files: int | None = None,
    partition_by: tuple[str, ...] = (),
) -> None:
    """Write ``df`` to ``path`` as ``fmt`` with ``codec``; overwrite replaces earlier contents.

    A ``path`` that overlaps a folder ``df`` reads, or one of ``sources``, is
    refused before anything is touched. Errors from the writer surface as they are. ``files`` optionally fixes the
    number of output files (without it each task writes its own file). ``partition_by``
    gives each value of these columns its own folder.
    """
    layout = Layout.of(fmt, codec, level)
    guard_target(path, [*sources, *input_roots(df)])
    opts = {"compression": writer_codec(layout.format, layout.codec), **level_options(layout.format, layout.codec, level)}
    out = df if files is None else df.repartition(files)
    out.write.mode(mode).format(layout.format).options(**opts).partitionBy(*partition_by).save(path)


def near_values(wanted: DataFrame, column: str, block: int = 1_000_000, stretches: int = 100) -> Column:
    """A filter on ``column`` that passes every value of the only column of ``wanted``, and more values only near them.

    It is made of plain ranges, so a scan can skip files and row groups by their least and
    greatest value. Use it before a join on ids that are given in order of time. Values are taken in
    blocks of ``block``; the ``stretches`` - 1 widest gaps between blocks are left out.
    """
    blocks = [r[0] for r in wanted.select(F.floor(F.col(wanted.columns[0]) / block).alias("b")).distinct().orderBy(F.col("b").asc_nulls_first()).collect()]
    near = F.col(column).isNull() if None in blocks else F.lit(False)
    blocks = [b for b in blocks if b is not None]
    gaps = sorted((after - before, n) for n, (before, after) in enumerate(zip(blocks, blocks[1:]), 1) if after > before + 1)
    cuts = [0, *sorted(n for _, n in gaps[len(gaps) - min(len(gaps), stretches - 1):]), len(blocks)]
    for begin, end in zip(cuts, cuts[1:]):
        if begin < end:
            near |= F.col(column).between(blocks[begin] * block, (blocks[end - 1] + 1) * block - 1)
    return near


def read_dataset(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    return spark.read.format(normalize_format(fmt)).load(path)


# What the error of a writer without the codec's library says.
_MISSING_LIBRARY = re.compile(r"Class \S*Codec was not found|ClassNotFoundException|NoClassDefFoundError|UnsatisfiedLinkError|native \w+ library not available")

_SUPPORT_CACHE: dict[tuple[str, str, str], bool] = {}


def codec_available(spark: SparkSession, fmt: str, codec: str, scratch: str) -> bool:
    """Whether the cluster can write ``fmt`` with ``codec``, by a one-row trial write under ``scratch``.

    Only a missing codec library means no; any other error of the trial is raised
    and says nothing about the codec.
    """
    f = normalize_format(fmt)
    try:
        c = normalize_codec(f, codec)
    except UnsupportedCodec:
        return False
    key = (spark.sparkContext.applicationId, f, c)
    if key not in _SUPPORT_CACHE:
        probe = f"{scratch.rstrip('/')}/_codec_probe/{f}_{c}_{uuid.uuid4().hex[:8]}"
        try:
            spark.range(1).write.mode("overwrite").format(f).option("compression", writer_codec(f, c)).save(probe)
            _SUPPORT_CACHE[key] = True
        except Exception as error:
            if not _MISSING_LIBRARY.search(str(error)):
                raise
            _SUPPORT_CACHE[key] = False
    return _SUPPORT_CACHE[key]


def require_codec(spark: SparkSession, fmt: str, codec: str, scratch: str) -> Layout:
    """Validate a layout before a job starts; raises UnsupportedCodec when it cannot be written."""
    layout = Layout.of(fmt, codec)
    if not codec_available(spark, layout.format, layout.codec, scratch):
        raise UnsupportedCodec(f"{layout.format} codec {layout.codec} cannot be written on this cluster")
    return layout


def sql_over(spark: SparkSession, text: str, **views: DataFrame) -> DataFrame:
    """Run Spark SQL ``text`` over DataFrames registered as temporary views under the given names.

    Typical use is SQL over path datasets:
    ``sql_over(spark, "SELECT ... FROM t GROUP BY ...", t=read_dataset(spark, path, "orc"))``.
    The views are session-scoped and replaced on every call with the same names.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text)
