"""Data-file listings, footprints and footer codec audits of path datasets.

Listings use Spark's ``binaryFile`` source with only ``path`` and ``length``
selected, so no file content is read. Spark's file index already skips hidden
names (starting with '_' or '.'), which removes commit markers and checksum
files; files with no rows are still listed.

The codec audit opens every footer on the executors (one task per group of
files), never on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DATA_SUFFIXES = (".parquet", ".orc")


def list_files(spark: SparkSession, root: str, suffixes: tuple[str, ...] | None = DATA_SUFFIXES) -> DataFrame:
    """One row per visible file below ``root``: file_path, file_size_in_bytes.

    ``suffixes`` keeps only names ending in one of them (case-sensitive); None keeps all.
    """
    listed = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select(F.col("path").alias("file_path"), F.col("length").alias("file_size_in_bytes"))
    )
    if suffixes:
        cond = None
        for s in suffixes:
            c = F.col("file_path").endswith(s)
            cond = c if cond is None else (cond | c)
        listed = listed.filter(cond)
    return listed


def few_tasks(listing: DataFrame) -> DataFrame:
    """A listing in at most eight tasks; Spark plans a task for every ordinary-sized file, though none is opened."""
    return listing.coalesce(8)


def footprint(spark: SparkSession, root: str, suffixes: tuple[str, ...] | None = DATA_SUFFIXES) -> DataFrame:
    """One row: files (data files) and bytes (their total size) below ``root``."""
    return few_tasks(list_files(spark, root, suffixes)).agg(
        F.count("*").alias("files"), F.coalesce(F.sum("file_size_in_bytes"), F.lit(0)).cast("bigint").alias("bytes")
    )


def footprint_values(spark: SparkSession, root: str) -> tuple[int, int]:
    """(files, bytes) of the data files below ``root``, as Python numbers."""
    row = footprint(spark, root).first()
    return int(row["files"]), int(row["bytes"])


AUDIT_SCHEMA = "file_path string, format string, codec string, chunks bigint"
_FOOTER_SCHEMA = AUDIT_SCHEMA + ", file_size_in_bytes bigint, num_rows bigint, first_of_file boolean"


def _object_store_options(spark: SparkSession) -> dict:
    """The session's S3A settings (endpoint, keys, path style) in PyArrow's terms."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    endpoint = conf.get("fs.s3a.endpoint")
    options = {"access_key": conf.get("fs.s3a.access.key"), "secret_key": conf.get("fs.s3a.secret.key"),
               "session_token": conf.get("fs.s3a.session.token"), "region": conf.get("fs.s3a.endpoint.region")}
    if endpoint:
        scheme, _, host = endpoint.rpartition("://")
        options["endpoint_override"] = host
        options["scheme"] = scheme or ("https" if conf.getBoolean("fs.s3a.connection.ssl.enabled", True) else "http")
        options["force_virtual_addressing"] = not conf.getBoolean("fs.s3a.path.style.access", False)
    return {name: value for name, value in options.items() if value is not None}


def _footer_rows(files: DataFrame) -> DataFrame:
    """Footer codecs per file, with the file's size and row count; files without chunks give a NULL codec."""
    store = _object_store_options(files.sparkSession)

    def read_footers(batches):
        import pandas as pd
        import pyarrow.fs as pafs
        import pyarrow.orc as paorc
        import pyarrow.parquet as papq

        def open_input(uri: str):
            if uri.startswith("file:"):
                local = uri[len("file:"):]
                while local.startswith("//"):
                    local = local[1:]
                return pafs.LocalFileSystem().open_input_file(local)
            if uri.startswith(("s3a://", "s3://")):
                return pafs.S3FileSystem(**store).open_input_file(uri.split("://", 1)[1])
            fs, inner = pafs.FileSystem.from_uri(uri)
            return fs.open_input_file(inner)

        def label(name: str) -> str:
            n = name.lower()
            return {"uncompressed": "none", "lz4_raw": "lz4"}.get(n, n)

        for pdf in batches:
            out = []
            for uri, size in zip(pdf["file_path"], pdf["file_size_in_bytes"]):
                with open_input(uri) as fh:
                    if uri.endswith(".orc"):
                        orc = paorc.ORCFile(fh)
                        found = {label(orc.compression): max(orc.nstripes, 1) * len(orc.schema)}
                        fmt, rows = "orc", orc.nrows
                    else:
                        meta = papq.ParquetFile(fh).metadata
                        found, rows = {}, meta.num_rows
                        for g in range(meta.num_row_groups):
                            rg = meta.row_group(g)
                            for c in range(rg.num_columns):
                                k = label(rg.column(c).compression)
                                found[k] = found.get(k, 0) + 1
                        fmt = "parquet"
                if not found:
                    out.append((uri, fmt, None, 0, int(size), int(rows), True))
                for i, (k, v) in enumerate(found.items()):
                    out.append((uri, fmt, k, int(v), int(size), int(rows), i == 0))
            yield pd.DataFrame(out, columns=["file_path", "format", "codec", "chunks", "file_size_in_bytes",
                                             "num_rows", "first_of_file"])

    return files.select("file_path", "file_size_in_bytes").mapInPandas(read_footers, _FOOTER_SCHEMA)


def footer_codecs(files: DataFrame) -> DataFrame:
    """Codec of every column chunk (Parquet) or stripe stream group (ORC) from the footers.

    ``files`` has ``file_path`` and ``file_size_in_bytes`` columns (as from
    ``list_files``). One output row per file and codec found: file_path,
    format, codec (lower case; Parquet's uncompressed is 'none', LZ4_RAW is
    'lz4'), chunks (Parquet column chunks, or ORC stripes times columns,
    carrying that codec). A Parquet file without row groups records no codec
    and gives no row. Only footers are read, on the executors.
    """
    return _footer_rows(files).filter(F.col("codec").isNotNull()).select("file_path", "format", "codec", "chunks")


def dataset_summary(spark: SparkSession, root: str) -> tuple[int, int, int, str | None]:
    """(data files, total bytes, rows, codec) below ``root``, from one pass over the listing and footers.

    Rows are the counts recorded in the footers of the written files. codec is
    the one every file records, 'mixed' when several appear, None without
    files. The per-codec aggregate has one row per codec, so only those few
    rows reach the driver.
    """
    first = F.col("first_of_file")
    rows = (_footer_rows(list_files(spark, root)).groupBy("codec")
            .agg(F.sum(first.cast("long")).alias("files"),
                 F.sum(F.when(first, F.col("file_size_in_bytes")).otherwise(0)).alias("bytes"),
                 F.sum(F.when(first, F.col("num_rows")).otherwise(0)).alias("rows"))
            .collect())
    files = sum(int(r["files"] or 0) for r in rows)
    size = sum(int(r["bytes"] or 0) for r in rows)
    count = sum(int(r["rows"] or 0) for r in rows)
    codecs = [r["codec"] for r in rows if r["codec"] is not None]
    codec = None if not codecs else (codecs[0] if len(codecs) == 1 else "mixed")
    return files, size, count, codec


def data_file_summary(spark: SparkSession, root: str) -> tuple[int, int, str | None]:
    """(data files, total bytes, codec) below ``root``; see ``dataset_summary``."""
    files, size, _, codec = dataset_summary(spark, root)
    return files, size, codec


def codec_audit(spark: SparkSession, roots: list[str]) -> DataFrame:
    """Footer codecs of every data file below each folder in ``roots``."""
    listed = None
    for root in roots:
        part = list_files(spark, root)
        listed = part if listed is None else listed.unionByName(part)
    return footer_codecs(listed)


def single_codec(spark: SparkSession, root: str) -> str | None:
    """The codec every data file below ``root`` records, 'mixed' if several, None if no files."""
    return data_file_summary(spark, root)[2]
