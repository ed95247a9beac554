"""The lakehouse published in the best layout per dataset."""

import os
from strata.plans import relayout
from strata.sources import files


def test_choice_weighs_size_only_among_fast_layouts():
    def trial(fmt, codec, size, read_s):
        return fmt, codec, 1, size, 1.0, read_s

    assert relayout.choose([trial("parquet", "gzip", 10, 1.2), trial("parquet", "zstd", 20, 1.1), trial("parquet", "snappy", 30, 1.0)]) == 1
    assert relayout.choose([trial("parquet", "zstd", 20, 1.0), trial("orc", "zstd", 20, 1.0), trial("orc", "snappy", 20, 1.0)]) == 2
