"""Tests for compression and cleanup of staging tables."""

from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import functions as F
from pyspark.sql.functions import md5

from feiralake.llm.runtime import staging


def test_staged_hashes_are_compressed_and_deleted_on_exit(spark):
    with staging(spark) as stage:
        staged = stage(
            spark.range(0, 50_000, 1, 1).select(md5(F.bin("id")).alias("digest"))
        )
        files = [Path(urlparse(uri).path) for uri in staged.inputFiles()]
        assert 0 < sum(file.stat().st_size for file in files) < 22 * staged.count()
    assert not any(file.exists() for file in files)
