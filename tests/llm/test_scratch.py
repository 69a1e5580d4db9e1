"""Tests for the storage location and cleanup of intermediate tables."""

import pytest
from pyspark.sql import functions as F

from kelvinlake.llm.scratch import Scratch, materialize_result
from kelvinlake.session import SHARED_FOLDER_CONF
from tests.support import to_local_path


def test_scratch_dir_removes_tables_and_restores_conf_on_failure(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(Exception, match="disk full"), Scratch(spark) as scratch:
        result = materialize_result(scratch.table(spark.range(5)))
        assert (
            to_local_path(scratch.folder)
            in to_local_path(spark.conf.get(SHARED_FOLDER_CONF)).iterdir()
        )
        scratch.table(
            result.select(F.raise_error("disk full").cast("long").alias("id"))
        )
    assert not to_local_path(scratch.folder).exists()
    assert (result.count(), spark.conf.getAll) == (5, original_conf)
