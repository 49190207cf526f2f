import pytest
from pyspark.sql import DataFrameWriter

from feedfold.session import COMPILED_BYTES, METHOD_LIMIT, run_dir, shared_dir, wide_rows
from feedfold.sources.files import write_csv


def test_run_dirs_are_fresh_folders_under_the_shared_folder(spark):
    base = shared_dir(spark)
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(base + "/job-") and b.startswith(base + "/job-")


class _Unset:
    """A stand-in session whose configuration names no shared folder."""

    class conf:
        @staticmethod
        def get(key, default=None):
            return default

    class sparkContext:
        @staticmethod
        def getCheckpointDir():
            return None


def test_shared_dir_is_required():
    with pytest.raises(RuntimeError):
        shared_dir(_Unset())


def test_wide_tables_are_written_in_short_methods(spark, tmp_path, monkeypatch):
    limits = []
    write = DataFrameWriter.csv
    monkeypatch.setattr(DataFrameWriter, "csv", lambda self, path: (limits.append(spark.conf.get(METHOD_LIMIT)), write(self, path)))
    before = spark.conf.get(METHOD_LIMIT)
    write_csv(spark.range(3), f"{tmp_path}/t")
    assert limits == [str(COMPILED_BYTES)] and spark.conf.get(METHOD_LIMIT) == before


def test_wide_rows_give_the_setting_back(spark):
    spark.conf.set(METHOD_LIMIT, "20000")
    try:
        with pytest.raises(ValueError), wide_rows(spark):
            raise ValueError
        assert spark.conf.get(METHOD_LIMIT) == "20000"
    finally:
        spark.conf.unset(METHOD_LIMIT)
