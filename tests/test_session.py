"""Intermediate tables of a job go when it ends, and only those."""

import os

from wardflow.session import cut, temporary_cuts


def folder_of(df):
    return os.path.dirname(df.inputFiles()[0].removeprefix("file://"))


def test_temporary_cuts_are_removed(spark):
    kept = cut(spark.range(3))
    with temporary_cuts(spark):
        gone = folder_of(cut(spark.range(5)))
        assert os.path.isdir(gone)
    assert not os.path.exists(gone)
    assert os.path.isdir(folder_of(kept)) and kept.count() == 3
