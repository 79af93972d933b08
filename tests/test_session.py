"""Where jobs keep their results when the session names no folder."""

from types import SimpleNamespace

import pytest

from comanda.session import scratch_dir


class Context:
    """As much of a Spark context as the folder is found with."""

    def __init__(self, master):
        self.master, self.folder = master, None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


def session(master):
    return SimpleNamespace(conf=SimpleNamespace(get=lambda key, default: default), sparkContext=Context(master))


def test_a_local_run_gets_one_folder_for_all_jobs():
    spark = session("local[2]")
    first, second = scratch_dir(spark, "a"), scratch_dir(spark, "b")
    assert first != second and first.startswith(spark.sparkContext.folder) and second.startswith(spark.sparkContext.folder)


def test_a_cluster_needs_a_shared_folder():
    with pytest.raises(RuntimeError, match="shared"):
        scratch_dir(session("spark://host:7077"), "a")
