import pytest

from quotelake.sources.workspace import NoSharedFolder, new_run_folder, shared_root


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" else default


class _Context:
    def getCheckpointDir(self):
        return None


class _Session:
    """Stands in for a session whose settings are given here."""

    def __init__(self, value):
        self.conf = _Conf(value)
        self.sparkContext = _Context()


def test_jobs_need_a_shared_folder():
    with pytest.raises(NoSharedFolder):
        shared_root(_Session(None))


def test_run_folders_are_fresh_and_under_the_shared_folder():
    session = _Session("hdfs://cluster/checkpoints/")
    a, b = new_run_folder(session, "load"), new_run_folder(session, "load")
    assert a != b and a.startswith("hdfs://cluster/checkpoints/quotelake/load-")
