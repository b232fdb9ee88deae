import pytest

from tidepool.session import checkpoint_root, scratch_path


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, directory=None):
        self.master = master
        self.directory = directory

    def getCheckpointDir(self):
        return self.directory

    def setCheckpointDir(self, directory):
        self.directory = directory


class _Session:
    """Stands in for a session: only the pieces the folder lookup touches."""

    def __init__(self, conf, context=None):
        self.conf = _Conf(conf)
        self._context = context

    @property
    def sparkContext(self):
        if self._context is None:
            raise RuntimeError("no context in a remote session")
        return self._context


# The master URLs and folder names below are made up for these tests.


def test_uses_the_configured_folder():
    context = _Context("spark://cluster:7077")
    session = _Session({"spark.checkpoint.dir": "hdfs:///shared/ck/"}, context)
    assert checkpoint_root(session) == "hdfs:///shared/ck"
    assert context.directory == "hdfs:///shared/ck/"
    assert scratch_path(session, "job").startswith("hdfs:///shared/ck/tidepool/job/")


def test_remote_session_reads_the_conf_only():
    session = _Session({"spark.checkpoint.dir": "s3://bucket/ck"})
    assert checkpoint_root(session) == "s3://bucket/ck"


def test_cluster_without_a_folder_is_refused():
    with pytest.raises(RuntimeError):
        checkpoint_root(_Session({}, _Context("yarn")))


def test_local_session_without_a_folder_gets_one():
    context = _Context("local[2]")
    root = checkpoint_root(_Session({}, context))
    assert root and context.directory == root
