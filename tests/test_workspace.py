"""Where jobs keep their files when a session names no checkpoint folder."""

from strata.plans.workspace import fresh_dir, work_root


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):  # core settings cannot be changed on a running session
        raise AssertionError(f"tried to set {key}")


class _Context:
    def __init__(self):
        self.dir = None

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, path):
        self.dir = path


class _Session:
    # a stand-in for a session without spark.checkpoint.dir
    def __init__(self):
        self.conf = _Conf({"spark.sql.warehouse.dir": "file:/shared/warehouse"})
        self.sparkContext = _Context()


def test_fallback_goes_under_the_warehouse_without_touching_core_settings():
    s = _Session()
    assert work_root(s) == "file:/shared/warehouse/_strata_work"
    assert s.sparkContext.dir == "file:/shared/warehouse/_strata_work"
    a, b = fresh_dir(s, "run"), fresh_dir(s, "run")
    assert a != b and a.startswith("file:/shared/warehouse/_strata_work/run-")


def test_named_checkpoint_folder_is_used():
    s = _Session()
    s.conf.values["spark.checkpoint.dir"] = "hdfs://nn/checkpoints/"
    assert work_root(s) == "hdfs://nn/checkpoints"
