"""Session helpers and parameter checks that need no data."""

from __future__ import annotations

import pytest

from lodestar import session
from lodestar.plans import people


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" else default


class _Context:
    def __init__(self, folder):
        self.folder = folder

    def getCheckpointDir(self):
        return self.folder


class _Session:
    def __init__(self, conf_value, context_folder):
        self.conf = _Conf(conf_value)
        self.sparkContext = _Context(context_folder)


def test_checkpoint_root_prefers_the_setting_then_the_context():
    assert session.checkpoint_root(_Session("hdfs://nn/ckpt/", None)) == "hdfs://nn/ckpt"
    assert session.checkpoint_root(_Session(None, "file:/shared/ckpt")) == "file:/shared/ckpt"


def test_missing_checkpoint_folder_is_an_error():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.checkpoint_root(_Session(None, None))


def test_work_dirs_are_new_each_time():
    s = _Session("/shared/ckpt", None)
    a, b = session.work_dir(s, "job"), session.work_dir(s, "job")
    assert a != b and a.startswith("/shared/ckpt/lodestar/job-")


def test_view_name_must_be_a_plain_identifier(spark):
    df = spark.createDataFrame([(1, "Ann", 15, 3)], "id bigint, name string, age bigint, num_friends bigint")
    with pytest.raises(ValueError):
        people.people_in_age_range(df, view_name="people; DROP TABLE x")
    assert people.people_in_age_range(df, 10, 20, view_name="young_people").count() == 1
