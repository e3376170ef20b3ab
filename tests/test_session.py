"""Where jobs put their data."""

from __future__ import annotations

import pytest

from tripflow.session import shared_dir


class FakeConf(dict):
    def get(self, key, default=None):
        return super().get(key, default)


class FakeSession:
    def __init__(self, **conf):
        self.conf = FakeConf({k.replace("_", "."): v for k, v in conf.items()})


def test_named_folder_is_used():
    assert shared_dir(FakeSession(spark_master="yarn", spark_checkpoint_dir="hdfs://x/shared/")) == "hdfs://x/shared"


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "local-cluster[3,2,1024]"])
def test_cluster_without_a_shared_folder_is_an_error(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(FakeSession(spark_master=master))
