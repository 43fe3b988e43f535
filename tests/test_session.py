from types import SimpleNamespace

import pytest

from quotelake.session import checkpoint_dir


def cluster(**conf):
    """Stands in for the session of a cluster without a checkpoint folder."""
    known = {}
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: known.get("dir"), setCheckpointDir=lambda p: known.update(dir=p))
    get = lambda key, default=None: conf.get(key.replace(".", "_"), default)
    return SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=get))


def test_clusters_need_a_shared_checkpoint_folder():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_dir(cluster(spark_sql_warehouse_dir="file:/opt/warehouse"))
    assert checkpoint_dir(cluster(spark_sql_warehouse_dir="hdfs://store/warehouse")) == "hdfs://store/warehouse/_quotelake_checkpoints"
    assert checkpoint_dir(cluster(spark_checkpoint_dir="file:/mnt/shared")) == "file:/mnt/shared"
