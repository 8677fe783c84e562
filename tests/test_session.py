"""Session helpers and import safety."""

import os
import pkgutil
import subprocess
import sys

import feedforge
from feedforge.session import CLUSTER_CONF, cluster_settings, new_work_dir


def test_cluster_settings_scale_shuffle_partitions():
    conf = cluster_settings(100 * 2**40)
    assert int(conf["spark.sql.shuffle.partitions"]) == 100 * 2**40 // (256 << 20)
    assert conf["spark.sql.streaming.stateStore.providerClass"] == CLUSTER_CONF["spark.sql.streaming.stateStore.providerClass"]
    assert int(cluster_settings(1)["spark.sql.shuffle.partitions"]) == 200


def test_work_dirs_are_fresh_and_below_the_checkpoint_root(spark):
    a, b = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert a != b
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert a.startswith(root.rstrip("/"))


def test_every_module_imports_without_a_session():
    names = [m.name for m in pkgutil.walk_packages(feedforge.__path__, "feedforge.")]
    code = "import importlib\n" + "".join(f"importlib.import_module({n!r})\n" for n in names)
    root = os.path.dirname(os.path.dirname(os.path.abspath(feedforge.__file__)))
    done = subprocess.run([sys.executable, "-c", code], cwd=root, capture_output=True, text=True, timeout=120)
    assert done.returncode == 0, done.stderr[-2000:]
