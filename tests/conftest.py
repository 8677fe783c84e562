import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))
sys.path.insert(0, os.path.dirname(os.path.dirname(__file__)))


@pytest.fixture(scope="session")
def spark():
    from feedforge.session import local_session

    session = local_session(cores=8, shuffle_partitions=8, app="feedforge-tests")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture()
def work(spark):
    from feedforge.session import new_work_dir

    folder = new_work_dir(spark, "test")
    return folder[len("file:"):] if folder.startswith("file:") else folder
