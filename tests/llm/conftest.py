import os
from pathlib import Path

import pytest

from lotbook.llm.joins import BROADCAST_CONFIG_KEY


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture
def without_broadcasts(spark, set_conf):
    """Disable broadcast joins to exercise the shuffle joins used for large corpora."""
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    spark.conf.set(BROADCAST_CONFIG_KEY, "-1")
    yield
    spark.conf.unset(BROADCAST_CONFIG_KEY)
