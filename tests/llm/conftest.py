from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from shelfcast.llm.bpe import Vocabulary
from shelfcast.llm.queries import load_default_vocabulary
from shelfcast.llm.tables import BROADCAST_BYTES_CONF_KEY


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return load_default_vocabulary()


@pytest.fixture
def without_broadcasts(spark: SparkSession, configure) -> Iterator[None]:
    """Disable broadcast joins so that every join runs as it would on a large corpus."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set(BROADCAST_BYTES_CONF_KEY, "-1")
    yield
    spark.conf.unset(BROADCAST_BYTES_CONF_KEY)
