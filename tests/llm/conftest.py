import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tests.support import settings


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture
def as_on_a_cluster(spark):
    """Simulate cluster scale: disable auto-broadcast and partition coalescing, and use many small Arrow batches."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture(scope="session")
def sample(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def tokenizer_dir():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def whole_text_ids(tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
