"""Shared fixtures for the LLM corpus tests."""

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(autouse=True)
def few_partitions(configure) -> None:
    configure({"spark.sql.shuffle.partitions": "3"})


@pytest.fixture
def uncoalesced(configure) -> None:
    """Disable AQE partition coalescing so small test tables span multiple partitions, as large tables would."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
