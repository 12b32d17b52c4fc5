from __future__ import annotations

from collections.abc import Iterator

import pytest
from tokenizers import Tokenizer

from ridgecast.llm.encoding import TextEncoder, resolve_tokenizer_path
from ridgecast.llm.queries import TRAINING_VOCABULARY, load_training_encoder
from ridgecast.session import temporary_settings


@pytest.fixture(scope="session")
def encoder() -> TextEncoder:
    return load_training_encoder()


@pytest.fixture(scope="session")
def plain_ids():
    """Return a function that gets reference token IDs by passing the full text directly to the tokenizer."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TRAINING_VOCABULARY))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def no_broadcasts(spark) -> Iterator[None]:
    """Disable automatic broadcast joins to exercise the join strategies used on a large corpus."""
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield
