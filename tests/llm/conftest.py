import os

import pytest
from tokenizers import Tokenizer

from gaugeworks.llm.tokens import DEFAULT_VOCABULARY
from gaugeworks.operators import joins
from tests.llm.samples import create_documents_df


@pytest.fixture
def no_documents(spark):
    return create_documents_df(spark, [])


@pytest.fixture
def nothing_fits_a_broadcast(monkeypatch, configure):
    """Disable broadcast joins and lower the hot-key threshold to exercise skew handling."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 20)


@pytest.fixture(scope="session")
def token_ids():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
