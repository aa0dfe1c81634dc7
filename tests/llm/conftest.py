import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from funnelwright.llm.support.tokenizer import DEFAULT_TOKENIZER_FILE, Encoder


@pytest.fixture(scope="session")
def encoder() -> Encoder:
    return Encoder()


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference encoder that tokenizes a whole text directly with the tokenizers library."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE))
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
