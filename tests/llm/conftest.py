import os

import pytest
from tokenizers import Tokenizer

from tickloom.llm.plans import TOKENIZER
from tickloom.llm.tokens import UntruncatedTokenEncoder


@pytest.fixture(scope="session")
def encoder() -> UntruncatedTokenEncoder:
    return UntruncatedTokenEncoder.load(TOKENIZER)


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that computes reference token ids with the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
