import os

import pytest
from tokenizers import Tokenizer

from dawnpost.llm.vocabulary import DEFAULT_FILE


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that encodes text to token ids using the `tokenizers` library."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
