import pytest
from tokenizers import Tokenizer

from affinity.llm.jobs import TRAINING_TOKENIZER
from affinity.llm.tokens import resolve_tokenizer_path


@pytest.fixture(scope="session")
def tokenizer_path():
    return resolve_tokenizer_path(TRAINING_TOKENIZER)


@pytest.fixture(scope="session")
def ids_of(tokenizer_path):
    """Return a reference encoder that passes the full text to `tokenizers` and appends the end-of-text token ID."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
