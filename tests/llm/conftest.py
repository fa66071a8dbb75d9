import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from gloomcast.llm.queries import load_training_vocabulary


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def vocabulary():
    return load_training_vocabulary()


@pytest.fixture(scope="session")
def tokenizer(tokenizer_dir) -> Tokenizer:
    hf_tokenizer = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    hf_tokenizer.encode_special_tokens = True
    return hf_tokenizer
