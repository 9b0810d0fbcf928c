from pathlib import Path

import pytest
from tokenizers import Tokenizer

from rollwatch.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from rollwatch.llm.vocabulary import Vocabulary, get_tokenizer_path
from tests.llm.corpus import make_edge_case_rows, load_sample_rows


class TokenizerFile:
    """A tokenizer file, loaded by both the ``tokenizers`` library and our ``Vocabulary``."""

    def __init__(self, name: str):
        self.path = get_tokenizer_path(name)
        self.definition = Path(self.path).read_text(encoding="utf-8")
        self.library = Tokenizer.from_file(self.path)
        self.vocabulary = Vocabulary(self.definition)

    def ids(self, text: str | None) -> list[int]:
        return self.library.encode(text or "", add_special_tokens=False).ids

    def text(self, ids: list[int]) -> str:
        return self.library.decode(ids, skip_special_tokens=False)


@pytest.fixture(scope="session")
def word_tokenizer() -> TokenizerFile:
    return TokenizerFile(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def byte_tokenizer() -> TokenizerFile:
    return TokenizerFile(BYTE_TOKENIZER)


@pytest.fixture(scope="session", params=["word_tokenizer", "byte_tokenizer"])
def tokenizer(request) -> TokenizerFile:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def mixed_rows(sample_data) -> list[tuple]:
    """Return the edge-case rows plus the sample documents, whose IDs are offset by 1000."""
    return make_edge_case_rows() + [
        (1000 + doc_id, *rest) for doc_id, *rest in load_sample_rows(sample_data)
    ]
