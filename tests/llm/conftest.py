import os

import pytest
from tokenizers import Tokenizer

from hitledger.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from hitledger.llm.tokenizer import resolve_tokenizer_path
from tests.llm import corpora


@pytest.fixture(scope="session")
def sample_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def corpus_dir(request, sample_dir, tmp_path_factory):
    """Return a corpus directory, parametrized over the sample, edge-case and empty corpora."""
    if request.param == "sample":
        return sample_dir
    rows = corpora.edge_case_rows() if request.param == "odd" else []
    return corpora.write_corpus(tmp_path_factory.mktemp(request.param), rows)


@pytest.fixture(scope="session")
def libraries():
    """Load a reference tokenizer for each vocabulary file with the ``tokenizers`` library."""
    names = BYTE_TOKENIZER, WORD_TOKENIZER
    return {name: Tokenizer.from_file(resolve_tokenizer_path(name)) for name in names}
