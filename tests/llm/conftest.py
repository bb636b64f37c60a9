import os

import pytest
from tokenizers import Tokenizer

from scoreloom.llm.bpe import DEFAULT_FILE
from tests.llm import corpus


@pytest.fixture(scope="session")
def library_tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory):
    """Write a corpus of prose in two languages, junk, duplicates and edge cases, with labels for the prose and junk."""
    prose_docs = [
        (corpus.prose(seed, language=language), language, 1)
        for seed in range(30)
        for language in ("aa", "bb")
    ]
    junk_docs = [(corpus.junk(100 + seed), "aa", 0) for seed in range(36)]
    texts, languages, quality = zip(
        *prose_docs,
        *junk_docs,
        *prose_docs[:3],
        *((text, None, None) for text in corpus.EDGE_CASE_TEXTS)
    )
    table = corpus.documents(texts, lang=languages, quality=quality)
    tables = {
        "documents": table.drop("quality"),
        "labels": table.select(["doc_id", "quality"]),
    }
    return corpus.write_tables(tmp_path_factory.mktemp("odd_corpus"), **tables)


@pytest.fixture(params=["given_dir", "odd_corpus_dir"])
def corpus_dir(request):
    return request.getfixturevalue(request.param)
