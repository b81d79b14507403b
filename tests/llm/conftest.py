import os

import pytest


@pytest.fixture(scope="session")
def tokenizers():
    """Folder of the public tokenizer files."""
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.fixture(scope="session")
def docs(spark):
    """Rows made up for the tests: nulls, empty and repeated texts, repeated ids and a clashing extra column."""
    rows = [(1, "The cat sat on the mat and the dog sat by the door", "en", "a", 1), (2, None, None, None, 2),
            (3, "", "en", "a", 3), (None, "No id here, but a text", "en", None, 4), (4, "é ß 日本 😀  two  blanks ", "fr", "b", 5),
            (5, "word " * 9000 + "end", "en", "a", 6), (6, "the cat sat on the mat and the dog sat by the door", "en", "b", 7),
            (6, "the cat sat on the mat and the dog sat by the door", "en", "b", 7), (7, "x", "en", "a", 8)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, shard long")
