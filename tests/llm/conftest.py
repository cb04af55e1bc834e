import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_json():
    def read(name):
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
            return file.read()

    return read


@pytest.fixture(scope="session")
def docs(spark):
    """Documents built from (doc_id, text) or (doc_id, text, source) rows."""
    def build(rows, **more):
        rows = [(r[0], r[1], "en", r[2] if len(r) > 2 else "s", len(r[1] or "")) for r in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")

    return build


#: Texts made up for the tests: nulls, empty ones, odd characters, special tokens and one long text.
ODD_TEXTS = [None, "", " ", "a", "It's  we'll\n\n\tgo 123 ²½ !?'s", "<|endoftext|> x<|endoftext|>", "é é İ Σας 中文 😀",
             "don't 'S I'LL\r\n  ", "word " * 30000, "same", "same", "''s 't'd  x"]
