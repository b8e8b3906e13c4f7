import os

import pytest

LONG = "und so weiter " * 20_000


@pytest.fixture()
def odd_docs(spark):
    """Made-up documents: NULLs, empty and very long texts, copies, and columns named like results."""
    texts = [None, "", " \n ", "x", "same words here", "same  words\there", "same words here", LONG, LONG, "é ÉÉ 日本 😀", "12 34 !!"]
    rows = [(i, t, None if i % 2 else "xx", "own") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")


@pytest.fixture()
def no_docs(odd_docs):
    return odd_docs.where("false")


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
