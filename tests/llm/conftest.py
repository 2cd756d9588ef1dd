import os
import random

import pytest

from citypulse.llm.byte_bpe import read_ranks


@pytest.fixture(scope="session")
def make_documents(spark):
    """Builds a table of (doc_id, text) with extra columns whose names operators use themselves."""
    schema = "doc_id long, text string, word string, anchor int, fingerprint string, ids int, row int, n int, score int"

    def make(texts):
        return spark.createDataFrame([(i, t, *[None] * 7) for i, t in enumerate(texts)], schema)

    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Made-up texts: null, empty, blank, no letters, very long, repeated, outside ASCII."""
    rng = random.Random(5)
    prose = [" ".join(rng.choice("the and oak ash elm fir yew").strip() + str(rng.randint(0, 30))
                      for _ in range(rng.randint(1, 60))) for _ in range(40)]
    return [None, "", " \t\n", "12 34 !!", "x " * 30_000, "a" * 3000, "é 漢字 😀 z  b", *prose, *prose[:9],
            " ".join(prose[:3]), " ".join(prose[1:4])]


@pytest.fixture(scope="session")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
