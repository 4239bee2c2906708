import os

import pytest

# Made-up texts: odd spacing, other alphabets, repeats, long words, empty and NULL rows.
LINE = "All rights reserved by the makers of this page."
TEXTS = [
    "The quick brown fox jumps over the lazy dog near the old river bank today.\n" + LINE,
    "the QUICK brown fox jumps over the lazy dog near the old river bank today.\n" + LINE.upper(),
    "  Dos  espacios \t y una línea\r\n\n" + LINE + " ",
    "漢字 and 🙂 mixed with ▁ marks <|endoftext|> inside",
    "a" * 3000,
    "word " * 2000,
    "",
    "   \n\t ",
    None,
    "x",
    "Write to ann.lee@mail.example.org or call +1 (202) 555-0147; server 10.0.0.254, card 4111 1111 1111 1111.",
]


@pytest.fixture(scope="session")
def docs(spark):
    """Every text several times, with extra columns whose names the operators use too."""
    rows = [(i, TEXTS[i % len(TEXTS)], "k", i) for i in range(44)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, n_lines int").repartition(3)


@pytest.fixture(scope="session")
def empty(docs):
    return docs.where("false")


@pytest.fixture(scope="session")
def tokenizers_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.fail("TOKENIZER_DIR must name the folder of tokenizer files")
    return folder
