import os

import pytest

from costline.llm.frames import WHITE_SPACE


@pytest.fixture(scope="session")
def tokenizer_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.fixture(scope="session")
def odd_texts():
    """Texts made up for the tests: null, empty, blank, repeated, very long and non-ASCII ones."""
    long = " ".join(f"word{i % 977}" for i in range(60_000))
    return [None, "", " ", WHITE_SPACE, "\n\n", "one", "one", "Ünïcode Éclair éclair", "a  b\n c\t d \n", " lead", "trail ",
            long, "x" * 50_000, "it's 3.5km, isn't it?\nYes.", "日本語 テキスト 🙂 ok"]
