"""Where the vocabulary files of public tokenizers lie."""

from __future__ import annotations

import os


def tokenizer_folder() -> str:
    """The folder that the environment variable TOKENIZER_DIR names."""
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError("set TOKENIZER_DIR to the folder of tokenizer vocabulary files")
    return folder
