"""Where the vocabulary files of the public tokenizers lie."""

from __future__ import annotations

import os


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; without ``folder`` the environment variable TOKENIZER_DIR of the calling process names it.

    Tasks call this themselves, so machines may keep the files in different places.
    """
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
