"""Locate and read tokenizer definition files."""

from __future__ import annotations

import os
from pathlib import Path

WORD_BPE_FILE = "word_bpe_49k.json"
PIECE_BPE_FILE = "piece_bpe_32k.model"


def read_tokenizer(filename: str, directory: str | None = None) -> bytes:
    """Read a tokenizer file from ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable.

    Operators broadcast the contents, so executors do not need a copy of the file.
    """
    return Path(directory or os.environ["TOKENIZER_DIR"], filename).read_bytes()
