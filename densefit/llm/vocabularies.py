"""Locate and read the vocabulary files of public tokenizers."""

from __future__ import annotations

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def read_vocabulary(path: str | None, default_name: str) -> bytes:
    """Read the file at ``path``, defaulting to ``default_name`` in the ``TOKENIZER_DIR`` directory.

    The file is only read on the driver; its contents are serialized with the tasks.
    """
    if path is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"give the path of {default_name}, or set {TOKENIZER_DIR_ENV_VAR} to its folder"
        )
    return Path(
        path or Path(os.environ[TOKENIZER_DIR_ENV_VAR], default_name)
    ).read_bytes()
