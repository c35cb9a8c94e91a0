"""Helpers for locating and reading tokenizer files."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import SparkSession

from chartloom.sources import filesystem


def resolve_tokenizer_path(path: str | None, default_name: str) -> str:
    """Return ``path`` if given, otherwise the path of ``default_name`` under ``$TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "name a tokenizer file, or set TOKENIZER_DIR to the folder of the default one"
        )
    return path or f"{os.environ['TOKENIZER_DIR']}/{default_name}"


def read_tokenizer_file(spark: SparkSession, path: str) -> bytes:
    """Read the file through Hadoop if ``path`` has a URI scheme, otherwise from the submitting machine's filesystem."""
    return (
        filesystem.read_bytes(spark, path) if "://" in path else Path(path).read_bytes()
    )
