"""Locate and read tokenizer model files."""

import os

from pyspark.sql import SparkSession


def read_model_file(spark: SparkSession, path: str | None, default_name: str) -> bytes:
    """Read the file at ``path``, defaulting to ``default_name`` in ``TOKENIZER_DIR``.

    A path without a URI scheme is read from this process's local file system. Executors do not
    need a copy of the file.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], default_name)
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).first()["content"])
    with open(path, "rb") as file:
        return file.read()
