"""Containers for DataFrames that are passed to jobs together."""

from typing import NamedTuple

from pyspark.sql import DataFrame


class Landing(NamedTuple):
    """A landing folder's files (with ``content`` and ``content_path``) and manifest rows."""

    files: DataFrame
    manifest: DataFrame


class Corpus(NamedTuple):
    """The retrieval corpus: served chunks, their embeddings and the manifest rows."""

    chunks: DataFrame
    embeddings: DataFrame
    manifest: DataFrame
