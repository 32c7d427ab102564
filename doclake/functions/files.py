"""File metadata derived from the file name and content."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    octet_length,
    regexp_extract,
    sha2,
)

from doclake.functions.arrays import ColumnOrName
from doclake.functions.labels import map_value

# MIME types by file extension.
MIME_TYPES = {
    "txt": "text/plain",
    "md": "text/markdown",
    "html": "text/html",
    "pdf": "application/pdf",
}


def checksum(content: ColumnOrName) -> Column:
    return sha2(content, 256)


def size_bytes(content: ColumnOrName) -> Column:
    return octet_length(content).cast("bigint")


def extension(file_name: ColumnOrName) -> Column:
    """Return the lowercase file extension; empty if there is none, as for names like ``.env``."""
    return lower(regexp_extract(file_name, r"(?s)\A.+\.([^.]*)\z", 1))


def mime_type(file_extension: ColumnOrName) -> Column:
    return coalesce(
        map_value(file_extension, MIME_TYPES), lit("application/octet-stream")
    )


def fingerprint_columns(content: ColumnOrName) -> dict[str, Column]:
    return {"file_size_bytes": size_bytes(content), "checksum": checksum(content)}
