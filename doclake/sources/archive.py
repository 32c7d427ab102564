"""Immutable archive of all ingested content, one file per checksum, alongside the raw tables.

Files are content-addressed. Each is written once and never modified or deleted, and its path can be
derived from a Bronze row without a lookup.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, lit, substring

from doclake.functions import files as file_functions
from doclake.sources.folders import stored_form, with_content, write_files_if_absent
from doclake.sources.warehouse import Warehouse

_SUBFOLDER_PREFIX_LENGTH = 2


class Archive:
    def __init__(self, warehouse: Warehouse) -> None:
        self.folder = stored_form(
            warehouse.spark, f"{warehouse.root}/{warehouse.prefix}archive"
        )

    def keep(self, files: DataFrame) -> DataFrame:
        """Archive any new content, and replace ``content`` with its size and ``checksum``."""
        return write_files_if_absent(
            files.withColumns(file_functions.fingerprint_columns("content")),
            self.folder,
            substring("checksum", 1, _SUBFOLDER_PREFIX_LENGTH),
            col("checksum"),
        )

    def storage_path(self) -> Column:
        """Return the archive path for a row's ``checksum``."""
        subfolder = substring("checksum", 1, _SUBFOLDER_PREFIX_LENGTH)
        return concat(lit(f"{self.folder}/"), subfolder, lit("/"), "checksum")

    def with_content(self, versions: DataFrame) -> DataFrame:
        """Add each version's archived bytes as ``content``, or null if missing or corrupt."""
        return with_content(versions, array(self.storage_path()), col("checksum"))

    def verify(self, versions: DataFrame) -> DataFrame:
        """Add ``storage_path`` and that file's ``stored_checksum`` and ``stored_size_bytes``."""
        versions_with_path = versions.withColumn("storage_path", self.storage_path())
        return with_content(versions_with_path, array("storage_path")).select(
            *versions_with_path.columns,
            file_functions.checksum("content").alias("stored_checksum"),
            file_functions.size_bytes("content").alias("stored_size_bytes"),
        )
