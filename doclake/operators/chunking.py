"""Split text into chunks for retrieval. Chunks cover every token and never cross section boundaries."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    concat_ws,
    flatten,
    lit,
    posexplode,
    row_number,
    transform,
)

from doclake.functions import layout
from doclake.functions.chunks import ChunkSize, split_into_chunks
from doclake.functions.citations import citation_label
from doclake.operators.metadata import with_section_sensitivity
from doclake.relational.joins import salted_join
from doclake.sources.tables import CHUNKS, VERSION_KEY


def deduplicate_chunks(chunks: DataFrame) -> DataFrame:
    """Deduplicate published chunks by ``chunk_id``; rows with the same id are assumed identical."""
    return chunks.dropDuplicates(["chunk_id"])


def with_document_fields(chunks: DataFrame, documents: DataFrame) -> DataFrame:
    """Deduplicate chunks and left join their document's columns, which are null for unknown documents."""
    unique_chunks = deduplicate_chunks(chunks)
    return salted_join(
        unique_chunks, documents, "document_id", "left", by="chunk_id", like=chunks
    )


def chunk_texts(texts: DataFrame, size: ChunkSize = ChunkSize()) -> DataFrame:
    """Split full texts into chunks with a zero-based ``chunk_index``, without a shuffle."""
    chunks_per_section = transform(
        layout.sections(layout.pages("text")),
        lambda section: transform(
            split_into_chunks(section["section_text"], size),
            lambda chunk: chunk.withField("section_order", section["section_order"]),
        ),
    )
    return (
        texts.select(
            "*", posexplode(flatten(chunks_per_section)).alias("chunk_index", "chunk")
        )
        .select("*", "chunk.*")
        .withColumn("section_id", layout.section_id("section_order"))
        .drop("text", "chunk", "section_order")
    )


def build_chunks(
    sections: DataFrame, run_ts: datetime, size: ChunkSize = ChunkSize()
) -> DataFrame:
    """Build rows for the chunks table from the sections of one version per document.

    ``sections`` must include the version's ``checksum``, ``doc_title`` and cleaned labels. Chunk ids
    are positional, so unchanged input produces the same ids. Each window partition covers a single
    file, which already had to fit in one row.
    """
    version_window = Window.partitionBy(*VERSION_KEY).orderBy("section_order", "place")
    return (
        with_section_sensitivity(sections)
        .select(
            "*",
            posexplode(split_into_chunks("section_text", size)).alias("place", "chunk"),
        )
        .select("*", "chunk.*")
        .withColumns(
            {
                "chunk_id": concat_ws(":", "document_id", "section_id", "place"),
                "chunk_index": row_number().over(version_window) - 1,
                "citation_label": citation_label(
                    "doc_title", "section_order", "start_page"
                ),
                "gold_created_ts": lit(run_ts),
            }
        )
        .select(*CHUNKS.columns)
    )
