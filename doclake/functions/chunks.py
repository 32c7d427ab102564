"""Text chunking with overlapping token windows."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    get,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
)

from doclake.functions import text
from doclake.functions.arrays import ColumnOrName, bind_once, cumulative_sums


@dataclass(frozen=True)
class ChunkSize:
    """Maximum tokens per chunk and the token overlap between consecutive chunks."""

    tokens: int = 500
    overlap: int = 50

    def __post_init__(self) -> None:
        if self.tokens < 1 or not 0 <= 2 * self.overlap <= self.tokens:
            raise ValueError(
                "a chunk needs a token, and at most half of it may overlap the next"
            )

    @property
    def stride(self) -> int:
        return self.tokens - self.overlap


def split_into_chunks(
    stripped_text: ColumnOrName, size: ChunkSize = ChunkSize()
) -> Column:
    """Split stripped text into overlapping chunks; text without tokens produces no chunks.

    Returns ``array<struct<chunk_text, token_count, start_char_offset, end_char_offset>>``. Offsets
    are 0-based, half-open and measured in code points. The text is first split into non-overlapping
    segments of ``size.stride`` tokens; a chunk is one segment plus the overlap from the next.
    """

    def build_chunks(segments: Column, end_offsets: Column) -> Column:
        def build_chunk(segment: Column, index: Column) -> Column:
            overlap_text = regexp_extract(
                get(segments, index + 1), _token_run_pattern(0, size.overlap), 0
            )
            start = coalesce(get(end_offsets, index - 1), lit(0))
            return bind_once(
                struct(
                    text.strip(concat_ws("", segment, overlap_text)).alias("text"),
                    start.alias("start"),
                ),
                _chunk_struct,
            )

        # Drop a final segment no longer than the overlap: the previous chunk already contains it.
        return F.filter(
            transform(segments, build_chunk),
            lambda chunk, index: (index == 0) | (chunk["token_count"] > size.overlap),
        )

    return bind_once(
        regexp_extract_all(stripped_text, lit(_token_run_pattern(1, size.stride)), 0),
        lambda segments: bind_once(
            cumulative_sums(transform(segments, lambda segment: length(segment))),
            lambda end_offsets: build_chunks(segments, end_offsets),
        ),
    )


def _token_run_pattern(min_tokens: int, max_tokens: int) -> str:
    return f"(?:[^{text.SPACE}]++[{text.SPACE}]*+){{{min_tokens},{max_tokens}}}+"


def _chunk_struct(piece: Column) -> Column:
    return struct(
        piece["text"].alias("chunk_text"),
        text.token_count(piece["text"]).alias("token_count"),
        piece["start"].alias("start_char_offset"),
        (piece["start"] + length(piece["text"])).alias("end_char_offset"),
    )
