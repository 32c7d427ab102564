"""Find the first occurrence of each document's seeds in a single pass over the texts.

*Minimizers* of word k-mers are sparse seeds, which every exact duplicate shares with its source.

*Dense* seeds start at every word, so an edited passage always shares some with its source. Each
consists of a *head* of consecutive words and a *tail* that follows immediately or after a one-word
gap. Both variants hash identically, so a seed tolerates one edit between head and tail. It has the
same match guarantee as the head alone, with far fewer chance matches.

Seeds are shuffled by hash, and *hits* (seeds that occurred earlier) are shuffled by document. Both
are packed into binary blobs, since one row per word would be several times larger than the text.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8, octet_length, sort_array

from doclake.llm.tasks import (
    BYTES_PER_SLICE,
    to_list_array,
    to_struct_array,
    map_batches,
    over_groups,
    slice_by_size,
    text_slices,
)
from doclake.llm.words import (
    TokenizedTexts,
    mix64,
    counts_to_offsets,
    concat_ranges,
    shingles,
    build_whitespace_alphabet,
    split_words,
)
from doclake.relational.keyed import repartition_across_tasks, get_parallelism

BLOCK_WORDS = 64
SEED_WORDS = 8
SEED_WINDOW = 16

_TEXT_BYTES_PER_BUCKET = 2 * 1024 * 1024
_REPEAT_BYTES_AT_ONCE = 2 * 1024 * 1024
_STRETCH_BATCH_SIZE = 64 * 1024
_PACK_SCHEMA = "bucket long, are_repeats boolean, records binary"
_SEEDED_SCHEMA = """doc_id long,
    anchors array<struct<source_id long, source_at int, at int>>,
    pieces array<struct<source_id long, block int, first int, beyond int, shared long>>"""


class _Seeds(NamedTuple):
    """Minimizers, or per-word dense seed pairs keyed by 32 head bits and 16 bits for each tail."""

    keys: np.ndarray
    ids: np.ndarray
    places: np.ndarray


class _Hits(NamedTuple):
    """Minimizer hits with source word offsets, or counts of ``dense`` hits with source blocks."""

    ids: np.ndarray
    places: np.ndarray
    source_ids: np.ndarray
    source_places: np.ndarray
    dense: np.ndarray


_RECORD_DTYPES = {_Seeds: ("u8", "i8", "i4"), _Hits: ("i8", "i4", "i8", "i4", "i1")}


class SeedShape(NamedTuple):
    """Head and tail lengths in words, and the minimum number of seed positions a passage shares."""

    head: int
    tail: int
    least_shared: int


def choose_seed_shape(min_words: int, min_identity: float) -> SeedShape:
    """Return the longest seed shape that guarantees a shared seed at ``min_identity``.

    With ``e`` edits, any passage of at least ``(e + 1) * head + tail`` words has a shared seed, and
    every additional ``tail`` words guarantee one more.
    """
    max_edits = min_words * (1 - min_identity)
    head = int(min_words / (max_edits + 1.5))
    tail = head // 2
    slack = min_words - (max_edits + 1) * head - tail + 1
    return SeedShape(head, tail, math.ceil(round(slack / tail, 6)))


def minimizers(hashes: np.ndarray) -> np.ndarray:
    """Return the index of the minimum hash in each ``SEED_WINDOW`` window, rightmost on ties."""
    index_mask = np.uint64(2**32 - 1)
    keys = (hashes | index_mask) - np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < SEED_WINDOW:
        step = min(width, SEED_WINDOW - width)
        keys = np.minimum(keys[:-step], keys[step:])
        width = width + step
    return (~keys & index_mask).astype(np.int64)


def find_repeated_seeds(docs: DataFrame, shape: SeedShape) -> DataFrame:
    """Return one row for each document that contains previously seen seeds.

    ``anchors`` lists its minimizers that first occurred elsewhere, possibly in the same document.
    ``pieces`` lists its dense seeds that also occur in a document with a smaller id, grouped by
    their block and the block of their first occurrence. A piece covers the word range from
    ``first`` to ``beyond`` (exclusive) and matches ``block`` of ``source_id``. ``shared`` is the
    total number of the document's seeds that first occurred in that source document.
    """
    texts_df = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0]
    num_tasks = get_parallelism(docs.sparkSession)
    buckets = max(num_tasks, (total_bytes or 0) // _TEXT_BYTES_PER_BUCKET)
    doc_buckets = max(num_tasks, buckets // 2)

    def bucket_seeds_by_hash(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        alphabet = build_whitespace_alphabet()
        for batch in filter(len, batches):
            ids, seed_chunks = batch["doc_id"].to_numpy(), []
            for offset, texts in text_slices(batch["text"]):
                words = split_words(texts, alphabet)
                slice_ids = ids[offset : offset + len(texts)]
                seed_chunks += _dense_seeds(
                    words, slice_ids, shape, buckets
                ), _sparse_seeds(words, slice_ids, buckets)
            *columns, bucket = map(np.concatenate, zip(*seed_chunks))
            seed_chunks.clear()
            seeds = _Seeds(*columns)
            yield from _pack_records(
                seeds, bucket, _flag_repeats(seeds, bucket, buckets)
            )

    def bucket_hits_by_document(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for bucket, seeds, num_processed in _iter_bucket_chunks(batches):
            hits = (_dense_hits if bucket < buckets else _sparse_hits)(
                seeds, num_processed
            )
            yield from _pack_records(
                hits, (mix64(hits.ids) % np.uint64(doc_buckets)).astype(np.uint32)
            )

    seeds_df = repartition_across_tasks(
        map_batches(texts_df, bucket_seeds_by_hash, _PACK_SCHEMA), "bucket"
    )
    hits_df = map_batches(
        seeds_df.sortWithinPartitions("bucket", "are_repeats"),
        bucket_hits_by_document,
        _PACK_SCHEMA,
    )
    group_hits = partial(_group_hits_by_document, seed_words=shape.head + shape.tail)
    return over_groups(hits_df, ["bucket"], "bucket", group_hits, _SEEDED_SCHEMA)


def build_stretches(seeded_df: DataFrame, min_length: int, max_gap: int) -> DataFrame:
    """Return the spans that start at one of a document's ``pieces`` and end at it or a nearby one.

    ``ends`` is a hash of the two pieces' source blocks, and ``gap`` is the number of words between
    the pieces. Spans contained in one of the document's ``cuts`` are excluded.
    """

    def pair_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _stretch_batches(batch, min_length, max_gap)

    pieces_df = seeded_df.select("doc_id", "pieces", sort_array("cuts").alias("cuts"))
    schema = (
        "doc_id long, ends long, first long, beyond long, gap_start long, gap_end long"
    )
    return map_batches(pieces_df, pair_pieces, schema).withColumn(
        "gap", col("gap_end") - col("gap_start")
    )


def _stretch_batches(
    batch: pa.RecordBatch, min_length: int, max_gap: int
) -> Iterator[pa.RecordBatch]:
    def parent_indices(name: str) -> np.ndarray:
        return np.arange(len(batch)).repeat(
            batch[name].value_lengths().fill_null(0).to_numpy()
        )

    pieces = batch["pieces"].flatten()
    rows = parent_indices("pieces")
    field_names = "source_id", "block", "first", "beyond"
    source_ids, blocks, starts, ends = (
        np.asarray(pieces.field(name), "i8") for name in field_names
    )
    ids = batch["doc_id"].to_numpy()[rows]
    source_hashes = _combine_hashes(source_ids, blocks)
    # Put the row index in the high bits so that one binary search covers all documents.
    start_keys = (rows << 32) + starts
    cuts = np.asarray(batch["cuts"].flatten().flatten()).reshape(-1, 2).T + (
        parent_indices("cuts") << 32
    )
    words_to_cut_end = (
        np.append(0, cuts[1])[cuts[0].searchsorted(start_keys, "right")] - start_keys
    )
    min_ends = starts + np.maximum(words_to_cut_end + 1, min_length)
    order = np.argsort(start_keys)
    low = start_keys.searchsorted(start_keys - starts % BLOCK_WORDS, "left", order)
    counts = (
        start_keys.searchsorted((rows << 32) + ends + max_gap, "right", order) - low
    )
    for a, b in slice_by_size(counts, _STRETCH_BATCH_SIZE):
        left = np.arange(a, b).repeat(counts[a:b])
        right = order[concat_ranges(low[a:b], counts[a:b])]
        is_long_enough = ends[right] >= min_ends[left]
        left = left[is_long_enough]
        right = right[is_long_enough]
        yield pa.record_batch(
            {
                "doc_id": ids[left],
                "ends": _combine_hashes(source_hashes[left], source_hashes[right]).view(
                    np.int64
                ),
                "first": starts[left],
                "beyond": ends[right],
                "gap_start": ends[left],
                "gap_end": starts[right],
            }
        )


def _dense_seeds(
    words: TokenizedTexts, ids: np.ndarray, shape: SeedShape, buckets: int
) -> tuple[np.ndarray, ...]:
    """Return the key, document id, position and bucket of the dense seed pair at each word."""
    heads, head_offsets = shingles(words, shape.head)
    tails, tail_offsets = shingles(words, shape.tail)
    counts = np.maximum(np.diff(words.bounds) - shape.head - shape.tail + 1, 0)
    positions = concat_ranges(np.zeros_like(counts), counts)
    tails = tails & np.uint64(0xFFFF)
    heads = heads[head_offsets[:-1].repeat(counts) + positions]
    adjacent_idx = (tail_offsets[:-1] + shape.head).repeat(counts) + positions
    gapped_idx = np.minimum(adjacent_idx + 1, (tail_offsets[1:] - 1).repeat(counts))
    keys = (
        heads << np.uint64(32)
        | tails[adjacent_idx] << np.uint64(16)
        | tails[gapped_idx]
    )
    bucket = (heads >> np.uint64(32)).astype(np.uint32) % np.uint32(buckets)
    return keys, ids.repeat(counts), positions.astype(np.int32), bucket


def _sparse_seeds(
    words: TokenizedTexts, ids: np.ndarray, buckets: int
) -> tuple[np.ndarray, ...]:
    """Return each minimizer's key, document id, position and bucket (after the dense buckets)."""
    hashes, offsets = shingles(words, SEED_WORDS)
    windows = concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - SEED_WINDOW + 1, 0)
    )
    indices = minimizers(hashes)[windows]
    indices = indices[np.diff(indices, prepend=-1) != 0]
    keys = hashes[indices]
    counts = np.diff(np.searchsorted(indices, offsets))
    bucket = keys.astype(np.uint32) % np.uint32(buckets // 4 + 1) + np.uint32(buckets)
    return (
        keys,
        ids.repeat(counts),
        (indices - offsets[:-1].repeat(counts)).astype(np.int32),
        bucket,
    )


def _flag_repeats(seeds: _Seeds, bucket: np.ndarray, buckets: int) -> np.ndarray:
    """Flag the seeds in skewed buckets that duplicate an earlier seed in the same batch."""
    skewed_idx = np.flatnonzero(
        (np.bincount(bucket) > 2 * len(bucket) / buckets)[bucket]
    )
    keys, ids, positions = _take(seeds, skewed_idx)
    source_ids, source_positions = _first_occurrences(
        _combine_hashes(keys, bucket[skewed_idx]), ids, positions
    )
    is_repeat = np.zeros(len(bucket), bool)
    is_repeat[skewed_idx] = (source_ids != ids) | (source_positions != positions)
    return is_repeat


def _iter_bucket_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, _Seeds, int]]:
    """Yield a bucket, a chunk of its seeds, and the number of leading seeds already yielded.

    Every chunk includes all of the bucket's candidate first occurrences. Flagged repeats are
    appended in bounded batches, so the occurrences of a very common phrase are never all in memory.
    """
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for (bucket, are_repeats), group in groupby(rows, itemgetter(0, 1)):
        blobs = map(itemgetter(2), group)
        if not are_repeats:
            candidates = _unpack_records(blobs, _Seeds)
            yield bucket, candidates, 0
            continue
        for chunk in _batch_by_size(blobs, _REPEAT_BYTES_AT_ONCE):
            column_pairs = zip(candidates, _unpack_records(chunk, _Seeds))
            yield bucket, _Seeds(*map(np.concatenate, column_pairs)), len(
                candidates.keys
            )


def _batch_by_size(blobs: Iterable[bytes], limit: int) -> Iterator[list[bytes]]:
    chunk, size = [], 0
    for blob in blobs:
        if chunk and size >= limit:
            yield chunk
            chunk, size = [], 0
        chunk.append(blob)
        size += len(blob)
    yield chunk


def _sparse_hits(seeds: _Seeds, done: int) -> _Hits:
    """Return the minimizers that have an earlier occurrence, skipping the first ``done`` seeds."""
    hits = _Hits(
        seeds.ids,
        seeds.places,
        *_first_occurrences(*seeds),
        np.zeros(len(seeds.ids), np.int8),
    )
    is_repeat = (hits.source_ids != hits.ids) | (hits.source_places != hits.places)
    return _take(hits, done + np.flatnonzero(is_repeat[done:]))


def _dense_hits(seeds: _Seeds, done: int) -> _Hits:
    """Return the dense seeds also found under a smaller id, skipping the first ``done`` seeds."""
    tail_mask = np.uint64(2**32 - 1)
    # Most heads are unique, and a plain sort filters them out far more cheaply than the full match.
    by_head = np.sort(
        seeds.keys & ~tail_mask | np.arange(len(seeds.keys), dtype=np.uint64)
    )
    same_head = (by_head[1:] ^ by_head[:-1]) <= tail_mask
    rows = (
        by_head[np.append(same_head, False) | np.append(False, same_head)] & tail_mask
    ).view("i8")
    keys, ids, positions = _take(seeds, rows)
    variant_keys = np.concatenate(
        [keys & ~np.uint64(0xFFFF), keys & ~tail_mask | keys << 48 >> 32]
    )
    source_ids, source_positions = _first_occurrences(
        variant_keys, np.tile(ids, 2), np.tile(positions, 2)
    )
    source_ids = source_ids.reshape(2, -1)
    blocks = source_positions.reshape(2, -1) // BLOCK_WORDS
    same_source = ((source_ids[0] == source_ids[1]) & (blocks[0] == blocks[1])).view(
        np.int8
    )
    counts = np.stack([1 + same_source, 1 - same_source]) * (
        (source_ids < ids) & (rows >= done)
    )
    hit_idx = np.nonzero(counts)
    return _Hits(
        ids[hit_idx[1]],
        positions[hit_idx[1]],
        source_ids[hit_idx],
        blocks[hit_idx],
        counts[hit_idx],
    )


def _first_occurrences(
    keys: np.ndarray, ids: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, ...]:
    """For each seed, return the smallest document id with its key and the first position there."""
    order = np.argsort(keys)
    starts = _run_starts(keys[order])
    group_ids = np.empty_like(order)
    group_ids[order] = np.arange(len(starts)).repeat(np.diff(starts, append=len(order)))
    source_ids = np.minimum.reduceat(ids[order], starts)[group_ids]
    masked_positions = np.where(
        ids == source_ids, positions, np.iinfo(positions.dtype).max
    )
    return source_ids, np.minimum.reduceat(masked_positions[order], starts)[group_ids]


def _group_hits_by_document(
    batch: pa.RecordBatch, _: np.ndarray, seed_words: int
) -> list:
    """Aggregate complete buckets of hits into per-document id, anchors and pieces columns."""
    hits = _unpack_records(batch["records"].to_pylist(), _Hits)
    anchors = _take(hits, np.flatnonzero(hits.dense == 0))
    anchors = _take(anchors, np.lexsort(anchors[::-1]))
    anchors = _take(anchors, _run_starts(*anchors))
    piece_doc_ids, pieces = _build_pieces(
        _take(hits, np.flatnonzero(hits.dense)), seed_words
    )
    ids = np.union1d(anchors.ids, piece_doc_ids)
    anchor_structs = to_struct_array(
        source_id=anchors.source_ids, source_at=anchors.source_places, at=anchors.places
    )
    list_columns = (anchor_structs, anchors.ids), (pieces, piece_doc_ids)
    return [
        ids,
        *(
            to_list_array(values, np.append(doc_ids.searchsorted(ids), len(doc_ids)))
            for values, doc_ids in list_columns
        ),
    ]


def _build_pieces(hits: _Hits, seed_words: int) -> tuple[np.ndarray, pa.StructArray]:
    """Aggregate dense hits into pieces. Return their ascending document ids and the pieces."""
    piece_keys = _combine_hashes(
        hits.ids, hits.places // BLOCK_WORDS, hits.source_ids, hits.source_places
    )
    order = np.argsort(piece_keys)
    starts = _run_starts(piece_keys[order])
    positions = hits.places[order]
    min_positions = np.minimum.reduceat(positions, starts)
    max_positions = np.maximum.reduceat(positions, starts)
    counts = np.add.reduceat(hits.dense[order], starts, dtype=np.int64)
    representatives = _take(hits, order[starts])
    order = np.lexsort((min_positions, representatives.source_ids, representatives.ids))
    ids, _, source_ids, blocks, _ = _take(representatives, order)
    pair_starts = _run_starts(ids, source_ids)
    return ids, to_struct_array(
        source_id=source_ids,
        block=blocks,
        first=min_positions[order],
        beyond=max_positions[order] + seed_words,
        shared=np.add.reduceat(counts[order], pair_starts).repeat(
            np.diff(pair_starts, append=len(ids))
        ),
    )


def _combine_hashes(first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    hashes = mix64(first)
    for column in others:
        hashes = mix64(hashes + column.astype(np.uint64))
    return hashes


def _run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(is_run_start)


def _take[Records: (_Seeds, _Hits)](records: Records, rows: np.ndarray) -> Records:
    return records._make(column[rows] for column in records)


def _pack_records(
    records: _Seeds | _Hits, bucket: np.ndarray, are_repeats: np.ndarray | bool = False
) -> Iterator[pa.RecordBatch]:
    """Serialize each bucket's records as byte planes (byte stream split) to improve compression."""
    group_ids = 2 * bucket + are_repeats
    order = np.argsort(
        group_ids.astype(np.min_scalar_type(group_ids.max(initial=0))), kind="stable"
    )
    column_planes = (
        column.view(np.uint8).reshape(-1, column.itemsize).T
        for column in _take(records, order)
    )
    planes = np.stack([plane for column in column_planes for plane in column])
    counts = np.bincount(group_ids)
    group_ids = np.flatnonzero(counts)
    offsets = counts_to_offsets(counts[group_ids]).tolist()
    for start, end in slice_by_size(counts[group_ids] * len(planes), BYTES_PER_SLICE):
        blobs = [
            planes[:, a:b].copy().tobytes()
            for a, b in pairwise(offsets[start : end + 1])
        ]
        slice_groups = group_ids[start:end]
        yield pa.record_batch(
            {
                "bucket": slice_groups // 2,
                "are_repeats": slice_groups % 2 == 1,
                "records": blobs,
            }
        )


def _unpack_records[Records: (_Seeds, _Hits)](
    blobs: Iterable[bytes], kind: type[Records]
) -> Records:
    offsets = counts_to_offsets(
        [np.dtype(dtype).itemsize for dtype in _RECORD_DTYPES[kind]]
    ).tolist()
    planes = np.hstack(
        [np.frombuffer(blob, np.uint8).reshape(offsets[-1], -1) for blob in blobs]
    )
    return kind._make(
        np.stack(list(planes[a:b]), axis=1).view(dtype).ravel()
        for dtype, (a, b) in zip(_RECORD_DTYPES[kind], pairwise(offsets))
    )
