"""Find and remove passages that are exact or near duplicates of text in an earlier document.

1. Seeds are the minimizers (Roberts et al., 2004) of each text's word k-mers. Each later occurrence
   of a seed is joined only to the earliest one, so the anchor count is linear in the corpus size.
2. Each document is joined to just the source blocks that surround its anchors.
3. The anchors are chained, and the chains are aligned; see ``chaining``.

These steps can miss a passage if each of its seeds first occurred in some shorter fragment. Windows
of ``min_words`` that contain no new seed and match no fetched source are therefore joined on their
hashes next. This guarantees that every exact duplicate is found.

Minimizers are too sparse for near duplicates, so the unmatched text is searched again with seeds
that every passage shares with its source; see ``seeding``. It is aligned first with the earliest
documents containing these seeds, and the remainder with every earlier document that shares seeds at
both of its ends. If an alignment comes near the edge of an excerpt, the full source is fetched. Most
excerpts share only common phrases and are pruned by an edit distance bound before chaining.

Pages generated from one template all begin and end alike, which creates hot join keys. These keys
are never expanded into all pairs: their stretches (candidate word ranges) are compared in tiles, and
a source is fetched only if it extends a document's cuts (the word ranges marked for removal).
"""

import math
import string
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from functools import cache, cached_property, partial
from itertools import compress, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_get,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    exists,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    make_valid_utf8,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from doclake.functions.arrays import bind_once, span
from doclake.llm.chaining import (
    Alignment,
    Match,
    align_chain,
    alignable,
    chains,
    build_overlap_index,
    spanning,
)
from doclake.llm.rows import (
    in_few_parts,
    pack_rows,
    lookup_texts,
    unpack_rows,
    join_texts,
)
from doclake.llm.seeding import (
    BLOCK_WORDS,
    SEED_WINDOW,
    SEED_WORDS,
    minimizers,
    find_repeated_seeds,
    choose_seed_shape,
    build_stretches,
)
from doclake.llm.tasks import (
    to_list_array,
    to_struct_array,
    over_groups,
    map_texts,
    text_slices,
)
from doclake.llm.words import (
    TokenizedTexts,
    counts_to_offsets,
    shingles,
    build_whitespace_alphabet,
    split_words,
)
from doclake.relational import sieve
from doclake.relational.joins import StoredLookup, salted_join
from doclake.relational.keyed import repartition_across_tasks
from doclake.scratch import materialize

MIN_WORDS = 50
MIN_IDENTITY = 0.8
FEW_SOURCES = 4
TILE_SIDE = 512

_MIN_SEEDED_WORDS = SEED_WORDS + SEED_WINDOW - 1
_BLOCKS_PER_ZONE = 8
_WORDS_PER_ZONE = _BLOCKS_PER_ZONE * BLOCK_WORDS
# Up to this many matches, aligning directly is cheaper than computing the edit distance bound.
_FEW_MATCHES = 8
_EMPTY_WINDOWS = np.empty((5, 0), np.int64)
_SPAN_FIELDS = "start int, end int, first int, beyond int"
_PASSAGES_FIELD = (
    f"passages array<struct<{_SPAN_FIELDS}, source_id long, identity double>>"
)
_PASSAGES_ARROW_TYPE = pa.list_(
    pa.struct(
        dict.fromkeys(("start", "end", "first", "beyond"), pa.int32())
        | {"source_id": pa.int64(), "identity": pa.float64()}
    )
)
_ALIGNMENT_RESULT_TYPE = (
    f"struct<{_PASSAGES_FIELD}, windows array<struct<hash long, {_SPAN_FIELDS}>>>"
)
_FOLLOWUP_RESULT_TYPE = f"struct<{_PASSAGES_FIELD}, unfinished array<long>>"
_VERIFIED_PASSAGE_TYPE = (
    "struct<source_id long, first int, beyond int, identity double>"
)
_ZONES_TYPE = "array<struct<zone long, blocks array<struct<block long, words string>>>>"
_CUTS_TYPE = "array<array<int>>"
_REMOVAL_RESULT_TYPE = """struct<
    text string,
    passages array<struct<start int, end int, source_ids array<long>, identity double>>>"""


class _Excerpt(NamedTuple):
    """Consecutive blocks of a source document."""

    source_id: int
    first_word: int
    text: str


class _HashedText:
    """A view of one text in a tokenized batch, with lazily computed k-mer and window hashes."""

    def __init__(
        self,
        words: TokenizedTexts,
        row: int,
        get_shingles: Callable,
        widths: tuple[int, int],
    ) -> None:
        self._all = words
        self._row = row
        self._runs = get_shingles
        self._widths = widths
        self.hashes = words.hashes[words.bounds[row] : words.bounds[row + 1]]

    @cached_property
    def words(self) -> list[int]:
        return self.hashes.tolist()

    @cached_property
    def kmers(self) -> np.ndarray:
        return self._own_runs(self._widths[0])

    @cached_property
    def windows(self) -> np.ndarray:
        return self._own_runs(self._widths[1])

    def places(self, first: int | np.ndarray, beyond: int | np.ndarray) -> tuple:
        """Return the start and end code point offsets of the word range ``[first, beyond)``."""
        words = self._all
        word_offset = words.bounds[self._row]
        char_offset = words.origins[self._row]
        return (
            words.starts[word_offset + first] - char_offset,
            words.ends[word_offset + beyond - 1] - char_offset,
        )

    def _own_runs(self, width: int) -> np.ndarray:
        hashes, bounds = self._runs(width)
        return hashes[bounds[self._row] : bounds[self._row + 1]]


def remove_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, min_identity: float = MIN_IDENTITY
) -> DataFrame:
    """Return every row of ``docs``, removing passages that occur in a document with a smaller id.

    A passage has at least ``min_words`` words, of which at most a fraction ``1 - min_identity`` are
    edited. Words are split on ASCII whitespace, and A to Z are lowercased for comparison. An edited
    passage begins and ends with two unchanged words. Repeats within one document are kept.

    Replaces ``text`` and adds ``passages``: the removed spans as code point offsets into the original
    text, end exclusive, with their ``source_ids`` and minimum ``identity``. Adjacent passages are
    merged into one span.

    Texts of any length are searched in full. Null, empty and short texts and rows without an id are
    unchanged, and a full duplicate keeps only its leading and trailing whitespace. Duplicate rows
    count once and get the same result. If one id has several texts, only the maximum text is
    deduplicated or used as a source.
    """
    join_keys = {"doc_id": col("doc_id"), "version": xxhash64("text")}
    passage = struct("start", "end", "source_id", "identity")
    passages_by_doc = materialize(
        find_repeated_passages(docs, min_words, min_identity)
        .groupBy(*join_keys)
        .agg(sort_array(collect_list(passage)).alias("found"))
        .transform(in_few_parts)
    )
    # Shuffle only the texts that may contain a repeated passage.
    affected, unaffected = StoredLookup(
        passages_by_doc.select("doc_id"), "doc_id"
    ).sift(pack_rows(docs, **join_keys))
    joined = salted_join(
        affected, passages_by_doc, list(join_keys), "left", by=spark_partition_id()
    )
    has_repeats = col("found").isNotNull()
    text = col("row.text")
    removal_result = map_texts(
        lambda: _remove_passages, _REMOVAL_RESULT_TYPE, when(has_repeats, text), "found"
    )
    all_rows = joined.unionByName(unaffected, allowMissingColumns=True)
    return unpack_rows(
        all_rows.withColumn("cut", removal_result),
        {
            "text": when(has_repeats, col("cut.text")).otherwise(text),
            "passages": col("cut.passages"),
        },
    )


def find_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, min_identity: float = MIN_IDENTITY
) -> DataFrame:
    """Return the ``doc_id``, ``start``, ``end``, ``source_id`` and ``identity`` of each passage.

    Passages may overlap. ``version`` is the hash of the text that contains them.
    """
    if min_words < _MIN_SEEDED_WORDS or not 0.6 <= min_identity <= 1:
        raise ValueError(
            f"min_words must be {_MIN_SEEDED_WORDS} or more, and min_identity 0.6 to 1"
        )
    seed_shape = choose_seed_shape(min_words, min_identity)
    seeds = materialize(find_repeated_seeds(docs, seed_shape))
    passages = materialize(_find_by_minimizers(seeds, docs, min_words, min_identity))
    pieces = seeds.select("doc_id", "pieces").filter(size("pieces") > 0)

    def run_followup_search(
        candidates: DataFrame, cuts: DataFrame, *extra_cols: str
    ) -> DataFrame:
        def make_search_fn() -> Callable:
            return _Aligner(min_words, min_identity).search_further

        candidates = candidates.join(cuts, "doc_id", "left")
        result = map_texts(
            make_search_fn, _FOLLOWUP_RESULT_TYPE, "text", "cuts", "blocks", *extra_cols
        ).alias("found")
        return materialize(
            candidates.select("doc_id", xxhash64("text").alias("version"), result)
        )

    def fetch_excerpts(spans: DataFrame) -> DataFrame:
        required_blocks = _required_blocks(spans, min_words)
        return _source_blocks(required_blocks, docs).join(
            lookup_texts(required_blocks, docs), "doc_id"
        )

    cuts = _merge_cut_ranges(passages)
    first_pass = run_followup_search(
        fetch_excerpts(_first_source_spans(pieces, cuts, seed_shape.least_shared)), cuts
    )
    passages = passages.unionByName(_explode_passages(first_pass))

    cuts = _merge_cut_ranges(passages)
    spans = materialize(_all_source_spans(pieces, cuts, docs, min_words, min_identity))
    verified = spans.groupBy("doc_id").agg(
        sort_array(collect_set("proven")).alias("proven")
    )
    second_pass = run_followup_search(
        fetch_excerpts(spans).join(verified, "doc_id"), cuts, "proven"
    )
    passages = passages.unionByName(_explode_passages(second_pass))

    truncated_source = explode("found.unfinished").alias("source_id")
    pairs = first_pass.union(second_pass).select("doc_id", truncated_source).distinct()
    pairs = materialize(in_few_parts(pairs))
    if not pairs.isEmpty():
        candidates = _full_source_blocks(pairs, docs).join(
            lookup_texts(pairs, docs), "doc_id"
        )
        passages = passages.unionByName(
            _explode_passages(
                run_followup_search(candidates, _merge_cut_ranges(passages))
            )
        )
    return passages.drop("first", "beyond")


def _find_by_minimizers(
    seeds: DataFrame, docs: DataFrame, min_words: int, min_identity: float
) -> DataFrame:
    """Find all exact and most near-duplicate passages, with word ranges ``[first, beyond)``."""
    earlier_anchors = F.filter(
        "anchors", lambda anchor: anchor.source_id < col("doc_id")
    )
    anchored = seeds.filter(size("anchors") > 0).select(
        "doc_id", earlier_anchors.alias("anchors")
    )
    source_pos = col("source_at")
    spans = anchored.select("doc_id", inline("anchors")).withColumns(
        {"first": source_pos, "beyond": source_pos + SEED_WORDS}
    )
    blocks = _source_blocks(_required_blocks(spans, min_words), docs)
    candidates = join_texts(anchored, docs).join(blocks, "doc_id", "left")

    def make_search_fn() -> Callable:
        return _Aligner(min_words, min_identity).search

    result = map_texts(
        make_search_fn, _ALIGNMENT_RESULT_TYPE, "text", "anchors", "blocks"
    ).alias("found")
    aligned = materialize(
        candidates.select("doc_id", xxhash64("text").alias("version"), result)
    )
    windows = aligned.select("doc_id", "version", inline("found.windows"))
    return _explode_passages(aligned).unionByName(_find_repeated_windows(windows))


def _explode_passages(aligned: DataFrame) -> DataFrame:
    return aligned.select("doc_id", "version", inline("found.passages"))


def _merge_cut_ranges(found: DataFrame) -> DataFrame:
    """Collect each document's passage word ranges as ``cuts``, merging overlapping or adjacent ones."""
    doc_window = Window.partitionBy("doc_id").orderBy("first", "beyond")
    prev_max_end = F.max("beyond").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return materialize(
        found.withColumn("opens", col("first") > prev_max_end)
        .withColumn("number", count_if("opens").over(doc_window))
        .groupBy("doc_id", "number")
        .agg(array(F.min("first"), F.max("beyond")).alias("cut"))
        .groupBy("doc_id")
        .agg(collect_list("cut").alias("cuts"))
        .transform(in_few_parts)
    )


def _first_source_spans(
    pieces: DataFrame, cuts: DataFrame, min_shared: int
) -> DataFrame:
    """Return the source spans where each document's uncut seeds first occurred.

    Pieces with fewer than ``min_shared`` shared seeds, too few for a passage, are skipped.
    """
    is_cut = exists(
        "cuts", lambda cut: (cut[0] <= col("first")) & (col("beyond") <= cut[1])
    )
    block_start = col("block") * BLOCK_WORDS
    return (
        pieces.join(cuts, "doc_id", "left")
        .select("doc_id", "cuts", inline("pieces"))
        .filter((col("shared") >= min_shared) & (col("cuts").isNull() | ~is_cut))
        .select(
            "doc_id",
            "source_id",
            block_start.alias("first"),
            (block_start + BLOCK_WORDS).alias("beyond"),
        )
    )


def _with_origin_pieces(pieces: DataFrame, margin: int) -> DataFrame:
    """Extend each document's ``pieces`` with one for each of its blocks that a piece references."""
    block_start = col("block") * BLOCK_WORDS
    origin = struct(
        "source_id", "block", block_start, block_start + BLOCK_WORDS + margin, lit(0)
    )
    origins = (
        pieces.select(inline("pieces"))
        .select("source_id", "block")
        .distinct()
        .groupBy(col("source_id").alias("doc_id"))
        .agg(
            collect_list(origin).cast(pieces.schema["pieces"].dataType).alias("origins")
        )
    )
    combined = coalesce(concat("pieces", "origins"), "pieces", "origins")
    return pieces.join(origins, "doc_id", "full").select(
        "doc_id", combined.alias("pieces")
    )


def _all_source_spans(
    pieces: DataFrame,
    cuts: DataFrame,
    docs: DataFrame,
    min_words: int,
    min_identity: float,
) -> DataFrame:
    """Return the spans of all earlier documents that match both ends of a document's uncut stretch.

    Equal seeds first occurred in the same block, so that block identifies a piece in every document
    that contains it. Using two pieces as the join key avoids pairing the many documents that share
    one short phrase. For hot keys, with more than ``FEW_SOURCES`` source stretches, the candidates
    are aligned in tiles and those that yield no new passage are dropped.
    """
    min_length = min_words - 2 * choose_seed_shape(min_words, min_identity).tail - 1
    max_edits = math.ceil(min_words * (1 - min_identity))
    empty_cuts = array().cast(_CUTS_TYPE)
    queries = materialize(
        build_stretches(pieces.join(cuts, "doc_id", "left"), min_length, 2 * min_words)
    )
    source_pieces = _with_origin_pieces(pieces, min_words).withColumn(
        "cuts", empty_cuts
    )
    sources = build_stretches(
        source_pieces, min_length - max_edits, 2 * (min_words + max_edits)
    )
    # Most source stretches match no query, so filter them out before the shuffle.
    sources, _ = sieve.sift(sources, queries, [col("ends")])
    sources = materialize(sources.join(queries, "ends", "left_semi"))
    key_counts = in_few_parts(sources.groupBy("ends").count())
    hot_keys = StoredLookup(
        key_counts.filter(col("count") > FEW_SOURCES).select("ends"), "ends"
    )

    length = col("beyond") - col("first")
    direct_pairs = (
        hot_keys.not_matching(queries)
        .select("doc_id", "ends", col("gap").alias("least"), length.alias("most"))
        .join(
            hot_keys.not_matching(sources).withColumnRenamed("doc_id", "source_id"),
            "ends",
        )
        .filter(
            (col("source_id") < col("doc_id"))
            & (col("gap") <= col("most") + 2 * max_edits)
            & (col("least") <= length + 2 * max_edits)
        )
    )

    def align_tiles(batch: pa.RecordBatch, bounds: np.ndarray) -> list[list]:
        aligner = _Aligner(min_words, min_identity)
        rows = [
            row
            for a, b in pairwise(bounds)
            for row in aligner.useful(batch[a:b], 2 * max_edits)
        ]
        return [[row[i] for row in rows] for i in range(5)]

    hot_queries = hot_keys.matching(queries).withColumn("asks", lit(True))
    hot_stretches = hot_queries.unionByName(
        hot_keys.matching(sources).withColumn("asks", lit(False))
    )
    tiles = _assign_tiles(
        _with_context_words(_merged(hot_stretches), cuts, docs, min_words)
    )
    schema = f"doc_id long, source_id long, first long, beyond long, proven {_VERIFIED_PASSAGE_TYPE}"
    verified_pairs = over_groups(
        tiles, ["ends", "row", "column"], "doc_id", align_tiles, schema
    )
    return verified_pairs.unionByName(direct_pairs, allowMissingColumns=True).select(
        verified_pairs.columns
    )


def _merged(stretches: DataFrame) -> DataFrame:
    """Merge nearby stretches with the same ``ends`` key, which are common in repetitive text."""
    zone = floor(col("first") / _WORDS_PER_ZONE).alias("zone")
    min_aggs = (F.min(name).alias(name) for name in ("first", "gap", "gap_end"))
    max_aggs = (F.max(name).alias(name) for name in ("beyond", "gap_start"))
    return (
        stretches.groupBy("doc_id", "ends", "asks", zone)
        .agg(*min_aggs, *max_aggs)
        .drop("zone")
    )


def _with_context_words(
    stretches: DataFrame, cuts: DataFrame, docs: DataFrame, margin: int
) -> DataFrame:
    """Add the ``words`` within ``margin`` of each stretch, their start ``offset`` and their ``cuts``."""
    offset = greatest(col("first") - margin, lit(0)).cast("int").alias("offset")
    stretches_by_doc = stretches.groupBy("doc_id").agg(
        collect_list(struct(*stretches.columns, offset)).alias("stretches")
    )

    def add_context(own: Column, words: Column) -> Column:
        end = least(own.beyond + margin, size(words)).cast("int")
        overlapping_cuts = F.filter(
            "cuts", lambda cut: own.asks & (cut[0] < end) & (cut[1] > own.offset)
        )
        excerpt = array_join(span(words, own.offset, end - own.offset), " ")
        return own.withField("words", excerpt).withField("cuts", overlapping_cuts)

    tokens = regexp_extract_all(make_valid_utf8("text"), lit(r"[^\x20\x09-\x0D]+"), 0)
    with_context = bind_once(
        tokens,
        lambda words: transform("stretches", lambda own: add_context(own, words)),
    )
    texts = join_texts(materialize(in_few_parts(stretches_by_doc)), docs).join(
        cuts, "doc_id", "left"
    )
    return materialize(texts.select(inline(with_context)))


def _assign_tiles(stretches: DataFrame) -> DataFrame:
    """Partition each hot key into tiles so that every query-source pair falls in exactly one tile.

    Identical source stretches are deduplicated, keeping the smallest ``doc_id``.
    """
    is_query = col("asks")
    dedup_cols = [name for name in stretches.columns if name != "doc_id"]
    sources = (
        stretches.filter(~is_query)
        .groupBy(dedup_cols)
        .agg(F.min("doc_id").alias("doc_id"))
    )
    stretches = stretches.filter(is_query).unionByName(materialize(sources))
    grid_sizes = stretches.groupBy("ends").agg(
        ceil(count_if(is_query) / TILE_SIDE).alias("rows"),
        ceil(count_if(~is_query) / TILE_SIDE).alias("columns"),
    )

    def explode_tile_indices(is_bucketed: Column, count_col: str) -> Column:
        bucket = array(pmod(xxhash64("doc_id", "first"), count_col))
        return explode(
            when(is_bucketed, bucket).otherwise(sequence(lit(0), col(count_col) - 1))
        )

    return (
        StoredLookup(
            in_few_parts(grid_sizes.filter(least("rows", "columns") > 0)), "ends"
        )
        .join(stretches, by="doc_id")
        .withColumn("row", explode_tile_indices(is_query, "rows"))
        .withColumn("column", explode_tile_indices(~is_query, "columns"))
    )


def _full_source_blocks(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Return ``blocks`` for each document, where each block is the full text of one source."""
    texts = join_texts(pairs.select(col("source_id").alias("doc_id")).distinct(), docs)
    full_texts = materialize(
        texts.select("doc_id", lit(0), "text").toDF("source_id", "block", "words")
    )
    return _collect_blocks(salted_join(pairs, full_texts, "source_id", by="doc_id"))


def _required_blocks(spans: DataFrame, margin: int) -> DataFrame:
    """Return, for each document, the source blocks within ``margin`` words of its source spans.

    Adjacent blocks are grouped into a ``zone`` and shuffled together. ``mask`` is a bitmask of the
    required blocks in the zone.
    """
    first_block = floor(greatest(col("first") - margin, lit(0)) / BLOCK_WORDS)
    last_block = floor((col("beyond") + margin) / BLOCK_WORDS)
    zones = sequence(
        floor(first_block / _BLOCKS_PER_ZONE), floor(last_block / _BLOCKS_PER_ZONE)
    )

    def block_bit(block: Column) -> Column:
        bit_index = greatest(block - col("zone") * _BLOCKS_PER_ZONE, lit(0)).cast("int")
        return call_function(
            "shiftleft", lit(1), least(bit_index, lit(_BLOCKS_PER_ZONE))
        )

    by_zone = spans.withColumn("zone", explode(zones)).groupBy(
        "doc_id", "source_id", "zone"
    )
    return materialize(
        in_few_parts(
            by_zone.agg(
                bit_or(block_bit(last_block + 1) - block_bit(first_block)).alias("mask")
            )
        )
    )


def _source_blocks(wanted: DataFrame, docs: DataFrame) -> DataFrame:
    """Fetch the text of the source ``blocks`` that each document requires."""
    masks_by_source = (
        wanted.groupBy("source_id", "zone")
        .agg(bit_or("mask").alias("mask"))
        .groupBy(col("source_id").alias("doc_id"))
        .agg(collect_list(array("zone", "mask")).alias("chosen"))
    )

    def make_extract_fn() -> Callable[[list[str], pa.Array], list]:
        alphabet = build_whitespace_alphabet()
        return lambda texts, own: list(
            _extract_zones(texts, split_words(texts, alphabet), own)
        )

    zones = inline(map_texts(make_extract_fn, _ZONES_TYPE, "text", "chosen"))
    source_zones = materialize(
        join_texts(masks_by_source, docs).select(
            col("doc_id").alias("source_id"), zones
        )
    )
    return _collect_blocks(
        salted_join(wanted, source_zones, ["source_id", "zone"], by="doc_id")
        .select("doc_id", "source_id", "mask", inline("blocks"))
        .filter(bit_get("mask", (col("block") % _BLOCKS_PER_ZONE).cast("int")) == 1)
    )


def _collect_blocks(blocks: DataFrame) -> DataFrame:
    block = struct("source_id", "block", "words")
    by_document = repartition_across_tasks(blocks, "doc_id").groupBy("doc_id")
    return by_document.agg(sort_array(collect_list(block)).alias("blocks"))


def _extract_zones(
    texts: list[str], words: TokenizedTexts, zone_masks: pa.Array
) -> Iterator[list[tuple[int, list]]]:
    """Yield each text's requested zones, with the index and text of each block set in their masks."""
    for row, (text, masks) in enumerate(zip(texts, zone_masks.to_pylist())):
        word_slice = slice(*words.bounds[row : row + 2])
        zones = []
        starts = [
            *(words.starts[word_slice][::BLOCK_WORDS] - words.origins[row]).tolist(),
            len(text),
        ]
        for zone, mask in masks:
            zone_blocks = range(
                zone * _BLOCKS_PER_ZONE,
                min((zone + 1) * _BLOCKS_PER_ZONE, len(starts) - 1),
            )
            selected_blocks = (
                i for i in zone_blocks if mask >> i % _BLOCKS_PER_ZONE & 1
            )
            zones.append(
                (zone, [(i, text[starts[i] : starts[i + 1]]) for i in selected_blocks])
            )
        yield zones


def _find_repeated_windows(windows: DataFrame) -> DataFrame:
    doc_id_ranges = windows.groupBy("hash").agg(
        F.min("doc_id").cast("long").alias("source_id"), F.max("doc_id").alias("last")
    )
    earliest_sources = StoredLookup(
        in_few_parts(doc_id_ranges.filter("source_id < last").drop("last")), "hash"
    )
    return (
        earliest_sources.join(windows, by=struct("doc_id", "start"))
        .filter(col("source_id") < col("doc_id"))
        .drop("hash")
        .withColumn("identity", lit(1.0))
    )


class _Aligner:
    """Aligns documents with excerpts of their sources to find repeated passages."""

    def __init__(self, min_words: int, min_identity: float) -> None:
        self._min_words = min_words
        self._min_identity = min_identity
        self._alphabet = build_whitespace_alphabet()
        self._alignable = partial(
            alignable, min_identity=min_identity, min_words=min_words
        )
        self._spanning = partial(
            spanning, min_identity=min_identity, min_words=min_words
        )

    def search(self, texts: list[str], anchors: pa.Array, blocks: pa.Array) -> pa.Array:
        excerpts = list(map(_build_excerpts, blocks.to_pylist()))
        sources = (
            source
            for _, batch in _batch_excerpt_texts(excerpts)
            for source in self._hashed(batch)
        )
        bounds = counts_to_offsets(anchors.value_lengths().to_numpy())
        anchors_by_doc = np.split(
            np.array(anchors.flatten().flatten()), bounds[1:-1], axis=1
        )
        passages, windows = zip(
            *(
                self._search(
                    text,
                    doc_anchors,
                    doc_excerpts,
                    [next(sources) for _ in doc_excerpts],
                )
                for text, doc_anchors, doc_excerpts in zip(
                    self._hashed(texts), anchors_by_doc, excerpts
                )
            )
        )
        columns = dict(
            zip(("hash", "start", "end", "first", "beyond"), np.hstack(windows))
        )
        return to_struct_array(
            passages=pa.array(passages, _PASSAGES_ARROW_TYPE),
            windows=to_list_array(
                to_struct_array(**columns),
                counts_to_offsets([w.shape[1] for w in windows]),
            ),
        )

    def search_further(
        self,
        texts: list[str],
        cuts: pa.Array,
        blocks: pa.Array,
        verified: pa.Array | None = None,
    ) -> list[tuple]:
        """Return the passages that extend each text's cuts, and the sources whose excerpts were too short.

        Passages already ``verified`` in a tile are included too, because a repetitive text may chain
        differently when aligned in full.
        """
        kmer_words = choose_seed_shape(self._min_words, self._min_identity).head
        excerpts = self._promising(
            texts, list(map(_build_excerpts, blocks.to_pylist()))
        )
        sources = (
            source
            for _, batch in _batch_excerpt_texts(excerpts)
            for source in self._hashed(batch, kmer_words)
        )
        hashed_texts = self._hashed(list(compress(texts, excerpts)), kmer_words)
        results = [([], [])] * len(texts)
        for row, text in zip(compress(range(len(texts)), excerpts), hashed_texts):
            is_cut = np.zeros(len(text.words), bool)
            for first, beyond in cuts[row].as_py() or ():
                is_cut[first:beyond] = True
            results[row] = self._search_further(
                text, is_cut, zip(excerpts[row], sources), kmer_words
            )
            for passage in verified[row].as_py() if verified else ():
                source_id, first, beyond, identity = passage.values()
                if not is_cut[first:beyond].all():
                    is_cut[first:beyond], source = True, _Excerpt(source_id, 0, "")
                    results[row][0].append(
                        _passage_record(text, first, beyond, source, identity)
                    )
        return results

    def useful(self, tile: pa.RecordBatch, tolerance: int) -> Iterator[tuple]:
        """Yield the document id, source id, source span and passage of each new match in a tile."""
        doc_ids = np.asarray(tile["doc_id"])
        is_query = np.asarray(tile["asks"])
        if (
            is_query.all()
            or not is_query.any()
            or doc_ids[is_query].max() <= doc_ids[~is_query].min()
        ):
            return
        tile = tile.filter(
            np.where(
                is_query,
                doc_ids > doc_ids[~is_query].min(),
                doc_ids < doc_ids[is_query].max(),
            )
        )
        column_names = "doc_id", "asks", "first", "beyond", "gap", "offset"
        doc_ids, is_query, starts, ends, gaps, offsets = (
            np.asarray(tile[name]) for name in column_names
        )
        source_rows = np.flatnonzero(~is_query)
        lengths = ends - starts
        kmer_words = choose_seed_shape(self._min_words, self._min_identity).head
        texts = [
            hashed
            for _, batch in text_slices(tile["words"])
            for hashed in self._hashed(batch, kmer_words)
        ]
        find_overlaps = build_overlap_index(
            [text.hashes for text in texts], source_rows
        )
        for query_row in np.flatnonzero(is_query):
            text, offset = texts[query_row], offsets[query_row]
            is_cut = np.zeros(len(text.hashes), bool)
            for first, beyond in tile["cuts"][query_row].as_py() or ():
                is_cut[max(first - offset, 0) : beyond - offset] = True
            in_stretch = np.zeros_like(is_cut)
            in_stretch[starts[query_row] - offset : ends[query_row] - offset] = True
            candidates = np.flatnonzero(
                (doc_ids[source_rows] < doc_ids[query_row])
                & (gaps[source_rows] <= lengths[query_row] + tolerance)
                & (gaps[query_row] <= lengths[source_rows] + tolerance)
            )
            gap = tuple(
                tile[name][query_row].as_py() - offset
                for name in ("gap_start", "gap_end")
            )
            may_span = self._spanning(
                *find_overlaps(query_row, candidates), gap, in_stretch & ~is_cut
            )
            for source_row in source_rows[candidates[may_span]]:
                source = (
                    _Excerpt(doc_ids[source_row], offsets[source_row], ""),
                    texts[source_row],
                )
                passages, _ = self._search_further(text, is_cut, [source], kmer_words)
                for _, _, first, beyond, source_id, identity in passages:
                    passage = source_id, offset + first, offset + beyond, identity
                    yield doc_ids[query_row], source_id, starts[source_row], ends[
                        source_row
                    ], passage
                if is_cut[in_stretch].all():
                    break

    def _promising(
        self, texts: list[str], excerpts: list[list[_Excerpt]]
    ) -> list[list[_Excerpt]]:
        """Filter each text's excerpts to those that could be the source of a passage."""
        doc_words = split_words(texts, self._alphabet)
        excerpt_rows = np.arange(len(texts)).repeat(list(map(len, excerpts)))
        flat_excerpts = [
            excerpt for doc_excerpts in excerpts for excerpt in doc_excerpts
        ]
        candidates: list[list[_Excerpt]] = [[] for _ in texts]
        for start, batch in _batch_excerpt_texts(excerpts):
            source_words = split_words(batch, self._alphabet)
            rows, first_indices = np.unique(
                excerpt_rows[start : start + len(batch)], return_index=True
            )
            for row, (first, beyond) in zip(
                rows, pairwise([*first_indices, len(batch)])
            ):
                bounds = source_words.bounds[first : beyond + 1]
                doc_hashes = doc_words.hashes[
                    doc_words.bounds[row] : doc_words.bounds[row + 1]
                ]
                offsets = bounds - bounds[0]
                is_alignable = self._alignable(
                    source_words.hashes[bounds[0] : bounds[-1]],
                    doc_hashes,
                    seams=offsets,
                )
                counts = np.diff(np.flatnonzero(is_alignable).searchsorted(offsets))
                candidates[row] += compress(
                    flat_excerpts[start + first : start + beyond], counts
                )
        return candidates

    def _search_further(
        self,
        text: _HashedText,
        is_cut: np.ndarray,
        sources: Iterable[tuple[_Excerpt, _HashedText]],
        kmer_words: int,
    ) -> tuple[list, list]:
        min_words = self._min_words
        passages = []
        truncated_sources = set()
        order = np.argsort(text.kmers)
        for excerpt, source in sources:
            text_alignable = self._alignable(text.hashes, source.hashes)
            if not text_alignable.any():
                continue
            source_alignable, is_aligned = self._alignable(
                source.hashes, text.hashes
            ), np.zeros_like(is_cut)
            for chain in chains(_find_common_runs(text, order, source, kmer_words)):
                may_align = any(
                    text_alignable[match.start] and source_alignable[match.source_start]
                    for match in chain
                )
                if not may_align or is_aligned[chain[0].start : chain[-1].end].all():
                    continue
                for alignment in [
                    *align_chain(
                        chain, text.words, source.words, self._min_identity, min_words
                    ),
                    *(Alignment(match.start, match.end, 0) for match in chain),
                ]:
                    start, end, _ = alignment
                    if end - start < min_words:
                        continue
                    is_aligned[start:end] = True
                    if not is_cut[start:end].all():
                        is_cut[start:end] = True
                        passages.append(
                            _passage_record(
                                text, start, end, excerpt, alignment.identity
                            )
                        )
                    source_start = (
                        min(match.source_start - match.start for match in chain) + start
                    )
                    source_end = (
                        max(match.source_start - match.start for match in chain) + end
                    )
                    may_be_truncated = len(source.words) % BLOCK_WORDS == 0
                    if (
                        excerpt.first_word
                        and source_start < min_words
                        and not is_cut[:start].all()
                    ) or (
                        may_be_truncated
                        and len(source.words) - source_end < min_words
                        and not is_cut[end:].all()
                    ):
                        truncated_sources.add(excerpt.source_id)
        return passages, sorted(truncated_sources)

    def _hashed(
        self, texts: list[str], kmer_words: int = SEED_WORDS
    ) -> Iterator[_HashedText]:
        words = split_words(texts, self._alphabet)
        get_shingles = cache(partial(shingles, words))
        widths = (kmer_words, self._min_words)
        return (
            _HashedText(words, row, get_shingles, widths) for row in range(len(texts))
        )

    def _search(
        self,
        text: _HashedText,
        anchors: np.ndarray,
        excerpts: list[_Excerpt],
        sources: list[_HashedText],
    ) -> tuple[list, np.ndarray]:
        """Return a document's passages, and the windows that may match a source it was not joined to."""
        min_words = self._min_words
        passages = []
        is_cut = np.zeros(len(text.words), bool)
        if len(text.words) < min_words:
            return [], _EMPTY_WINDOWS

        def add_passage(
            start: int, end: int, excerpt: _Excerpt, identity: float
        ) -> None:
            if end - start >= min_words and not is_cut[start:end].all():
                is_cut[start:end] = True
                passages.append(_passage_record(text, start, end, excerpt, identity))

        source_words = [source.words for source in sources]
        candidate_chains = [
            (chain, source_idx)
            for source_idx, matches in enumerate(
                _anchors_to_matches(anchors, text.words, source_words, excerpts)
            )
            if len(matches) <= _FEW_MATCHES
            or self._alignable(sources[source_idx].hashes, text.hashes).any()
            for chain in chains(matches)
        ]
        for chain, source_idx in sorted(
            candidate_chains, key=lambda pair: pair[0][0].start - pair[0][-1].end
        ):
            if (
                not is_cut[chain[0].start]
                or not is_cut[chain[0].start : chain[-1].end].all()
            ):
                for alignment in align_chain(
                    chain, text.words, source_words[source_idx], self._min_identity
                ):
                    add_passage(
                        alignment.start,
                        alignment.end,
                        excerpts[source_idx],
                        alignment.identity,
                    )

        has_new_seed = _rolling_any(
            _selects_new_seed(text.kmers, anchors[-1]),
            min_words - _MIN_SEEDED_WORDS + 1,
        )
        if not len(window_starts := np.flatnonzero(~has_new_seed)):
            return passages, _EMPTY_WINDOWS
        source_indices = _find_containing_arrays(
            text.windows[window_starts], [source.windows for source in sources]
        )
        for i in np.flatnonzero(
            (source_indices >= 0) & _rolling_any(~is_cut, min_words)[window_starts]
        ):
            add_passage(
                window_starts[i],
                window_starts[i] + min_words,
                excerpts[source_indices[i]],
                1.0,
            )
        unmatched = window_starts[source_indices < 0]
        columns = text.windows[unmatched].view(np.int64), *text.places(
            unmatched, unmatched + min_words
        )
        return passages, np.array([*columns, unmatched, unmatched + min_words])


def _passage_record(
    text: _HashedText, first: int, beyond: int, excerpt: _Excerpt, identity: float
) -> tuple:
    return *text.places(first, beyond), first, beyond, excerpt.source_id, identity


def _find_common_runs(
    text: _HashedText, order: np.ndarray, source: _HashedText, kmer_words: int
) -> list[Match]:
    """Return matches that cover every k-mer shared by ``text`` and ``source``.

    ``order`` is the argsort of the text's k-mers. A k-mer that repeats in the source is matched to
    the nearest occurrence on each side of the previous match's diagonal.
    """
    low, high = (
        np.searchsorted(text.kmers, source.kmers, side, order)
        for side in ("left", "right")
    )
    shared = np.flatnonzero(high > low)
    positions_by_range: dict[tuple[int, int], list[int]] = {}
    for source_pos, a, b in zip(
        shared.tolist(), low[shared].tolist(), high[shared].tolist()
    ):
        positions_by_range.setdefault((a, b), []).append(source_pos)
    hits = {
        pos: positions
        for (a, b), positions in positions_by_range.items()
        for pos in order[a:b].tolist()
    }
    text_words = text.words
    source_words = source.words
    matches = []
    covered_end = 0
    diagonal = 0
    for pos in sorted(hits):
        if pos + kmer_words <= covered_end:
            continue
        insertion_idx = bisect_right(hits[pos], pos + diagonal)
        for source_pos in hits[pos][max(insertion_idx - 1, 0) : insertion_idx + 1]:
            length = 0
            max_length = min(len(text_words) - pos, len(source_words) - source_pos)
            while (
                length < max_length
                and text_words[pos + length] == source_words[source_pos + length]
            ):
                length += 1
            if length:
                matches.append(Match(pos, source_pos, length))
                if pos + length > covered_end:
                    covered_end = pos + length
                    diagonal = source_pos - pos
    return matches


def _find_containing_arrays(hashes: np.ndarray, arrays: list[np.ndarray]) -> np.ndarray:
    """Return, for each hash, the index of an array that contains it, or -1 if none does."""
    if not arrays:
        return np.full(len(hashes), -1)
    all_hashes = np.concatenate(arrays)
    order = np.argsort(all_hashes)
    nearest = order.take(np.searchsorted(all_hashes[order], hashes), mode="clip")
    array_indices = np.arange(len(arrays)).repeat(list(map(len, arrays)))
    return np.where(all_hashes[nearest] == hashes, array_indices[nearest], -1)


def _selects_new_seed(kmers: np.ndarray, anchor_positions: np.ndarray) -> np.ndarray:
    """Return whether the minimizer of each k-mer window is the first occurrence of that seed."""
    minimizer_positions = minimizers(kmers)
    is_new = np.zeros(len(kmers), bool)
    is_new[minimizer_positions] = True
    seed_positions = np.flatnonzero(is_new)
    seed_positions = seed_positions[kmers[seed_positions].argsort(kind="stable")]
    is_new[seed_positions[1:]] = kmers[seed_positions[1:]] != kmers[seed_positions[:-1]]
    is_new[anchor_positions[anchor_positions < len(kmers)]] = False
    return is_new[minimizer_positions]


def _rolling_any(flags: np.ndarray, width: int) -> np.ndarray:
    prefix_sums = counts_to_offsets(flags)
    return prefix_sums[width:] > prefix_sums[:-width]


def _build_excerpts(blocks: list[dict] | None) -> list[_Excerpt]:
    runs: dict[tuple[int, int], list[dict]] = {}
    for i, block in enumerate(blocks or ()):
        runs.setdefault((block["source_id"], block["block"] - i), []).append(block)
    return [
        _Excerpt(
            source_id,
            run[0]["block"] * BLOCK_WORDS,
            "".join(part["words"] for part in run),
        )
        for (source_id, _), run in runs.items()
    ]


def _batch_excerpt_texts(
    excerpts: list[list[_Excerpt]],
) -> Iterator[tuple[int, list[str]]]:
    texts = [excerpt.text for doc_excerpts in excerpts for excerpt in doc_excerpts]
    return text_slices(pa.array(texts, pa.large_string()))


def _anchors_to_matches(
    anchors: np.ndarray,
    own: list[int],
    sources: list[list[int]],
    excerpts: list[_Excerpt],
) -> list[list[Match]]:
    """Return the matches for each excerpt, verifying anchors against the document's words, ``own``.

    Nearby anchors are merged when the words between them also match.
    """
    if not excerpts:
        return []
    source_ids, source_positions, positions = anchors
    anchors = anchors[
        :, np.lexsort((positions, positions - source_positions, source_ids))
    ]
    id_deltas, source_deltas, deltas = anchors[:, 1:] - anchors[:, :-1]
    run_starts = (
        np.flatnonzero(
            (id_deltas != 0) | (deltas != source_deltas) | (deltas > SEED_WINDOW)
        )
        + 1
    )
    source_ids, source_positions, positions = anchors.tolist()
    excerpt_starts = [excerpt[:2] for excerpt in excerpts]
    matches_by_excerpt: list[list[Match]] = [[] for _ in excerpts]
    for first, beyond in pairwise([0, *run_starts.tolist(), len(positions)]):
        for row in range(first, beyond):
            excerpt_idx = (
                bisect_right(excerpt_starts, (source_ids[row], source_positions[row]))
                - 1
            )
            if excerpt_idx < 0 or excerpts[excerpt_idx].source_id != source_ids[row]:
                continue
            source = sources[excerpt_idx]
            matches = matches_by_excerpt[excerpt_idx]
            pos = positions[row]
            source_pos = source_positions[row] - excerpts[excerpt_idx].first_word
            # Fast path: consecutive anchors on one diagonal usually belong to a single match.
            run_length = positions[beyond - 1] + SEED_WORDS - pos
            if (
                row == first
                and pos + run_length <= len(own)
                and own[pos : pos + run_length]
                == source[source_pos : source_pos + run_length]
            ):
                matches.append(Match(pos, source_pos, run_length))
                break
            seed = Match(pos, source_pos, SEED_WORDS)
            prev = matches[-1] if matches else None
            if (
                prev
                and 0
                < seed.end - prev.end
                == seed.source_end - prev.source_end
                <= SEED_WINDOW
                and own[prev.end : seed.end]
                == source[prev.source_end : seed.source_end]
            ):
                matches[-1] = Match(
                    prev.start, prev.source_start, seed.end - prev.start
                )
            elif own[pos : seed.end] == source[seed.source_start : seed.source_end]:
                matches.append(seed)
    return matches_by_excerpt


def _remove_passages(texts: list[str], found: pa.Array) -> list[tuple]:
    results = []
    for text, passages in zip(texts, found.to_pylist()):
        spans = []
        for start, end, source_id, identity in (
            passage.values() for passage in passages or ()
        ):
            sources = {source_id}
            if spans and not text[spans[-1][1] : start].strip(string.whitespace):
                start, prev_end, prev_sources, prev_identity = spans.pop()
                end = max(end, prev_end)
                identity = min(identity, prev_identity)
                sources.update(prev_sources)
            spans.append((start, end, sorted(sources), identity))
        bounds = [
            0,
            *(bound for removed_span in spans for bound in removed_span[:2]),
            len(text),
        ]
        results.append(
            ("".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2])), spans)
        )
    return results
