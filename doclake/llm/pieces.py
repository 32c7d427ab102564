"""Encode text as SentencePiece token ids (Kudo and Richardson, 2018), and decode ids back to text.

The ``sentencepiece`` package is used only to parse the model file and normalize text. Segmentation
uses the streaming search in ``viterbi``, which produces the same ids as that package.
"""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    get,
    lit,
    make_valid_utf8,
    size,
    split,
    substr,
    transform,
    unhex,
)
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from doclake.functions.arrays import ColumnOrName, bind_once
from doclake.llm.tasks import to_list_array, map_texts
from doclake.llm.viterbi import SPACE, StreamingViterbi, Vocabulary
from doclake.llm.words import counts_to_offsets

DEFAULT_MODEL = "piece_bpe_32k.model"

_PieceType = ModelProto.SentencePiece


class Tokenizer:
    """A SentencePiece unigram or BPE tokenizer. The model file is read only on the driver."""

    def __init__(self, model_path: str | None = None) -> None:
        """Load the model from ``model_path``, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
        path = Path(model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
        self._serialized = path.read_bytes()
        self._model = ModelProto.FromString(self._serialized)
        trainer_spec = self._model.trainer_spec
        if trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
            raise ValueError(f"{path} is neither a unigram nor a BPE model")
        piece_types = {entry.type for entry in self._model.pieces}
        if trainer_spec.treat_whitespace_as_suffix or piece_types & {
            _PieceType.USER_DEFINED,
            _PieceType.UNUSED,
        }:
            raise ValueError(
                f"{path} has trailing spaces, user-defined or unused pieces"
            )

    def tokenize(self, docs: DataFrame) -> DataFrame:
        """Add ``token_ids`` and ``n_tokens`` to every row, including duplicates, without a shuffle."""
        encoded = docs.withColumn("token_ids", self.encode("text"))
        return encoded.withColumn("n_tokens", size("token_ids").cast("long"))

    def encode(self, text: ColumnOrName) -> Column:
        """Encode text of any length as token ids, without truncation. Null and empty texts yield no ids."""
        serialized = self._serialized
        vocabulary = self.vocabulary()

        def make_encode_fn() -> Callable[[list[str]], pa.Array]:
            normalize = SentencePieceProcessor(model_proto=serialized).normalize
            encoder = StreamingViterbi(vocabulary)

            def encode_batch(texts: list[str]) -> pa.Array:
                token_ids = encoder.encode(list(map(normalize, texts)))
                return (
                    token_ids
                    if vocabulary.byte_ids
                    else _collapse_unknown_runs(token_ids, vocabulary.unknown_id)
                )

            return encode_batch

        return map_texts(make_encode_fn, "array<int>", text)

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode token ids to normalized text, returning null for a null array.

        Control ids decode to an empty string. Null and out-of-vocabulary ids are treated as unknown,
        and invalid UTF-8 bytes become U+FFFD. The model represents spaces as U+2581, so a literal
        U+2581 decodes to a space.
        """
        hex_pieces = [piece_bytes.hex() for piece_bytes in self._spellings()]
        piece_lookup = split(lit(",".join(hex_pieces)), ",")
        unknown_hex = hex_pieces[self._model.trainer_spec.unk_id]
        hex_tokens = transform(
            ids,
            lambda token_id: coalesce(get(piece_lookup, token_id), lit(unknown_hex)),
        )
        text = make_valid_utf8(unhex(array_join(hex_tokens, "")).cast("string"))
        if not self._model.normalizer_spec.add_dummy_prefix:
            return text
        return bind_once(
            text,
            lambda decoded: substr(decoded, decoded.startswith(" ").cast("int") + 1),
        )

    def vocabulary(self) -> Vocabulary:
        entries = list(enumerate(self._model.pieces))
        normal_entries = [
            (token_id, entry)
            for token_id, entry in entries
            if entry.type == _PieceType.NORMAL
        ]
        byte_piece_ids = {
            entry.piece: token_id
            for token_id, entry in entries
            if entry.type == _PieceType.BYTE
        }
        return Vocabulary(
            ids={entry.piece: token_id for token_id, entry in normal_entries},
            scores={entry.piece: entry.score for _, entry in normal_entries},
            by_merges=self._model.trainer_spec.model_type == TrainerSpec.BPE,
            unknown_id=self._model.trainer_spec.unk_id,
            byte_ids=tuple(byte_piece_ids[name] for name in sorted(byte_piece_ids)),
        )

    def _spellings(self) -> list[bytes]:
        special_bytes = {
            _PieceType.CONTROL: b"",
            _PieceType.UNKNOWN: self._model.trainer_spec.unk_surface.encode(),
        }

        def piece_to_bytes(entry: _PieceType) -> bytes:
            if entry.type == _PieceType.BYTE:
                return bytes([int(entry.piece.strip("<>"), 16)])
            return special_bytes.get(
                entry.type, entry.piece.replace(SPACE, " ").encode()
            )

        return list(map(piece_to_bytes, self._model.pieces))


def _collapse_unknown_runs(token_ids: pa.ListArray, unknown_id: int) -> pa.ListArray:
    """Collapse each run of consecutive unknown ids within a list into a single id."""
    flat_ids = token_ids.values.to_numpy()
    offsets = token_ids.offsets.to_numpy()
    keep_mask = (flat_ids != unknown_id) | (np.diff(flat_ids, prepend=-1) != 0)
    keep_mask[offsets[offsets < len(flat_ids)]] = True
    return to_list_array(flat_ids[keep_mask], counts_to_offsets(keep_mask)[offsets])
