"""Encode texts as token ids using a tokenizer file from the `tokenizers` library.

The library spends most of its time re-encoding repeated words. When the tokenizer config guarantees
that no token spans certain boundaries, texts are split at those boundaries and each distinct piece
is encoded once and cached. The resulting ids are identical to those from encoding the whole text.
"""

import json
import os
import string
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from jobsieve.llm.batches import (
    WorkerSingleton,
    lengths_to_bounds,
    flat_bytes,
    iter_row_slices,
)
from jobsieve.llm.piece_cache import TOKEN_ID_DTYPE, PieceCache

# Normalizers and pre-tokenizers for which `_find_safe_split_points` is valid.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"

# Input bytes per tokenizer call, limited because the output is far larger than the input.
_CALL_BYTES = 64 << 10


class TextEncoder:
    """Tokenizer wrapper that adds no special tokens and treats any in the input as plain text."""

    def __init__(self, tokenizer_json: str) -> None:
        # A Spark task gets one core, but the library defaults to one thread per machine core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._may_cut = _splits_into_words(json.loads(tokenizer_json))
        self._cache = PieceCache(self._encode_pieces)
        self.vocabulary_size = max(self._tokenizer.get_vocab().values()) + 1

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and row bounds, with `end_id` appended to each text."""
        data, bounds = flat_bytes(texts)
        split_mask = (
            _find_safe_split_points(data)
            if self._may_cut
            else np.zeros(len(data) + 1, bool)
        )
        # A split before a text's last byte may be based on lookahead into the next text.
        split_mask[bounds[1:] - 1] = False
        split_mask[bounds] = True
        piece_bounds = np.flatnonzero(split_mask)
        ids, id_bounds = self._cache.encode(data, piece_bounds)
        id_bounds = id_bounds[np.searchsorted(piece_bounds, bounds)]
        return np.insert(ids, id_bounds[1:], end_id), id_bounds + np.arange(len(bounds))

    def _encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [], []
        for row_slice in iter_row_slices(
            lengths_to_bounds(list(map(len, pieces))), _CALL_BYTES
        ):
            texts = list(map(bytes.decode, pieces[row_slice]))
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            ids_per_piece = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(ids_per_piece), TOKEN_ID_DTYPE))
            lengths.extend(map(len, ids_per_piece))
        return np.concatenate(ids), lengths_to_bounds(lengths)


def create_shared_encoder(spark: SparkSession, tokenizer_file: str) -> WorkerSingleton:
    """Create a per-worker `TextEncoder`. Only the driver needs access to `tokenizer_file`."""
    return WorkerSingleton(
        spark, TextEncoder, Path(tokenizer_file).read_text(encoding="utf-8")
    )


def _splits_into_words(config: dict) -> bool:
    def get_steps(stage: dict | None, steps_key: str) -> list[dict]:
        return stage.get(steps_key, [stage]) if stage else []

    first, *rest = get_steps(config["pre_tokenizer"], "pretokenizers") or [{}]
    return (
        all(
            step in _LOCAL_NORMALIZERS
            for step in get_steps(config["normalizer"], "normalizers")
        )
        and any(first | splitter == first for splitter in _WORD_SPLITTERS)
        and all(step["type"] == "ByteLevel" for step in rest)
        and all(token["special"] for token in config["added_tokens"])
    )


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where splitting does not change tokenization.

    Splits are safe before a space that precedes a word, between a letter and following punctuation,
    and on both sides of an isolated newline.
    """

    def byte_mask(byte_values: bytes) -> np.ndarray:
        table = bytes(value in byte_values for value in range(256))
        return np.frombuffer(raw_bytes.translate(table), bool)

    raw_bytes = data.tobytes()
    is_visible_ascii = (data > 0x20) & (data < 0x7F)
    can_start_word = (data > 0x20) & ~byte_mask(_UNICODE_SPACE_LEAD_BYTES)
    is_letter = byte_mask(string.ascii_letters.encode())
    is_punctuation = byte_mask(string.punctuation.encode())
    is_isolated_newline = (
        is_visible_ascii[:-2] & (data[1:-1] == ord("\n")) & can_start_word[2:]
    )

    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[:-2] = (data[:-1] == ord(" ")) & can_start_word[1:]
    split_mask[1:-1] |= is_letter[:-1] & is_punctuation[1:]
    split_mask[1:-2] |= is_isolated_newline
    split_mask[2:-1] |= is_isolated_newline
    return split_mask
