"""Dictionary-encode the words in a batch of texts for use in NumPy kernels."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from jobsieve.llm.batches import (
    to_binary_array,
    lengths_to_bounds,
    get_row_bounds,
    flat_bytes,
)


class EncodedWords(NamedTuple):
    """The dictionary-encoded words of a batch.

    `distinct` is the dictionary, `numbers` holds each word's dictionary index in text order, and
    `counts` holds the word count of each text.
    """

    distinct: pa.StringArray
    numbers: np.ndarray
    counts: np.ndarray


def encode_words(texts: pa.Array, separators: bytes = b"") -> EncodedWords:
    """Lowercase A-Z, split on ASCII whitespace and ASCII `separators`, and dictionary-encode."""
    table = bytes(
        ord(" ") if byte in separators else byte for byte in bytes(range(256)).lower()
    )
    data, bounds = flat_bytes(texts)
    normalized = np.frombuffer(data.tobytes().translate(table), np.uint8)
    word_lists = pc.ascii_split_whitespace(
        to_binary_array(normalized, bounds).view(pa.string())
    )
    is_word = np.diff(get_row_bounds(word_lists.flatten())) > 0
    encoded = word_lists.flatten().filter(is_word).dictionary_encode()
    counts = np.diff(lengths_to_bounds(is_word)[get_row_bounds(word_lists)])
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), counts)
