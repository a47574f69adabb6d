"""Small test corpora. All texts are synthetic."""

import base64
import random
import string
import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from jobsieve.llm.queries import get_vocabulary_path

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Characters that commonly break tokenizers, case folding and word splitting.
EDGE_CASE_CHARS = (
    "   \n\n\t\r''.,<-_0stmdrevlSIaéİΣß中٣½😀\u0301\u0338\xa0\x85\u2003\u3000\x1c\x00"
)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row block score ids start length offset kept words fingerprint found place fold label "
    "features identity n_words shard rank dimension payload original group key best code error "
    "vector digest node term terms"
).split()

_SYLLABLES = {
    "aa": "ka lo mi ta ru ne so pi hu ya".split(),
    "bb": "str ung ech ver sch tz ei pf ö ck".split(),
    "cc": "ми ра то ве ну ко ды шё зя пр".split(),
}


def generate_prose(n_words: int, seed: int, lang: str = "aa") -> str:
    """Generate sentences in a synthetic language; about a third of the words are short and common."""
    rng = random.Random(seed)
    syllables = _SYLLABLES[lang]
    syllable_counts = rng.choices([1, 3, 4], k=n_words)
    words = ["".join(rng.choices(syllables, k=count)) for count in syllable_counts]
    sentences = (
        " ".join(words[start : start + 11]).capitalize() + "."
        for start in range(0, n_words, 11)
    )
    return "".join(sentence + rng.choice("   \n") for sentence in sentences).strip()


def make_multilingual_documents(count: int, seed: int) -> list[dict]:
    """Generate one document per language (`l0`, `l1`, ...), each with its own ten-word vocabulary."""
    rows = []
    for doc_id in range(count):
        letters = random.Random(doc_id).choices(string.ascii_lowercase, k=60)
        vocabulary = ["".join(letters[start : start + 6]) for start in range(0, 60, 6)]
        text = " ".join(random.Random(seed).choices(vocabulary, k=40))
        rows.append({"doc_id": doc_id, "text": text, "lang": f"l{doc_id}"})
    return rows


def make_edge_case_documents() -> list[dict]:
    """Return regular prose, then duplicate and edge-case texts, then duplicate, null and extreme IDs."""
    rows = [
        (n, generate_prose(30 + 9 * n, n, lang), lang)
        for n, lang in enumerate([*_SYLLABLES] * 10)
    ]
    base_text = rows[29][1]
    texts = [
        *(
            None,
            "",
            " \t\n\v\f\r ",
            "x",
            "one two",
            "12 34 56",
            "<|endoftext|> <|startoftext|>",
        ),
        *(
            base_text,
            base_text,
            base_text.upper(),
            base_text + " ka",
            f"{generate_prose(40, 98)} {base_text[:333]}é ka",
        ),
        *(
            "it's I'LL we're 'tis  ''s 'r'e\n\n x\xa0 y ",
            EDGE_CASE_CHARS * 9,
            "a" * 20_000,
            "ha " * 3000,
        ),
        *(
            "same\nsame\n \n \nsame \nsame",
            "\x00" * 120,
            "\x00" * 60,
            generate_prose(40_000, 99),
        ),
    ]
    rows += [(100 + n, text, None if n % 2 else "aa") for n, text in enumerate(texts)]
    rows += [
        rows[3],
        rows[3],
        (4, generate_prose(70, 97), "aa"),
        (None, rows[6][1], "aa"),
    ]
    rows += [
        (None, None, None),
        (-(2**63), generate_prose(25, 96), "aa"),
        (2**62, generate_prose(25, 96), "aa"),
    ]
    return [dict(zip(DOCUMENTS_SCHEMA.names, (*row, None, None))) for row in rows]


def create_documents_df(spark, rows: list[dict], n_partitions: int = 3) -> DataFrame:
    df = spark.createDataFrame(pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA))
    return with_conflicting_columns(df.repartition(n_partitions))


def numbered(texts: list[str | None], lang: str = "aa") -> list[dict]:
    return [{"doc_id": n, "text": text, "lang": lang} for n, text in enumerate(texts)]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMN_NAMES, "a.b"], F.lit("extra"))
    )


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids


@cache
def library_bpe(name: str) -> tiktoken.Encoding:
    lines = map(bytes.split, Path(get_vocabulary_path(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def unpack_token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def compute_crc32(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@cache
def _tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer
