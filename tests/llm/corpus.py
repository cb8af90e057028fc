"""Builders for small test corpora and reference implementations of the operators."""

import os
import random
import struct
import zlib
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from starsift.llm.queries import WORD_TOKENIZER

TEXT, LONG = pa.string(), pa.int64()
# The operators' internal and output columns, added to every table to test for name collisions.
CONFLICTING_COLUMNS = dict.fromkeys(
    "block content count epoch fingerprint host id key length n_tokens part path paths payload "
    "place row score sequence_id start vector weight".split(),
    TEXT,
)
TABLE_SCHEMAS = {
    "documents": {
        "doc_id": LONG,
        "text": TEXT,
        "lang": TEXT,
        "source": TEXT,
        "n_chars": LONG,
    },
    "labels": {"doc_id": LONG, "quality": pa.int32()},
    "embeddings": {"vec_id": LONG, "embedding": pa.list_(pa.float32())},
    "pages": {"page_id": LONG, "url": TEXT, "html": TEXT},
    "conversations": {"conv_id": LONG, "turn": LONG, "role": TEXT, "text": TEXT},
}


def write_corpus(folder, **tables):
    """Write all corpus tables to ``folder`` and return its path.

    Rows are tuples of each table's leading columns. Omitted tables are written empty.
    """
    for name, columns in TABLE_SCHEMAS.items():
        rows = [
            dict.fromkeys(CONFLICTING_COLUMNS, "x") | dict(zip(columns, row))
            for row in tables.get(name, [])
        ]
        table = pa.Table.from_pylist(rows, pa.schema(columns | CONFLICTING_COLUMNS))
        pq.write_table(table, Path(folder, f"{name}.parquet"))
    return str(folder)


def generate_text(seed, num_words):
    """Generate deterministic sentences of synthetic words."""
    rng = random.Random(seed)
    syllables = "an ble co da en fi go he in jo ka lu me no or pe qui ra so th".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    sentences = (" ".join(words[start : start + 9]) for start in range(0, num_words, 9))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def make_edge_case_documents():
    """Return synthetic document rows with unique IDs and edge-case texts."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c ",
        "one",
        "Two WORDS",
        "ΣΑΣ İstanbul straße é 😀 日本語 no-break\x1cfile\x85next",
        "nul\0inside it's <|endoftext|> 1234",
        "x" * 30_000,
        generate_text(1, 30_000),
        *[generate_text(2, 300)] * 3,
        generate_text(2, 300).upper(),
        generate_text(3, 3000),
        generate_text(3, 3000) + " more",
        *(generate_text(seed, 40 * seed) for seed in range(4, 30)),
    ]
    ids = [-(1 << 62), -7, *range(0, 3 * len(texts) - 9, 3), (1 << 62) + 1]
    sources = ["big", "big", None, "big", "", "small"]
    return [
        (doc_id, text, None, sources[i % 6])
        for i, (doc_id, text) in enumerate(zip(ids, texts))
    ]


def tokenizer_file(name=WORD_TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_text(text, eos_token_id, name=WORD_TOKENIZER):
    return [
        *_tokenizer(name).encode(text or "", add_special_tokens=False).ids,
        eos_token_id,
    ]


def compute_crc32(token_ids):
    return zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids))


@cache
def _tokenizer(name):
    return Tokenizer.from_file(tokenizer_file(name))
