"""Builders for small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import struct
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterloom.llm.queries import EOS_TOKEN_ID, TOKENIZER_FILE
from meterloom.llm.tokenizing import resolve_vocabulary_path

SYLLABLES = "ba ke ri so tu lan mer pil dos vun ch st".split()

# Names that the operators use for their output and intermediate columns.
CLASHING_NAMES = (
    "kept score n_words failure_bits measured spans redacted start length ids shard node hub row "
    "bucket position selected noise label draw payload content key item_id similarity _salt _block"
).split()


def generate_text(
    seed: int, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with new placeholder words."""
    words = text.split()
    for position in positions:
        words[position] = f"edit{position}x{'y'.join(map(str, positions))}"
    return " ".join(words)


def table(
    spark: SparkSession, rows: Iterable[tuple], **types: pa.DataType
) -> DataFrame:
    """Build a DataFrame with extra columns that expose column name collisions in operators."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )
    extra_columns = {
        name: F.lit("extra") for name in CLASHING_NAMES if name not in types
    }
    return spark.createDataFrame(arrow_table).withColumns(extra_columns)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows with optional lang, source and n_chars."""
    string, int64 = pa.string(), pa.int64()
    return table(
        spark,
        rows,
        doc_id=int64,
        text=string,
        lang=string,
        source=string,
        n_chars=int64,
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "one"),
    (None, generate_text(1, 30)),
    (None, None),
    (5, generate_text(2, 40)),
    (5, generate_text(2, 40)),
    (6, generate_text(3, 20)),
    (6, generate_text(4, 25)),
    (
        -7,
        'İstanbul ΟΔΟΣ é it\'s 温度　😀 no\xa0break <|endoftext|> 3.14 a\x00b "so!"...',
    ),
    (2**62, generate_text(5, 60_000)),
    (8, "x" * 30_000),
]


def get_reference_token_ids(
    texts: Iterable[str | None], tokenizer: str = TOKENIZER_FILE
) -> list[bytes]:
    """Tokenize each text in one call, append the EOS token and pack the IDs as 32-bit integers."""
    encode = Tokenizer.from_file(resolve_vocabulary_path(tokenizer)).encode
    sequences = (
        [*encode(text or "", add_special_tokens=False).ids, EOS_TOKEN_ID]
        for text in texts
    )
    return [struct.pack(f"<{len(token_ids)}I", *token_ids) for token_ids in sequences]
