"""Small edge-case corpora. All texts, credentials and corrupted rows are synthetic test data."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.literals import create_local_dataframe
from tests import support

_SYLLABLES = "ba ce di fo gu ha ki lo mu ne pa qui ro su te vi wo za ré ñu".split()


def generate_prose(n_words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


PASSAGE = generate_prose(60, seed=0)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two WORDS",
    "two words",
    "12 345 ...",
    PASSAGE,
    PASSAGE,
    PASSAGE.replace(" ", " \n\t"),
    f" {PASSAGE} ",
    PASSAGE.upper(),
    PASSAGE.replace(" ", " "),
    f"{generate_prose(30, 1)} {PASSAGE} {generate_prose(30, 2)} {PASSAGE}",
    " ".join(PASSAGE.split()[5:24]),
    " ".join(PASSAGE.split()[5:25]),
    "la " * 400,
    "a b c\n\n \na b c\na b c \nx # y * | <z>\r\n \n",
    "it's  we'll\n\n'd   x　　y \x1c z\x85 '' 1's 3.5, <|endoftext|>\x00 漢字 \U0001f30d é́!  ",
    "Released UNDER the MIT-License; under the mit license. İ K CC BY-NC cc by ncé Apache License, Version 2.0",
    "under the mit  \n license under the mit licensed apache license version 20 cc cc by nc under the MİT license",
    '\U0001f30d Token = "'
    + "0123456789abcdef" * 2
    + "\" password=short paſſword=abcdefg API_KEY':  ab+/_.=-",
    "secret=token=abcdef AKIA" + "A1" * 8 + " AKIASHORT " + "a" * 23 + " " + "f" * 24,
    generate_prose(400, 3),
    generate_prose(400, 3) + " end",
    generate_prose(60_000, 4) + f" {PASSAGE} under the MIT license token=abcdef12",
    "x" * 100_000,
]
# Short texts built from the characters most likely to expose bugs in a tokenizer's split pattern.
_TRICKY_CHARACTERS = "   \n\n\t\r\x0b\x1c\x85\u00a0\u2003\u3000\ufeff''stlldareA19.,!_é\u0301漢²\U0001f30d"
TRICKY_TEXTS = st.text(_TRICKY_CHARACTERS, max_size=30)


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a documents DataFrame with the given ids, defaulting to sequential ids from 0."""
    return create_local_dataframe(
        spark,
        zip(ids or range(len(texts)), texts, strict=True),
        "doc_id bigint, text string",
    )


def write_corpus(data_dir: Path, texts: Sequence[str | None]) -> str:
    """Write the texts to Parquet in reverse order, with synthetic labels that include nulls. Return the directory."""
    ids = pa.array(range(len(texts))[::-1], pa.int64())
    columns = {
        "doc_id": ids,
        "text": pa.array(texts[::-1], pa.string()),
        "lang": pa.array(
            [["en", "de", None][i % 3] for i in range(len(texts))], pa.string()
        ),
        "source": pa.nulls(len(texts), pa.string()),
        "n_chars": pa.nulls(len(texts), pa.int64()),
    }
    pq.write_table(pa.table(columns), data_dir / "documents.parquet")
    toxic = pa.array([[0, 1, 0, None][i % 4] for i in range(len(texts))], pa.int32())
    pq.write_table(
        pa.table({"doc_id": ids, "quality": toxic, "toxic": toxic}),
        data_dir / "labels.parquet",
    )
    return str(data_dir)


def read_texts(data_dir: str) -> list[str | None]:
    """Read the texts in doc_id order. Assumes sequential ids starting at 0."""
    return (
        pq.read_table(f"{data_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


def run_sql(statement: str, data_dir: str) -> pa.Table:
    return support.run_sql(statement, data_dir, ["documents"])


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row.doc_id)
