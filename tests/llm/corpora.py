"""Small synthetic test corpora. The languages, low-quality text and hosts are all fictional."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from tests.helpers import create_arrow_table, create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "north": ["ka", "ri", "tu", "mo", "se", "lin", "yk", "va"],
    "south": ["ço", "ña", "be", "do", "que", "is", "ra", "fé"],
    "east": ["жи", "ло", "на", "ст", "ве", "ум", "ко", "ры"],
}

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "size",
        "range",
        "_range",
        "kept",
        "content",
        "checksum",
        "head",
        "entry",
        "document",
        "flow",
        "weight",
    ),
    *(
        "id",
        "ids",
        "rank",
        "slot",
        "place",
        "label",
        "quality",
        "key",
        "host",
        "component",
        "length",
        "position",
    ),
)

# Nulls in each column, empty and blank texts, duplicate rows, two texts with the same ID, and one very long text.
EDGE_CASE_ROWS = [
    (9_001, None, "north", "a"),
    (9_002, "", None, "a"),
    (9_003, " \t\r\n\x0b\x0c", "south", None),
    (9_004, "12 + 34 = 46 !!", None, None),
    *[(9_005, "kari tumo kari selin ykva moka", "north", "b")] * 3,
    (9_006, "çoña bedo", "south", "b"),
    (9_006, "жило наст", "east", "b"),
    (None, "kari tumo without an id", None, "a"),
    (
        -(2**63),
        "e\u0301 \u0301a\u00a0b \U0001f600 İΣ \x00\x1c <|endoftext|>",
        None,
        "c",
    ),
    (2**63 - 1, " ".join(f"kari{i % 5_003} tumo" for i in range(30_000)), "north", "c"),
]


def generate_text(rng: random.Random, n_words: int, lang: str = "north") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def generate_documents(n_docs: int, seed: int = 0) -> list[tuple]:
    """Generate distinct documents of varying length in three languages, about half from source 'a'."""
    rng = random.Random(seed)
    langs = rng.choices(list(SYLLABLES), [3, 2, 1], k=n_docs)
    return [
        (
            doc_id,
            generate_text(rng, 10 + int(rng.expovariate(1 / 60)), lang),
            lang,
            rng.choice("aaabcd"),
        )
        for doc_id, lang in enumerate(langs)
    ]


def create_corpus_df(spark, rows, schema=DOCUMENTS_SCHEMA):
    """Create a multi-partition DataFrame with extra columns that collide with the operators' internal column names."""
    conflicting_exprs = (f"'mine' AS {name}" for name in CONFLICTING_COLUMNS)
    return (
        create_df(spark, rows, schema)
        .repartition(3)
        .selectExpr("*", *conflicting_exprs)
    )


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def write_table(data_dir: Path, name: str, rows, schema: str) -> str:
    pq.write_table(
        create_arrow_table(rows, StructType.fromDDL(schema)),
        data_dir / f"{name}.parquet",
    )
    return str(data_dir)
