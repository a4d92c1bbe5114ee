"""Helpers for building small test corpora. All texts, names, numbers and keys are synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es or nt ea ti st wh ly".split(),
    "fi": "ka ku ki lä pä yk ssä ll uu ää kk vo jo mi".split(),
    "ru": "ст но то на ен ов ни ра во ко ро пр жи ще".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "One",
    "one",
    "a\x00b a\x00 a\u00a0b \x1c",
    "ÉCOLE école İstanbul ΟΔΟΣ 😀😀 e\u0301 漢字 \U000e0001",
    "  leading   and trailing  \n\n\nlines\r\nlines\r\n",
    "▁mark <s> </s> <unk> <|endoftext|> it's � \ufeff",
    "x" * 70_000,
    "the " * 20_000,
    "a" + " " * 300 + "b",
]

# Column names the operators also use, added to inputs to catch name collisions.
CONFLICTING_COLUMNS = (
    "key row node group root spans hits term place found length bucket stratum level kept score "
    "n_tokens ids first others held_out fingerprint redacted lang_pred items seed segments"
).split()


def split_words(text: str | None, lower: bool = False) -> list[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return [word.encode().lower().decode() for word in words] if lower else words


def random_prose(rng: random.Random, num_words: int, lang: str = "en") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, fraction: float) -> str:
    """Return ``text`` with approximately ``fraction`` of its words replaced."""
    return " ".join(
        f"w{rng.randrange(10**9)}" if rng.random() < fraction else word
        for word in text.split()
    )


def make_documents_df(spark: SparkSession, rows: list) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang])`` rows with the document schema plus ``CONFLICTING_COLUMNS``."""
    padded_rows = [
        (row[0], row[1], row[2] if len(row) > 2 else None, None, None) for row in rows
    ]
    return spark.createDataFrame(padded_rows, DOCUMENT_SCHEMA).withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    )


def edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return ``EDGE_CASE_TEXTS`` rows plus a duplicate row, a duplicate ID with different text, and a null ID."""
    rows = list(enumerate(EDGE_CASE_TEXTS, first_id))
    return [*rows, rows[3], (first_id + 3, "another text"), (None, "no id at all")]


def load_sample_rows(spark: SparkSession, data_dir: str) -> list[tuple]:
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    return [tuple(row) for row in docs_df.select("doc_id", "text", "lang").collect()]


def write_data_folder(
    spark: SparkSession, data_dir, rows: list, **tables: DataFrame
) -> str:
    for name, df in {"documents": make_documents_df(spark, rows), **tables}.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
