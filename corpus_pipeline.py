"""Five-stage pipeline that cleans raw documents and tokenizes them.

Each stage is a function of ``(spark, docs, sf_dir)`` applied to the previous stage's output. All but
the last return only the columns of ``documents``. The first stage drops texts that are null or contain
no letters; later stages treat null text as empty. Only the second stage removes duplicate rows.
Null ids and labels are preserved, texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm import decontamination, language, minhash, pieces, secret_scan
from postflow.llm.queries import PIECE_MODEL, table
from postflow.llm.segments import resolve_tokenizer_path
from postflow.plans.materialize import materialize

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language filters on the labelled documents, drop unidentified documents, and set ``lang``.

    If there is no labelled text to train on, every text that contains a letter is kept.
    """
    docs = docs.select(*COLUMNS)
    return language.filter_identified(docs, language.fit_filters(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping one per group."""
    return minhash.drop_near_duplicates(docs.select(*COLUMNS))


def drop_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or edited copy of an item in the ``benchmark`` table."""
    docs = docs.select(*COLUMNS)
    return decontamination.drop_contaminated(
        docs,
        decontamination.find_contamination(docs, table(spark, sf_dir, "benchmark")),
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars`` for redacted documents."""
    docs = docs.select(*COLUMNS)
    scanned = secret_scan.scan_secrets(
        docs,
        secret_scan.RandomnessModel.fit(secret_scan.generate_labelled_samples(docs)),
    )
    n_chars = F.when(F.size("spans") > 0, F.length("redacted")).otherwise(
        F.col("n_chars")
    )
    return scanned.withColumns({"text": F.col("redacted"), "n_chars": n_chars}).select(
        *COLUMNS
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with SentencePiece, returning ``doc_id``, ``lang``, ``source``, ``n_tokens`` and int32 ``ids``."""
    return pieces.encode(
        docs,
        pieces.PieceModel.load(resolve_tokenizer_path(PIECE_MODEL)),
        keep=("doc_id", "lang", "source"),
    )


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_copies),
    ("secrets", redact_secrets),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each stage's output as Parquet."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
