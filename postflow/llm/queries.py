"""Predefined queries that run the operators on a directory of tables.

Each query takes ``(spark, data_dir)``, where the directory contains ``documents.parquet`` and,
as needed, ``labels``, ``benchmark``, ``pages`` and ``embeddings``. Long outputs are reported as digests.
Tokenizer files are read from the directory set in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm import (
    decontamination,
    language,
    lm_scoring,
    minhash,
    pieces,
    pii,
    quality,
    secret_scan,
    spans,
    token_store,
    vector_codes,
    warc,
)
from postflow.llm.segments import resolve_tokenizer_path
from postflow.session import new_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(num_folds: int, fold: int) -> Column:
    """Check whether ``doc_id`` hashes to the given fold. Documents with a null id are in no fold."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold,
        F.lit(False),
    )


def _build_span_report(spans_df: DataFrame, base_kinds: tuple[str, ...]) -> DataFrame:
    """Report per-kind counts and a digest of the ``base_kinds`` spans, plus a listing of all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return spans_df.select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(spans.format_spans(filter_by_kind(*base_kinds)), 256).alias(
            "base_sha256"
        ),
        spans.format_spans(F.col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check documents against quality thresholds that reject at most 5% of good documents per language."""
    verdicts = quality.evaluate_quality(
        table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    )
    return verdicts.select(
        "doc_id",
        *quality.SIGNALS[:5],
        "base_failed",
        "kept",
        "level",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, holding out a seventh of the documents from training."""
    docs = table(spark, data_dir, "documents").select(
        "doc_id", "text", _in_fold(7, 2).alias("held_out")
    )
    model = lm_scoring.train(docs.filter(~F.col("held_out")))
    scored = lm_scoring.score(docs, model, keep=("doc_id", "held_out"))
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's spans of personal identifiers and of terms that would disclose one."""
    docs = table(spark, data_dir, "documents")
    return _build_span_report(
        pii.sanitise(docs, pii.find_disclosing_terms(docs)), pii.IDENTIFIER_KINDS
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents that share 80% of their two-word shingles."""
    return minhash.near_duplicates(
        table(spark, data_dir, "documents"), minhash.MinHash(shingle_words=2)
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents when fitting the filters."""
    docs = table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", _in_fold(5, 0).alias("held_out")
    )
    return language.identify_language(
        docs,
        language.fit_filters(docs.filter(~F.col("held_out"))),
        keep=("doc_id", "held_out"),
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's SentencePiece ids and of the text decoded from them."""
    model = pieces.PieceModel.load(resolve_tokenizer_path(PIECE_MODEL))
    encoded = pieces.encode(table(spark, data_dir, "documents"), model).withColumn(
        "ids_sha256", F.sha2("ids", 256)
    )
    decoded = pieces.decode(encoded, model, keep=("doc_id", "n_tokens", "ids_sha256"))
    return decoded.select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256")
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contaminated document with the matched benchmark item and its similarity."""
    return decontamination.find_contamination(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    ).drop("row_key")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to a store in scratch space, and report what is read back."""
    docs = table(spark, data_dir, "documents")
    store_path = new_scratch_path(spark, "token-store")
    token_store.write_texts(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), END_OF_DOCUMENT, store_path
    )
    return token_store.read_tokens(spark, store_path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's credential spans, detected by pattern matching or randomness scoring."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = secret_scan.RandomnessModel.fit(secret_scan.generate_labelled_samples(docs))
    return _build_span_report(
        secret_scan.scan_secrets(docs, model), secret_scan.PATTERN_KINDS
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives in scratch space, and report the records that are read back."""
    archive_dir = new_scratch_path(spark, "web-archive")
    warc.write_archives(table(spark, data_dir, "pages"), archive_dir)
    records = warc.read_archives(spark, archive_dir).filter(
        F.col("record_type").isin(warc.RESPONSE, warc.REVISIT)
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each embedding to a 16-byte code and report the error per vector and per label."""
    vectors = table(spark, data_dir, "embeddings")
    codebooks = vector_codes.fit_codebooks(vectors)
    codes = vector_codes.encode(vectors, codebooks, keep=("vec_id", "label"))
    return vector_codes.with_group_error(codes, "label", "label_error").select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks.digest()).alias("codebooks_sha256"),
    )
