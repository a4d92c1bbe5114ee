"""On-disk storage for token ids, at about 1.5 bytes per token.

Ids are replaced by their frequency rank in the corpus, so that most fit in one byte, and the
ranks are encoded with ``varint``. A store is a directory of three Parquet tables, which lets Spark commit
the files exactly once on any file system and split them for reading:

``shards``      one row per document in ascending ``doc_id`` order across the files: ``doc_id``,
                ``shard``, ``offset`` (token offset within the shard), ``n_tokens``, ``control``, ``data``
``vocabulary``  ``rank``, ``token_id`` and ``uses``
``index``       ``shard`` and ``start`` (the shard's global token offset). It is written last.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postflow.llm import varint
from postflow.llm.batches import (
    binary_array,
    sizes_to_offsets,
    flatten_bytes,
    limit_arrow_batch_size,
    map_slices,
    iter_slices,
)
from postflow.llm.segments import ID, add_boundary_tokens
from postflow.llm.word_encoder import WordEncoder
from postflow.session import new_scratch_path

SHARD_SCHEMA = (
    "doc_id long, shard int, offset long, n_tokens long, control binary, data binary"
)
VOCABULARY_SCHEMA = "rank int, token_id int, uses long"
INDEX_SCHEMA = "shard int, start long"

# Documents with encoded ids not yet mapped to ranks, plus a final row per task with its token counts in ``uses``.
_STAGING_SCHEMA = (
    "doc_id long, n_tokens long, control binary, data binary, uses array<long>"
)

# Converts a column to flattened token ids and per-row offsets.
IdSource = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def _make_tokenize_fn(
    spark: SparkSession, tokenizer_path: str, end_id: int
) -> IdSource:
    worker_cache = spark.sparkContext.broadcast({})
    encoder = WordEncoder(Path(tokenizer_path).read_text(encoding="utf-8"))

    def tokenize_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Each worker reuses its first encoder, so the word cache persists across tasks.
        return add_boundary_tokens(
            *worker_cache.value.setdefault("encoder", encoder).encode(texts),
            [],
            [end_id],
        )

    return tokenize_batch


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Return ``doc_id`` and ``ids``: the text's token ids followed by ``end_id``, packed as little-endian uint32.

    ``tokenizer_path`` is a ``tokenizers`` JSON file on the driver. No other special tokens
    are added, and null text is treated as empty.
    """
    tokenize_batch = _make_tokenize_fn(docs.sparkSession, tokenizer_path, end_id)
    return map_slices(
        docs,
        ["doc_id"],
        "ids binary",
        lambda texts: [binary_array(*tokenize_batch(texts))],
    )


def _unpack_ids(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(packed)
    return data.view(ID), offsets // ID.itemsize


def _encode_ids(values: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
    encoded = [
        binary_array(*stream).cast(pa.binary())
        for stream in varint.encode(values, offsets)
    ]
    return [pa.array(np.diff(offsets)), *encoded]


def _decode_ids(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    offsets = sizes_to_offsets(batch.column("n_tokens").to_numpy())
    control, data = (
        flatten_bytes(batch.column(name))[0] for name in ("control", "data")
    )
    return varint.decode(control, data, offsets), offsets


def _stage_tokens(df: DataFrame, column: str, get_ids: IdSource) -> DataFrame:
    """Extract, count and encode the token ids in one pass, and stage them in scratch space."""
    spark = df.sparkSession
    schema = to_arrow_schema(StructType.fromDDL(_STAGING_SCHEMA))

    def encode_and_count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_counts = np.zeros(0, np.int64)
        for batch in iter_slices(batches, column):
            ids, offsets = get_ids(batch.column(column))
            updated_counts = np.bincount(ids, minlength=len(token_counts))
            updated_counts[: len(token_counts)] += token_counts
            token_counts = updated_counts
            null_uses = pa.nulls(len(batch), schema.field("uses").type)
            yield pa.record_batch(
                [batch.column("doc_id"), *_encode_ids(ids, offsets), null_uses], schema
            )
        yield pa.RecordBatch.from_pylist([{"uses": token_counts}], schema)

    limit_arrow_batch_size(spark)
    path = new_scratch_path(spark, "token-ids")
    staged = df.select(F.col("doc_id").cast("long"), column).mapInArrow(
        encode_and_count, _STAGING_SCHEMA
    )
    # Tiebreakers let range partitioning split rows that share a doc_id across partitions.
    tiebreakers = {
        "content": F.xxhash64("control", "data"),
        "row": F.monotonically_increasing_id(),
    }
    staged.withColumns(tiebreakers).write.parquet(path, compression="zstd")
    return spark.read.schema(f"{_STAGING_SCHEMA}, content long, row long").parquet(path)


def write_tokens(tokenized: DataFrame, path: str) -> None:
    """Write ``doc_id`` and ``ids``, as returned by ``tokenize``, to a store at a new ``path``.

    Null ``doc_id`` values sort last. Rows with the same ``doc_id`` are all kept, adjacent and ordered
    by a hash of their ids. Null ``ids`` are treated as empty. The driver holds one number per
    vocabulary entry and one per file.
    """
    _write_store(_stage_tokens(tokenized, "ids", _unpack_ids), path)


def write_texts(docs: DataFrame, tokenizer_path: str, end_id: int, path: str) -> None:
    """Tokenize and write documents, like ``tokenize`` then ``write_tokens`` but with one fewer Python pass."""
    _write_store(
        _stage_tokens(
            docs, "text", _make_tokenize_fn(docs.sparkSession, tokenizer_path, end_id)
        ),
        path,
    )


def _write_store(staged: DataFrame, path: str) -> None:
    spark = staged.sparkSession
    token_counts = (
        staged.select(F.posexplode("uses").alias("token_id", "uses"))
        .where("uses > 0")
        .groupBy("token_id")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
        .sort_by([("uses", "descending"), ("token_id", "ascending")])
    )
    token_ids = token_counts.column("token_id").to_numpy()
    ranks = np.zeros(token_ids.max(initial=0) + 1, ID)
    ranks[token_ids] = np.arange(len(token_ids))
    column_names = StructType.fromDDL(SHARD_SCHEMA).names

    def encode_ranks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for batch in iter_slices(batches, "data"):
            ids, offsets = _decode_ids(batch)
            location_columns = [
                batch.column("doc_id"),
                batch.column("shard"),
                pa.array(token_offset + offsets[:-1]),
            ]
            token_offset += offsets[-1]
            yield pa.record_batch(
                [*location_columns, *_encode_ids(ranks[ids], offsets)],
                names=column_names,
            )

    sort_keys = [F.col("doc_id").asc_nulls_last(), "content", "row"]
    sorted_df = (
        staged.where("n_tokens IS NOT NULL")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    sorted_df = sorted_df.select(
        "doc_id", F.spark_partition_id().alias("shard"), "n_tokens", "control", "data"
    )
    sorted_df.mapInArrow(encode_ranks, SHARD_SCHEMA).write.parquet(
        f"{path}/shards", compression="zstd"
    )

    vocabulary = token_counts.add_column(
        0, "rank", pa.array(np.arange(len(token_ids), dtype=np.int32))
    )
    spark.createDataFrame(vocabulary, VOCABULARY_SCHEMA).coalesce(1).write.parquet(
        f"{path}/vocabulary"
    )
    shard_sizes = (
        spark.read.schema(SHARD_SCHEMA)
        .parquet(f"{path}/shards")
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("size"))
        .toArrow()
        .sort_by("shard")
    )
    index = pa.table(
        {
            "shard": shard_sizes.column("shard"),
            "start": sizes_to_offsets(shard_sizes.column("size").to_numpy())[:-1],
        }
    )
    spark.createDataFrame(index, INDEX_SCHEMA).coalesce(1).write.parquet(
        f"{path}/index"
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read a store as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and the original ``ids``."""
    index = (
        spark.read.schema(INDEX_SCHEMA)
        .parquet(f"{path}/index")
        .toArrow()
        .sort_by("shard")
    )
    shards = index.column("shard").to_numpy()
    starts = index.column("start").to_numpy()
    token_ids = (
        spark.read.schema(VOCABULARY_SCHEMA)
        .parquet(f"{path}/vocabulary")
        .toArrow()
        .sort_by("rank")
        .column("token_id")
        .to_numpy()
        .astype(ID)
    )

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_slices(batches, "data"):
            ranks, offsets = _decode_ids(batch)
            shard_starts = starts[
                np.searchsorted(shards, batch.column("shard").to_numpy())
            ]
            start = shard_starts + batch.column("offset").to_numpy()
            ids = binary_array(token_ids[ranks], offsets).cast(pa.binary())
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "start": start,
                    "n_tokens": batch.column("n_tokens"),
                    "ids": ids,
                }
            )

    return (
        spark.read.schema(SHARD_SCHEMA)
        .parquet(f"{path}/shards")
        .mapInArrow(
            decode_batches, "doc_id long, start long, n_tokens long, ids binary"
        )
    )
