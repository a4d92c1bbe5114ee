"""Compress embeddings to one byte per subvector using product quantisation.

Components are scaled to integers, each vector is split into equal-width subvectors, and a codebook is
trained for each subspace with Lloyd's algorithm. In each iteration, a task assigns its vectors to
centroids with ``dual_tree`` and emits one count and sum per centroid. Vectors are never shuffled, and
the driver holds only the codebooks. Integer sums make the result independent of partitioning and retries.

The input has a ``vec_id`` column and an ``embedding`` array column. Rows are dropped if the vector is
null or has a null or non-finite component. Shorter vectors, including empty ones, are zero-padded.
Duplicate rows are all counted and encoded. Empty input produces empty codebooks and no rows.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postflow.llm import dual_tree
from postflow.llm.batches import binary_array, flatten_bytes, list_array, map_slices
from postflow.plans.materialize import materialize, collect_aggregates

MAX_ENTRIES = 256

# Number of vector components a task builds its trees over at once. Larger trees have more nodes
# whose nearest centroid is unambiguous.
BLOCK_COMPONENTS = 1 << 22


@dataclass(frozen=True)
class Codebooks:
    """One codebook per subspace. ``entries[part, index]`` is an integer centroid in units of ``1 / scale``."""

    entries: np.ndarray
    scale: int

    @property
    def dimension(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    def digest(self) -> str:
        """Return an identifier for the codebooks: the SHA-256 of their comma-separated decimal components."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def parts_of(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Split vectors into integer subvectors, indexed by subspace and row."""
        lengths = pc.list_value_length(vectors).to_numpy()
        if lengths.max(initial=0) > self.dimension:
            raise ValueError(
                f"a vector has more than the codebooks' {self.dimension} components"
            )
        values = np.floor(
            pc.list_flatten(vectors).to_numpy().astype(np.float64) * self.scale
        )
        if np.abs(values).max(initial=0) >= math.sqrt(2**61 / self.dimension):
            raise ValueError(
                "a component is too large for exact distances; choose a smaller scale"
            )
        padded = np.zeros((len(lengths), self.dimension), np.int64)
        padded[np.arange(self.dimension) < lengths[:, None]] = values
        num_parts, _, width = self.entries.shape
        return np.ascontiguousarray(
            padded.reshape(len(lengths), num_parts, width).swapaxes(0, 1)
        )


def _filter_finite_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.filter(
        F.forall("embedding", lambda component: F.abs(component) < math.inf)
    )


def _rebatch(
    batches: Iterable[pa.RecordBatch], dimension: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about ``BLOCK_COMPONENTS`` vector components."""
    target_rows = max(BLOCK_COMPONENTS // dimension, 1)
    pending = []
    for batch in batches:
        for offset in range(0, len(batch), target_rows):
            pending.append(batch.slice(offset, target_rows))
            if sum(map(len, pending)) >= target_rows:
                yield pa.concat_batches(pending)
                pending = []
    if pending:
        yield pa.concat_batches(pending)


def _update_codebooks(vectors: DataFrame, codebooks: Codebooks) -> Codebooks:
    """Run one Lloyd iteration, moving each centroid to the floored mean of its points, if it has any."""
    num_parts, num_centroids, width = codebooks.entries.shape

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((num_parts, num_centroids, 1 + width), np.int64)
        for batch in _rebatch(batches, codebooks.dimension):
            for part, points in enumerate(codebooks.parts_of(batch["embedding"])):
                assignment = dual_tree.assign(points, codebooks.entries[part])
                totals[part] += np.column_stack([assignment.counts, assignment.sums])
        cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": cells, "total": totals.ravel()[cells]})

    partial_sums = vectors.select("embedding").mapInArrow(
        compute_partial_sums, "cell long, total long"
    )
    cell_totals = (
        partial_sums.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    )
    totals = np.zeros((num_parts, num_centroids, 1 + width), np.int64)
    totals.flat[cell_totals["cell"].to_numpy()] = cell_totals["total"].to_numpy()
    counts, sums = totals[:, :, :1], totals[:, :, 1:]
    return replace(
        codebooks,
        entries=np.where(counts > 0, sums // np.maximum(counts, 1), codebooks.entries),
    )


def fit_codebooks(
    vectors: DataFrame,
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    scale: int = 256,
) -> Codebooks:
    """Train codebooks on all vectors, seeded with the ``entries`` vectors that have the smallest IDs.

    Each component ``x`` is quantised to ``floor(scale * x)``. Null IDs sort last, and ties are broken
    by vector. If there are fewer vectors than ``entries``, the codebooks shrink to match. The
    dimension is the length of the longest vector, rounded up to a multiple of ``parts``.
    """
    if parts < 1 or scale < 1 or not 1 <= entries <= MAX_ENTRIES:
        raise ValueError(
            f"parts and scale must be positive, and entries from 1 to {MAX_ENTRIES}"
        )
    valid_vectors = _filter_finite_vectors(vectors.select("vec_id", "embedding"))
    width = math.ceil(
        (
            collect_aggregates(
                valid_vectors, longest=F.max(F.size("embedding"))
            ).longest
            or 1
        )
        / parts
    )
    codebooks = Codebooks(np.zeros((parts, 0, width), np.int64), scale)
    seeds = (
        valid_vectors.orderBy(F.col("vec_id").asc_nulls_last(), "embedding")
        .limit(entries)
        .toArrow()
    )
    if not len(seeds):
        return codebooks
    codebooks = replace(codebooks, entries=codebooks.parts_of(seeds["embedding"]))
    for _ in range(rounds):
        codebooks = _update_codebooks(valid_vectors, codebooks)
    return codebooks


def encode(
    vectors: DataFrame, codebooks: Codebooks, keep: Sequence[str] = ("vec_id",)
) -> DataFrame:
    """Return the ``keep`` columns, a ``code`` with one byte per subvector, and its integer squared ``error``.

    Distance ties go to the first centroid. Columns in ``keep`` named ``code`` or ``error`` are replaced.
    """
    code_schema = StructType.fromDDL("code binary, error long")
    keep = [name for name in keep if name.lower() not in code_schema.names]

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch(batches, codebooks.dimension):
            if not codebooks.entries.size:
                raise ValueError("the codebooks were fitted on no vectors")
            indices = []
            errors = np.zeros(len(batch), np.int64)
            for points, centroids in zip(
                codebooks.parts_of(batch["embedding"]), codebooks.entries
            ):
                nearest = dual_tree.assign(points, centroids).nearest
                indices.append(nearest.astype(np.uint8))
                errors += dual_tree.squared_norms(points - centroids[nearest])
            codes = binary_array(
                np.column_stack(indices).ravel(),
                np.arange(len(batch) + 1) * len(indices),
            )
            columns = [
                *(batch[name] for name in keep),
                codes.cast(pa.binary()),
                pa.array(errors),
            ]
            yield pa.record_batch(columns, names=[*keep, *code_schema.names])

    valid_vectors = _filter_finite_vectors(
        vectors.select(*[f"`{name}`" for name in dict.fromkeys([*keep, "embedding"])])
    )
    return valid_vectors.mapInArrow(
        encode_partition,
        StructType([*(valid_vectors.schema[name] for name in keep), *code_schema]),
    )


def decode(
    codes: DataFrame, codebooks: Codebooks, keep: Sequence[str] = ("vec_id",)
) -> DataFrame:
    """Return the ``keep`` columns and the ``embedding`` reconstructed from each non-null ``code``."""
    part_indices = np.arange(len(codebooks.entries))
    midpoints = ((codebooks.entries + 0.5) / codebooks.scale).astype(np.float32)

    def decode_batch(packed_codes: pa.Array) -> list:
        indices = flatten_bytes(packed_codes)[0].reshape(
            len(packed_codes), len(part_indices)
        )
        return [
            list_array(
                midpoints[part_indices, indices].ravel(),
                np.arange(len(packed_codes) + 1) * codebooks.dimension,
            )
        ]

    return map_slices(
        codes.filter(F.col("code").isNotNull()),
        keep,
        "embedding array<float>",
        decode_batch,
        "code",
    )


def with_group_error(codes: DataFrame, group_col: str, output_col: str) -> DataFrame:
    """Add the total ``error`` per ``group_col`` value as ``output_col``. Null keys form one group.

    The totals are materialized before the join so that Spark can broadcast them or split a skewed group.
    """
    codes = materialize(codes.drop(output_col), "vector-codes")
    totals = codes.groupBy(F.col(group_col).alias("_group")).agg(
        F.sum("error").alias(output_col)
    )
    totals = materialize(totals, "group-errors")
    return codes.join(totals, codes[group_col].eqNullSafe(totals["_group"])).drop(
        totals["_group"]
    )
