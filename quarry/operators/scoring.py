"""Cosine scoring of vectors against a bounded batch of query vectors.

The query batch is small by construction (a batch of searches), so its
vectors travel to every executor as one broadcast matrix; its size is checked
before that, and larger batches are scored in several passes of at most
``MAX_QUERIES_PER_PASS`` queries.  The vector table itself is only scanned:
each Arrow batch of vectors is multiplied by the query matrix with NumPy
inside the task, tile by tile, and only the scores leave it.

Similarity is ``dot(q, c) / sqrt(dot(q, q) * dot(c, c))`` in double
precision; it is null for a null vector, a zero norm on either side, or
vectors of different lengths.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_QUERIES_PER_PASS = 4096
# A worker holds the scores of one tile of vectors and queries at a time.
MAX_VECTORS_AT_ONCE = 2048
MAX_SCORES_AT_ONCE = 1 << 19


def _query_matrix(rows: list) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    ids = np.array([r[0] for r in rows], dtype=np.int64)
    lengths = np.array([-1 if r[1] is None else len(r[1]) for r in rows], dtype=np.int64)
    dim = int(lengths.max()) if len(rows) else 0
    mat = np.zeros((len(rows), max(dim, 1)), dtype=np.float64)
    for i, r in enumerate(rows):
        if r[1] is not None:
            mat[i, :len(r[1])] = np.asarray(r[1], dtype=np.float64)
    norms2 = (mat * mat).sum(axis=1)
    return ids, mat, lengths, norms2


def _vectors(batch: pa.RecordBatch, column: str) -> tuple[np.ndarray, np.ndarray]:
    """(lengths, padded float64 matrix) of a list<float> column; -1 marks null."""
    arr = batch.column(column)
    lengths = pc.fill_null(pc.list_value_length(arr), -1).to_numpy(zero_copy_only=False).astype(np.int64)
    n = len(arr)
    dim = int(lengths.max()) if n else 0
    mat = np.zeros((n, max(dim, 1)), dtype=np.float64)
    if n and dim > 0:
        flat = pc.list_flatten(arr).to_numpy(zero_copy_only=False).astype(np.float64)
        ok = lengths > 0
        if (lengths[ok] == dim).all():
            mat[ok] = flat.reshape(-1, dim)
        else:
            pos = 0
            for i in np.nonzero(ok)[0]:
                k = lengths[i]
                mat[i, :k] = flat[pos:pos + k]
                pos += k
    return lengths, mat


def _similarities(q_lengths, q_mat, q_norms2, c_lengths, c_mat):
    """Matrix (chunks x queries) of cosine similarities, NaN where undefined."""
    width = min(q_mat.shape[1], c_mat.shape[1])
    dots = c_mat[:, :width] @ q_mat[:, :width].T
    c_norms2 = (c_mat * c_mat).sum(axis=1)
    denom = np.sqrt(np.outer(c_norms2, q_norms2))
    valid = (c_lengths[:, None] == q_lengths[None, :]) & (c_lengths[:, None] >= 0) & (denom > 0)
    with np.errstate(divide="ignore", invalid="ignore"):
        sims = np.where(valid, dots / np.where(denom > 0, denom, 1.0), np.nan)
    return sims, valid


def _score_pass(vectors: DataFrame, rows: list, id_cols: list[str], vector_col: str,
                threshold: float | None, keep_all: bool, exclude_self: str | None,
                cell_col: str | None = None, probes: dict | None = None,
                keep_top: int | None = None) -> DataFrame:
    spark = vectors.sparkSession
    q_ids, q_mat, q_len, q_norms2 = _query_matrix(rows)
    allowed = None
    if cell_col is not None:
        n_cells = 1 + max((c for cells in probes.values() for c in cells), default=0)
        allowed = np.zeros((n_cells + 1, len(q_ids)), dtype=bool)
        for j, qid in enumerate(q_ids):
            for c in probes.get(int(qid), ()):
                allowed[c, j] = True
    shared = spark.sparkContext.broadcast((q_ids, q_mat, q_len, q_norms2, allowed))
    fields = [f for f in vectors.schema.fields if f.name in id_cols]
    out_schema = T.StructType([T.StructField("query_id", T.LongType())] + fields
                              + [T.StructField("similarity", T.DoubleType())])
    arrow_schema = pa.schema([pa.field("query_id", pa.int64())]
                             + [pa.field(f.name, _arrow_type(f.dataType)) for f in fields]
                             + [pa.field("similarity", pa.float64())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, qm, ql, qn, allow = shared.value
        floors = np.full(len(ids), -np.inf)  # the best keep_top-th similarity of any batch so far, per query
        for batch in _slices(batches):
            c_len, c_mat = _vectors(batch, vector_col)
            if allow is not None:
                cells = batch.column(cell_col).to_numpy(zero_copy_only=False).astype(np.int64)
                cells = np.where((cells >= 0) & (cells < allow.shape[0] - 1), cells, allow.shape[0] - 1)
            if exclude_self is not None:
                own = batch.column(exclude_self).to_numpy(zero_copy_only=False)
            step = max(1, MAX_SCORES_AT_ONCE // batch.num_rows)
            for first in range(0, len(ids), step):
                part = slice(first, first + step)
                sims, valid = _similarities(ql[part], qm[part], qn[part], c_len, c_mat)
                if allow is not None:
                    valid &= allow[cells, part]
                if exclude_self is not None:
                    others = own[:, None] != ids[None, part]
                    sims = np.where(others, sims, np.nan)
                    valid &= others
                if keep_all:
                    rows_idx, q_idx = np.indices(sims.shape).reshape(2, -1)
                    keep_sims = sims.reshape(-1)
                    mask = np.isnan(keep_sims)
                else:
                    with np.errstate(invalid="ignore"):
                        keep = valid & (sims >= threshold) if threshold is not None else valid
                    if keep_top is not None and keep_top > 0:
                        keep = keep & _at_or_above_kth(np.where(keep, sims, -np.inf), keep_top, floors[part])
                    rows_idx, q_idx = np.nonzero(keep)
                    keep_sims = sims[rows_idx, q_idx]
                    mask = None
                if len(rows_idx) == 0:
                    continue
                take = pa.array(rows_idx, type=pa.int64())
                cols = [pa.array(ids[part][q_idx], type=pa.int64())]
                cols += [batch.column(f.name).take(take) for f in fields]
                cols.append(pa.array(keep_sims, type=pa.float64(), mask=mask))
                yield pa.RecordBatch.from_arrays(cols, schema=arrow_schema)

    extra = [cell_col] if cell_col is not None and cell_col not in id_cols else []
    return vectors.select(*id_cols, *extra, vector_col).mapInArrow(score, out_schema)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in slices of at most ``MAX_VECTORS_AT_ONCE`` rows, without empty ones."""
    for batch in batches:
        for first in range(0, batch.num_rows, MAX_VECTORS_AT_ONCE):
            yield batch.slice(first, MAX_VECTORS_AT_ONCE)


def _at_or_above_kth(sims: np.ndarray, k: int, floors: np.ndarray) -> np.ndarray:
    """Mask of entries at or above the k-th largest value of their column, here or earlier.

    ``floors`` holds the greatest k-th value of earlier calls, and is raised in place.
    """
    if k <= sims.shape[0]:
        np.maximum(floors, np.partition(sims, sims.shape[0] - k, axis=0)[sims.shape[0] - k], out=floors)
    return sims >= floors[None, :]


def _arrow_type(dt: T.DataType) -> pa.DataType:
    mapping = {T.StringType: pa.string(), T.LongType: pa.int64(), T.IntegerType: pa.int32(),
               T.DoubleType: pa.float64(), T.BooleanType: pa.bool_()}
    for k, v in mapping.items():
        if isinstance(dt, k):
            return v
    raise TypeError(f"unsupported id column type {dt}")


def score_against_queries(vectors: DataFrame, queries: DataFrame, id_cols: list[str],
                          vector_col: str = "embedding", threshold: float | None = None,
                          keep_all: bool = False, exclude_self: str | None = None,
                          cell_col: str | None = None, probes: DataFrame | None = None,
                          keep_top: int | None = None) -> DataFrame:
    """Rows (query_id, *id_cols, similarity) for every vector and query.

    ``queries`` has ``query_id`` and ``embedding``.  With ``keep_all`` every
    pair is returned (similarity may be null); otherwise only defined
    similarities at or above ``threshold``.  ``exclude_self`` names a vector
    id column that must differ from the query id (nearest-neighbour search of
    a table against itself).  With ``cell_col`` and ``probes`` (query_id,
    cell), a vector is scored only against the queries that probe its cell.

    With ``keep_top`` (for callers that rank by similarity first and keep at
    most that many rows per query), each batch of vectors emits, per query,
    only the rows at or above the ``keep_top``-th best similarity in it and in
    every earlier batch of its task.  Ties at that value are all kept, so any later tie-break still sees
    every candidate, and far fewer rows leave the Python worker.
    """
    qv = queries.select(F.col("query_id").cast("bigint").alias("query_id"),
                        F.col("embedding").alias("embedding"))
    n = qv.count()
    if n == 0:
        spark = vectors.sparkSession
        fields = [f for f in vectors.schema.fields if f.name in id_cols]
        schema = T.StructType([T.StructField("query_id", T.LongType())] + fields
                              + [T.StructField("similarity", T.DoubleType())])
        return spark.createDataFrame([], schema)
    passes = -(-n // MAX_QUERIES_PER_PASS)
    parts = []
    for p in range(passes):
        part = qv if passes == 1 else qv.where(F.pmod(F.xxhash64("query_id"), F.lit(passes)) == p)
        rows = [(r["query_id"], r["embedding"]) for r in part.collect()]
        if not rows:
            continue
        probe_map = None
        if cell_col is not None:
            wanted = {r[0] for r in rows}
            probe_map = {}
            for r in probes.where(F.col("query_id").isin(list(wanted))).collect():
                probe_map.setdefault(int(r["query_id"]), []).append(int(r["cell"]))
        parts.append(_score_pass(vectors, rows, id_cols, vector_col, threshold, keep_all,
                                 exclude_self, cell_col, probe_map, keep_top))
    out = parts[0]
    for extra in parts[1:]:
        out = out.unionByName(extra)
    return out
