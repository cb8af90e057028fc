"""NumPy kernels for nearest-neighbour search, run by each task on a bounded block of vectors."""

import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of scores computed per batch, small enough to fit in the CPU cache.
SCORES_PER_BATCH = 1 << 17

# Maximum number of vectors from each side of a tile held in double precision at once.
SLAB_SIZE = 4096

# Top-k selection splits each row into chunks of this length and scans only those with the highest maxima.
RUN_LENGTH = 256

# Floating-point tolerance for the bounds used to prune cells.
EPSILON = 1e-6

CENTRE_ITERATIONS = 8

# Cell ids, centres, radii and maximum candidate norms.
BoundingBalls = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().astype(float).reshape(len(vectors), -1)


def directions(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Normalise vectors to unit length, leaving zero vectors unchanged."""
    values = matrix(vectors)
    norms = np.linalg.norm(values, axis=1, keepdims=True)
    return values / np.where(norms > 0, norms, 1)


def get_distinct_directions(sample: np.ndarray) -> np.ndarray:
    """Deduplicate a sample for use as cell centres, dropping zero vectors unless all are zero."""
    return np.unique(sample[sample.any(axis=1)] if sample.any() else sample, axis=0)


def train_centroids(sample: np.ndarray, count: int, on_sphere: bool) -> np.ndarray:
    """Fit at most ``count`` k-means centroids, initialised from the sample's first rows."""
    centres = get_distinct_directions(sample[:count])
    for _ in range(CENTRE_ITERATIONS):
        assignments = _find_nearest_centroids(centres, sample)
        sizes = np.bincount(assignments)
        sums = np.array([np.bincount(assignments, coords) for coords in sample.T]).T[
            sizes > 0
        ]
        scales = np.linalg.norm(sums, axis=1) if on_sphere else sizes[sizes > 0]
        centres = get_distinct_directions(
            sums / np.where(scales > 0, scales, 1)[:, None]
        )
    return centres


def append_norms(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Append each vector's L2 norm as an extra dimension, so cells are also partitioned by norm."""
    values = matrix(vectors)
    return np.hstack([values, np.linalg.norm(values, axis=1, keepdims=True)])


def assign_shells(boundaries: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Return the index of the first descending boundary each norm exceeds, or ``len(boundaries)``."""
    return (norms[:, None] <= boundaries).sum(axis=1)


def get_ball_centres(boundaries: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the centre of every cell. Shells (norm buckets) come first, centred on the origin."""
    return np.pad(centres[:, :-1], [(len(boundaries), 0), (0, 0)])


def assign_to_balls(
    boundaries: np.ndarray, centres: np.ndarray, vectors: pa.Array
) -> pa.Array:
    """Return each vector's ``cell``, ``distance`` from the cell's centre, and norm (``length``)."""
    values = append_norms(vectors)
    shell = assign_shells(boundaries, values[:, -1])
    cells = np.where(
        shell < len(boundaries),
        shell,
        len(boundaries) + _find_nearest_centroids(centres, values),
    )
    distances = np.linalg.norm(
        values[:, :-1] - get_ball_centres(boundaries, centres)[cells], axis=1
    )
    columns = [cells.astype(np.int32), distances, values[:, -1].copy()]
    return pa.StructArray.from_arrays(columns, ["cell", "distance", "length"])


def likeliest_ball(
    signposts: tuple[np.ndarray, np.ndarray], queries: pa.Array
) -> pa.Array:
    """Return each query's top cell by dot product, given cell ids and their representative points."""
    (cells, points), values = signposts, matrix(queries)
    return _to_list_array(
        cells[[best]]
        for rows in _batch_slices(len(values), len(cells))
        for best in (values[rows] @ points.T).argmax(axis=1)
    )


def promising_balls(
    balls: BoundingBalls, queries: pa.Array, floors: pa.Array
) -> pa.Array:
    """Return the cells whose dot product upper bound meets each query's score threshold (``floors``)."""
    cells, centres, radii, max_norms = balls
    values = matrix(queries)
    thresholds = floors.to_numpy()[:, None]
    selected = []
    for rows in _batch_slices(len(values), len(cells)):
        query_norms = np.linalg.norm(values[rows], axis=1, keepdims=True)
        norm_bounds = query_norms * max_norms
        upper_bounds = np.minimum(
            values[rows] @ centres.T + query_norms * radii, norm_bounds
        )
        selected += (
            cells[mask]
            for mask in upper_bounds + EPSILON * norm_bounds >= thresholds[rows]
        )
    return _to_list_array(selected)


def closest_cells(centres: np.ndarray, vectors: pa.Array, count: int = 1) -> pa.Array:
    values = directions(vectors)
    return _to_list_array(
        closest
        for rows in _batch_slices(len(values), len(centres))
        for closest in np.argpartition(values[rows] @ centres.T, -count)[
            :, -count:
        ].copy()
    )


def promising_cells(
    centres: np.ndarray, queries: pa.Array, floors: pa.Array
) -> pa.Array:
    """Return the cells whose cosine upper bound meets each query's score threshold (``floors``).

    Every other cell lies beyond the hyperplane bisecting its centre and that of the query's cell,
    so the distance to that hyperplane is a lower bound on the distance to any of its vectors.
    """
    values = directions(queries)
    thresholds = floors.to_numpy()[:, None]
    selected = []
    for rows in _batch_slices(len(values), len(centres)):
        similarity = values[rows] @ centres.T
        centre_distances = np.sqrt(
            np.maximum(2 - 2 * centres[similarity.argmax(axis=1)] @ centres.T, 0)
        )
        plane_distances = (similarity.max(axis=1, keepdims=True) - similarity) / (
            centre_distances + EPSILON
        )
        upper_bounds = np.sqrt(np.maximum(1 - plane_distances**2, 0)) + EPSILON
        selected += map(np.flatnonzero, upper_bounds >= thresholds[rows])
    return _to_list_array(selected)


def probes_needed(centres: np.ndarray, query: np.ndarray, match: np.ndarray) -> int:
    """Return the number of nearest cells that ``query`` must probe to find ``match``."""
    similarity = centres @ query
    return int(np.count_nonzero(similarity >= similarity[(centres @ match).argmax()]))


def best_in_tile(
    requests: pa.Table, candidates: pa.Table, count: int, by_cosine: bool
) -> pa.Table:
    """Return each query's top candidates scoring at least its ``floor``, breaking ties by lowest id.

    ``requests`` holds the queries, plus one row per excluded pair with the candidate id in ``barred``.
    With ``by_cosine``, self-matches are also excluded.
    """
    queries = requests.filter(requests["barred"].is_null())
    excluded = requests.filter(requests["barred"].is_valid()).select(["id", "barred"])
    if by_cosine:
        self_pairs = pa.table([queries["id"], queries["id"]], schema=excluded.schema)
        excluded = pa.concat_tables([excluded, self_pairs])
    candidates = candidates.sort_by("id")
    rows = columns = np.empty(0, dtype=int)
    scores = np.empty(0)
    if len(queries) and len(candidates):
        excluded_rows = pc.index_in(excluded["id"], queries["id"]).cast(pa.int64())
        excluded_columns = pc.index_in(excluded["barred"], candidates["id"])
        excluded_indices = pc.add(
            pc.multiply(excluded_rows, len(candidates)), excluded_columns
        ).drop_null()
        excluded_indices = np.sort(excluded_indices.to_numpy())
        results = _iter_top_matches(
            queries, candidates["vector"], excluded_indices, count, by_cosine
        )
        rows, columns, scores = map(np.concatenate, zip(*results))
    matches = [queries["id"].take(rows), candidates["id"].take(columns), scores]
    return pa.table(matches, names=["id", "match_id", "score"])


def _iter_top_matches(
    queries: pa.Table,
    vectors: pa.ChunkedArray,
    excluded_indices: np.ndarray,
    count: int,
    by_cosine: bool,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the row indices, column indices and scores of the top matches for each query batch.

    Candidates are scanned by descending norm. Each query's threshold rises to its k-th best score,
    and the query stops early once the remaining norms are too small to meet it.
    """
    to_matrix = directions if by_cosine else matrix
    width = len(vectors)
    candidate_batches = _batch_by_descending_norm(vectors, to_matrix)
    for start in range(0, len(queries), SLAB_SIZE):
        query_batch = queries.slice(start, SLAB_SIZE)
        left = to_matrix(query_batch["vector"])
        floors = query_batch["floor"].to_numpy().copy()
        query_norms = np.linalg.norm(left, axis=1) * (1 + EPSILON)
        low, high = np.searchsorted(
            excluded_indices, [start * width, (start + SLAB_SIZE) * width]
        )
        excluded_pairs = np.divmod(excluded_indices[low:high] - start * width, width)
        top_k = np.empty(0, dtype=int), np.empty(0, dtype=int), np.empty(0)
        for batch, max_norm in candidate_batches:
            active = np.flatnonzero(query_norms * max_norm >= floors)
            if not len(active):
                break
            right = to_matrix(vectors.take(batch))
            excluded = _get_submatrix_flat_indices(excluded_pairs, active, batch)
            rows, columns, scores = _matmul_top_k(
                left[active], right, floors[active], excluded, count
            )
            matches = (
                active[rows],
                batch[columns],
                scores.clip(-1, 1) if by_cosine else scores,
            )
            rows, columns, scores = map(np.concatenate, zip(top_k, matches))
            order = np.lexsort((columns, -scores, rows))
            order = order[scores[order] >= floors[rows[order]]]
            rank = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
            top_indices = order[rank < count]
            kth_indices = order[rank == count - 1]
            top_k = rows[top_indices], columns[top_indices], scores[top_indices]
            floors[rows[kth_indices]] = scores[kth_indices]
        yield top_k[0] + start, *top_k[1:]


def _batch_by_descending_norm(
    vectors: pa.ChunkedArray, to_matrix: Callable
) -> list[tuple]:
    """Batch vectors by descending norm, returning each batch's sorted indices and maximum norm."""
    starts = range(0, len(vectors), SLAB_SIZE)
    chunks = (to_matrix(vectors.slice(start, SLAB_SIZE)) for start in starts)
    norms = np.concatenate([np.linalg.norm(chunk, axis=1) for chunk in chunks])
    batches = np.split(np.argsort(-norms, kind="stable"), starts[1:])
    return [(np.sort(batch), norms[batch[0]]) for batch in batches]


def _get_submatrix_flat_indices(
    pairs: tuple, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Convert (row, column) pairs to flat indices into a submatrix, dropping pairs outside it."""
    row, column = pairs
    inside = np.isin(row, rows) & np.isin(column, columns)
    return rows.searchsorted(row[inside]) * len(columns) + columns.searchsorted(
        column[inside]
    )


def _matmul_top_k(
    left: np.ndarray,
    right: np.ndarray,
    floors: np.ndarray,
    excluded_indices: np.ndarray,
    count: int,
):
    """Return the rows, columns and values of each row's largest entries in ``left @ right.T``.

    If few entries meet their row's threshold (within tolerance), return them all and skip top-k selection.
    """
    width = len(right)
    max_norm = np.linalg.norm(right, axis=1).max()
    thresholds = (floors - EPSILON * max_norm * np.linalg.norm(left, axis=1))[:, None]
    # Matmul rounding varies by position, so find duplicate vectors and give them identical scores.
    as_bytes = np.ascontiguousarray(right).view(f"V{right[0].nbytes}").ravel()
    _, first_indices, inverse = np.unique(
        as_bytes, return_index=True, return_inverse=True
    )
    duplicates = np.flatnonzero(first_indices[inverse] != np.arange(width))
    padded_right_t = np.pad(right, [(0, -width % RUN_LENGTH), (0, 0)]).T.copy()

    results = []
    for batch in _batch_slices(len(left), width):
        scores = left[batch] @ padded_right_t
        scores[:, duplicates] = scores[:, first_indices[inverse[duplicates]]]
        scores[:, width:] = -np.inf
        low, high = np.searchsorted(
            excluded_indices, [batch.start * width, batch.stop * width]
        )
        scores[np.divmod(excluded_indices[low:high] - batch.start * width, width)] = (
            -np.inf
        )
        meets_threshold = scores >= np.maximum(thresholds[batch], np.finfo(float).min)
        if np.count_nonzero(meets_threshold) <= count * len(scores):
            rows, columns = np.divmod(np.flatnonzero(meets_threshold), scores.shape[1])
        else:
            rows, columns = _top_k_indices(scores, count)
        rows += batch.start
        # Recompute the scores: unlike matmul, this sum gives a pair the same score in any tile.
        results.append((rows, columns, (left[rows] * right[columns]).sum(axis=1)))
    return map(np.concatenate, zip(*results))


def _top_k_indices(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's largest finite entries, breaking ties by lowest column."""
    row = np.arange(len(scores))[:, None]
    chunks = scores.reshape(len(scores), -1, RUN_LENGTH)
    top_chunks = np.sort(np.argsort(-chunks.max(axis=2), kind="stable")[:, :count])
    candidate_scores = chunks[row, top_chunks].reshape(len(scores), -1)
    columns = np.empty((len(scores), count), dtype=int)
    for rank in range(count):
        best = candidate_scores.argmax(axis=1, keepdims=True)
        column = top_chunks[row, best // RUN_LENGTH] * RUN_LENGTH + best % RUN_LENGTH
        columns[:, [rank]] = np.where(candidate_scores[row, best] > -np.inf, column, -1)
        candidate_scores[row, best] = -np.inf
    return np.nonzero(columns >= 0)[0], columns[columns >= 0]


def _find_nearest_centroids(centres: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each row's nearest centroid by Euclidean distance."""
    half_sq_norms = (centres**2).sum(axis=1) / 2
    batches = _batch_slices(len(values), len(centres))
    return np.concatenate(
        [(values[rows] @ centres.T - half_sq_norms).argmax(axis=1) for rows in batches]
    )


def _batch_slices(row_count: int, width: int) -> list[slice]:
    batch_size = max(SCORES_PER_BATCH // width, 64)
    return [
        slice(start, start + batch_size) for start in range(0, row_count, batch_size)
    ]


def _to_list_array(cells: Iterable[np.ndarray]) -> pa.Array:
    return pa.array(
        [cell_ids.astype(np.int32) for cell_ids in cells], pa.list_(pa.int32())
    )
