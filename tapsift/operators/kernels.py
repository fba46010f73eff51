"""The NumPy routines that run inside tasks, each on one batch of rows or one series.

They are sent to the executors by value, so this package need not be installed there.
"""

import sys
from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Steps between 1 and 2 all converge; this one needs about a third fewer passes than 1.
_OVER_RELAXATION = 1.5

_BATCHES_PER_CHUNK = 50
_MAX_CELLS_PER_BATCH = 1 << 20


def count_runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """For each label, how many runs have begun up to it. Nulls neither begin nor end a run."""
    runs, last = 0, None
    for labels in batches:
        present = labels.is_valid().to_numpy(zero_copy_only=False).nonzero()[0]
        opens = np.zeros(len(labels), dtype=np.int64)
        if len(present):
            codes = labels.drop_null().dictionary_encode().indices.to_numpy()
            opens[present] = np.append(
                labels[present[0]].as_py() != last, np.diff(codes) != 0
            )
            last = labels[present[-1]].as_py()
        yield pa.array(runs + opens.cumsum())
        runs += opens.sum()


def sum_equal_keys(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    """Add up the other columns of rows that agree in ``keys``, over a bounded number of batches."""
    for some in batched(batches, _BATCHES_PER_CHUNK):
        table = pa.Table.from_batches(some)
        others = [name for name in table.column_names if name not in keys]
        groups = table.group_by(keys, use_threads=False)
        merged = groups.aggregate([(name, "sum") for name in others])
        columns = [*keys, *(f"{name}_sum" for name in others)]
        yield from merged.select(columns).rename_columns([*keys, *others]).to_batches()


def compute_principal_axes(covariances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and unit eigenvectors as rows, of one matrix or a stack of them.

    An eigenvector's sign is arbitrary, so each is turned to make its largest entry positive. The
    first entry wins a tie.
    """
    values, columns = np.linalg.eigh(covariances)
    axes = np.swapaxes(columns, -1, -2)[..., ::-1, :]
    largest = np.abs(axes).round(12).argmax(axis=-1)[..., None]
    signs = np.sign(np.take_along_axis(axes, largest, axis=-1))
    return np.maximum(values[..., ::-1], 0.0), axes * signs + 0.0


def find_segment_starts(
    values: np.ndarray, min_gain: float, min_points: int
) -> np.ndarray:
    """The first index of each segment that binary segmentation leaves; the earliest cut wins ties.

    Cutting ``a`` points from ``b`` lowers the sum of squared deviations by ``ab / (a + b)`` times
    the squared difference of their means.
    """
    starts, pending = [], [(0, len(values))]
    while pending:
        low, high = pending.pop()
        left = np.arange(min_points, high - low - min_points + 1)
        right = high - low - left
        sums = np.cumsum(values[low:high])
        step = sums[left - 1] / left - (sums[-1] - sums[left - 1]) / right
        gains = (left * right / (high - low) * step**2).round(9)
        if gains.max(initial=-np.inf) > min_gain:
            cut = low + left[gains.argmax()]
            pending += [(cut, high), (low, cut)]
        else:
            starts.append(low)
    return np.array(starts)


def as_matrix(column: pa.ListArray) -> np.ndarray:
    """View a non-empty column of equally long arrays as a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def as_column(matrix: np.ndarray) -> pa.ListArray:
    """The inverse of :func:`as_matrix`."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def iter_dense_rows(filled: pa.ListArray, width: int) -> Iterator[pa.ListArray]:
    """Spread lists of a ``place``, counted from 1, and a ``value`` into rows, a few at a time."""
    step = max(_MAX_CELLS_PER_BATCH // width, 1)
    for first in range(0, len(filled), step):
        some = filled[first : first + step]
        cells = some.flatten()
        rows = np.zeros((len(some), width))
        owners = np.arange(len(some)).repeat(some.value_lengths().to_numpy())
        rows[owners, cells.field("place").to_numpy() - 1] = cells.field(
            "value"
        ).to_numpy()
        yield as_column(rows)


def unpack_pursuit_state(
    state: np.ndarray, bound: float
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the state of a low-rank split into its sparse part and its scaled multiplier."""
    multiplier = np.clip(state, -bound, bound)
    return state - multiplier, multiplier


def run_pursuit_steps(
    batch: pa.RecordBatch, shrinks: Sequence[Broadcast], bound: float
) -> tuple[np.ndarray, np.ndarray]:
    """Advance some rows of a low-rank split; return their new state and their low-rank part.

    Each of ``shrinks``, times its transpose, thresholds the singular values of the whole matrix in
    one step. It acts from the right, so a row needs to know nothing else about the other rows.
    """
    rows = as_matrix(batch["values"])
    state = as_matrix(batch["state"])
    low_rank = np.zeros_like(rows)
    for shrink in shrinks:
        sparse, multiplier = unpack_pursuit_state(state, bound)
        low_rank = (rows - sparse + multiplier) @ shrink.value @ shrink.value.T
        state = state + _OVER_RELAXATION * (rows - low_rank - sparse)
    return state, low_rank


def compute_mixture_statistics(
    points: np.ndarray,
    counts: np.ndarray,
    peaks: np.ndarray,
    means: np.ndarray,
    whiteners: np.ndarray,
) -> np.ndarray:
    """Share counted points among the modes of a mixture, and sum up what each mode gets.

    A mode's row holds its mass, its part of the log-likelihood, and its first and second moments.
    """
    whitened = (points - means[:, None]) @ np.swapaxes(whiteners, 1, 2)
    by_mode = peaks[:, None] - (whitened**2).sum(axis=2) / 2
    likelihoods = np.logaddexp.reduce(by_mode, axis=0)
    products = (points[:, :, None] * points[:, None]).reshape(len(points), -1)
    terms = np.column_stack([np.ones(len(points)), likelihoods, points, products])
    return (np.exp(by_mode - likelihoods) * counts) @ terms
