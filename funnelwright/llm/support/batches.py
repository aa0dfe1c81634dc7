"""Text batches stored as flat byte arrays for vectorized processing with NumPy."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class Texts:
    """UTF-8 texts in a contiguous buffer: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create a batch from an Arrow string or binary array, treating nulls as empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (
            self.data[start:end].tobytes()
            for start, end in pairwise(self.offsets.tolist())
        )

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def parts(self, max_bytes: int) -> Iterator["Texts"]:
        """Yield sub-batches of at most ``max_bytes`` without splitting texts. An oversized text gets its own batch."""
        start_index = 0
        while start_index < len(self):
            start_byte = self.offsets[start_index]
            end_index = max(
                start_index + 1,
                np.searchsorted(self.offsets, start_byte + max_bytes, "right") - 1,
            )
            yield Texts(
                self.data[start_byte : self.offsets[end_index]],
                self.offsets[start_index : end_index + 1] - start_byte,
            )
            start_index = end_index


def map_texts(
    text: Column | str,
    function: Callable[[Texts], pa.Array],
    return_type: str,
    max_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``function`` as an Arrow UDF returning one value per text. ``max_bytes`` limits memory usage per batch."""

    @arrow_udf(return_type)
    def map_texts_udf(column: pa.Array) -> pa.Array:
        values = pa.concat_arrays(
            [function(batch) for batch in Texts.of(column).parts(max_bytes)]
        )
        # Python workers outlive their tasks. Release memory so idle workers don't hold it while the next stage runs.
        pa.default_memory_pool().release_unused()
        return values

    return map_texts_udf(text)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def unnest_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given run lengths, return each element's run index and its position within that run."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )


def count_values_per_text(
    values: np.ndarray, text_indices: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct 32-bit values in each text, their counts, and the per-text offsets."""
    keys = np.sort(text_indices.astype(np.int64) << 32 | values.astype(np.int64))
    run_starts = np.flatnonzero(np.diff(keys, prepend=-1))
    distinct_keys = keys[run_starts]
    offsets = np.searchsorted(distinct_keys, np.arange(num_texts + 1) << 32)
    return distinct_keys & 0xFFFFFFFF, np.diff(run_starts, append=len(keys)), offsets


def sum_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each run of rows delimited by ``offsets``. Empty runs sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], axis=0)
    return sums


def splitmix64_hash(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finalizer."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)
