"""Vectorized byte, token and hash operations on batches of texts, using flat NumPy arrays within a task."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The multipliers of the SplitMix64 generator.
GOLDEN, FIRST_MIXER, SECOND_MIXER = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)

# Hashing this many positions at a time keeps the temporary arrays in the CPU cache.
CACHE_CHUNK_SIZE = 1 << 15


class RaggedArray(NamedTuple):
    """Variable-length sequences in a flat array: sequence `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The length of each sequence."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The parent sequence index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)


class TokenizedTexts(NamedTuple):
    """Token byte spans in `data`, with 64-bit token hashes grouped by text."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    hashes: RaggedArray


class Runs(NamedTuple):
    """Runs of consecutive windows within a sequence that share the same minimum n-gram hash."""

    owner: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    fingerprint: np.ndarray

    def only(self, selector: np.ndarray) -> "Runs":
        """Select runs by boolean mask or index array."""
        return Runs(*(column[selector] for column in self))

    @staticmethod
    def joined(parts: Iterable["Runs"]) -> "Runs":
        """Concatenate the runs of all parts in order."""
        empty = Runs(*np.empty((3, 0), np.int64), np.empty(0, np.uint64))
        return Runs(*map(np.concatenate, zip(empty, *parts, strict=True)))


def split_batches(
    batches: Iterable[pa.RecordBatch], text_bytes: int = 2 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that each holds about `text_bytes` in its `text` column."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64
        )
        for start, stop in pairwise(
            [*run_starts(cumulative_bytes // text_bytes), batch.num_rows]
        ):
            yield batch.slice(start, stop - start)


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> RaggedArray:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(texts: RaggedArray) -> pa.Array:
    """Convert byte sequences to an Arrow binary array; the inverse of `to_utf8_bytes`."""
    buffers = [None, pa.py_buffer(texts.offsets), pa.py_buffer(texts.values)]
    return pa.Array.from_buffers(
        pa.large_binary(), len(texts.offsets) - 1, buffers
    ).cast(pa.binary())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `start, ..., start + length - 1`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    return np.flatnonzero(run_start_mask(*columns))


def extract_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Extract possibly overlapping slices of `data` as an Arrow binary array."""
    chunks = (
        slice(offset, offset + CACHE_CHUNK_SIZE)
        for offset in range(0, len(starts), CACHE_CHUNK_SIZE)
    )
    values = np.concatenate(
        [
            data[:0],
            *(data[concat_ranges(starts[chunk], lengths[chunk])] for chunk in chunks),
        ]
    )
    return to_binary_array(RaggedArray(values, lengths_to_offsets(lengths)))


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Read a uint64 at every byte offset of zero-padded `data`, including some offsets past its end."""
    padded = np.concatenate((data, np.zeros(32, np.uint8)))
    return np.ndarray(len(padded) - 7, f"{byte_order}u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit integers."""
    values = (values ^ (values >> 30)) * FIRST_MIXER
    values = (values ^ (values >> 27)) * SECOND_MIXER
    return values ^ (values >> 31)


def hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each slice of `data`. Slices must be non-empty."""
    chunk_counts = (lengths + 7) // 8
    offsets = 8 * concat_ranges(0, chunk_counts)
    remaining = np.repeat(lengths, chunk_counts) - offsets
    chunks = sliding_uint64(data)[np.repeat(starts, chunk_counts) + offsets] << (
        8 * np.maximum(8 - remaining, 0)
    ).view(np.uint64)
    return np.add.reduceat(
        mix64(mix64(chunks) + remaining.view(np.uint64) * GOLDEN),
        lengths_to_offsets(chunk_counts)[:-1],
    )


def tokenize_lowercase(texts: RaggedArray, separators: bytes) -> TokenizedTexts:
    """Lowercase ASCII letters, then split each text on the separator bytes."""
    lowercased = texts.values.tobytes().lower()
    in_token = np.frombuffer(
        lowercased.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    continues_token = np.zeros(len(in_token) + 1, bool)
    continues_token[1:-1] = in_token[1:] & in_token[:-1]
    continues_token[texts.offsets] = False
    starts = np.flatnonzero(in_token & ~continues_token[:-1])
    lengths = np.flatnonzero(in_token & ~continues_token[1:]) + 1 - starts
    data = np.frombuffer(lowercased, np.uint8)
    hashes = RaggedArray(
        hash_slices(data, starts, lengths), np.searchsorted(starts, texts.offsets)
    )
    return TokenizedTexts(data, starts, lengths, hashes)


def combine(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Combine columns of well-mixed hashes into one order-sensitive hash per row."""
    combined, *remaining_columns = columns
    for column in remaining_columns:
        combined = combined * GOLDEN + column
    return combined


def unique_per_sequence(sequences: RaggedArray) -> RaggedArray:
    """Sort and deduplicate each sequence."""
    values = sequences.values.copy()
    for start, stop in pairwise(sequences.offsets.tolist()):
        values[start:stop].sort()
    unique_indices = run_starts(values, sequences.owners)
    return RaggedArray(
        values[unique_indices], np.searchsorted(unique_indices, sequences.offsets)
    )


def winnow(
    hash_ngrams: Callable[[int, int], np.ndarray],
    offsets: np.ndarray,
    ngram_size: int,
    window_size: int,
) -> Runs:
    """Fingerprint each window of `window_size` values in a sequence by its minimum n-gram hash.

    Equal windows get equal fingerprints regardless of position. `hash_ngrams(start, stop)` hashes the
    n-grams starting in that range. Run length is capped at the number of n-grams per window.
    See Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting" (2003).
    """
    ngrams_per_window = window_size - ngram_size + 1
    num_windows = int(offsets[-1]) - window_size + 1
    stops = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    is_boundary = np.zeros(offsets[-1] + 1, bool)
    is_boundary[offsets] = is_boundary[stops] = True
    starts = [np.empty(0, np.int64)]
    min_hashes = [np.empty(0, np.uint64)]
    for chunk_start in range(0, num_windows, CACHE_CHUNK_SIZE):
        chunk_stop = min(chunk_start + CACHE_CHUNK_SIZE, num_windows)
        minima = _sliding_minimum(
            hash_ngrams(chunk_start, chunk_stop + ngrams_per_window - 1),
            ngrams_per_window,
        )
        local_starts = np.flatnonzero(
            run_start_mask(minima) | is_boundary[chunk_start:chunk_stop]
        )
        starts.append(local_starts + chunk_start)
        min_hashes.append(minima[local_starts])
    starts = np.concatenate(starts)
    min_hashes = np.concatenate(min_hashes)
    sequence_ids = np.searchsorted(offsets, starts, "right") - 1
    lengths = np.where(
        starts < stops[sequence_ids], np.diff(starts, append=num_windows), 0
    )
    split_counts = (lengths + ngrams_per_window - 1) // ngrams_per_window
    run_ids = np.repeat(np.arange(len(starts)), split_counts)
    split_offsets = ngrams_per_window * concat_ranges(0, split_counts)
    return Runs(
        sequence_ids[run_ids],
        starts[run_ids] + split_offsets,
        np.minimum(lengths[run_ids] - split_offsets, ngrams_per_window),
        mix64(min_hashes[run_ids]),
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
