"""Arrow UDFs for MinHash signatures and LSH band hashes.

Evaluating hundreds of hash functions per token is dense integer arithmetic, which NumPy runs many times
faster than Spark's interpreted higher-order functions. Spark evaluates ``band_hashes(minhash(...))`` in one
Python call, so signatures are only transferred to the JVM when a job selects them.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from nearkin.settings import PRIME, HashFamily, LshSetting

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of hash values computed per block, small enough to fit in the CPU cache.
_BLOCK_VALUES = 1 << 15


def minhash(hashes: Column | str, family: HashFamily) -> Column:
    """Compute the MinHash signature of an array of non-null 64-bit hashes.

    Each position is the minimum of ``(a * x + b) mod PRIME`` for one hash function. All three operands are
    reduced modulo ``PRIME`` first, so the result matches arbitrary-precision arithmetic.
    """
    a, b = _get_coefficients(family)

    @arrow_udf("array<int>")
    def signature_udf(hash_lists: pa.Array) -> pa.Array:
        return _to_list_array(_compute_signatures(hash_lists, a, b))

    return signature_udf(hashes)


def get_band_layout(settings: Sequence[LshSetting]) -> list[tuple[int, int]]:
    """Return the sorted ``(width, band_index)`` of every band. Settings with the same width share bands."""
    return sorted(
        {
            (setting.r, band_index)
            for setting in settings
            for band_index in range(setting.bands)
        }
    )


def band_hashes(signature: Column | str, *settings: LshSetting) -> Column:
    """Compute one 64-bit hash for each band in :func:`get_band_layout`.

    The hash covers the band's ordered values, width and index, so it identifies an LSH bucket on its own.
    """
    bands_by_width = {
        width: band_index + 1 for width, band_index in get_band_layout(settings)
    }

    @arrow_udf("array<bigint>")
    def band_hashes_udf(signatures: pa.Array) -> pa.Array:
        values = _to_matrix(signatures)
        hashes = np.empty((len(values), sum(bands_by_width.values())), dtype=np.uint64)
        step = max(1, _BLOCK_VALUES // max(bands_by_width.values()))
        for row in range(0, len(values), step):
            block = values[row : row + step].astype(np.uint64)
            hashes[row : row + step] = np.hstack(
                [_hash_bands(block, *shape) for shape in bands_by_width.items()]
            )
        return _to_list_array(hashes.view(np.int64))

    return band_hashes_udf(signature)


def compute_band_hash_checksum() -> int:
    """Return the hash of a fixed band. It is stored with each index to detect changes to the band hash function."""
    return int(_hash_bands(np.arange(4, dtype=np.uint64)[None], 2, 2)[0, 1])


def count_matching_positions(
    a: Column | str, b: Column | str, prefix_lengths: Sequence[int]
) -> Column:
    """For each prefix length, count the positions in that prefix where the two signatures are equal."""

    @arrow_udf("array<bigint>")
    def count_matches_udf(left: pa.Array, right: pa.Array) -> pa.Array:
        is_equal = _to_matrix(left) == _to_matrix(right)
        return _to_list_array(
            np.column_stack(
                [is_equal[:, :n].sum(axis=1, dtype=np.int64) for n in prefix_lengths]
            )
        )

    return count_matches_udf(a, b)


def shared_bands(
    a: Column, b: Column, family: HashFamily, setting: LshSetting
) -> Column:
    """Count the LSH bands that two token sets share.

    Each set is a struct of a key and its token hashes. Each distinct key is hashed once per Arrow batch.
    """
    (multipliers, offsets), width, bands = (
        _get_coefficients(family),
        setting.r,
        setting.bands,
    )

    @arrow_udf("bigint")
    def count_shared_bands_udf(left: pa.Array, right: pa.Array) -> pa.Array:
        keys, hash_lists = (
            pa.concat_arrays(arrays)
            for arrays in zip(left.flatten(), right.flatten(), strict=True)
        )
        codes = keys.dictionary_encode().indices.to_numpy()
        signatures = _compute_signatures(
            hash_lists.take(np.unique(codes, return_index=True)[1]),
            multipliers,
            offsets,
        )
        left_bands, right_bands = np.split(
            _hash_bands(signatures.view(np.uint32), width, bands)[codes], 2
        )
        return pa.array((left_bands == right_bands).sum(axis=1, dtype=np.int64))

    return count_shared_bands_udf(a, b)


def _get_coefficients(family: HashFamily) -> np.ndarray:
    return np.array(
        [(a % PRIME, b % PRIME) for a, b in family.coefficients], dtype=np.uint64
    ).T.copy()


def _compute_signatures(
    hash_lists: pa.Array, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    residues = (hash_lists.flatten().to_numpy() % PRIME).astype(np.uint64)
    return _compute_min_hashes(
        residues, hash_lists.value_lengths().fill_null(0).to_numpy(), a, b
    )


def _compute_min_hashes(
    residues: np.ndarray, lengths: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Compute MinHash values by grouping equal-length lists into dense (position, list, function) blocks.

    Each block is reduced in a single vectorized operation.
    """
    starts = np.cumsum(lengths) - lengths
    min_hashes = np.full((len(lengths), len(a)), PRIME, dtype=np.uint32)
    tokens_per_block = max(1, _BLOCK_VALUES // len(a))
    for length in np.unique(lengths[lengths > 0]):
        same_length_rows = np.flatnonzero(lengths == length)
        rows_per_block = max(1, tokens_per_block // length)
        for row_offset in range(0, len(same_length_rows), rows_per_block):
            rows = same_length_rows[row_offset : row_offset + rows_per_block]
            for token_offset in range(0, length, tokens_per_block):
                positions = np.arange(
                    token_offset, min(length, token_offset + tokens_per_block)
                )
                values = residues[starts[rows] + positions[:, None]][:, :, None] * a
                values += b
                values -= values // PRIME * PRIME
                min_hashes[rows] = np.minimum(min_hashes[rows], values.min(axis=0))
    return min_hashes.view(np.int32)


def _hash_bands(signatures: np.ndarray, width: int, bands: int) -> np.ndarray:
    state = _mix(np.arange(bands, dtype=np.uint64) + np.uint64(width << 32))
    for position in range(width):
        state = _mix(state + signatures[:, position : bands * width : width])
    return state


def _mix(x: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every input bit affects every output bit."""
    x = (x ^ (x >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> 27)) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> 31)


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    values = list_array.flatten().to_numpy()
    return values.reshape(len(list_array), len(values) // max(1, len(list_array)))


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
