"""Parameters for banded MinHash LSH."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from dataclasses import dataclass

# Modulus for all hash functions (2^31 - 1). The product of two residues fits in 64 bits.
PRIME = 2147483647


@dataclass(frozen=True)
class LshSetting:
    """LSH parameters: a signature of ``k`` MinHash values per post, split into consecutive bands of ``r`` rows."""

    k: int = 400
    r: int = 10

    def __post_init__(self) -> None:
        if not 1 <= self.r <= self.k or self.k % self.r:
            raise ValueError(
                f"band width {self.r} must be positive and divide the hash count {self.k}"
            )

    @property
    def bands(self) -> int:
        return self.k // self.r

    @property
    def threshold(self) -> float:
        """The approximate similarity above which a pair is likely to become a candidate (the S-curve threshold)."""
        return (self.r / self.k) ** (1 / self.r)


def make_lsh_settings(*pairs: tuple[int, int]) -> tuple[LshSetting, ...]:
    """Build a validated :class:`LshSetting` for each ``(k, r)`` pair."""
    return tuple(LshSetting(k, r) for k, r in pairs)


DEFAULT_SETTING = LshSetting(400, 10)

# One low-threshold setting, three with thresholds near 0.65 and five with thresholds above 0.8.
SWEEP_SETTINGS = make_lsh_settings(
    (900, 6),
    (256, 8),
    (500, 10),
    (1000, 10),
    (10, 5),
    (50, 10),
    (300, 15),
    (400, 20),
    (1000, 25),
)

# Minimum similarity for two texts to be near-duplicates, and an LSH setting with 99% recall on such pairs.
NEAR_DUPLICATE_THRESHOLD = 0.6
NEAR_DUPLICATE_SETTING = LshSetting(300, 5)

# The first post index not used by the archive of earlier posts.
START_INDEX = 756888


@dataclass(frozen=True)
class HashFamily:
    """Hash functions ``x -> (a * x + b) mod PRIME``, stored as an ordered sequence of ``(a, b)`` coefficients."""

    coefficients: tuple[tuple[int, int], ...]

    @classmethod
    def of(cls, pairs: Iterable[Iterable[int]]) -> HashFamily:
        return cls(tuple((a, b) for a, b in pairs))

    @classmethod
    def seeded(cls, k: int, seed: int = 42) -> HashFamily:
        """Derive ``k`` hash functions from a seed. For the same seed, a smaller family is a prefix of a larger one."""

        def derive_coefficient(name: str, index: int) -> int:
            return int(
                hashlib.sha256(f"{seed}:{name}:{index}".encode()).hexdigest(), 16
            )

        return cls.of(
            (
                1 + derive_coefficient("a", i) % (PRIME - 1),
                derive_coefficient("b", i) % PRIME,
            )
            for i in range(k)
        )

    def first(self, k: int) -> HashFamily:
        if len(self.coefficients) < k:
            raise ValueError(
                f"{k} hash functions are needed, but the family has only {len(self.coefficients)}"
            )
        return HashFamily(self.coefficients[:k])
