"""Eigenvalues and eigenvectors of a symmetric matrix of integers, as exactly as wanted.

The characteristic polynomial is found modulo many primes, one prime at a time
and independent of the others, and put together by Chinese remainders.  All its
roots are real, so Descartes' rule counts those beyond any point exactly, which
isolates them.  Eigenvectors come from inverse iteration in long integers.

The matrix must have no negative eigenvalue.
"""

from __future__ import annotations

import numpy as np

#: Bits after the point, relative to the largest eigenvalue, to which eigenvalues are found.
ROOT_BITS = 120
#: Bits after the point that inverse iteration computes with.
VECTOR_BITS = 320


def primes_below(limit: int, bits: int) -> list[int]:
    """The largest primes below ``limit`` whose product has more than ``bits`` bits."""
    found, total, top = [], 0.0, limit
    small = np.flatnonzero(np.bincount([i for i in range(2, 50_000) if all(i % j for j in range(2, int(i ** 0.5) + 1))]))
    while total <= bits + 1:
        low = top - 50_000
        prime = np.ones(top - low, bool)
        for p in small[small * small < limit]:
            prime[-low % p::p] = False
        for p in (low + np.flatnonzero(prime)[::-1]).tolist():
            if total > bits + 1:
                break
            found.append(p)
            total += np.log2(p)
        top = low
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients, lowest first, of a matrix's characteristic polynomial modulo a prime below 2**31.

    Row and column steps that keep the eigenvalues bring the matrix to upper
    Hessenberg form, whose leading blocks give the polynomial one after the other.
    """
    h, n = (matrix % p).astype(np.int64), len(matrix)
    for k in range(n - 2):
        below = np.flatnonzero(h[k + 1:, k])
        if not len(below):
            continue
        pivot = k + 1 + below[0]
        if pivot != k + 1:
            h[[k + 1, pivot]] = h[[pivot, k + 1]]
            h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factors = h[k + 2:, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2:] = (h[k + 2:] - factors[:, None] * h[k + 1] % p) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2:] * factors % p).sum(axis=1)) % p
    blocks = np.zeros((n + 1, n + 1), np.int64)        # row k: the polynomial of the leading k rows and columns
    blocks[0, 0] = 1
    below = np.zeros(0, np.int64)                      # products of the entries under the diagonal, up to this column
    for k in range(n):
        if k:
            below = np.r_[below, 1] * h[k, k - 1] % p
        weights = np.r_[h[:k, k] * below % p, h[k, k]]
        blocks[k + 1, 1:] = blocks[k, :-1]
        blocks[k + 1] = (blocks[k + 1] - (weights[:, None] * blocks[:k + 1] % p).sum(axis=0)) % p
    return blocks[n]


def polynomial_bits(trace: int, size: int) -> int:
    """A bound on the bits of every coefficient, from the mean eigenvalue."""
    return size * (trace // size + 2).bit_length() + 2


def combined(primes: list[int], residues: np.ndarray) -> list[int]:
    """The polynomial whose coefficients modulo each prime are given, one row per prime.

    Without negative eigenvalues the signs of the coefficients alternate, so only
    their size has to be found.
    """
    product = 1
    for p in primes:
        product *= p
    parts = [(product // p) * pow(product // p, -1, p) for p in primes]
    size = residues.shape[1] - 1
    signs = [(-1) ** (size - i) for i in range(size + 1)]
    return [s * (sum(int(r) * part for r, part in zip(residues[:, i], parts)) * s % product) for i, s in enumerate(signs)]


def largest_roots(polynomial: list[int], count: int) -> tuple[list[tuple[int, int]], int]:
    """The largest positive roots as (numerator, multiplicity), and the bits of their common denominator.

    ``count`` bounds the sum of multiplicities, but for the last root.  Roots that agree in the first
    ``ROOT_BITS`` bits of the largest count as one.
    """
    degree = len(polynomial) - 1
    zeros = next(i for i, c in enumerate(polynomial) if c)
    count = min(count, degree - zeros)
    if not count:
        return [], 0
    bits = max(ROOT_BITS - (-polynomial[-2]).bit_length(), 0)
    scaled = [c << bits * (degree - i) for i, c in enumerate(polynomial)]
    counted: dict[int, int] = {}

    def beyond(x: int) -> int:
        """How many roots are larger than ``x``."""
        if x not in counted:
            shifted = scaled[:]
            for i in range(degree):
                for j in range(degree - 1, i - 1, -1):
                    shifted[j] += x * shifted[j + 1]
            signs = [c > 0 for c in shifted if c]
            counted[x] = sum(a != b for a, b in zip(signs, signs[1:]))
        return counted[x]

    def positive(x: int) -> bool | None:
        value = 0
        for c in reversed(scaled):
            value = value * x + c
        return value > 0 if value else None

    def refined(low: int, high: int) -> int:
        """The only root in (low, high]."""
        under = beyond(low) % 2 == 0                   # the polynomial's sign just above low
        while high - low > 1:
            middle = (low + high) // 2
            sign = positive(middle)
            if sign is None:
                return middle
            low, high = (middle, high) if sign == under else (low, middle)
        return high

    roots, open_ranges = [], [(0, (-polynomial[-2] << bits) + 1)]
    while open_ranges and sum(m for _, m in roots) < count:
        low, high = open_ranges.pop()
        inside = beyond(low) - beyond(high)
        if inside == 1:
            roots.append((refined(low, high), 1))
        elif inside and high - low <= 1:
            roots.append((high, inside))
        elif inside:
            middle = (low + high) // 2
            open_ranges += [(low, middle), (middle, high)]
    return roots, bits


def null_vectors(matrix: np.ndarray, root: int, bits: int, multiplicity: int = 1) -> np.ndarray:
    """Orthonormal eigenvectors of an eigenvalue ``root / 2**bits``, as the rows of an array."""
    n, one = len(matrix), 1 << VECTOR_BITS
    scale = max(int(abs(matrix).max()), 1)
    shifted = np.array([[(int(x) << VECTOR_BITS) // scale for x in row] for row in matrix], object)
    for i in range(n):
        shifted[i, i] -= ((root << VECTOR_BITS) >> bits) // scale
    start = np.random.default_rng(0).integers(1, 1 << 30, (n, multiplicity))
    vectors = np.array([[int(x) << VECTOR_BITS - 30 for x in row] for row in start], object)
    steps = []
    for k in range(n):                                 # elimination, kept for both rounds
        pivot = k + int(np.argmax(abs(shifted[k:, k])))
        shifted[[k, pivot]] = shifted[[pivot, k]]
        if not shifted[k, k]:
            shifted[k, k] = 1                          # the eigenvalue is exact: the smallest step away from it
        factors = (shifted[k + 1:, k] << VECTOR_BITS) // shifted[k, k]
        shifted[k + 1:, k:] -= factors[:, None] * shifted[k, k:] >> VECTOR_BITS
        steps.append((pivot, factors))
    for _ in range(2):
        for k, (pivot, factors) in enumerate(steps):
            vectors[[k, pivot]] = vectors[[pivot, k]]
            vectors[k + 1:] -= factors[:, None] * vectors[k] >> VECTOR_BITS
        for k in range(n - 1, -1, -1):
            rest = (shifted[k, k + 1:, None] * vectors[k + 1:]).sum(axis=0) if k < n - 1 else 0
            vectors[k] = ((vectors[k] << VECTOR_BITS) - rest) // shifted[k, k]
        for i in range(multiplicity):                  # apart from each other, and of length about one
            for j in range(i):
                vectors[:, i] -= vectors[:, j] * (vectors[:, i] * vectors[:, j]).sum() // (vectors[:, j] ** 2).sum()
            vectors[:, i] = vectors[:, i] * one // max(int(abs(vectors[:, i]).max()), 1)
    found = (vectors >> VECTOR_BITS - 62).astype(np.float64)
    return np.linalg.qr(found)[0].T
