"""Document fingerprints from prefix polynomial hashes.

The prefix hash of a text at place i is the sum of its first i characters, each weighted by a power of a fixed base,
modulo a prime.  Any two spans can be compared in constant time by the differences of their prefix hashes, and the
longest common extension of two places is found by binary search over such comparisons.

A fingerprint keeps the prefix hashes of a text at its start, its end and up to 40 places between.  At 24 of them, the
checkpoints, the hash of the next 16 characters is smallest, so that two texts choose the same ones in a passage that
they share, wherever it stands.  The others lie at even distances and measure how far texts that repeat themselves, and
so have few different checkpoints, begin alike.  Likeness extends common checkpoints as far as the texts agree and adds
up what it covers.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

PRIME = 2**31 - 1
BASES = (1_327_217_885, 690_119_473)
CHECKPOINTS = 24
EVEN = 16
WINDOW = 16
START, OTHER = 2**32 - 2, 2**32 - 1  # keys of the first place and of places without one; those of checkpoints are below the prime


def _folded(x: np.ndarray) -> np.ndarray:
    """Numbers that are equal to ``x`` modulo the prime, and smaller: their upper bits are added to the lower ones."""
    upper = x >> np.uint64(31)
    upper += x & np.uint64(PRIME)
    return upper


def _reduced(x: np.ndarray) -> np.ndarray:
    """Numbers under 2^62 modulo the prime."""
    x = _folded(_folded(x))
    return np.minimum(x, x - np.uint64(PRIME))  # below the prime, the difference wraps around to a great number


class _Powers:
    """Powers of a number modulo the prime, as many as were needed so far."""

    def __init__(self, base: int):
        self.base, self.known = base, np.ones(1, np.uint64)

    def first(self, n: int) -> np.ndarray:
        while len(self.known) < n:
            self.known = np.concatenate([self.known, _reduced(self.known * np.uint64(pow(self.base, len(self.known), PRIME)))])
        return self.known[:n]


_UP = [_Powers(base) for base in BASES]
_DOWN = _Powers(pow(BASES[0], -1, PRIME))


def characters(text: str) -> np.ndarray:
    """The code points of a text."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _prefix_sums(codes: np.ndarray) -> np.ndarray:
    """Prefix hashes of a text at all its places, not yet reduced; one row for each base."""
    sums = np.zeros((len(BASES), len(codes) + 1), np.uint64)
    codes = codes + np.uint64(1)
    for row, powers in zip(sums, _UP, strict=True):
        np.cumsum(_folded(codes * powers.first(len(codes))), out=row[1:])
    return sums


def prefix_hashes(codes: np.ndarray) -> np.ndarray:
    """Prefix hashes of a text at all its places, one row for each base."""
    return _reduced(_prefix_sums(codes))


def extension(sums_a, at_a: int, sums_b, at_b: int, lengths: Sequence[int]) -> int:
    """The greatest of the ascending ``lengths`` for which both texts agree from the given places on, or 0.

    ``sums_a`` and ``sums_b`` map places to prefix hashes, one number for each base.
    """
    shift_a, shift_b = ([pow(base, at, PRIME) for base in BASES] for at in (at_a, at_b))
    from_a, from_b = sums_a[at_a], sums_b[at_b]
    low, high = 0, len(lengths)
    while low < high:
        middle = (low + high) // 2
        to_a, to_b = sums_a[at_a + lengths[middle]], sums_b[at_b + lengths[middle]]
        if all((ta - fa) * sb % PRIME == (tb - fb) * sa % PRIME for ta, fa, sa, tb, fb, sb in zip(to_a, from_a, shift_a, to_b, from_b, shift_b, strict=True)):
            low = middle + 1
        else:
            high = middle
    return lengths[low - 1] if low else 0


def common_extension(a: str, at_a: int, b: str, at_b: int) -> int:
    """How many characters two texts have in common from the given places on."""
    sums_a, sums_b = ([tuple(map(int, x)) for x in prefix_hashes(characters(text)).T] for text in (a, b))
    return extension(sums_a, at_a, sums_b, at_b, range(1, 1 + min(len(a) - at_a, len(b) - at_b)))


def _smallest(keys: np.ndarray) -> np.ndarray:
    """Places of the smallest different keys, each at its first place."""
    some = CHECKPOINTS
    while True:
        some = min(2 * some, len(keys))
        places = np.flatnonzero(keys <= np.partition(keys, some - 1)[some - 1]) if some < len(keys) else np.arange(len(keys))
        different, first = np.unique(keys[places], return_index=True)
        if len(different) >= CHECKPOINTS or some == len(keys):
            return np.sort(places[first[:CHECKPOINTS]])


def text_fingerprint(text: str) -> str:
    """Fingerprint of one text: place, key and prefix hashes of all places kept, in base 64."""
    codes = characters(text)
    n, sums = len(codes), _prefix_sums(codes)
    # Even distances are powers of two, so that texts of different lengths have places in common.
    kept = dict.fromkeys([*range(0, n, 1 << (n // EVEN).bit_length()), n], OTHER)
    if n:
        windows = np.append(sums[0][WINDOW:], np.full(min(WINDOW - 1, n), sums[0][n]))[:n] - sums[0][:n]
        keys = _reduced(_folded(windows) * _DOWN.first(n))
        places = _smallest(keys)
        kept.update(zip(places.tolist(), keys[places].tolist(), strict=True))
    rows = [(0, START), *sorted(kept.items())]
    table = np.column_stack([np.array(rows, np.uint64), _reduced(sums[:, [place for place, _ in rows]]).T]).astype("<u4")
    return b64encode(table.tobytes()).decode()


def fingerprint_likeness(a: str, b: str) -> float:
    """Share of the longer text that lies in passages common to both, as far as their fingerprints tell."""
    if a == b:
        return 1.0
    tables = [np.frombuffer(b64decode(x), "<u4").reshape(-1, 2 + len(BASES)).tolist() for x in (a, b)]
    long, short = sorted(tables, key=lambda t: (t[-1][0], t), reverse=True)
    sums_a, sums_b = ({row[0]: row[2:] for row in t} for t in (long, short))
    place_b = {key: place for place, key, *_ in short if key != OTHER}
    places, covered, common = [row[0] for row in long], 0, 0
    for place, key, *_ in long:
        if place >= covered and key in place_b:
            other = place_b[key]
            lengths = [p - place for p in places if p > place and other + p - place in sums_b]
            length = extension(sums_a, place, sums_b, other, lengths)
            common, covered = common + length, place + length
    return common / places[-1]


@F.arrow_udf(StringType())
def _fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array([text_fingerprint(text or "") for text in texts.to_pylist()], pa.string())


@F.arrow_udf(DoubleType())
def _likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    pairs = zip(a.to_pylist(), b.to_pylist(), strict=True)
    return pa.array([None if x is None or y is None else fingerprint_likeness(x, y) for x, y in pairs], pa.float64())


def fingerprint(text: Column | str) -> Column:
    """Fingerprint of a whole text; equal texts have equal ones.  Null counts as empty."""
    return _fingerprints(text)


def likeness(a: Column | str, b: Column | str) -> Column:
    """How much two fingerprinted texts have in common, from 0 to 1; 1 for equal texts, null if a fingerprint is.

    It is the share of the longer text found in the other one, in one piece or several.  Each place where the texts
    part costs up to the distance between two places kept, about a thirtieth of the text.
    """
    return _likeness(a, b)
