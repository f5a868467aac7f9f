"""Suffix arrays of byte strings by induced sorting, with permuted common prefixes.

Suffixes are small or large against their right neighbour. The order of the
leftmost small ones of each run settles that of all others in two linear
passes over the buckets of the first byte. The passes handle a bucket at a
time with NumPy, so they take time in proportion to the text.
"""

from __future__ import annotations

import numpy as np

SYMBOLS = 257


def small_suffixes(text: np.ndarray) -> np.ndarray:
    """True where a suffix sorts before its right neighbour. ``text`` ends with a unique 0."""
    step = np.sign(text[1:].astype(np.int32) - text[:-1])
    place = np.where(step != 0, np.arange(len(step)), len(step))
    settled = np.minimum.accumulate(place[::-1])[::-1]
    return np.append(step[settled] > 0, True)


def induced(text: np.ndarray, small: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """Order all suffixes, given the leftmost small ones in their order within each bucket."""

    def deal(places: np.ndarray, buckets: list[list[np.ndarray]]) -> None:
        if not len(places):
            return
        symbols = text[places]
        order = np.argsort(symbols, kind="stable")
        counts = np.bincount(symbols)
        end = 0
        for c in np.flatnonzero(counts):
            buckets[c].append(places[order[end : end + counts[c]]])
            end += counts[c]

    def filled(c: int, buckets: list[list[np.ndarray]], kind: bool) -> np.ndarray:
        """All of one bucket, after dealing out what stands left of its members."""
        done = []
        wave = np.concatenate(buckets[c]) if buckets[c] else leftmost[:0]
        while len(wave):
            done.append(wave)
            before = wave[wave > 0] - 1
            before = before[small[before] == kind]
            same = text[before] == c
            deal(before[~same], buckets)
            wave = before[same]
        return np.concatenate(done) if done else leftmost[:0]

    seeds: list[list[np.ndarray]] = [[] for _ in range(SYMBOLS)]
    large: list[list[np.ndarray]] = [[] for _ in range(SYMBOLS)]
    final: list[list[np.ndarray]] = [[] for _ in range(SYMBOLS)]
    deal(leftmost, seeds)
    ordered_large = []
    for c in range(SYMBOLS):
        ordered_large.append(filled(c, large, False))
        for seed in seeds[c]:
            deal(seed[seed > 0] - 1, large)
    out = []
    for c in range(SYMBOLS - 1, -1, -1):
        own = filled(c, final, True)[::-1] if c else leftmost[leftmost == len(text) - 1]
        right = ordered_large[c][::-1]
        before = right[right > 0] - 1
        deal(before[small[before]], final)
        out += [own, ordered_large[c]]
    return np.concatenate(out[::-1])


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes, sorted by at least their first ``depth`` bytes."""
    text = np.append(data.astype(np.int16) + 1, np.int16(0))
    small = small_suffixes(text)
    leftmost = (np.flatnonzero(small[1:] & ~small[:-1]) + 1).astype(np.int32)
    is_leftmost = np.zeros(len(text), bool)
    is_leftmost[leftmost] = True
    first = induced(text, small, leftmost)
    ordered = first[is_leftmost[first]]

    # Name the strings from one leftmost small suffix to the next; equal strings share a name.
    index = np.zeros(len(text), np.int32)
    index[leftmost] = np.arange(len(leftmost))
    length = np.append(np.diff(leftmost) + 1, 1)[index[ordered]]
    differs = np.append(True, length[1:] != length[:-1])
    rest = np.flatnonzero(~differs)
    k = 0
    while len(rest):
        equal = text[ordered[rest] + k] == text[ordered[rest - 1] + k]
        differs[rest[~equal]] = True
        k += 1
        rest = rest[equal & (length[rest] > k)]
    names = np.zeros(len(leftmost), np.int64)
    names[index[ordered]] = np.cumsum(differs)

    # Sort the shorter string of names by doubling; a name stands for two bytes or more.
    known = 1
    while names.max() < len(names) and 2 * known < depth:
        following = np.append(names[known:], np.zeros(min(known, len(names)), np.int64))[: len(names)]
        names = np.unique(names * (len(names) + 1) + following, return_inverse=True)[1] + 1
        known *= 2
    return induced(text, small, leftmost[np.argsort(names, kind="stable")])[1:]


def permuted_common_prefixes(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """For each place of the text, the bytes (up to ``depth``) shared with the suffix before it in ``suffixes``.

    ``suffixes`` may be a part of the suffix array; places that it leaves out get 0.
    """
    n = len(data)
    before = np.full(n, -1, np.int64)
    before[suffixes[1:]] = suffixes[:-1]
    padded = np.zeros(n + depth + 16, np.uint8)
    padded[:n] = data
    words = np.ndarray((n + depth + 8,), "<u8", padded.tobytes(), strides=(1,))
    shared = np.zeros(n, np.int32)
    rest = np.flatnonzero(before >= 0)
    for k in range(0, depth, 8):
        gap = words[rest + k] ^ words[before[rest] + k]
        equal = gap == 0
        shared[rest[equal]] += 8
        ended, gap = rest[~equal], gap[~equal]
        for size in range(1, 8):
            shared[ended] += (gap & np.uint64((1 << 8 * size) - 1)) == 0
        rest = rest[equal]
    longest = n - np.maximum(np.arange(n), before)
    return np.minimum(np.minimum(shared, depth), longest)
