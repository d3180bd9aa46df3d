"""Suffix arrays by sorting in two stages.

Only the suffixes that are smaller than their successors are sorted directly.  All others follow from
them: where a suffix is in place, the one that starts a byte earlier belongs next in the bucket of that
byte, so one scan over the buckets, from the smallest byte up, puts them in order.
"""

from __future__ import annotations

import numpy as np

from strata.functions.tasks import ship_with_tasks

ship_with_tasks(__name__)


def words_at(padded: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Eight bytes from each place on, as integers that order as the bytes do."""
    return np.ndarray((len(padded) - 7,), ">u8", padded, strides=(1,))[places].astype(np.uint64)


def sorted_by_prefix(padded: np.ndarray, places: np.ndarray, depth: int) -> np.ndarray:
    """``places`` by the ``depth`` or more bytes that start there, eight at a time while there are ties.

    Most ties are repeats, equal to the end: only those whose next bytes differ are sorted again.
    """
    words = words_at(padded, places)
    order = np.argsort(words)
    places, words = places[order], words[order]
    fresh = np.ones(len(places) + 1, bool)
    fresh[1:-1] = words[1:] != words[:-1]
    tied = np.arange(len(places))
    for at in range(8, depth, 8):
        tied = tied[~(fresh[tied] & fresh[tied + 1])]
        if not len(tied):
            break
        group, words = np.cumsum(fresh[tied]), words_at(padded, places[tied] + at)
        unlike = np.zeros(group[-1] + 1, bool)
        unlike[group[1:][(words[1:] != words[:-1]) & (group[1:] == group[:-1])]] = True
        mixed = unlike[group]
        some, group, words = tied[mixed], group[mixed], words[mixed]
        by_words = np.argsort(words)
        rank = np.empty_like(by_words)
        rank[by_words] = np.arange(len(words))
        order = by_words[np.sort(group * len(words) + rank) % max(len(words), 1)]
        places[some], words = places[some[order]], words[order]
        fresh[some[1:]] |= words[1:] != words[:-1]
    return places


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """The places of all suffixes of ``text`` (bytes other than 0), ordered by ``depth`` bytes at least."""
    n = len(text)
    if not n:
        return np.zeros(0, np.int64)
    padded = np.concatenate([text, np.zeros(depth + 16, np.uint8)])
    ends = np.where(text != padded[1 : n + 1], np.arange(n), n)  # last place of each run of one byte
    ends = np.minimum.accumulate(ends[::-1])[::-1]
    falls = text[ends] > padded[ends + 1]
    begins = np.zeros(n, np.int64)
    begins[1:] = np.where(text[1:] != text[:-1], np.arange(1, n), 0)
    begins = np.maximum.accumulate(begins)

    direct = sorted_by_prefix(padded, np.flatnonzero(~falls), depth)
    bounds = np.searchsorted(text[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[text[-1]].append(np.array([n - 1]))
    done = []
    for byte in range(1, 256):
        bucket = induced[byte]
        wave = np.concatenate([np.zeros(0, np.int64), *bucket])
        for _ in range(depth):  # a run of this byte grows by one place at a time
            wave = wave[wave > begins[wave]] - 1
            if not len(wave):
                break
            bucket.append(wave)
        else:  # what is left of longer runs starts with depth equal bytes
            sizes = wave - begins[wave]
            bucket.append(np.arange(sizes.sum()) + np.repeat(begins[wave] - (np.cumsum(sizes) - sizes), sizes))
        whole = np.concatenate([np.zeros(0, np.int64), *bucket, direct[bounds[byte] : bounds[byte + 1]]])
        done.append(whole)
        earlier = whole[whole > 0] - 1
        earlier = earlier[text[earlier] > byte]
        order = np.argsort(text[earlier], kind="stable")
        cuts = np.searchsorted(text[earlier[order]], np.arange(257))
        for other in np.flatnonzero(np.diff(cuts)):
            induced[other].append(earlier[order[cuts[other] : cuts[other + 1]]])
    return np.concatenate(done)


def reach(text: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    """Whether each place but the first has a common prefix of ``length`` bytes (8 or more) with the one before."""
    padded = np.concatenate([text, np.zeros(length + 8, np.uint8)])
    same = np.arange(1, len(places))
    for at in [*range(0, length - 8, 8), length - 8]:
        same = same[words_at(padded, places[same] + at) == words_at(padded, places[same - 1] + at)]
    found = np.zeros(max(len(places) - 1, 0), bool)
    found[same - 1] = True
    return found
