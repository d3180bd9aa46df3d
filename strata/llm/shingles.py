"""Sets of hashed word shingles, and SuperMinHash signatures of such sets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from strata.functions.tasks import ship_with_tasks
from strata.llm.texts import text_bytes, text_words

ship_with_tasks(__name__)

WORDS_PER_SHINGLE = 5
#: Odd 64-bit factors: one whose powers mark a byte's place in its word, and one for each place in a shingle.
PLACE, PLACE_BACK = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)
ORDER = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)
#: Elements whose permutations are held in memory together.
TOGETHER = 1 << 16


def scramble(x: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of 64-bit integers after which every bit depends on all the others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, with A-Z counted as a-z."""
    data, offsets = text_bytes(words)
    if not len(data):
        return np.zeros(len(words), np.uint64)
    codes = np.arange(1, 257, dtype=np.uint64)
    codes[65:91] = codes[97:123]
    powers = np.full(len(data), PLACE, np.uint64)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(scramble(codes)[data] * powers)])
    back = np.full(len(data) + 1, PLACE_BACK, np.uint64)
    back[0] = 1
    np.cumprod(back, out=back)
    return scramble((sums[offsets[1:]] - sums[offsets[:-1]]) * back[offsets[:-1]])


def distinct(found: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct elements of every text, sorted within it, and the n + 1 offsets of the texts' sets; ``found`` is sorted in place."""
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        found[a:b].sort()
    fresh = np.ones(len(found), bool)
    fresh[1:] = found[1:] != found[:-1]
    fresh[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    return found[fresh], np.concatenate([[0], np.cumsum(fresh)])[offsets]


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text, sorted within it, and the n + 1 offsets of the texts' sets.

    A text with fewer words than a shingle is one shingle; one without words has none.
    """
    words, offsets = text_words(texts)
    hashes, counts = word_hashes(words), np.diff(offsets)
    sizes = np.maximum(counts - WORDS_PER_SHINGLE + 1, np.minimum(counts, 1))
    ends = np.cumsum(sizes)
    firsts = np.arange(ends[-1] if len(ends) else 0) + np.repeat(offsets[:-1] - (ends - sizes), sizes)
    limits = np.repeat(offsets[1:], sizes)
    padded = np.append(hashes, np.zeros(WORDS_PER_SHINGLE, np.uint64))
    found = np.zeros(len(firsts), np.uint64)
    for i, factor in enumerate(ORDER):
        found += np.where(firsts + i < limits, (padded[firsts + i] | np.uint64(1)) * factor, np.uint64(0))
        found = scramble(found) if i == 0 else found
    return distinct(scramble(found), np.concatenate([[0], ends]))


def set_digests(elements: np.ndarray, offsets: np.ndarray) -> list[bytes | None]:
    """16 bytes that tell different sets apart; none for an empty set."""
    halves = []
    for salt in (1, 2):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(scramble(elements + ORDER[salt]))])
        halves.append(scramble(sums[offsets[1:]] - sums[offsets[:-1]]))
    packed = np.stack(halves, axis=1).tobytes()
    return [packed[16 * i : 16 * i + 16] if size else None for i, size in enumerate(np.diff(offsets).tolist())]


def super_minhash(elements: np.ndarray, offsets: np.ndarray, slots: int) -> np.ndarray:
    """Signatures of ``slots`` values, by set; two sets agree in a slot as often as their Jaccard similarity.

    Every element draws a permutation of the slots.  In round j it offers the slot at place j a random
    value in [j, j + 1), and each slot keeps the smallest offer.  A set is done as soon as all its slots
    have one, because later rounds only bring larger values.
    """
    sizes = np.diff(offsets)
    best = np.full((len(sizes), slots), np.iinfo(np.uint64).max, np.uint64)
    order = np.argsort(sizes, kind="stable")
    order = order[sizes[order] > 0]
    groups = np.split(order, np.flatnonzero(np.diff(np.cumsum(sizes[order]) // TOGETHER)) + 1) if len(order) else []
    for sets in groups:
        owner = np.repeat(sets, sizes[sets])
        at = np.arange(len(owner)) + np.repeat(offsets[sets] - (np.cumsum(sizes[sets]) - sizes[sets]), sizes[sets])
        seeds = elements[at]
        places = np.tile(np.arange(slots, dtype=np.uint16), (len(owner), 1))
        rows = np.arange(len(owner))
        flat = best.reshape(-1)
        for j in range(slots):
            draw = scramble(seeds[rows] + np.uint64((j + 1) * PLACE % (1 << 64)))
            pick = j + ((draw & np.uint64(0xFFFFFFFF)) * np.uint64(slots - j) >> np.uint64(32)).astype(np.int64)
            slot = places[rows, pick]
            places[rows, pick] = places[rows, j]
            np.minimum.at(flat, owner[rows] * slots + slot, (np.uint64(j) << np.uint64(32)) | (draw >> np.uint64(32)))
            open_sets = (best[sets] == np.iinfo(np.uint64).max).any(axis=1)
            if not open_sets.any():
                break
            if not open_sets.all():
                rows = rows[np.isin(owner[rows], sets[open_sets])]
                sets = sets[open_sets]
    return best


def band_keys(signatures: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key for every ``rows`` neighbouring slots; equal keys mean equal slots in the same band."""
    bands = signatures.reshape(len(signatures), -1, rows)
    keys = np.broadcast_to(np.arange(1, bands.shape[1] + 1, dtype=np.uint64), bands.shape[:2]).copy()
    for i in range(rows):
        keys = scramble(keys + bands[:, :, i])
    return keys.view(np.int64)
