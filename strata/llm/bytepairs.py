"""Byte-pair encoding and decoding of a corpus through an index of pair positions.

New words are laid out one after the other as byte symbols.
An index maps every mergeable pair to all its positions.  Merges are applied in
ascending rank, each to all positions of its pair at once; the pairs that a
merge creates join the index.  Words repeat, so each worker remembers the ids
of the words it has seen, up to a fixed number.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.tasks import ship_with_tasks
from strata.llm.texts import WHITE, join_runs, text_bytes, with_columns
from strata.sources.tables import read_table

ship_with_tasks(__name__)

VOCABULARY = "byte_bpe_50k.json"
#: Words that a worker remembers before it starts afresh, and the characters of the longest it remembers.  Text
#: without spaces is one long word that hardly comes again; both limits together bound the memory.
REMEMBERED, LONGEST = 600_000, 64
#: How the vocabulary's merges expect text to be split into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: First bytes of the white space beyond ASCII, such as U+00A0 and U+3000, in UTF-8.
LEADS_OF_WHITE = [0xC2, 0xE1, 0xE2, 0xE3]
#: New words whose pairs share one index.
TOGETHER = 4000
STOP, GONE, BASE = (1 << 17) - 1, (1 << 17) - 2, 1 << 17


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the other bytes for the letters from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(others)}


def load_vocabulary(path: str) -> dict:
    """Merge ranks, symbols and special tokens of a tokenizer file with a byte-level vocabulary."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    vocabulary, letters = spec["model"]["vocab"], byte_letters()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    first = [vocabulary[letter] for letter, _ in sorted(letters.items(), key=lambda x: x[1])]
    merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in spec["model"]["merges"]]
    ranks = {a * BASE + b: rank for rank, (a, b, _) in enumerate(merges)}
    return {
        "merges": merges,
        "ranks": ranks,
        "first": np.array(first),
        "first_ranks": np.array([[ranks.get(a * BASE + b, -1) for b in first] for a in first]),
        "special": special,
        "spelled": {i: bytes(letters[c] for c in token) for token, i in vocabulary.items() if token not in special}
        | {i: token.encode() for token, i in special.items()},
        "known": {},
    }


def merge_words(words: list[str], vocabulary: dict) -> list[bytes]:
    """Ids of each word as little-endian 32-bit integers."""
    merges, ranks = vocabulary["merges"], vocabulary["ranks"]
    data, ends = np.frombuffer(b"".join([w.encode() for w in words]), np.uint8), np.cumsum([len(w.encode()) for w in words])
    word_of = np.repeat(np.arange(len(words)), np.diff(ends, prepend=0))
    row = np.full(len(data) + len(words) + 1, STOP, np.int64)  # a stop before, between and after the words
    row[np.arange(len(data)) + word_of + 1] = vocabulary["first"][data]
    pair_ranks = vocabulary["first_ranks"][data[:-1], data[1:]]
    pairs = np.flatnonzero((pair_ranks >= 0) & (word_of[:-1] == word_of[1:]))
    pairs = pairs[np.argsort(pair_ranks[pairs], kind="stable")]
    found, begins = np.unique(pair_ranks[pairs], return_index=True)
    where = dict(zip(found.tolist(), map(np.ndarray.tolist, np.split(pairs + word_of[pairs] + 1, begins[1:])))) if len(pairs) else {}
    symbols = row.tolist()
    after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
    active = list(where)
    heapq.heapify(active)
    while active:
        rank = heapq.heappop(active)
        a, b, made = merges[rank]
        for i in sorted(where.pop(rank)):
            j = after[i]
            if symbols[i] != a or symbols[j] != b:
                continue
            symbols[i], symbols[j] = made, GONE
            left, right = before[i], after[j]
            after[i], before[right] = right, i
            for at, pair in ((left, symbols[left] * BASE + made), (i, made * BASE + symbols[right])):
                new = ranks.get(pair)
                if new is not None:
                    if new not in where:
                        where[new] = []
                        heapq.heappush(active, new)
                    where[new].append(at)
    left_over = np.array(symbols, "<u4")
    left_over = left_over[left_over != GONE]
    stops, ids = (np.flatnonzero(left_over == STOP) * 4).tolist(), left_over.tobytes()
    return [ids[a + 4 : b] for a, b in zip(stops, stops[1:])]


def sure_runs(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All texts cut where a word starts whatever surrounds it, and the n + 1 offsets of each text's runs.

    That is at a space with visible characters on both sides.  Bytes that may belong to white space
    beyond ASCII do not count as visible, so such places stay inside a run.
    """
    data, offsets = text_bytes(column)
    white, lead = WHITE[data], np.isin(data, LEADS_OF_WHITE)
    starts = data == 0x20
    starts[:1] = starts[-1:] = False
    starts[1:-1] &= ~(white[:-2] | white[2:] | lead[2:])
    for back in (2, 3):
        starts[back:] &= ~(lead[:-back] & (data[back - 1 : -1] >= 0x80))
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[heads] = True
    places = np.flatnonzero(starts)
    runs = pa.LargeStringArray.from_buffers(
        len(places), pa.py_buffer(np.append(places, len(data)).astype(np.int64)), pa.py_buffer(data)
    )
    return runs, np.searchsorted(places, offsets)


def encode_texts(column: pa.Array, vocabulary: dict) -> list[bytes]:
    """Ids of each text, special tokens written out in a text included."""
    known, special = vocabulary["known"], vocabulary["special"]
    if len(known) > REMEMBERED:
        known.clear()
    all_runs, offsets = sure_runs(column)
    coded = all_runs.dictionary_encode()
    runs = coded.dictionary.to_pylist()
    new = [run for run in runs if run not in known]
    words, apart = regex.compile(WORDS), re.compile("(" + "|".join(map(re.escape, special)) + ")")
    split = [
        [w for part in apart.split(run) for w in ([part] if part in special else words.findall(part))]
        if apart.search(run)
        else words.findall(run)
        for run in new
    ]
    single = list({word for run in split for word in run}.difference(special))
    ids = {token: i.to_bytes(4, "little") for token, i in special.items()}
    for i in range(0, len(single), TOGETHER):
        ids.update(zip(single[i : i + TOGETHER], merge_words(single[i : i + TOGETHER], vocabulary)))
    made = {run: b"".join([ids[word] for word in pieces]) for run, pieces in zip(new, split)}
    found = [made[run] if run in made else known[run] for run in runs]
    known.update((run, coded_run) for run, coded_run in made.items() if len(run) <= LONGEST)
    values, places = join_runs(
        np.frombuffer(b"".join(found), "<u4"), np.cumsum([len(x) // 4 for x in found], dtype=np.int64), coded.indices.to_numpy()
    )
    ends = places[offsets].tolist()
    return [values[a:b].tobytes() for a, b in zip(ends, ends[1:])]


def encode(df: DataFrame, text: str, vocabulary_file: str) -> DataFrame:
    """``df`` with ``text`` replaced by ``token_ids``: binary, little-endian unsigned 32-bit ids.

    Null and empty texts have no ids.  A text that spells out a special token gets that token's id there.
    """
    shared = df.sparkSession.sparkContext.broadcast(load_vocabulary(vocabulary_file))

    def compute(texts: pa.Array) -> dict[str, pa.Array]:
        return {"token_ids": pa.array(encode_texts(texts, shared.value), pa.binary())}

    return with_columns(df, text, {"token_ids": T.BinaryType()}, compute)


def decode(df: DataFrame, token_ids: str, vocabulary_file: str) -> DataFrame:
    """``df`` with the ids in ``token_ids`` replaced by ``decoded_text``; broken UTF-8 becomes U+FFFD."""
    shared = df.sparkSession.sparkContext.broadcast(load_vocabulary(vocabulary_file)["spelled"])

    def compute(column: pa.Array) -> dict[str, pa.Array]:
        spell = shared.value.__getitem__
        return {
            "decoded_text": pa.array(
                [b"".join(map(spell, np.frombuffer(ids or b"", "<u4").tolist())).decode("utf-8", "replace") for ids in column.to_pylist()],
                pa.string(),
            )
        }

    return with_columns(df, token_ids, {"decoded_text": T.StringType()}, compute)


def encoded_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of the ids and of the decoded text.

    ``tokenizers`` is the folder of vocabulary files; by default the one that TOKENIZER_DIR names.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY)
    ids = encode(read_table(spark, data_dir, "documents").select("doc_id", "text"), "text", path)
    counted = ids.select(
        "doc_id",
        F.expr("octet_length(token_ids) div 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        "token_ids",
    )
    return decode(counted, "token_ids", path).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2(F.encode("decoded_text", "UTF-8"), 256).alias("decoded_sha256")
    )
