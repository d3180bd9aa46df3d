"""Token counts by greedy longest match, in one pass over each word and without building the pieces.

The vocabulary becomes a trie.  Where a word leaves the trie, a failure link
says at which state matching goes on once the longest pieces so far are taken
off, and how many pieces those are.  Both are worked out ahead for every state
and byte, so counting the tokens of a word takes one table look-up per byte.
"""

from __future__ import annotations

import base64
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from strata.functions.tasks import ship_with_tasks
from strata.llm.texts import run_automaton, text_bytes, text_words, with_columns
from strata.sources.tables import read_table

ship_with_tasks(__name__)

VOCABULARY = "byte_bpe_50k.tiktoken"
#: Words are matched as the vocabulary spells them, with the space before them.
BEFORE_WORD = b" "


def load_pieces(path: str) -> list[bytes]:
    """The pieces of a rank file: one per line, in base64, before the rank."""
    return [base64.b64decode(line.split()[0]) for line in Path(path).read_bytes().splitlines() if line.strip()]


def longest_match_automaton(pieces: list[bytes]) -> dict[str, np.ndarray]:
    """``step`` and ``popped`` (state by byte), and ``rest``: the pieces still to take off at a word's end.

    The pieces must include every single byte, so that every word can be matched.
    """
    if len({p for p in pieces if len(p) == 1}) < 256:
        raise ValueError("the vocabulary lacks single bytes, so some words have no pieces")
    children: list[dict[int, int]] = [{}]
    levels: list[list[tuple[int, int, int]]] = []  # by depth: state, its parent and the byte between them
    whole = set()
    for piece in pieces:
        state = 0
        for depth, byte in enumerate(piece):
            if byte not in children[state]:
                children[state][byte] = len(children)
                if depth == len(levels):
                    levels.append([])
                levels[depth].append((len(children), state, byte))
                children.append({})
            state = children[state][byte]
        whole.add(state)
    n = len(children)
    step, popped = np.zeros((n, 256), np.int32), np.zeros((n, 256), np.uint8)
    link, taken, rest = np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n, np.int64)
    is_whole = np.zeros(n, bool)
    is_whole[list(whole)] = True
    for byte, child in children[0].items():
        step[0, byte] = child
    for level in levels:
        states, parents, bytes_ = np.array(level).T
        above = link[parents]
        # a whole piece is taken off and matching starts again; otherwise what the parent would take off goes first
        link[states] = np.where(is_whole[states], 0, step[above, bytes_])
        taken[states] = np.where(is_whole[states], 1, taken[parents] + popped[above, bytes_])
        step[states] = step[link[states]]
        popped[states] = popped[link[states]] + taken[states][:, None]
        rest[states] = taken[states] + rest[link[states]]
        inner = [(s, b, c) for s, _, _ in level for b, c in children[s].items()]
        if inner:
            states, bytes_, below = np.array(inner).T
            step[states, bytes_], popped[states, bytes_] = below, 0
    return {"step": step, "popped": popped, "rest": rest}


def piece_counts(words: pa.Array, automaton: dict[str, np.ndarray]) -> np.ndarray:
    """How many pieces greedy longest match cuts each word into."""
    data, offsets = text_bytes(words)
    step, popped = automaton["step"], automaton["popped"]
    start = 0
    for byte in BEFORE_WORD:
        start = int(step[start, byte])
    total, last = run_automaton(step, popped, start, data, offsets[:-1], np.diff(offsets))
    return total + automaton["rest"][last]


def count_tokens(df: DataFrame, text: str, pieces_file: str) -> DataFrame:
    """``df`` with ``text`` replaced by ``n_words`` and ``n_tokens``.

    Words are what ASCII white space separates.  Null, empty and blank texts have none.
    """
    # the pieces are a few hundred kilobytes, their automaton is over a hundred megabytes: each worker builds its own
    shared = df.sparkSession.sparkContext.broadcast({"pieces": load_pieces(pieces_file)})

    def compute(texts: pa.Array) -> dict[str, pa.Array]:
        if "automaton" not in shared.value:
            shared.value["automaton"] = longest_match_automaton(shared.value["pieces"])
        words, offsets = text_words(texts)
        coded = words.dictionary_encode()
        before = np.concatenate([[0], np.cumsum(piece_counts(coded.dictionary, shared.value["automaton"])[coded.indices.to_numpy()])])
        return {"n_words": pa.array(np.diff(offsets)), "n_tokens": pa.array(np.diff(before[offsets]))}

    return with_columns(df, text, {"n_words": T.LongType(), "n_tokens": T.LongType()}, compute)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Words and greedy word pieces of every document."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return count_tokens(read_table(spark, data_dir, "documents").select("doc_id", "text"), "text", path)
