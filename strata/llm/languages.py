"""Language identification by cross-parsing.

A suffix automaton of labelled text accepts everything that occurs in that
text.  Parsing a document with it yields the longest matches one after the
other.  The better a language's text explains a document, the fewer phrases it
takes; each phrase counts the bits that point into the language's text, so
languages with more labelled text have no advantage.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.tasks import ship_with_tasks
from strata.llm.texts import run_automaton, text_bytes, unused, with_columns
from strata.operators.joins import broadcast_if_small
from strata.sources.tables import read_table

ship_with_tasks(__name__)

UNDETERMINED = "und"
#: The labelled text that is learned for each language: a stretch of so many bytes from so many documents at most.
SAMPLE_DOCUMENTS, SAMPLE_BYTES = 48, 640
#: Texts are parsed in stretches of this many bytes, side by side.
STRETCH = 2048
#: A-Z count as a-z.
FOLDED = np.arange(256) + 32 * ((np.arange(256) >= 65) & (np.arange(256) <= 90))


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """The moves of the smallest automaton that accepts every substring of ``text``; state 0 is the start."""
    moves, longest, link = [{}], [0], [-1]
    last = 0
    for byte in text:
        new = len(moves)
        moves.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and byte not in moves[p]:
            moves[p][byte] = new
            p = link[p]
        if p >= 0:
            q = moves[p][byte]
            if longest[q] > longest[p] + 1:  # q also stands for longer strings: split those off
                moves.append(dict(moves[q]))
                longest.append(longest[p] + 1)
                link.append(link[q])
                link[q] = link[new] = len(moves) - 1
                while p >= 0 and moves[p].get(byte) == q:
                    moves[p][byte] = len(moves) - 1
                    p = link[p]
            else:
                link[new] = q
        last = new
    return moves


def learn(samples: dict[str, bytes]) -> dict:
    """Parsing tables of each language, over the bytes that occur in any of them."""
    folded = {lang: FOLDED[np.frombuffer(text, np.uint8)].astype(np.uint8).tobytes() for lang, text in sorted(samples.items())}
    seen = sorted(set().union(*folded.values()))
    column = np.zeros(256, np.uint8)  # column 0: bytes that no language has
    for i, byte in enumerate(seen):
        column[byte] = i + 1
    languages = {}
    for lang, text in folded.items():
        moves = suffix_automaton(text)
        first = np.zeros(len(seen) + 1, np.int32)
        for byte, state in moves[0].items():
            first[column[byte]] = state
        step = np.repeat(first[None, :], len(moves), axis=0)
        phrase = np.ones(step.shape, np.uint8)  # no way on: a new phrase starts
        for state, ways in enumerate(moves):
            at = column[list(ways)]
            step[state, at] = list(ways.values())
            phrase[state, at] = 0
        phrase[0] = 1
        languages[lang] = (step, phrase, math.log2(len(text) + 2))
    return {"column": column[FOLDED], "languages": languages}


def parsing_bits(texts: pa.Array, model: dict) -> np.ndarray:
    """Bits of the phrases that each text takes, by text and language."""
    data, offsets = text_bytes(texts)
    data, sizes = model["column"][data], np.diff(offsets)
    parts = np.maximum(-(-sizes // STRETCH), 1)
    firsts = np.concatenate([[0], np.cumsum(parts)[:-1]]).astype(np.int64)
    inner = np.arange(parts.sum()) - np.repeat(firsts, parts)
    starts = np.repeat(offsets[:-1], parts) + inner * STRETCH
    lengths = np.minimum(np.repeat(offsets[1:], parts) - starts, STRETCH)
    bits = np.zeros((len(sizes), len(model["languages"])))
    for i, (step, phrase, each) in enumerate(model["languages"].values()):
        phrases, _ = run_automaton(step, phrase, 0, data, starts, lengths)
        bits[:, i] = np.add.reduceat(phrases, firsts) * each if len(sizes) else 0
    return bits


def labelled_samples(docs: DataFrame, doc_id: str, text: str, lang: str) -> dict[str, bytes]:
    """Text to learn from: of each language the texts with the smallest hashes, copies counting once.

    Of a longer text it is a stretch from a place that its hash decides, so shared openings carry no more weight
    than the rest.  Documents labelled as undetermined teach nothing.
    """
    spread = F.xxhash64(F.lit("language sample"), F.col(text))
    usable = docs.where(lettered(text) & F.col(lang).isNotNull() & (F.col(lang) != UNDETERMINED))
    usable = usable.select(F.col(lang).alias("lang"), F.col(doc_id).alias("id"), spread.alias("spread"), F.col(text).alias("text"))
    by_lang = Window.partitionBy("lang").orderBy("spread")
    texts = usable.groupBy("lang", "spread").agg(F.min("id").alias("id")).withColumn("place", F.row_number().over(by_lang))
    picked = texts.where(F.col("place") <= SAMPLE_DOCUMENTS)
    start = F.pmod(F.xxhash64("spread"), F.greatest(F.length("text") - SAMPLE_BYTES, F.lit(0)) + 1) + 1
    stretches = usable.join(broadcast_if_small(picked), ["lang", "spread", "id"])
    stretches = stretches.select("lang", "place", F.col("text").substr(start.cast("int"), F.lit(SAMPLE_BYTES)).alias("text")).dropDuplicates(["lang", "place"])
    samples: dict[str, list[bytes]] = {}
    for row in sorted(stretches.collect(), key=lambda r: (r.lang, r.place)):
        samples.setdefault(row.lang, []).append(row.text.encode()[:SAMPLE_BYTES])
    return {name: b"\n".join(texts) for name, texts in samples.items()}


def lettered(text: str) -> Column:
    """Whether a text has a letter, without which it has no language."""
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def identify(df: DataFrame, text: str, model: dict) -> DataFrame:
    """``df`` with ``lang_pred`` and ``score`` added.

    ``score`` is the share of bits saved over the next best language, from 0 to 1.  Texts that are null
    or have no letter are ``und`` with score 0, as is every text when no language was learned.  Ties
    go to the language that sorts first.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    names = list(model["languages"])

    def compute(texts: pa.Array) -> dict[str, pa.Array]:
        known = np.array([t is not None for t in texts.to_pylist()], bool)
        if not names:
            return {"lang_pred": pa.array([UNDETERMINED] * len(texts)), "score": pa.array(np.zeros(len(texts)))}
        bits = parsing_bits(texts, shared.value)
        best = np.argmin(bits, axis=1)
        two = np.sort(bits, axis=1)[:, :2]
        score = 1 - two[:, 0] / np.maximum(two[:, 1], 1e-9) if len(names) > 1 else np.ones(len(texts))
        return {
            "lang_pred": pa.array([names[i] if k else UNDETERMINED for i, k in zip(best, known)]),
            "score": pa.array(np.where(known, np.clip(score, 0, 1), 0.0)),
        }

    parsed = unused(df, "_parsed")[0]
    # a text without letters is passed on as null
    return with_columns(
        df.withColumn(parsed, F.when(lettered(text), F.col(text))), parsed, {"lang_pred": T.StringType(), "score": T.DoubleType()}, compute
    )


def held_out(doc_id: str) -> Column:
    """A quarter of the documents, told by a checksum of their ids, is never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def learned_from(docs: DataFrame) -> dict:
    """The model of the languages that the documents outside the held-out quarter are labelled with."""
    return learn(labelled_samples(docs.where(~F.coalesce(held_out("doc_id"), F.lit(False))), "doc_id", "text", "lang"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    return identify(
        docs.select("doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"), "text"), "text", learned_from(docs)
    ).select("doc_id", "held_out", "lang_pred", "score")
