"""Packing tokenized documents into fixed-length training sequences by harmonic classes.

Class i holds the pieces of which exactly i fit into a sequence, and every
sequence of class i takes i pieces.  A document that fits no class closely is
cut so that its first piece does.  Every worker fills its own sequences, so
nothing is shuffled; what is left of its open sequences at the end is laid out
end to end and cut at the sequence ends.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from tokenizers import Tokenizer

from strata.functions.tasks import ship_with_tasks
from strata.llm.bytepairs import byte_letters
from strata.llm.texts import by_size, join_runs, text_words
from strata.sources.tables import read_table

ship_with_tasks(__name__)

VOCABULARY = "word_bpe_49k.json"
#: The id that closes every document, and the tokens of a sequence.
END_OF_DOCUMENT, CAPACITY = 2, 4096
#: Words that a worker remembers before it starts afresh, and the characters of the longest it remembers.
REMEMBERED, LONGEST = 1_000_000, 64
#: Bytes of text that are tokenized at once: the work takes many times as much memory.
TOKENIZED_BYTES = 2 << 20
#: Visible ASCII without the apostrophe and the bracket that may open a contraction or a special token, and the
#: letters of Latin-1, which have no other spelling and one lower case.
PLAIN = re.compile(r"[!-&(-;=-~À-ÖØ-öø-ÿ]+")
PARTS = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")
LETTERS = {byte: letter for letter, byte in byte_letters().items()}
#: What stands for each of the letters beyond ASCII in a byte-level vocabulary.
SPELLED = {code: "".join(LETTERS[byte] for byte in chr(code).encode()) for code in range(0xC0, 0x100)}


def word_ids(words: list[str], tokenizer: Tokenizer) -> list[bytes]:
    """Ids of each word as little-endian 32-bit integers.

    Plain words are split here and go straight to the tokenizer's model, which is several times faster.
    """
    tokenize = tokenizer.model.tokenize
    plain = [PARTS.findall(word.lower()) if PLAIN.fullmatch(word) else None for word in words]
    parts = dict.fromkeys(p for pieces in plain if pieces for p in pieces)
    for part in parts:
        spelled = part if part.isascii() else part.translate(SPELLED)
        parts[part] = array("I", [token.id for token in tokenize(spelled)]).tobytes()
    others = [word for word, pieces in zip(words, plain) if pieces is None]
    whole = iter(tokenizer.encode_batch_fast(others, add_special_tokens=False) if others else [])
    return [
        array("I", next(whole).ids).tobytes() if pieces is None else b"".join([parts[p] for p in pieces])
        for pieces in plain
    ]


def document_ids(texts: pa.Array, shared: dict) -> list[np.ndarray]:
    """Ids of each text, closed by the end of the document.

    The vocabulary drops white space, so words are encoded on their own and remembered.
    """
    if "tokenizer" not in shared:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        shared["tokenizer"] = Tokenizer.from_str(shared["spec"])
        shared["tokenizer"].no_truncation()
        shared["tokenizer"].no_padding()
    known = shared["known"]
    if len(known) > REMEMBERED:
        known.clear()
    all_words, offsets = text_words(texts)
    coded = all_words.dictionary_encode()
    words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
    new = [word for word in words if word not in known]
    made = dict(zip(new, word_ids(new, shared["tokenizer"])))
    found = [made[word] if word in made else known[word] for word in words]
    known.update((word, ids) for word, ids in made.items() if len(word) <= LONGEST)
    values, places = join_runs(
        np.frombuffer(b"".join(found), "<u4"), np.cumsum([len(x) // 4 for x in found], dtype=np.int64), coded.indices.to_numpy()
    )
    ends = places[offsets].tolist()
    return [np.append(values[a:b], np.uint32(END_OF_DOCUMENT)) for a, b in zip(ends, ends[1:])]


def classpacked(tokens: int, capacity: int) -> Iterator[tuple[int, int, int]]:
    """``(class, start, length)`` of the pieces of a document.

    A piece stays whole where its class leaves less than a 128th of a sequence empty.
    """
    at = 0
    while at < tokens:
        fits = capacity // min(tokens - at, capacity)
        if capacity - fits * min(tokens - at, capacity) > capacity >> 7:
            fits += 1
        size = min(tokens - at, capacity // fits)
        yield fits, at, size
        at += size


def pack(df: DataFrame, doc_id: str, text: str, vocabulary_file: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: the document, where the piece starts in it and in its sequence, and its ids.

    ``token_ids`` is binary (little-endian unsigned 32-bit).  Null and empty texts are documents of one
    token, the end of the document.  Rows are documents of their own even where ``doc_id`` repeats.
    """
    shared = df.sparkSession.sparkContext.broadcast({"spec": Path(vocabulary_file).read_text(encoding="utf-8"), "known": {}})
    kind = df.select(F.col(doc_id).alias("doc_id")).schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"
    source = df.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    empty = df.sparkSession.createDataFrame([], schema)
    arrow = to_arrow_schema(empty.schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, done, waiting = TaskContext.get().partitionId() << 33, [], {}

        def close(pieces: list[tuple]) -> None:
            nonlocal made
            offset = 0
            for doc, start, ids, tokens in pieces:
                done.append((doc, start, len(ids), ids.tobytes(), tokens, made, offset))
                offset += len(ids)
            made += 1

        def rows() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), arrow)], schema=arrow)
            done.clear()
            return batch

        for batch in by_size(batches, "text", TOKENIZED_BYTES):
            for doc, ids in zip(batch.column("doc_id").to_pylist(), document_ids(batch.column("text"), shared.value)):
                for fits, start, size in classpacked(len(ids), capacity):
                    pieces = waiting.setdefault(fits, [])
                    pieces.append((doc, start, ids[start : start + size], len(ids)))
                    if len(pieces) == fits:
                        close(waiting.pop(fits))
            if done:
                yield rows()
        row, room = [], capacity
        for doc, start, ids, tokens in (piece for fits in sorted(waiting) for piece in waiting[fits]):
            while len(ids):
                row.append((doc, start, ids[:room], tokens))
                start, ids, room = start + len(row[-1][2]), ids[room:], room - len(row[-1][2])
                if not room:
                    close(row)
                    row, room = [], capacity
        if row:
            close(row)
        if done:
            yield rows()

    return source.mapInArrow(run, schema)


def packed_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, each piece with a checksum of its ids."""
    return packed(read_table(spark, data_dir, "documents"), tokenizers)


def packed(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """``docs`` packed with the standing vocabulary from the folder ``tokenizers``, by default the one that TOKENIZER_DIR names."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return pack(docs, "doc_id", "text", path).select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
