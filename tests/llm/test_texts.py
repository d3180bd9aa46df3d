"""Tokenizing, packing, counting and language identification against the libraries and plain loops."""

import hashlib
import os
import random
import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm import bytepairs, languages, packing, wordpieces

ALPHABET = "abAB  \n\t's1½²  \u0085\u00a0\x1c\x1f​é́é漢字ΣσςİıK😀.,!_<|>\r\x0b\x0cǅ"


@pytest.fixture(scope="module")
def texts():
    r = random.Random(0)
    made_up = ["".join(r.choice(ALPHABET) for _ in range(r.randrange(30))) for _ in range(3000)]
    return [None, "", " ", "<|endoftext|>", "a<|endoftext|> b", "word " * 3000, "x" * 20_000, "same", "same", *made_up]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # a column of its own and one that clashes with a result's name
    return spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_words int").repartition(3).cache()


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_byte_pairs_match_the_library(docs, texts):
    path = vocabulary(bytepairs.VOCABULARY)
    tokenizer = Tokenizer.from_file(path)
    ids = bytepairs.encode(docs, "text", path)
    got = {r.doc_id: bytes(r.token_ids) for r in ids.collect()}
    back = {r.doc_id: r.decoded_text for r in bytepairs.decode(ids, "token_ids", path).collect()}
    for i, want in enumerate(tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)):
        assert np.frombuffer(got[i], "<u4").tolist() == want.ids, texts[i]
        assert back[i] == tokenizer.decode(want.ids, skip_special_tokens=False)


def test_encoded_documents_digests(spark, odd_dir):
    tokenizer = Tokenizer.from_file(vocabulary(bytepairs.VOCABULARY))
    text = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").where("doc_id < 100").collect()}
    rows = [r for r in bytepairs.encoded_documents(spark, odd_dir).collect() if r.doc_id in text]
    for row in rows:
        ids = tokenizer.encode(text[row.doc_id], add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text[row.doc_id].encode()).hexdigest()


def test_packing_keeps_every_id_once(docs, texts):
    path = vocabulary(packing.VOCABULARY)
    pieces = packing.pack(docs, "doc_id", "text", path, capacity=512).toPandas()
    tokenizer = Tokenizer.from_file(path)
    joined = pieces.sort_values("start").groupby("doc_id").token_ids.agg(b"".join)
    for i, want in enumerate(tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)):
        assert np.frombuffer(joined[i], "<u4").tolist() == [*want.ids, packing.END_OF_DOCUMENT], texts[i]
    for _, row in pieces.sort_values("offset").groupby("sequence_id"):
        assert row.offset.tolist() == [0, *np.cumsum(row.length)[:-1]] and row.length.sum() <= 512
    assert pieces.length.sum() >= 0.95 * 512 * pieces.sequence_id.nunique()


def test_latin_words_need_only_the_model():
    tokenizer = Tokenizer.from_file(vocabulary(packing.VOCABULARY))
    letters = [chr(c) for c in range(0xC0, 0x100) if chr(c).isalpha()]
    # made-up words
    words = [*letters, "ÉTÉ", "Größe,", "a1é2", "ñandú!?", "".join(letters)]
    want = [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch(words, add_special_tokens=False)]
    assert packing.word_ids(words, SimpleNamespace(model=tokenizer.model)) == want


def test_long_words_are_not_remembered():
    # made-up texts without spaces
    texts = pa.array(["漢字かな" * 500 + str(i) for i in range(50)] + ["short words"])
    encoding = bytepairs.load_vocabulary(vocabulary(bytepairs.VOCABULARY))
    with open(vocabulary(packing.VOCABULARY), encoding="utf-8") as f:
        packs = {"spec": f.read(), "known": {}}
    first = bytepairs.encode_texts(texts, encoding), [ids.tolist() for ids in packing.document_ids(texts, packs)]
    for known in (encoding["known"], packs["known"]):
        assert known and max(map(len, known)) <= 64
    assert first == (bytepairs.encode_texts(texts, encoding), [ids.tolist() for ids in packing.document_ids(texts, packs)])


def test_piece_counts_match_greedy_matching(docs, texts):
    path = vocabulary(wordpieces.VOCABULARY)
    pieces = set(wordpieces.load_pieces(path))
    longest = max(map(len, pieces))

    def greedy(word):
        word, at, count = b" " + word, 0, 0
        while at < len(word):
            at = next(end for end in range(min(len(word), at + longest), at, -1) if word[at:end] in pieces)
            count += 1
        return count

    got = {r.doc_id: (r.n_words, r.n_tokens) for r in wordpieces.count_tokens(docs, "text", path).collect()}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        assert got[i] == (len(words), sum(map(greedy, words))), text


def test_a_vocabulary_without_all_bytes_is_refused():
    with pytest.raises(ValueError):
        wordpieces.longest_match_automaton([b"a", b"b"])


def test_longest_matches_against_substring_search():
    r = random.Random(1)
    learned = "".join(r.choice("abc") for _ in range(400))
    model = languages.learn({"xx": learned.encode()})
    texts = ["".join(r.choice("abcd") for _ in range(r.randrange(1, 60))) for _ in range(300)]
    for text, bits in zip(texts, languages.parsing_bits(pa.array(texts), model)[:, 0]):
        phrases = at = 0
        while at < len(text):
            end = at + 1
            while end < len(text) and text[at : end + 1] in learned:
                end += 1
            phrases, at = phrases + 1, end
        assert round(bits / model["languages"]["xx"][2]) == phrases


def test_languages_of_held_out_documents(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang")
    rows = languages.document_languages(spark, sf_dir).join(docs, "doc_id").collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    held = [r.lang == r.lang_pred for r in rows if r.held_out and r.lang]
    assert np.mean(held) > 0.97


def test_texts_without_letters_and_without_labels(spark):
    docs = spark.createDataFrame([(1, None, "en", 5), (2, "12 !", None, 5), (3, "abc", None, 5)], "doc_id long, text string, lang string, score int")
    assert {r.lang_pred for r in languages.identify(docs, "text", languages.learned_from(docs)).collect()} == {"und"}
    none = languages.identify(docs.where("false"), "text", languages.learn({"en": b"abc"}))
    assert none.collect() == [] and none.columns == ["doc_id", "text", "lang", "lang_pred", "score"]
    got = languages.identify(docs, "text", languages.learn({"en": b"abc", "fr": b"xyz"})).orderBy("doc_id").select("lang_pred").collect()
    assert [r[0] for r in got] == ["und", "und", "en"]
    assert docs.where(F.col("text").isNull()).count() == 1


def test_samples_are_distinct_texts_and_not_only_openings(spark):
    """Made-up documents: one text copied many times, and a shared opening longer than a sample."""
    opening = "the same opening " * 60
    rows = [(i, "copied text", "en") for i in range(500)] + [(1000 + i, opening + f"own{i} words{i} " * 400, "en") for i in range(20)]
    rows += [(2000, "nothing to learn", "und"), (2001, None, "fr"), (2002, "123", "fr")]
    samples = languages.labelled_samples(spark.createDataFrame(rows, "doc_id long, text string, lang string"), "doc_id", "text", "lang")
    assert list(samples) == ["en"]
    texts = samples["en"].split(b"\n")
    assert len(texts) == 21 and texts.count(b"copied text") == 1
    assert sum(b"own" in t for t in texts) > 10
