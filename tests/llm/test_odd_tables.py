"""Tables without rows, and tables whose columns are named like the operators' own."""

import os
import zlib
from collections import Counter

import pytest

from strata.llm import  packing, search, shards, urls, vectordups, wordpieces

NAMES = ["_text", "_TEXT_", "__text", "_parsed", "_bucket", "_order", "_place", "_doc_id", "_version", "_line_nos", "_id", "row", "class", "first", "leads"]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shuffled(docs, folder):
    docs.write.parquet(f"{folder}/in")
    stored = docs.sparkSession.read.parquet(f"{folder}/in")
    return shards.shuffle_into_shards(stored, "text", shards.stored_place(stored), f"{folder}/out", 2)


def test_no_rows_for_the_other_operators(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, v array<long>, f array<float>, label int, asks boolean")
    rules = spark.createDataFrame(urls.RULES, "host string, path string, verdict string")
    assert packing.pack(docs, "doc_id", "text", vocabulary(packing.VOCABULARY)).count() == 0
    assert wordpieces.count_tokens(docs, "text", vocabulary(wordpieces.VOCABULARY)).count() == 0
    assert search.top_k(vectors, "vec_id", "v", "asks").count() == 0
    assert vectordups.linked_vectors(vectors, "vec_id", "f", "label").count() == 0
    assert urls.judge(docs, "text", rules).count() == 0


def test_every_row_reaches_one_shard_with_its_size_and_checksum(spark, odd_dir):
    stored = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    want = Counter((r.doc_id, len((r.text or "").encode()) + 16, zlib.crc32((r.text or "").encode())) for r in stored)
    got = shards.sharded_documents(spark, odd_dir).collect()
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in got) == want
    assert {r.shard for r in got} == set(range(40))
