"""Byte-pair ids equal those of the tokenizer library, and decode to the same text."""

import base64
import hashlib
import os
import random

import pytest
import tiktoken

from docsift.llm import jobs
from docsift.llm.byte_pairs import PATTERN, Encoder, decode_ids, encode_texts, read_ranks

RANK_FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
needs_ranks = pytest.mark.skipif(not os.path.exists(RANK_FILE), reason="TOKENIZER_DIR has no rank file")
SCHEMA = "doc_id long, text string, ids string, bytes string, n int"
PARTS = ["a", "aaa", "é", "é", " ", "  ", "\n", "漢", "'s", "'S", "1", "22", "!", "--", "\x1c", "\x85", "　", "the", "ing",
         "<|endoftext|>", "😀"]


def own_vocabulary():
    """A small vocabulary in which some merges come before those that make their parts."""
    tokens = [bytes([b]) for b in range(256)] + [b"bc", b"abc", b"ab", b"aa", b"aab", b"ca", b"cab", b"aaaa"]
    return {token: rank for rank, token in enumerate(tokens)}


def plain(ranks):
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_any_order_of_merges():
    ranks = own_vocabulary()
    draw = random.Random(5)
    texts = ["".join(draw.choices("aaabc", k=draw.randint(0, 30))) for _ in range(3000)]
    encode = plain(ranks).encode_ordinary
    assert [ids.tolist() for ids in Encoder(ranks, PATTERN).encode(texts)] == [encode(t) for t in texts]


def test_known_pairs_are_not_looked_up_again():
    class Counted(dict):
        asked = 0

        def get(self, *args):
            self.asked += 1
            return super().get(*args)

    ranks = own_vocabulary()
    merges = Encoder(ranks, PATTERN).merges
    merges.of = Counted(merges.of)
    assert merges.replay([b"ab", b"bc", b"aab"]) == [[ranks[b"ab"]], [ranks[b"bc"]], [ranks[b"aab"]]]
    assert merges.of.asked == 1  # only what a and ab become


@needs_ranks
def test_odd_rows_round_trip(spark):
    with open(RANK_FILE) as lines:
        ranks = read_ranks(lines)
    draw = random.Random(7)
    texts = [None, "", " ", "word " * 200_000, "xy" * 2000, "same", "same"]
    texts += ["".join(draw.choices(PARTS, k=draw.randint(1, 30))) for _ in range(500)]
    ids = [None, 5, 5, *range(7, len(texts) + 4)]
    docs = spark.createDataFrame([(i, t, "x", "y", 0) for i, t in zip(ids, texts)], SCHEMA)
    found = decode_ids(encode_texts(docs, ranks), ranks).collect()
    want = sorted(((i or 0, t or "") for i, t in zip(ids, texts)))
    assert sorted((r.doc_id or 0, r.bytes.decode()) for r in found) == want
    encode = plain(ranks).encode_ordinary
    assert sorted((r.doc_id or 0, r.ids) for r in found) == sorted((i, encode(t)) for i, t in want)
    assert encode_texts(docs.where("false"), ranks).collect() == []


@needs_ranks
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_gives_digests(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    with open(RANK_FILE) as lines:
        encoding = plain(read_ranks(lines))
    digest = lambda data: hashlib.sha256(data).hexdigest()
    want = []
    for doc_id, text in jobs.table(spark, folder, "documents").select("doc_id", "text").collect():
        ids = encoding.encode_ordinary(text or "")
        want.append((doc_id, len(ids), digest(" ".join(map(str, ids)).encode()), digest((text or "").encode())))
    key = lambda row: (row[0] is not None, row)
    assert sorted(map(tuple, jobs.byte_pair_ids(spark, folder).collect()), key=key) == sorted(want, key=key)


def test_rank_files():
    lines = [base64.b64encode(b"a").decode() + " 0\n", "\n", base64.b64encode(b"\xff").decode() + " 7"]
    assert read_ranks(lines) == {b"a": 0, b"\xff": 7}
    with pytest.raises(ValueError, match="single bytes"):
        Encoder({b"a": 0}, PATTERN)
