"""Encoding and packing against the tokenizer run on whole texts."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest

from marquee.llm.bpe import ChunkEncoder, encode_texts
from marquee.llm.packing import pack_texts
from tests.llm.rows import by_id, documents

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder of vocabularies")
RNG = random.Random(4)
LONG = " ".join(RNG.choice(["the", "Café,", "it's", "über alles", "x1y2", "ét", "\x1cq", "9,999"]) for _ in range(20_000))
TEXTS = [None, "", " ", "One.", "  two \n\n three  ", "a<|endoftext|>b", "A<|EndOfText|>b <|ENDOFTEXT|> Ab", LONG, "new start " + LONG[5000:60_000], LONG, "日本語 text", "x" * 5000]


def whole(name, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, name))
    return tokenizer, [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_encoding_equals_whole_texts(spark):
    tokenizer, expected = whole("word_bpe_49k.json", TEXTS)
    found = by_id(encode_texts(documents(spark, list(enumerate(TEXTS))), os.path.join(FOLDER, "word_bpe_49k.json")))
    for i, ids in enumerate(expected):
        assert list(found[i].ids) == ids and found[i].n_tokens == len(ids)
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert found[i].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_joins_are_repaired_where_blanks_belong_to_tokens():
    texts = [t or "" for t in TEXTS]
    encoder = ChunkEncoder(os.path.join(FOLDER, "byte_bpe_50k.json"))
    assert not encoder.by_word
    assert [i.tolist() for i in encoder.encode(texts)] == whole("byte_bpe_50k.json", texts)[1]


def test_packing_keeps_every_token_once(spark):
    texts = TEXTS + [LONG[i : i + RNG.randint(1, 9000)] for i in range(0, 100_000, 500)]
    _, ids = whole("byte_bpe_50k.json", texts)
    docs = documents(spark, list(enumerate(texts))).repartition(4)
    pieces = pack_texts(docs, os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), open_windows=8).toPandas()
    for i, own in pieces.sort_values("start").groupby("doc_id"):
        tokens = np.array([*ids[i], 1], "<u4")
        assert np.concatenate(own.ids.tolist()).tolist() == tokens.tolist()
        assert [zlib.crc32(tokens[a : a + n]) for a, n in zip(own.start, own.length, strict=True)] == own.ids_crc32.tolist()
    assert pieces.doc_id.nunique() == len(texts)
    fill = []
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum().tolist()[:-1]]
        fill.append(own.length.sum())
    assert max(fill) <= 2048 and sum(fill) / len(fill) > 0.9 * 2048
    assert pack_texts(docs.limit(0), os.path.join(FOLDER, "byte_bpe_50k.tiktoken")).count() == 0
