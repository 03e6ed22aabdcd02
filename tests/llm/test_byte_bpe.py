"""Encoding and decoding against the tokenizers library."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillroll.llm.byte_bpe import decode_texts, default_tokenizer, digest_tokens, encode_texts
from tillroll.sources.tables import read_table

_ODD = [
    "aaaaaaaaaaaaaaa aaaa",
    "<|endoftext|> in the <|endoftext|><|endoftext|>text",
    "it's WE'LL they're 'tis don't'd",
    "  two  spaces \n\n\t tabs \r\n ends in spaces   ",
    "1234567890 12.5% $40 x́ é ½ ² ٣ 日本語 한국어 हिन्दी ​‍",
    "\U0001f468‍\U0001f469‍\U0001f467   　 \x00\x01\x7f﻿�",
]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _check(docs, library):
    coded = decode_texts(encode_texts(docs, default_tokenizer()), default_tokenizer())
    for row in coded.collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    digests = {(r.doc_id, len(r.token_ids) // 4, sha256(r.token_ids).hexdigest(), sha256(r.decoded.encode()).hexdigest()) for r in coded.collect()}
    assert {tuple(r) for r in digest_tokens(docs, default_tokenizer()).collect()} == digests


def test_odd_rows(documents, odd_rows, library):
    _check(documents(odd_rows + [(100 + i, t) for i, t in enumerate(_ODD)], clashing=True), library)


def test_random_signs(documents, library):
    draw = random.Random(8)
    signs = [chr(c) for c in [*range(0x250), *range(0x370, 0x600), *range(0x1E00, 0x2100), *range(0x1F300, 0x1F380)]] + [" "] * 300
    _check(documents([(i, "".join(draw.choices(signs, k=draw.randrange(80)))) for i in range(1500)]), library)


def test_real_documents(spark, small_dir, library):
    _check(read_table(spark, small_dir, "documents"), library)


def test_empty_table(documents):
    assert encode_texts(documents([]), default_tokenizer()).count() == 0
