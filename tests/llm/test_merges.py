"""SentencePiece encoding and decoding against the sentencepiece library. All texts are made up for the test."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from lodestar.llm import merges, queries


@pytest.fixture(scope="module")
def pieces():
    return merges.load_pieces()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def odd_texts(n: int) -> list[str | None]:
    rng = random.Random(3)
    parts = ["the", "house", "ing", " ", "  ", "   ", "\n", "é", "𝄞", "漢字", "▁", "Q", "zz", "123", ".", "aaaa", "\x00",
             "====", "abab", "<s>", "<0x0A>", "\t", "-"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 40))) for _ in range(n)]
    return [*texts, "", " ", None, "a" * 3000, "=" * 5001, " " * 777, "ab" * 999]


def test_encodes_and_decodes_as_the_library_does(spark, pieces, library):
    texts = odd_texts(2000)
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id bigint, text string, ids int")
    got = {r.doc_id: r for r in merges.decode_documents(merges.encode_documents(docs, pieces), pieces).collect()}
    for i, text in enumerate(texts):
        wanted = library.encode(text or "")
        assert got[i].ids == wanted and got[i].text == library.decode(wanted)
    counts = {r.doc_id: r.n_tokens for r in merges.measure_documents(docs, pieces).collect()}
    assert counts == {i: len(r.ids) for i, r in got.items()}
    assert merges.encode_documents(docs.limit(0), pieces).count() == 0


def test_decodes_any_ids(pieces, library):
    rng = random.Random(4)
    pick = lambda: rng.choice([rng.randrange(32000), rng.randrange(3, 259), rng.randrange(300), 28705])
    lists = [[pick() for _ in range(rng.randint(0, 12))] for _ in range(3000)]
    got = merges.decode_ids(pa.array(lists, pa.list_(pa.int32())), pieces).to_pylist()
    assert got == [library.decode(ids) for ids in lists]


def test_order_of_merges():
    """Plain merging, one pair at a time, under small made-up vocabularies in which larger pieces may come first."""
    rng = random.Random(5)
    for _ in range(200):
        made = {"".join(rng.choice("abc") for _ in range(rng.randint(2, 4))) for _ in range(8)}
        texts = ["a", "b", "c", *rng.sample(sorted(made), len(made))]
        symbol = {t: i for i, t in enumerate(texts)}
        rank = np.array([99, 99, 99, *range(len(made))], np.int32)
        pairs = sorted((symbol[t[:k]] << 32 | symbol[t[k:]], i) for t, i in symbol.items() for k in range(1, len(t))
                       if t[:k] in symbol and t[k:] in symbol)
        if not pairs:
            continue
        settled = np.ones(len(made), bool)
        for pair, i in pairs:
            for part in (pair >> 32, pair & 0xFFFFFFFF):
                if part > 2 and rank[part] > rank[i]:
                    settled[rank[part]] = False
        keys, results = np.array(pairs, np.int64).T.copy()
        pieces = merges.Pieces(texts, 0, -1, None, None, None, keys, results, rank, settled)
        words = ["".join(rng.choice("abc") for _ in range(rng.randint(1, 15))) for _ in range(20)]
        got, word = merges.merge_words(np.array([symbol[c] for w in words for c in w]),
                                       np.repeat(np.arange(len(words)), [len(w) for w in words]), pieces)
        for k, text in enumerate(words):
            parts = list(text)
            while found := [(rank[symbol[a + b]], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in symbol]:
                i = min(found)[1]
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            assert [texts[i] for i in got[word == k]] == parts


def test_checksums_of_documents(spark, small_dir):
    out = queries.encoded_documents(spark, small_dir)
    assert out.count() == spark.read.parquet(f"{small_dir}/documents.parquet").count()
