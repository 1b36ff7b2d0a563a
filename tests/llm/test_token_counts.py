"""Token counts against the tokenizers library. All texts are made up for the test."""

from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from lodestar.llm import token_counts


def library_counts(vocabulary, texts):
    tokenizer = Tokenizer(models.Unigram([("<unk>", 0.0), *vocabulary], unk_id=0, byte_fallback=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    return [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]


def odd_texts():
    rng = random.Random(8)
    parts = ["the", "house", "ing", " ", "  ", "\n", "é", "𝄞", "漢字", "▁", "Q", "zz", "123", ".", "tion", "aaaa"]
    return ["".join(rng.choice(parts) for _ in range(rng.randint(0, 30))) for _ in range(500)] + ["", " ", "a" * 3000,
        None]


def test_equal_scores_are_split_as_the_library_does():
    pieces = ["a", "b", "aa", "ab", "ba", "bb", "aab", "aba", "▁", "▁a", "▁ab", "abab"]
    rng = random.Random(1)
    for _ in range(30):
        vocabulary = [(p, -float(rng.randint(1, 3))) for p in pieces if rng.random() < 0.8]
        counter = token_counts.PieceCounter(vocabulary)
        texts = ["".join(rng.choice("aabb x") for _ in range(12)) for _ in range(50)]
        assert [counter.text(t) for t in texts] == library_counts([("<never>", -1.0), *vocabulary], texts)


def test_counts_with_a_public_vocabulary(spark):
    vocabulary = token_counts.load_vocabulary()
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id bigint, text string, n_tokens int")
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, vocabulary).collect()}
    assert [got[i] for i in range(len(texts))] == library_counts(vocabulary, texts)
    assert token_counts.count_tokens(docs.limit(0), vocabulary).count() == 0


def test_characters_without_a_piece_count_as_bytes():
    vocabulary = token_counts.load_vocabulary()
    counter = token_counts.PieceCounter(vocabulary)
    texts = ["a\n\n\nb", "a\n\nb", "if x:\n\t\t\ty", "ᚠᚢᚦ", "𓀀𓀁 𓀂", "\r\n\r\n", "漢字" * 100]
    assert [counter.text(t) for t in texts] == library_counts(vocabulary, texts)
    assert counter.text("a\n\n\nb") == counter.text("a\nb") + 2


def test_remembered_words_stay_bounded(monkeypatch):
    monkeypatch.setattr(token_counts, "MOST_WORDS", 3)
    counter = token_counts.PieceCounter([("a", -1.0), ("▁", -1.0)])
    assert counter.text("a aa aaa aaaa a") == 16 and len(counter.seen) <= 3
