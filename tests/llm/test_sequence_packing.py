import os
import random
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from abiflow.llm.sequence_packing import TOKENIZER, WordTokenizer, best_fit, packed_sequences, training_sequences


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


def check(rows, documents, encode, capacity):
    """Every piece is there, once, and the sequences have no gap, overlap or excess."""
    expected = []
    for doc, text in documents:
        ids = encode(text)
        for piece, low in enumerate(range(0, len(ids), capacity)):
            part = ids[low : low + capacity]
            expected.append((doc, piece, low, len(part), crc32(np.array(part, "<u4").tobytes())))
    assert sorted(map(repr, (tuple(r)[:5] for r in rows))) == sorted(map(repr, expected))
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences), sum(e[3] for e in expected)


def test_odd_texts(spark, encode):
    documents = [
        (1, None), (2, ""), (3, " \n "), (4, "it's   don't\tweird\r\nÉté é ́x"), (5, "<|endoftext|> a<|startoftext|>b"),
        (6, "x" * 5000), (7, "word " * 3000), (7, "again"), (None, "no id"), (8, "🙂 日本 12345 a.b,c!! ...,"), (9, "İstanbul ΣΑΣ ﬁ"),
    ]
    frame = spark.createDataFrame([(*r, 5) for r in documents], "doc_id long, text string, length int")
    check(packed_sequences(frame, capacity=256).collect(), documents, encode, 256)
    assert packed_sequences(frame.limit(0)).collect() == []


def test_words_of_letters_go_to_the_model_directly(encode):
    words = WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    whole, passed = words._encode, []
    words._encode = lambda text, **how: passed.append(text) or whole(text, **how)
    for text in ("Straße ÉTÉ, señor... Ünlü!! plain Words", "Words, plain... ªb µ don't we'd it's, a1b x's ,x e\u0301t ŸÿÞ \xadà İi ΣΑΣ"):
        assert words(text) == np.array(encode(text)[:-1], "<u4").tobytes()
    assert not any(word in " ".join(passed) for word in ("Straße", "señor", "plain", "Words"))


def test_rounds_come_close_to_the_fewest_sequences(spark, encode):
    pick = random.Random(1)
    documents = [(i, "a " * min(255, int(pick.expovariate(1 / 60)))) for i in range(4000)]
    frame = spark.createDataFrame(documents, "doc_id long, text string")
    found, tokens = check(packed_sequences(frame, capacity=256, task_items=700).collect(), documents, encode, 256)
    assert found <= 1.01 * tokens / 256 + 1


def test_tables(spark, sf001, encode):
    documents = [tuple(r) for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text").collect()]
    check(training_sequences(spark, sf001).collect(), documents, encode, 2048)


def test_best_fit_prefers_the_fullest_bin():
    assert best_fit([6, 5, 4, 5], 10) == ([0, 1, 0, 1], 2)
