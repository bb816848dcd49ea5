"""Round trips of token files and of their packed boundaries."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from shoplytics.llm import elias_fano, token_files
from shoplytics.sources.tables import table_path
from tests.conftest import data_dir
from tests.llm.texts import documents, words

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [
    "It's  two's\tTHE end<|endoftext|>x", None, "", " \n ", "É é ́x a b a\x1cb a\x0bb ΑΣ Σ",
    "Être ÊTRE être. GRÖSSE größe!! ﬁn e\u0301te ǅ ª ʰa ıI word.. ... don't. a.b the: ÇA,",
    "1234 ### $$$%% don't", words(30000, 3), "İstanbul ﬁ   x", "same", "same",
]


@pytest.mark.parametrize("values", [[], [0], [5], [0, 0, 0], [1, 2, 3], [7, 7, 1000, 10**9], list(range(0, 90000, 7))])
def test_elias_fano(values):
    packed = elias_fano.encode(np.array(values))
    read = elias_fano.EliasFano(packed)
    assert read.all().tolist() == values
    assert [read.select(i) for i in range(0, len(values), 97)] == values[::97]
    if len(values) > 1000:
        assert 8 * len(packed) < 7 * len(values)
    with pytest.raises(IndexError):
        read.select(len(values))


@pytest.mark.parametrize("by_word", [True, False])
@pytest.mark.parametrize("block", [1 << 20, 10])
def test_round_trip(spark, scratch_dir, monkeypatch, by_word, block):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", block)
    docs = documents(spark, TEXTS).repartition(3).withColumnRenamed("lang", "shard")
    token_files.write_token_files(docs, f"{scratch_dir}/t", TOKENIZER, 2, by_word=by_word)
    found = sorted(token_files.read_documents(spark, f"{scratch_dir}/t").collect())
    tokenizer, start = Tokenizer.from_file(TOKENIZER), 0
    for i, (row, text) in enumerate(zip(found, TEXTS, strict=True)):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(row) == (i, start, len(ids), zlib.crc32(ids.tobytes())), text
        start += len(ids)


def test_empty_table(spark, scratch_dir):
    token_files.write_token_files(documents(spark, []), f"{scratch_dir}/t", TOKENIZER, 2)
    assert token_files.read_documents(spark, f"{scratch_dir}/t").count() == 0


def test_words_of_a_corpus(spark):
    texts = spark.read.parquet(table_path(data_dir("sf0.001"), "documents")).select("text").toArrow().column(0).combine_chunks()
    by_word, whole = (token_files.encode_texts(TOKENIZER, texts, by_word) for by_word in (True, False))
    assert token_files.plain_words(TOKENIZER)
    assert by_word[0].tolist() == whole[0].tolist() and by_word[1].tolist() == whole[1].tolist()


def test_marks_after_letters_are_plain():
    tokenizer, plain = Tokenizer.from_file(TOKENIZER), token_files.plain_words(TOKENIZER)
    words = ["cost$$$", "Great!!'", "größe***", "(((", "the\"'.", "end<|>", "cost"]
    expected = [np.array(tokenizer.encode(w, add_special_tokens=False).ids, np.uint32).tobytes() for w in words]
    assert plain.encode(words) == plain.encode(words) == expected
    assert plain.encode(["don't", "a.b", "x<|endoftext|>", "<|endoftext|>..", "4$"]) == [None] * 5
