"""The byte-pair encoder against the tokenizers library. All texts are made up for the tests."""

from __future__ import annotations

import os

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feira.llm import bpe

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


@pytest.fixture(scope="module")
def vocabulary():
    with open(FILE, encoding="utf-8") as file:
        return bpe.Vocabulary(file.read())


PIECES = st.sampled_from(["a", "aaa", "Straße", "don't", " ", "\n", "12½", "ΣΑΣ", "İ", "é", "\u0085", "漢字", "<|endoftext|>", "<|", "\U0001fae9", "Ᲊ"])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.text(), st.lists(PIECES).map("".join)), max_size=6))
@example(["", "", "x"])
@example([])
@example(["a" * 50_000, "<|ENDOFTEXT|><|endoftext|><|startoftext|>"])
def test_ids_and_decoded_texts_are_those_of_the_library(library, vocabulary, texts):
    ids = vocabulary.encode(texts)
    want = [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert ids.to_pylist() == want
    assert vocabulary.decode(ids).to_pylist() == [library.decode(i, skip_special_tokens=False) for i in want]


def test_odd_rows(spark, library, monkeypatch):
    monkeypatch.setattr(bpe, "BATCH_CHARS", 10)  # several runs of texts in one batch
    texts = [None, "", "one two", "one two", "word " * 30_000, " \n", "Ends here."]
    rows = [(None if i == 2 else i, t, i, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded int, token_ids string").coalesce(1)
    got = bpe.decode_tokens(bpe.encode_texts(docs, FILE), FILE).collect()
    want = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [(r.doc_id, r.token_ids) for r in got] == [(r[0], ids) for r, ids in zip(rows, want, strict=True)]
    assert [r.decoded for r in got] == [library.decode(ids, skip_special_tokens=False) for ids in want]
    assert bpe.token_digests(docs.limit(0), FILE).collect() == []
