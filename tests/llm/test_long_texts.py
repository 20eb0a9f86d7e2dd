"""Texts of a million equal characters, made up for the test."""

from __future__ import annotations

from tokenizers import Tokenizer

from trialbridge.llm.bpe_codec import decode_documents, encode_documents, tokenizer_json


def test_long_runs_encode_like_the_library(spark):
    texts = [" " * 1_000_000, "\n" * 1_000_000, "a" * 1_000_000, "<|endoftext|>" + " " * 1_000_000 + "b"]
    spec = tokenizer_json()
    library = Tokenizer.from_str(spec)
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r for r in decode_documents(encode_documents(docs, spec), spec).collect()}
    for i, text in enumerate(texts):
        assert got[i].ids == library.encode(text, add_special_tokens=False).ids
        assert got[i].text == text
