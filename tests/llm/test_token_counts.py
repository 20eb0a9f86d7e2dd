"""Token counts against the tokenizer library, on made-up texts."""

from __future__ import annotations

import random

from tokenizers import Tokenizer

from trialbridge.llm.bpe_codec import tokenizer_json
from trialbridge.llm.token_counts import PART, TokenCounter, count_tokens, newer_letters


def made_texts() -> list[str | None]:
    rng = random.Random(5)
    signs = "ab cde  fgh\n\t\r'sl.,-0123456789éßж中౜\U00010940՘\x1c\x85\xa0 "
    mixed = ["".join(rng.choices(signs, k=rng.randint(1, 200))) for _ in range(300)]
    return [*mixed, *mixed[:2], None, "", " ", "<|endoftext|>", "a <|endoftext|><|endoftext|> b <|endoftext", "we'll can't",
            "\r\n\r\n  x \n ", "a" * 5000, " " * 5000, "-" * 3000, "new words " * (PART // 8)]


def test_counts_equal_the_library(spark):
    texts = made_texts()
    library = Tokenizer.from_str(tokenizer_json())
    want = {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids))
            for i, t in enumerate(texts)}
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, tokenizer_json()).collect()} == want
    assert count_tokens(docs.limit(0), tokenizer_json()).collect() == []
    twice = docs.where("doc_id < 3")
    assert count_tokens(twice.unionByName(twice), tokenizer_json()).count() == 3


def test_every_character_splits_like_the_library():
    spec = tokenizer_json()
    counter, split = TokenCounter(spec, newer_letters(spec)), Tokenizer.from_str(spec).pre_tokenizer.pre_tokenize_str
    points = [*range(1, 0xD800), *range(0xE000, 0x110000)]
    for at in range(0, len(points), 4096):
        text = "".join(f"a{c}1{c}-{c} {c}" for c in map(chr, points[at:at + 4096]))
        words = (counter.exact if counter.newer.search(text) else counter.plain).finditer(text)
        assert [w.span() for w in words] == [span for _, span in split(text)]
