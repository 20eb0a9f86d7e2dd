"""Corpus operators on small made-up texts, against plain versions of the same rules."""

from __future__ import annotations

import os
import random
import re
import time
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from corpus_pipeline import known_language, without_common_lines
from trialbridge.llm import bpe_codec, near_dedup, substring_dedup
from trialbridge.llm.decontamination import find_contamination
from trialbridge.llm.language_id import identify_languages, learn_languages
from trialbridge.llm.line_dedup import remove_common_lines
from trialbridge.llm.near_dedup import near_duplicate_groups
from trialbridge.llm.phrase_fingerprint import compare_with_edits, fingerprint_documents
from trialbridge.llm.quality_model import features_of, learn_quality, score_quality
from trialbridge.llm.secret_scan import find_secrets, guess_bits, learn_words, secret_spans
from trialbridge.llm.substring_dedup import remove_repeated_passages
from trialbridge.llm.text import mix, utf8
from trialbridge.llm.url_lists import address_patterns, evaluate_captures

# Columns named like those that the operators use inside.
SCHEMA = "doc_id long, text string, n_words long, bucket int, words string, a long"


def docs(spark, texts, ids=None):
    rows = [(i, t, 1, 2, "x", 3) for i, t in zip(ids or range(len(texts)), texts, strict=True)]
    return spark.createDataFrame(rows, SCHEMA)


def made_texts(seed: int = 1) -> list[str | None]:
    """Random words with shared passages and near copies, plus odd texts."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    shared = [rng.choices(words, k=45) for _ in range(3)]
    texts: list[str | None] = []
    for _ in range(30):
        own = rng.choices(words, k=rng.randint(0, 90))
        if rng.random() < 0.5:
            own[len(own) // 2:len(own) // 2] = rng.choice(shared)
        texts.append(rng.choice([" ", "\n", "\t "]).join(own))
    for i in (3, 4, 5):
        copy = (texts[i] or "").split()
        copy[:1] = ["changed"]
        texts += [" ".join(copy), texts[i]]
    return [*texts, None, "", "   ", "one", "é ß " * 30, "long " * 3000]


@pytest.mark.parametrize("range_bytes", [substring_dedup.RANGE_BYTES, 2000])
def test_repeated_passages(spark, monkeypatch, range_bytes):
    monkeypatch.setattr(substring_dedup, "RANGE_BYTES", range_bytes)
    texts, window, seen, want = made_texts(), 20, set(), {}
    for i, t in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        hit = set()
        for s in range(len(words) - window + 1):
            key = tuple(words[s:s + window])
            if key in seen:
                hit.update(range(s, s + window))
            seen.add(key)
        want[i] = (len(words), len(hit), " ".join(w for k, w in enumerate(words) if k not in hit))
    out = remove_repeated_passages(docs(spark, texts).repartition(5), window).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in out} == want


def test_blocks_do_not_grow_with_the_number_of_hash_ranges():
    words = [mix(np.arange(1, 101) + 100 * i) for i in range(2000)]
    few, many = (substring_dedup._chunk_blocks([*range(2000)], words, 20, parts).nbytes for parts in (16, 64))
    assert many < 1.05 * few


def test_common_lines(spark):
    line = "This line of more than forty characters is boilerplate É."
    texts = [f"own {i}\n  {line.upper().replace('É', 'É')}\t\nend" for i in range(6)] + [line + "\n" + line, None, "", "short\n" * 3]
    out = {r.doc_id: r for r in remove_common_lines(docs(spark, texts)).collect()}
    assert [out[i].text for i in (0, 5, 6, 7, 8, 9)] == ["own 0\nend", "own 5\nend", texts[6], "", "", texts[9]]
    assert (out[0].n_lines, out[0].n_dropped, out[6].n_dropped, out[7].n_lines, out[9].n_lines) == (3, 1, 0, 1, 4)


def test_common_lines_against_a_plain_version(spark):
    rng = random.Random(7)
    lines = [f"{'x' * (36 + i % 8)} line {i % 10}" for i in range(12)] + ["short", "", "É" * 40, "  "]
    texts = ["\n".join(rng.choice(["", " ", "\t"]) + rng.choice([str.upper, str])(rng.choice(lines))
                       for _ in range(rng.randint(0, 130))) for _ in range(40)]
    texts += [lines[0]] * 300 + [None]
    white, fold = " \t\n\x0b\x0c\r", str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    split = [[(line, line.strip(white).translate(fold)) for line in (t or "").split("\n")] for t in texts]
    holders: dict[str, set[int]] = {}
    for i, rows in enumerate(split):
        for _, key in rows:
            holders.setdefault(key, set()).add(i)
    want = {}
    for i, rows in enumerate(split):
        kept = [line for line, key in rows if len(key) < 40 or len(holders[key]) < 5 or i == max(holders[key])]
        want[i] = (len(rows), len(rows) - len(kept), "\n".join(kept))
    out = remove_common_lines(docs(spark, texts).repartition(5)).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in out} == want


def test_documents_left_without_lines_go(spark):
    line = "This line of more than forty characters is boilerplate."
    table = docs(spark, [*[f"{line}\n\n \t"] * 5, f"{line}\nown", f"{line}\nlast", None]).selectExpr(
        "*", "'x' as _id", "'y' as _text", "'z' as n_dropped")
    out = without_common_lines(spark, table, "")
    assert out.columns == table.columns
    assert {r.doc_id: r.text for r in out.collect()} == {5: "own", 6: f"{line}\nlast"}
    counted = without_common_lines(spark, table.selectExpr("*", "99 as n_chars"), "")
    assert {r.doc_id: r.n_chars for r in counted.collect()} == {5: 3, 6: len(line) + 5}


def edited_copies() -> list[str]:
    """Copies of one text with a few changed words each: similarities on both sides of 0.8."""
    rng = random.Random(3)
    base = [f"w{i}" for i in range(120)]
    return [" ".join(f"x{rng.random()}" if i in changed else w for i, w in enumerate(base))
            for changed in (rng.sample(range(120), rng.randint(1, 6)) for _ in range(60))]


@pytest.mark.parametrize("block_bytes", [near_dedup.BLOCK_BYTES, 8000])
def test_near_duplicate_groups(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(near_dedup, "BLOCK_BYTES", block_bytes)
    texts = made_texts() + edited_copies()
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    out = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs(spark, texts), 4).collect()}
    assert out == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))}


def test_near_duplicates_need_a_similarity_that_the_bands_find(spark):
    with pytest.raises(ValueError, match="percent"):
        near_duplicate_groups(docs(spark, ["a"]), percent=60)


def test_sketches_estimate_similarity():
    hashes = mix(np.arange(1, 1101))
    hashes, other = np.sort(hashes[:1000]), np.sort(hashes[100:])
    s = near_dedup.odd_sketches(np.concatenate([hashes, other]), np.array([0, 1000, 2000]))
    size = np.array([1000])
    assert abs(near_dedup.estimated_similarity(s[:1], s[1:], size, size)[0] - 900 / 1100) < near_dedup.margin(size, size)[0]


def test_contamination(spark):
    item = "Alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu"
    texts = ["x y " + item.upper().replace(" ", ", ") + " z", "alpha beta gamma delta epsilon zeta eta theta iota", "tiny item here",
             None, "", "kappa lambda"]
    items = spark.createDataFrame([("i1", item), ("i2", "Tiny item"), ("i3", None), ("i4", "..."), ("i2", "Tiny item")],
                                  "item_id string, text string")
    out = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in find_contamination(docs(spark, texts), items).collect()}
    assert out == {0: (16, 13, ["i1"]), 1: (9, 0, []), 2: (3, 2, ["i2"]), 3: (0, 0, []), 4: (0, 0, []), 5: (2, 0, [])}


def test_near_contamination(spark):
    item = [f"w{i}" for i in range(30)]
    changed = [f"x{i}" if i % 8 == 4 else w for i, w in enumerate(item)]
    inserted = [v for i, w in enumerate(item) for v in ((f"x{i}", w) if i % 8 == 4 else (w,))]
    left_out = [w for i, w in enumerate(item) if i % 8 != 4]
    often = [f"x{i}" if i % 3 == 1 else w for i, w in enumerate(item)]
    one_changed = [[f"y{k}" if i == k else w for i, w in enumerate(item[:10])] for k in range(10)]
    texts = [" ".join(t) for t in (item, changed, inserted, left_out, often, item[::-1], *one_changed)]
    items = spark.createDataFrame([("i", " ".join(item)), ("short", "y1 y2")], "item_id string, text string")
    out = {r.doc_id: (r.n_hit, r["items"], r.near_items) for r in find_contamination(docs(spark, texts), items).collect()}
    none, near = (0, [], []), (0, [], ["i"])
    assert out == {0: (30, ["i"], ["i"]), 1: near, 2: near, 3: near, 4: none, 5: none} | {6 + k: near for k in range(10)}


def test_tokens_equal_the_library(spark):
    from tokenizers import Tokenizer
    spec = bpe_codec.tokenizer_json()
    rng = random.Random(5)
    alphabet = ["a", "b", " ", " ", "\n", "'ll", "é", " ", "12", "!?", "漢字", "😀", "word", "  "]
    texts = [*made_texts(), "".join(rng.choices(alphabet, k=9000)), "a<|endoftext|> b", "x" * 5000, "'" * 3000]
    encoded = bpe_codec.encode_documents(docs(spark, texts), spec)
    library = Tokenizer.from_str(spec)
    out = {r.doc_id: (r.ids, r.text) for r in bpe_codec.decode_documents(encoded, spec).collect()}
    assert out == {i: (library.encode(t or "", add_special_tokens=False).ids, t or "") for i, t in enumerate(texts)}


def test_fingerprints(spark):
    texts = [*made_texts(), "same text here", "same text here"]
    out = sorted(compare_with_edits(docs(spark, texts)).collect(), key=lambda r: -r.doc_id)
    assert [r.doc_id for r in out] == list(range(len(texts)))[::-1]
    for r, after in zip(out, [*out[1:], out[0]], strict=True):
        t, n = texts[r.doc_id] or "", len(texts[r.doc_id] or "")
        assert r.n_chars == n
        assert r.edited_text == t[:n - n // 3] + (texts[after.doc_id] or "")[:n // 3]
        assert (r.near_next == 1) == (r.fingerprint == after.fingerprint)
    single = {r.doc_id: r.fingerprint for r in fingerprint_documents(docs(spark, texts)).collect()}
    assert single == {r.doc_id: r.fingerprint for r in out}


def test_secrets(spark):
    # All credentials here are made up.
    texts = ["API_KEY: 'abcdef12' and token=abc", "AKIA" + "A1" * 9, "deadbeef" * 4, "pwd: Xk9#vQ2!mZr7", "password is password2024", None]
    out = {r.doc_id: [tuple(s) for s in r.spans] for r in find_secrets(docs(spark, texts)).collect()}
    assert out == {0: [("assign", 0, 18)], 1: [("access", 0, 22)], 2: [("hex", 0, 32)], 3: [("password", 5, 17)], 4: [], 5: []}
    assert guess_bits("password") < guess_bits("qwertyui99") < guess_bits("Xk9#vQ2!mZ")


def test_guess_costs_of_long_values():
    # All values here are made up.
    rng = random.Random(2)
    block = "".join(rng.choices("abcdefghijkmnopqrstuvwxyz", k=30))
    assert guess_bits(block * 4) < guess_bits(block) + 15
    assert guess_bits("donaudampfschifffahrtsgesellschaft", {"donaudampfschifffahrtsgesellschaft": 12.0}) == 13
    start = time.process_time()
    assert guess_bits("-" * 100_000) < 15
    assert guess_bits("ab" * 50_000) < 25
    assert time.process_time() - start < 5


def test_words_of_the_documents_are_easy_to_guess(spark):
    # All credentials here are made up.
    prose = ["the elephant met a giraffe, and the elephant left"] * 5
    texts = [*prose, "login: elephantgiraffe", "login: qzjvkxwpfhbtmrc"]
    words = learn_words(docs(spark, texts))
    assert "elephantgiraffe" not in words and "qzjvkxwpfhbtmrc" not in words
    assert guess_bits("elephantgiraffe", words) < 15 < 36 < guess_bits("qzjvkxwpfhbtmrc", words)
    out = {r.doc_id: len(r.spans) for r in find_secrets(docs(spark, texts)).collect()}
    assert (out[5], out[6]) == (0, 1)


@pytest.mark.parametrize(("text", "want"), [
    ("DB_PASSWORD=Xk9#vQ2!mZr7", [("password", 12, 24)]),
    ("user_pwd: Xk9#vQ2!mZr7", [("password", 10, 22)]),
    ("token: Xk9#vQ2!mZr7", [("password", 7, 19)]),
    ("my api key is Xk9#vQ2!mZr7", [("password", 14, 26)]),
    ("password=Xk9vQ2!mZr7", [("assign", 0, 15), ("password", 9, 20)]),
    ("(password=Xk9vQ2mZr7), then", [("assign", 1, 20)]),
    ("?token=Xk9vQ2mZr7&user=someone", [("assign", 1, 17)]),
    ("the token is invalidated, the compass is northwards", []),
])
def test_secrets_in_longer_names_and_partly_covered(text, want):
    # All credentials here are made up.
    assert secret_spans(text, 36.0) == want


def test_languages_and_quality_on_held_out_rows(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    table, labels = (spark.read.parquet(f"{base}/{n}.parquet") for n in ("documents", "labels"))
    found = identify_languages(table, learn_languages(table.where("doc_id % 5 != 0"))).join(table, "doc_id")
    assert found.where("doc_id % 5 = 0").selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.95
    model = learn_quality(table, labels.where("doc_id % 3 != 0").selectExpr("doc_id", "quality as label"))
    scored = score_quality(table, model).join(labels, "doc_id").where("doc_id % 3 = 0")
    assert scored.selectExpr("avg(int((score >= 0.5) = (quality = 1)))").first()[0] > 0.9
    odd = docs(spark, [None, "", "12 !", "the"])
    filters = learn_languages(table)
    assert [r.lang_pred for r in identify_languages(odd, filters).orderBy("doc_id").collect()][:3] == ["und"] * 3
    assert all(0 <= r.score <= 1 for r in score_quality(odd, model).collect())


def test_languages_with_many_letters(spark):
    # Made-up texts: every character of a large script once, in random order.
    rng = random.Random(4)
    scripts = {"a": [chr(c) for c in range(0x4E00, 0x9F00)] * 2, "b": [chr(c) for c in range(0xAC00, 0xD7A0)] * 3}
    for letters in scripts.values():
        rng.shuffle(letters)
    filters = learn_languages(spark.createDataFrame([(k, "".join(v)) for k, v in scripts.items()], "lang string, text string"))
    texts = ["".join(v[at:at + 6]) for v in scripts.values() for at in range(0, 30000, 3000)]
    out = identify_languages(docs(spark, texts), filters).orderBy("doc_id").collect()
    assert [r.lang_pred for r in out] == ["a"] * 10 + ["b"] * 10
    assert min(r.score for r in out) > 0.9


def test_equal_words_are_one_feature():
    data, offsets = utf8(pa.array(["word " * 100_000 + "other", None, "a b a"]))
    features, values, cuts = features_of(data, offsets)
    assert np.diff(cuts).tolist() == [14, 12, 14]
    assert abs(values[:2].sum() - 100_001 ** 0.5) < 0.01


def test_unlabelled_documents_with_letters_stay(spark):
    table = docs(spark, ["some words", "é", "12 !", "", None]).selectExpr("*", "cast(null as string) as lang")
    assert sorted(r.doc_id for r in known_language(spark, table, "").collect()) == [0, 1]


def test_url_lists_as_of_the_fetch(spark):
    # Made-up list changes and captures.
    changes = spark.createDataFrame([("spam", "bad.org", "add", 10), ("spam", "bad.org", "remove", 20),
                                     ("allow", "bad.org/ok", "add", 5), ("spam", None, "add", 1)],
                                    "list string, pattern string, action string, t long").selectExpr(
        "*", "timestamp_seconds(t) as changed_at")
    urls = [("http://www.BAD.org/x", 9), ("http://www.BAD.org/x", 10), ("http://bad.org/y", 20), ("https://bad.org/ok/1?q", 15), (None, 15)]
    captures = spark.createDataFrame([(i, u, t) for i, (u, t) in enumerate(urls)], "page_id long, url string, t long")
    out = evaluate_captures(captures.selectExpr("page_id", "url", "timestamp_seconds(t) as fetched_at"), changes).orderBy("page_id").collect()
    assert [r.blocked for r in out] == [False, True, False, False, False]
    assert [len(r.matches) for r in out] == [0, 1, 0, 2, 0]


def test_url_paths_cover_subdomains(spark):
    urls = spark.createDataFrame([("https://www.Example.com/ads/1?q",)], "url string")
    assert set(urls.select(address_patterns(urls["url"])).first()[0]) == {
        d + p for d in ("www.example.com", "example.com", "com") for p in ("", "/ads", "/ads/1")}


@pytest.mark.parametrize("run", [remove_repeated_passages, remove_common_lines, near_duplicate_groups, find_secrets,
                                 compare_with_edits, fingerprint_documents])
def test_empty_and_repeated_rows(spark, run):
    assert run(docs(spark, [])).count() == 0
    odd = docs(spark, ["a b", "a b", None, "c"], [1, 1, 2, None])
    assert sorted(r.doc_id for r in run(odd).collect()) == [1, 2]
