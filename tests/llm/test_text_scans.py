"""Token counts, leaks, licences and token files against plain Python readings of their rules."""

import random
import re
import zlib
from array import array

import numpy as np
import pytest
from tokenizers import Tokenizer

from scholarframe.llm.decontamination import find_leaks
from scholarframe.llm.license_scan import TEMPLATES, find_licenses
from scholarframe.llm.token_counts import TokenCounter, count_tokens
from scholarframe.llm.token_files import CHECKPOINT_STEPS, LANES, Table, TextEncoder, checked_block, decode_block, encode_block, read_tokens, write_tokens

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return WORD.findall(lower)


def test_token_counts_match_the_library(make_docs, odd_texts, tokenizer_json):
    spec = tokenizer_json("word_bpe_49k.json")
    library = Tokenizer.from_str(spec)
    texts = [*odd_texts, "a<|endoftext|>b <|startoftext|>", "ΑΣ Σ", "éá"]
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(make_docs(texts), spec).collect()}
    for n, text in enumerate(texts):
        assert got[n] == (len((text or "").encode()), len(library.encode(text or "", add_special_tokens=False).ids))


def test_chunk_maps_compose_to_the_whole_text(odd_texts, tokenizer_json):
    counter = TokenCounter(tokenizer_json("word_bpe_49k.json"))
    for text in filter(None, odd_texts[:80]):
        assert counter.count(text, chunk_chars=3) == counter.count(text)


@pytest.mark.parametrize("automaton_chars", [10**6, 100])
def test_leaks_match_a_search_of_every_window(spark, make_docs, odd_texts, automaton_chars):
    long = "One two, three four FIVE six seven eight nine ten eleven twelve ünd dreizehn"
    items = [("a", long), ("b", "short item"), ("c", None), ("d", "..."), (None, "delta delta"), ("b2", "eight nine ten eleven twelve ünd dreizehn vierzehn 15 16 17")]
    texts = [
        *odd_texts, f"x {long} y", "two three four five six seven eight nine ten eleven!", "a short; item b short items",
        "two three four five six seven eight nine ten", f"{long} vierzehn 15 16 17 {long}", "three four five six seven eight nine ten eleven twelve",
    ]
    found = find_leaks(make_docs(texts), spark.createDataFrame(items, "item_id string, text string"), automaton_chars=automaton_chars)
    rows = {r.doc_id: r for r in found.collect()}
    assert len(rows) == len(texts)
    for n, text in enumerate(texts):
        words, hit, names = words_of(text), set(), set()
        for item, item_text in items:
            own = words_of(item_text)
            size = min(10, len(own))
            windows = {tuple(own[k : k + size]) for k in range(len(own) - size + 1)} if own else set()
            for k in range(len(words) - size + 1):
                if tuple(words[k : k + size]) in windows:
                    hit.update(range(k, k + size))
                    names.add(item or "")
        row = rows[n]
        assert row.n_words == len(words) and row["items"] == sorted(names)
        assert {w for s in row.spans for w in range(s.first_word, s.end_word)} == hit
        for s in row.spans:  # offsets lead back to the original text
            assert words_of(text[s.start : s.end]) == words[s.first_word : s.end_word]


def test_licence_phrases_and_notices(make_docs, odd_texts):
    notice = next(iter(TEMPLATES))
    texts = [*odd_texts, "Released under the MIT License. Under the mit license!", "Apache License, Version 2.0 cc by-nc", f"x\n{notice}\ny", " ".join(notice.split()[:-3]), " ".join(notice.split()[:9])]
    rows = {r.doc_id: r for r in find_licenses(make_docs(texts)).collect()}
    first = len(odd_texts)
    assert all(not rows[n].phrases and not rows[n].notices for n in range(first))
    assert [(p.first_word, p.label) for p in rows[first].phrases] == [(1, "mit"), (5, "mit")]
    assert {(p.first_word, p.label) for p in rows[first + 1].phrases} == {(0, "apache-2"), (5, "cc-by-nc")}
    assert {x.label for x in rows[first + 2].notices} == {"mit"} and max(x.score for x in rows[first + 2].notices) == 1
    assert rows[first + 3].notices and not rows[first + 4].notices


def test_token_files_round_trip(spark, make_docs, odd_texts, tokenizer_json, tmp_path):
    spec = tokenizer_json("byte_bpe_50k.json")
    library = Tokenizer.from_str(spec)
    texts = [*odd_texts, "a <|endoftext|> b", "don't   stop \n now"]
    write_tokens(make_docs(texts), str(tmp_path / "ids"), spec, end_id=2)
    rows = sorted(read_tokens(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.doc_id)
    start = 0
    for text, row in zip(texts, rows, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens, bytes(row["ids"])) == (start, len(ids), array("I", ids).tobytes())
        start += len(ids)


def test_a_block_decodes_from_its_checkpoints_and_detects_damage():
    ids = np.random.default_rng(1).zipf(1.3, LANES * (2 * CHECKPOINT_STEPS + 3) + 5).clip(max=40_000).astype(np.uint32)
    table = Table.of(ids)
    states, stream, marks = encode_block(np.searchsorted(table.symbols, ids), table.frequencies.astype(np.uint64), table.starts())
    assert (decode_block(len(ids), table, states, stream) == ids).all()
    for k in (1, 2):
        assert (decode_block(len(ids), table, states, stream, marks, k) == ids[k * CHECKPOINT_STEPS * LANES :]).all()
    packed = [zlib.compress(part.tobytes()) for part in table]
    assert (checked_block(len(ids), *packed, states, stream, zlib.crc32(ids.tobytes())) == ids).all()
    damaged = bytearray(stream)
    damaged[100] ^= 1
    with pytest.raises(ValueError):
        checked_block(len(ids), *packed, states, bytes(damaged), zlib.crc32(ids.tobytes()))


def test_empty_tables(spark, make_docs, tokenizer_json, tmp_path):
    none = make_docs(["x"]).where("doc_id < 0")
    bench = spark.createDataFrame([], "item_id string, text string")
    assert count_tokens(none, tokenizer_json("word_bpe_49k.json")).count() == 0
    assert find_leaks(none, bench).count() == 0 and find_leaks(make_docs(["a"]), bench).first().spans == []
    assert find_licenses(none).count() == 0
    write_tokens(none, str(tmp_path / "none"), tokenizer_json("byte_bpe_50k.json"), 2)
    assert read_tokens(spark, str(tmp_path / "none")).count() == 0


def test_token_ids_of_odd_texts_match_the_tokenizer(tokenizer_json):
    rng = random.Random(4)
    parts = ["a", "The", " ", " b", "\n", "x\ny", "é", "中", ".", "'s", "12", "\t", "\x1c", "\xa0", " ", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(5000)] + ["a\n" * 5000 + "b"]
    encoder = TextEncoder(tokenizer_json("byte_bpe_50k.json"))
    assert [t for t in texts if encoder.encode(t) != encoder.whole(t)] == []
