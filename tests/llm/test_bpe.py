"""Byte-level BPE against the tokenizers library, and token files against a round trip."""

import os
import zlib
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm import bpe, token_files
from ledgerline.llm.queries import bpe_round_trip
from ledgerline.llm.words import WordCache

ODD_TEXTS = [None, "", " ", "  two  spaces ", "It's we'll DON'T", "a<|endoftext|>b<|startoftext|> c", "naïve Ärger ß ½ ①",
             "line\r\n\tend\x1c\x85　x", "aaaaaaaaaaaaa" * 50, "🙂🙃 é J̌", "x.y,z;;; (a) 12345", "​z\x00", "İstanbul ÅÉ."]


@pytest.fixture(scope="module")
def specs():
    out = {}
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
            out[name[:4]] = file.read()
    return out


def expected(spec, texts):
    return [e.ids for e in Tokenizer.from_str(spec).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_ids_and_texts_equal_the_library(spark, small_dir, specs):
    texts = ODD_TEXTS + [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").collect()]
    df = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    coded = df.withColumn("ids", bpe.encode("text", specs["byte"]))
    rows = coded.withColumn("back", bpe.decode("ids", specs["byte"])).orderBy("n").collect()
    ids = expected(specs["byte"], texts)
    assert [r.ids for r in rows] == ids
    assert [r.back for r in rows] == Tokenizer.from_str(specs["byte"]).decode_batch(ids, skip_special_tokens=False)
    assert [r.back for r in rows] == [t or "" for t in texts]


@settings(max_examples=150, deadline=None)
@given(text=st.text(st.sampled_from("aabcdehinort TH's\n.0é<|>"), max_size=60), ids=st.lists(st.integers(0, 50256), max_size=12))
def test_any_text_and_any_ids(specs, text, ids):
    encoder = bpe.encoder(specs["byte"])
    library = Tokenizer.from_str(specs["byte"]) if not hasattr(encoder, "library") else encoder.library
    encoder.library = library
    assert np.frombuffer(encoder.encode_all([text])[0], "<i4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert encoder.decode(np.array(ids, int)) == library.decode(ids, skip_special_tokens=False)


@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.characters(max_codepoint=0x3100, exclude_categories=["Cs"]), st.sampled_from(" \n's1é")), max_size=30))
def test_both_patterns_part_texts_alike(text):
    words = bpe.split_words(text)
    assert words == bpe.WORD.findall(text) and "".join(words) == text


@settings(max_examples=150, deadline=None)
@given(st.lists(st.binary(min_size=1, max_size=20) | st.sampled_from([b" then", b"aaaaa", b" ="]), max_size=8))
def test_greedy_cuts_take_the_longest_tokens(specs, words):
    encoder = bpe.encoder(specs["byte"])
    want = []
    for n, word in enumerate(words):
        while word:
            size = max(i for i in range(1, len(word) + 1) if word[:i] in encoder.tokens)
            want.append((encoder.tokens[word[:size]], n))
            word = word[size:]
    ids, owner = encoder.longest_matches(words)
    assert list(zip(ids.tolist(), owner.tolist())) == want


def test_speculation_and_merging_agree(specs):
    encoder = bpe.encoder(specs["byte"])
    words = [" " + w for w in "unbelievable thononon heererer aaaa aaaaa bookkeeper 1111111 ======".split()]
    merged = encoder.merge_all([w.encode() for w in words])
    assert encoder.encode_words(words) == dict(zip(words, merged))
    assert [np.array(encoder.merge_long(w.encode()), "<i4").tobytes() for w in words] == merged


def test_unknown_ids_are_skipped(specs):
    assert bpe.encoder(specs["byte"]).decode(np.array([64, 999_999, -1, 65])) == "ab"


def test_long_text_in_pieces(specs, monkeypatch):
    text = "Some  words, \n\n and   more (of them) " * 40
    whole = bpe.encoder(specs["byte"]).encode_all([text])
    monkeypatch.setattr(bpe, "PIECE_CHARS", 5)
    assert bpe.encoder(specs["byte"]).encode_all([text]) == whole


def test_other_vocabularies_are_refused(specs):
    with pytest.raises(ValueError):
        bpe.BytePairEncoder(specs["word"])


def test_token_files_hold_all_ids_in_order(spark, small_dir, specs, tmp_path):
    texts = ODD_TEXTS + [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").collect()]
    ids = [i * 7 % 1009 - 5 for i in range(len(texts))]
    rows = [(i, t, "clash", n) for n, (i, t) in enumerate(zip(ids, texts))] + [(None, "no id", None, 0)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, tokens string, part int").repartition(5)
    path = str(tmp_path / "tokens")
    token_files.write_token_files(df, path, specs["word"], end_id=1)
    read = token_files.read_token_files(spark, path).withColumn("crc", token_files.crc32_of_tokens("tokens"))
    read = sorted(read.collect(), key=lambda r: r.start)
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0] is not None, rows[i][0] or 0))
    want = [x + [1] for x in expected(specs["word"], [rows[i][1] for i in order])]
    assert [r.tokens for r in read] == want
    assert [r.id for r in read] == [rows[i][0] for i in order]
    assert [r.n_tokens for r in read] == list(map(len, want))
    assert [r.start for r in read] == np.cumsum([0, *map(len, want)])[:-1].tolist()
    assert [r.crc for r in read] == [zlib.crc32(np.array(w, "<u4").tobytes()) for w in want]


def test_words_are_encoded_once_whatever_their_case_and_punctuation(specs):
    tokenizer = token_files.SpacedTokenizer(specs["word"])
    texts = ["Word word. WORD, Ñandú", None, "word? ñandú"] * 1000
    ids = tokenizer.encode_all(pa.array(texts), end_id=1)
    assert ids.to_pylist() == [x + [1] for x in expected(specs["word"], texts)]
    assert set(tokenizer.cache.new) == {"word", "ñandú", "", ".", ",", "?"}


@settings(max_examples=150, deadline=None)
@given(st.lists(st.none() | st.text(st.sampled_from("aBéÉñÑµßİΣJ\u030c\u0338\u3000\x00'st.,!?;:()-<|>=1 \n\t"), max_size=30), min_size=1))
def test_any_texts_give_the_ids_of_the_library(specs, texts):
    ids = token_files.spaced_tokenizer(specs["word"]).encode_all(pa.array(texts, pa.string()), end_id=1)
    assert ids.to_pylist() == [x + [1] for x in expected(specs["word"], texts)]


def test_slices_hold_every_text_once():
    texts = pa.array(["", "abcdef", None, "ab", "c" * 50, "", "d"])
    parts = list(token_files.slices(texts, 8))
    assert [t for part in parts for t in texts[part].to_pylist()] == texts.to_pylist() and len(parts) > 2
    assert list(token_files.slices(texts[:0], 8)) == []


def test_lengths_are_read_without_tokens(spark, specs, tmp_path):
    path = str(tmp_path / "tokens")
    df = spark.range(50).select(F.col("id").alias("doc_id"), F.lit("a few words").alias("text"))
    token_files.write_token_files(df, path, specs["word"], end_id=1)
    plan = token_files.read_token_files(spark, path).where("id = 7").select("start", "n_tokens")
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "tokens:array" not in text and "EqualTo(id,7)" in text


def test_empty_table(spark, specs, tmp_path):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    token_files.write_token_files(empty, str(tmp_path / "none"), specs["word"], end_id=1)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0
    assert empty.select(bpe.encode("text", specs["byte"]).alias("ids")).count() == 0


def test_word_cache_forgets_and_recomputes():
    asked = []
    cache = WordCache(lambda words: asked.extend(words) or {w: w * 2 for w in words}, limit=2)
    for word in "abcabcd":
        assert cache.all_of([word])[word] == word * 2
    assert len(cache.new) + len(cache.old) <= 6 and asked.count("a") == 1


def test_a_round_trip_encodes_once(spark, small_dir, specs):
    coded = bpe_round_trip(spark, small_dir)
    plan = coded._jdf.queryExecution().executedPlan().toString()
    assert [line.count("coded(text") for line in plan.splitlines() if "ArrowEvalPython" in line] == [1]
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    want = dict(zip(texts, expected(specs["byte"], texts.values())))
    assert {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in coded.collect()} == {
        i: (len(ids), sha256(",".join(map(str, ids)).encode()).hexdigest(), sha256(texts[i].encode()).hexdigest())
        for i, ids in want.items()}
