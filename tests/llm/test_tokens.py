"""Tests for token encoding, decoding and counting against the tokenizers library and naive BPE."""

import os
import random
import struct
import sys
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carelane.llm import bpe, queries, token_counts
from carelane.llm.batches import BoundedCache
from carelane.llm.pretokens import pretokenize
from carelane.llm.token_counts import TokenCounter, token_count
from carelane.llm.vocabulary import Vocabulary, load_vocabulary
from tests.helpers import assert_same_rows, read_table
from tests.llm.corpora import make_documents, get_physical_plan, with_extra_columns

FRAGMENTS = [
    *"' s t re ve m ll d S l r e a é 字 😀 1 ½ . ! < |".split(),
    *" \n\t\r\x1c\x85\xa0 　́\x00",
    *("  ", " the", "<|endoftext|>", "<|endof", "text|>"),
]
TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=12).map(
    "".join
) | st.text(max_size=30)


@pytest.fixture(scope="module")
def coders(vocabulary):
    return bpe.Encoder(vocabulary), bpe.Decoder(vocabulary), TokenCounter(vocabulary)


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_batch_matches_tokenizer(coders, tokenizer, texts):
    encoder, decoder, counter = coders
    batch = pa.array(["skipped", *texts])[1:]
    expected = [encode_token_ids(tokenizer, text) for text in texts]
    assert encoder.encode(batch).to_pylist() == expected
    assert decoder.decode(pa.array(expected, pa.list_(pa.int32()))).to_pylist() == texts
    assert counter.count(batch).to_pylist() == [len(ids) for ids in expected]


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=12))
def test_generated_texts_match_reference_tokenizer(coders, library, texts):
    assert_batch_matches_tokenizer(coders, library, texts)


def test_very_long_pre_tokens(coders, library):
    letters = "".join(random.Random(1).choices("etaoinsh", k=100_000))
    assert_batch_matches_tokenizer(
        coders, library, ["a" * 200_001, " " * 50_000 + "x", letters, "=" * 30_001]
    )


def test_pretokenize_matches_reference_tokenizer_for_every_character(library):
    characters = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    ]
    text = "".join(f"a{character}1" for character in characters[:0x33000]) + "".join(
        characters
    )
    distinct, indices, _ = pretokenize(pa.array([text]), [])
    expected = [
        stop - start
        for _, (start, stop) in library.pre_tokenizer.pre_tokenize_str(text)
    ]
    assert [
        len(pretoken.decode()) for pretoken in distinct.take(indices).to_pylist()
    ] == expected


@pytest.mark.parametrize("seed", range(20))
def test_random_merge_tables_match_naive_bpe(seed):
    rng = random.Random(seed)
    vocab_tokens = [b"a", b"b", b"c"]
    merges = []
    while len(merges) < 30:
        pair = rng.choice(vocab_tokens), rng.choice(vocab_tokens)
        if b"".join(pair) not in vocab_tokens and len(b"".join(pair)) < 7:
            vocab_tokens.append(b"".join(pair))
            merges.append(pair)
    ids = {
        token: n
        for n, token in enumerate(
            [*(bytes([byte]) for byte in range(256)), *vocab_tokens[3:]]
        )
    }
    ranks = {pair: rank for rank, pair in enumerate(merges)}

    def naive_encode(text):
        tokens = [bytes([byte]) for byte in text]
        while candidates := [
            (ranks[p], n) for n, p in enumerate(pairwise(tokens)) if p in ranks
        ]:
            _, index = min(candidates)
            tokens[index : index + 2] = [tokens[index] + tokens[index + 1]]
        return [ids[token] for token in tokens]

    vocabulary = Vocabulary(ids, merges, {})
    assert vocabulary.whole == {
        text: n for text, n in ids.items() if naive_encode(text) == [n]
    }
    assert len(vocabulary.whole) < len(ids)
    texts = vocab_tokens + [
        bytes(rng.choices(b"aaabbc", k=rng.randrange(25))) for _ in range(200)
    ]
    expected = [naive_encode(text) for text in texts]
    assert bpe.Encoder(vocabulary).encode(pa.array(texts)).to_pylist() == expected
    assert TokenCounter(vocabulary).count(pa.array(texts)).to_pylist() == [
        *map(len, expected)
    ]


def test_only_out_of_vocabulary_pre_tokens_are_merged(vocabulary, monkeypatch):
    merged = []
    monkeypatch.setattr(
        token_counts, "_merged_length", lambda _, pretoken: merged.append(pretoken) or 3
    )
    assert TokenCounter(vocabulary).count(
        pa.array(["the zqxv of the zqxv"])
    ).to_pylist() == [9]
    assert merged == [b" zqxv"]


def test_cache_is_cleared_when_full():
    cache = BoundedCache(str, limit=3)
    assert [cache[key] for key in range(8)] == list("01234567")
    assert len(cache) == 2


def test_long_keys_trigger_earlier_cache_eviction():
    cache = BoundedCache(len, limit=1000)
    for byte in range(200):
        assert cache[bytes([byte]) * 10_000] == 10_000
        assert sum(map(len, cache)) <= 40_000


def test_rejects_unsupported_tokenizer_types():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        load_vocabulary(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def test_decodes_edge_case_token_ids(spark, vocabulary, library):
    partial_char_ids = encode_token_ids(library, "😀")[:1]
    id_lists = [
        None,
        [],
        [31373, None, -1, 99_999, 50_256],
        partial_char_ids * 2 + [64],
    ]
    df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>")
    decoded = [text for (text,) in df.select(bpe.decode("ids", vocabulary)).collect()]
    assert decoded == ["", "", "hello<|endoftext|>", library.decode(id_lists[-1])]


def test_invalid_utf8_is_treated_as_replacement_character(spark, vocabulary, library):
    # Deliberately invalid UTF-8.
    text = F.lit(b"ab\xff cd").cast("string")
    columns = bpe.encode(text, vocabulary), token_count(text, vocabulary)
    ids, count = spark.range(1).select(*columns).first()
    assert (ids, count) == (encode_token_ids(library, "ab� cd"), len(ids))


def test_with_tokens_encodes_once_and_preserves_other_columns(spark, vocabulary):
    docs = with_extra_columns(
        make_documents(spark, [(1, "hello world")]), "tokens N_Tokens token_ids"
    )
    result = bpe.with_tokens(docs, vocabulary)
    assert get_physical_plan(result).count("round_trip(") == 1
    row = result.first()
    assert (row.tokens, row.token_ids, row.n_tokens) == ("tokens", [31373, 995], 2)
    assert "N_Tokens" not in result.columns


def test_round_trip_query(spark, any_dir, library):
    def build_expected_row(doc):
        ids = encode_token_ids(library, doc["text"])
        decoded = library.decode(ids, skip_special_tokens=False)
        return dict(
            doc_id=doc["doc_id"],
            n_tokens=len(ids),
            ids_sha256=sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            decoded_sha256=sha256(decoded.encode()).hexdigest(),
        )

    expected = map(build_expected_row, read_table(any_dir, "documents"))
    assert_same_rows(queries.token_round_trip(spark, any_dir), expected)


def test_token_count_query(spark, any_dir, library):
    def build_expected_row(doc):
        n_tokens = len(encode_token_ids(library, doc["text"]))
        n_bytes = len((doc["text"] or "").encode())
        return dict(
            doc_id=doc["doc_id"],
            n_bytes=n_bytes,
            n_tokens=n_tokens,
            over_limit=n_tokens > 512,
        )

    expected = map(build_expected_row, read_table(any_dir, "documents"))
    assert_same_rows(queries.document_token_counts(spark, any_dir), expected)
