"""Test trie-based BPE encoding against naive pairwise merging and the tokenizers library."""

import json
import random
from hashlib import sha256
from itertools import pairwise

import pytest

from jobledger.llm import bpe, queries
from jobledger.llm.bpe import BytePairEncoder, WordTrie, decode_tokens, encode_documents
from jobledger.llm.pretokenizer import WordSplitter
from jobledger.llm.vocabulary import BytePairVocabulary, read_tokenizer_file
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    make_dirty_documents,
    assign_doc_ids,
)
from tests.llm.tokenized import (
    make_edge_case_texts,
    byte_pairs,
    make_fuzz_texts,
    encode_with_library,
    library_tokenizer,
)


def make_small_tokenizer(merges):
    alphabet = sorted(library_tokenizer().pre_tokenizer.alphabet())
    vocab = [*alphabet, *dict.fromkeys(map("".join, merges))]
    model = {
        "type": "BPE",
        "vocab": {token: token_id for token_id, token in enumerate(vocab)},
        "merges": merges,
    }
    return vocab, json.dumps({"model": model, "pre_tokenizer": {"type": "ByteLevel"}})


def apply_merges_naively(word, merges):
    tokens = list(word)
    while candidates := [
        (merges.index(pair), index)
        for index, pair in enumerate(pairwise(tokens))
        if pair in merges
    ]:
        index = min(candidates)[1]
        tokens[index : index + 2] = [tokens[index] + tokens[index + 1]]
    return tokens


@pytest.mark.parametrize("letters", ["a", "ab", "abc"])
def test_trie_encoding_matches_naive_bpe_for_random_merges(letters):
    rng = random.Random(letters)
    for _ in range(40):
        known_tokens, merges = list(letters), []
        for _ in range(30):
            pair = tuple(
                rng.choices([token for token in known_tokens if len(token) <= 4], k=2)
            )
            if "".join(pair) not in known_tokens:
                known_tokens.append("".join(pair))
                merges.append(pair)
        vocab, tokenizer_json = make_small_tokenizer(merges)
        words = {
            "".join(rng.choices(letters, k=rng.randint(1, 14))).encode()
            for _ in range(60)
        }
        for word, token_ids in WordTrie(words).encodings(
            BytePairVocabulary(tokenizer_json)
        ):
            assert [vocab[token_id] for token_id in token_ids] == apply_merges_naively(
                word.decode(), merges
            )


def test_trie_stores_shared_prefixes_once():
    trie = WordTrie([b"tokens", b"to", b"token", b"toll", b"a"])
    assert [word[prefix_length:] for prefix_length, word in trie.branches] == [
        b"a",
        b"to",
        b"ken",
        b"s",
        b"ll",
    ]


@pytest.mark.parametrize("match_special", [True, False])
def test_fuzzed_text_encoding_matches_library_with_small_cache(
    monkeypatch, match_special
):
    monkeypatch.setattr(bpe, "REMEMBERED_BYTES", 200_000)
    encoder = BytePairEncoder(byte_pairs(), match_special)
    for seed in range(6):
        texts = make_fuzz_texts(500, seed)
        actual = encoder([text.encode() for text in texts]).to_pylist()
        assert actual == [encode_with_library(text, match_special) for text in texts]


def test_pretokenizer_matches_library_across_unicode_range():
    code_points = [
        code
        for code in [*range(0x400), *range(0x400, 0x110000, 53)]
        if not 0xD800 <= code < 0xE000
    ]
    text = "".join(f"a{chr(code)}1 {chr(code)}!" for code in code_points)
    expected = [
        text[start:end]
        for _, (start, end) in library_tokenizer().pre_tokenizer.pre_tokenize_str(text)
    ]
    assert [
        word.decode() for word in WordSplitter()([text.encode()])[0].as_py()[:-1]
    ] == expected


def test_encode_decode_round_trip_on_dirty_input(spark):
    texts = assign_doc_ids(make_edge_case_texts())
    encoded = encode_documents(
        make_dirty_documents(spark, texts).selectExpr("*", "1 AS ids"), byte_pairs()
    )
    actual = collect_by_doc_id(encoded, "ids", decode_tokens("ids", byte_pairs()))
    assert actual == {
        doc_id: (encode_with_library(text), text or "")
        for doc_id, text in texts.items()
    }


def test_decoding_arbitrary_ids_matches_library(spark):
    rng = random.Random(5)
    id_sequences = [
        rng.choices([*range(90, 260), 50256, 50257, 31373], k=rng.randint(0, 12))
        for _ in range(2000)
    ]
    input_df = spark.createDataFrame(
        enumerate([*id_sequences, None, [None, -1, 64]]),
        "doc_id bigint, ids array<int>",
    )
    expected = [
        *library_tokenizer().decode_batch(id_sequences, skip_special_tokens=False),
        "",
        "a",
    ]
    assert collect_by_doc_id(input_df, decode_tokens("ids", byte_pairs())) == {
        doc_id: (text,) for doc_id, text in enumerate(expected)
    }


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="normalizer"):
        BytePairVocabulary(read_tokenizer_file("word_bpe_49k.json"))
    with pytest.raises(ValueError, match="Merge 0"):
        BytePairVocabulary(make_small_tokenizer([("ab", "c"), ("a", "b")])[1])


@pytest.mark.parametrize("texts", [[None, "", "It's 2 <|endoftext|> été"], []])
def test_bpe_round_trip_returns_digests_of_ids_and_decoded_text(spark, tmp_path, texts):
    def compute_expected(text):
        serialized_ids = ",".join(map(str, encode_with_library(text)))
        return (
            len(encode_with_library(text)),
            sha256(serialized_ids.encode()).hexdigest(),
            sha256((text or "").encode()).hexdigest(),
        )

    documents(spark, dict(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = collect_by_doc_id(
        queries.bpe_round_trip(spark, str(tmp_path)),
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    )
    assert actual == dict(enumerate(map(compute_expected, texts)))
