"""Reference tokenizers loaded with their upstream libraries, and synthetic edge-case texts."""

import random
from functools import cache

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from jobledger.llm.paired_tokens import SentencePieceVocabulary
from jobledger.llm.queries import BYTE_PAIR_FILE, PIECE_FILE
from jobledger.llm.vocabulary import BytePairVocabulary, read_tokenizer_file
from tests.llm.corpora import EDGE_CASE_TEXTS, TextGenerator

FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0 ​　'stremvldSaé1²٣!.-<|>\x00́漢\U0001f600�",
    *(
        "  ",
        "'s",
        "'re",
        "'ll",
        " the",
        "ing",
        "<|endoftext|>",
        "<s>",
        "</s>",
        "<unk>",
        "<0x41>",
        "aaaa",
        "----",
    ),
]


@cache
def byte_pairs():
    return BytePairVocabulary(read_tokenizer_file(BYTE_PAIR_FILE))


@cache
def pieces():
    return SentencePieceVocabulary(read_tokenizer_file(PIECE_FILE))


@cache
def library_tokenizer(match_special=True):
    tokenizer = Tokenizer.from_buffer(read_tokenizer_file(BYTE_PAIR_FILE))
    tokenizer.encode_special_tokens = not match_special
    return tokenizer


@cache
def library_pieces():
    return SentencePieceProcessor(model_proto=read_tokenizer_file(PIECE_FILE))


def encode_with_library(text, match_special=True):
    return (
        library_tokenizer(match_special)
        .encode(text or "", add_special_tokens=False)
        .ids
    )


def make_fuzz_texts(count, seed=0):
    rng = random.Random(seed)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 14))) for _ in range(count)]


def make_edge_case_texts():
    """Return null, empty, duplicate and very long texts, prose, and random mixes of special characters and tokens."""
    generator = TextGenerator(21)
    prose = [generator.prose(200) for _ in range(5)]
    long_texts = [generator.prose(40_000), "a" * 30_001, " " * 5000]
    return [
        *EDGE_CASE_TEXTS,
        *prose,
        *[prose[0]] * 8,
        *long_texts,
        " ",
        "a ",
        "mark▁inside",
        *make_fuzz_texts(150),
    ]
