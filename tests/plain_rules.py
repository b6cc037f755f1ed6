"""Brute-force reference implementation of fuzzy requirement extraction, comparing headings and words pairwise."""

import unicodedata
from fractions import Fraction
from functools import cache
from itertools import groupby

from jobledger.functions.text import WHITE_SPACE
from tests.support import read_rows


def tokenize_words(text):
    runs = groupby(
        text,
        lambda character: unicodedata.category(character)[0] in "LN"
        or character in "+#&",
    )
    return ["".join(run).lower() for is_word, run in runs if is_word]


def edit_distance(source, target):
    row = range(len(target) + 1)
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def find_nearest_word(word, vocabulary, min_length=6):
    if word in vocabulary or len(word) < min_length:
        return word
    candidates = (
        entry
        for entry in sorted(vocabulary)
        if len(entry) >= min_length and len(set(word) ^ set(entry)) <= 2
    )
    return next(
        (candidate for candidate in candidates if edit_distance(word, candidate) == 1),
        word,
    )


def find_nearest_heading(line, headings, min_similarity="0.7"):
    def squared_similarity(heading):
        line_trigrams, heading_trigrams = (
            {text[i : i + 3] for i in range(len(text) - 2)} for text in (line, heading)
        )
        return Fraction(
            len(line_trigrams & heading_trigrams) ** 2,
            len(line_trigrams) * len(heading_trigrams) or 1,
        )

    best_match = (
        line if line in headings else max(sorted(headings), key=squared_similarity)
    )
    return (
        best_match
        if best_match == line
        or squared_similarity(best_match) >= Fraction(min_similarity) ** 2
        else None
    )


def build_reference_extractor(data_dir):
    """Return a function that extracts requirements from a description using the headings and lexicon in `data_dir`."""
    headings, lexicon = (
        dict(row.values() for row in read_rows(data_dir, name))
        for name in ("headings", "lexicon")
    )
    terms = {
        tuple(tokenize_words(term)): term for term in sorted(lexicon, reverse=True)
    }
    vocabulary = {word for phrase in terms for word in phrase}
    max_phrase_length = max(map(len, terms))
    match_word = cache(lambda word: find_nearest_word(word, vocabulary))
    match_heading = cache(
        lambda line: find_nearest_heading(
            line.strip(WHITE_SPACE + ":'\"‘’“”").lower(), headings
        )
    )

    def select_sections(text):
        lines = [
            line
            for line in (line.strip(WHITE_SPACE) for line in text.split("\n"))
            if line
        ]
        sections = []
        for line in lines:
            if (heading := match_heading(line)) is not None:
                sections.append((heading, headings[heading], []))
            elif sections:
                sections[-1][2].append(line)
        by_kind = (
            [section for section in sections if section[1] == kind]
            for kind in ("requirements", "responsibilities")
        )
        return next(filter(None, by_kind), [("", "responsibilities", lines)])

    def extract_terms(heading, kind, sentence):
        words, pos = tokenize_words(sentence), 0
        while pos < len(words) and not {
            "degree",
            "bachelor",
            "master",
            "diploma",
            "phd",
        } & set(words):
            phrases = (
                tuple(map(match_word, words[pos : pos + size]))
                for size in range(max_phrase_length, 0, -1)
            )
            if phrase := next((phrase for phrase in phrases if phrase in terms), ()):
                is_required = kind == "requirements" and not heading.startswith(
                    "preferred"
                )
                is_core = (
                    is_required
                    and "preferably" not in words[:pos]
                    and lexicon[terms[phrase]] != "soft"
                )
                if is_core or lexicon[terms[phrase]] in ("tool", "skill"):
                    yield terms[phrase]
            pos += len(phrase) or 1

    def extract(text):
        matched_terms = []
        for heading, kind, lines in select_sections(text or ""):
            for sentence in (
                " ".join(lines).replace("! ", ". ").replace("? ", ". ").split(". ")
            ):
                matched_terms += extract_terms(heading, kind, sentence)
        return ", ".join(dict.fromkeys(matched_terms))

    return cache(extract)
