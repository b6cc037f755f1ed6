"""Small corpora for the operator tests. All texts are synthetic, including the low-quality samples."""

import random
import re

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "size",
    "count",
    "doc",
    "row",
    "line",
    "words",
    "labels",
    "digest",
    "at",
    "copies",
    "group",
    "_key",
)

EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "one",
    "two words",
    "no break line\x85next \U0001f600 \x00 nul\x00\x00 \x00\x00",
    "\n\n",
    "x" * 700,
    "la " * 400,
    "é" * 333,
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


class TextGenerator:
    """Generates reproducible synthetic text from a seed."""

    def __init__(self, seed):
        self.random = random.Random(seed)
        syllables = [
            "an",
            "ber",
            "co",
            "dré",
            "el",
            "fu",
            "gi",
            "ho",
            "ja",
            "kü",
            "li",
            "mo",
        ]
        self.vocabulary = [
            a + b + c
            for a in syllables
            for b in ["", *syllables]
            for c in ["", "n", "ta"]
        ]

    def words(self, count):
        return self.random.choices(self.vocabulary, k=count)

    def prose(self, count):
        separators = self.random.choices(
            [" ", ", ", ". ", ".\n"], [30, 2, 2, 1], k=count
        )
        return "".join(
            word + separator for word, separator in zip(self.words(count), separators)
        )

    def edited(self, text, num_edits):
        words = text.split(" ")
        for _ in range(num_edits):
            index = self.random.randrange(len(words))
            words[index : index + self.random.randint(0, 1)] = self.words(
                self.random.randint(1, 2)
            )
        return " ".join(words)

    def junk(self, count):
        words = self.words(count)
        symbol_heavy_text = " ".join(
            word + self.random.choice(["###", "***", "$$$"]) for word in words
        )
        return self.random.choice(
            [symbol_heavy_text, " | ".join(words), "!! ".join(words).upper()]
        )

    def repetitive_corpus(self):
        """Generate prose with exact and near duplicates, edge cases and shared passages, one in a third of the texts."""
        base_texts = [self.prose(self.random.randint(15, 300)) for _ in range(40)]
        frequent_passage = self.prose(45)
        texts = [
            *base_texts,
            *EDGE_CASE_TEXTS,
            *[base_texts[0]] * 12,
            base_texts[1],
            base_texts[2] + base_texts[2],
            base_texts[3].replace(" ", "\t "),
        ]
        texts += [
            self.edited(self.random.choice(base_texts[:8]), self.random.randint(1, 6))
            for _ in range(30)
        ]
        for _ in range(50):
            passage = frequent_passage[self.random.choice([0, 0, 0, 9, 40]) :]
            texts.append(
                self.prose(self.random.randint(0, 40))
                + passage
                + self.prose(self.random.randint(0, 40))
            )
        self.random.shuffle(texts)
        return texts


def assign_doc_ids(texts):
    """Key the texts by non-contiguous IDs, including negative values and values beyond 32 bits."""
    return {(index - 5) * 3_000_000_019: text for index, text in enumerate(texts)}


def documents(spark, texts_by_id):
    rows = [
        (
            doc_id,
            text,
            None,
            [None, "a", "b", "hot", "hot"][index % 5],
            text and len(text) or None,
        )
        for index, (doc_id, text) in enumerate(texts_by_id.items())
    ]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA)


def make_dirty_documents(spark, texts_by_id):
    """Build documents with noise operators should ignore: duplicate rows and IDs, a null ID and conflicting columns."""
    doc_id, text = next(
        (doc_id, text) for doc_id, text in texts_by_id.items() if text and text > "a"
    )
    dirty_rows = [
        (doc_id, text, None, None, None),
        (doc_id, "a", None, None, None),
        (None, text, None, None, None),
    ]
    docs = documents(spark, texts_by_id).union(
        spark.createDataFrame(dirty_rows, DOCUMENT_SCHEMA)
    )
    return (
        docs.selectExpr(
            "*", *(f"map('x', 1) AS `{name}`" for name in CONFLICTING_COLUMNS)
        )
        .coalesce(3)
        .cache()
    )


def collect_by_doc_id(df, *columns):
    """Collect `columns` into a dict keyed by `doc_id`, asserting that the IDs are unique."""
    rows = df.select("doc_id", *columns).collect()
    assert len(rows) == len({row.doc_id for row in rows})
    return {row.doc_id: tuple(row)[1:] for row in rows}


def find_contiguous_ranges(positions):
    """Return the maximal contiguous ranges in a set of integers as half-open intervals."""
    starts = sorted(position for position in positions if position - 1 not in positions)
    return list(
        zip(
            starts,
            sorted(
                position + 1 for position in positions if position + 1 not in positions
            ),
        )
    )
