"""Small test corpora. All text is synthetic."""

import random
import re
import string

from pyspark.sql import functions as F

from tests.samples import make_df

DOCS_SCHEMA = "doc_id bigint, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "One",
    "two words",
    "  two \n words ",
    "nul\x00inside no break wide \x1cseparator \x85next",
    "École ÉCOLE école straße İstanbul",
    "🌫 😀😀 漢字かな 12,5 — «quoted»",
    "w" * 5000,
    "again " * 300,
]
# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "rank",
    "variant",
    "salt",
    "node",
    "digest",
    "size",
    "shard",
    "count",
    "learned",
    "lines",
    "paths",
    "a.b c",
]
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_documents(spark, texts, n_partitions=3):
    """Build a documents DataFrame from (doc_id, text) tuples or plain texts, which use their index as the ID."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return make_df(spark, rows, DOCS_SCHEMA).repartition(n_partitions)


def ascii_lower(text):
    return (text or "").translate(_ASCII_LOWER)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


class TextGenerator:
    """Samples words from a synthetic vocabulary with a long-tailed frequency distribution."""

    def __init__(
        self, seed=0, syllables="ka ri mo tu le san dor vi pe nu sho gal", n_words=3000
    ):
        self.random = random.Random(seed)
        vocab_rng = random.Random(syllables)
        self.vocabulary = [
            "".join(vocab_rng.choices(syllables.split(), k=vocab_rng.randint(1, 4)))
            for _ in range(n_words)
        ]

    def words(self, count):
        return [
            self.vocabulary[int(len(self.vocabulary) ** self.random.random()) - 1]
            for _ in range(count)
        ]

    def text(self, min_words, max_words=None):
        return " ".join(
            self.words(self.random.randint(min_words, max_words or min_words))
        )

    def edited(self, text, n_edits):
        """Return the text with random word substitutions, insertions and deletions."""
        words = text.split()
        for _ in range(n_edits):
            position = self.random.randrange(len(words) + 1)
            words[position : position + self.random.randint(0, 1)] = self.words(
                self.random.randint(0, 1)
            )
        return " ".join(words)


def make_edge_case_documents(spark):
    """Build a documents DataFrame of edge cases.

    Covers unusual, duplicate and very long texts, null and duplicate IDs, invalid UTF-8, and `CONFLICTING_COLUMNS`.
    """
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (None, "no id"),
        (3, "a second three"),
        (-1, TextGenerator().text(160_000)),
    ]
    docs_df = make_documents(spark, rows * 2).union(
        spark.sql("SELECT 99L, string(x'61FF20C3')")
    )
    lang = F.when(F.col("doc_id") > 2, "xx")
    return docs_df.withColumn("lang", lang).select(
        "*", *(F.lit("theirs").alias(name) for name in CONFLICTING_COLUMNS)
    )
