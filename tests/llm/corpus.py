"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa

SYLLABLES = {
    "north": ["ka", "lo", "mi", "tun", "ser", "va", "ne", "pik"],
    "south": ["zu", "rè", "qua", "dö", "bry", "ox", "ché", "gu"],
    "east": ["да", "ни", "мо", "ска", "ле", "вер", "ту", "жи"],
}
SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Nulls, blank texts, unusual whitespace, a duplicate row, a duplicate id with different texts, and extreme ids.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\v\f"),
    (9004, "no break and\x00zero 😀 İß"),
    (9005, "twice the same row"),
    (9005, "twice the same row"),
    (9006, "one id"),
    (9006, "with two texts"),
    (None, "a row without an id"),
    (None, None),
    (-(2**63), "1234 !!!"),
    (2**63 - 2, "x" * 5000),
]


def generate_text(seed, num_words, lang="north"):
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def replace_random_words(text, seed, changes):
    """Return ``text`` with ``changes`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), changes):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def documents(spark, rows):
    """Create a DataFrame from (doc_id, text[, lang[, source]]) tuples, adding the list index as a ``row`` column."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return spark.createDataFrame(
        table.append_column("row", pa.array(range(len(rows)), pa.int64()))
    )


def collect_in_input_order(df):
    """Collect an operator's output rows, sorted in input order."""
    return df.toArrow().sort_by("row").to_pylist()
