"""Group spelling variants in a corpus by mapping each word to a much more frequent word at edit distance 1."""

from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.llm.frames import text_or_empty
from wattloom.llm.hot_keys import join_salted
from wattloom.llm.pivotal_grams import GRAM_SIZE, NUM_PIVOTS, find_near_pairs
from wattloom.llm.scratch import ScratchDir, save

# Matches runs of ASCII letters and Latin-1 characters from U+00C0 to U+00FF.
LATIN_WORD_PATTERN = "[A-Za-zÀ-ÿ]+"


@dataclass(frozen=True)
class SpellingSettings:
    """Thresholds and tuning options for grouping spelling variants.

    Words need at least ``min_length`` code points and ``min_count`` occurrences. A canonical form must be at least
    ``dominance`` times as frequent as its variant. ``list_size`` and ``block_entries`` only affect how the search is
    partitioned; see ``pivotal_grams.find_near_pairs``.
    """

    min_length: int = 5
    min_count: int = 3
    dominance: float = 2
    list_size: int = 3
    block_entries: int = 2**16

    def __post_init__(self) -> None:
        if self.min_length < GRAM_SIZE * NUM_PIVOTS:
            raise ValueError(
                f"min_length must be at least {GRAM_SIZE * NUM_PIVOTS}, the length of two separate bigrams"
            )
        if self.dominance <= 1 or self.min_count < 1:
            raise ValueError(
                "dominance must exceed 1 and min_count be positive, or forms could point at each other"
            )


def extract_word_occurrences(
    docs: DataFrame, pattern: str = LATIN_WORD_PATTERN
) -> DataFrame:
    """Explode ``text`` into one ``word`` row per match of ``pattern``, lowercasing only A-Z.

    All columns except ``text`` are preserved. Null or empty texts produce no rows, and input rows are not deduplicated.
    """
    matches = docs.withColumn(
        "word", F.explode(F.regexp_extract_all(text_or_empty(), F.lit(pattern), 0))
    ).drop("text")
    # Fast path: for ASCII-only words, lower is equivalent to translate and much faster.
    ascii_lowered = F.when(F.octet_length("word") == F.length("word"), F.lower("word"))
    return matches.withColumn(
        "word",
        ascii_lowered.otherwise(F.translate("word", ascii_uppercase, ascii_lowercase)),
    )


def _with_canonical_forms(
    word_counts: DataFrame, pairs: DataFrame, dominance: float
) -> DataFrame:
    symmetric_pairs = pairs.selectExpr(
        "stack(2, word, other, other_n, other, word, n) AS (word, form, form_n)"
    )
    neighbours = symmetric_pairs.groupBy("word").agg(
        F.count("*").alias("n_near"),
        F.min(F.struct(-F.col("form_n"), "form", "form_n")).alias("best"),
    )
    form = F.when(F.col("best.form_n") >= dominance * F.col("n"), F.col("best"))
    return word_counts.join(neighbours, "word", "left").select(
        "word",
        form["form"].alias("form"),
        "n",
        F.expr("coalesce(n_near, 0) AS n_near"),
        form["form_n"].alias("form_n"),
    )


def _find_roots(word_forms: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Find the ``root`` of each ``word`` with a canonical form by pointer jumping, which halves the paths each round."""
    pending = word_forms.filter("form IS NOT NULL").selectExpr(
        "word", "form AS root", "false AS is_final"
    )
    resolved = []
    while not resolved or not pending.isEmpty():
        targets = reduce(DataFrame.union, [pending, *resolved]).toDF(
            "root", "further", "is_last"
        )
        updated = join_salted(pending, targets, "root", "word", "left")
        updated = scratch.save(
            updated.selectExpr(
                "word", "nvl(further, root) AS root", "nvl(is_last, true) AS is_final"
            )
        )
        resolved.append(updated.filter("is_final"))
        pending = updated.filter("NOT is_final")
    return reduce(DataFrame.union, resolved).drop("is_final")


def group_spelling_variants(
    occurrences: DataFrame, settings: SpellingSettings = SpellingSettings()
) -> DataFrame:
    """Count ``occurrences`` by ``word`` and return one row per word that meets the length and count thresholds.

    Two words are neighbours if they differ by exactly one inserted, deleted or substituted code point. Output columns:

    - ``word``, its count ``n``, and its number of neighbours ``n_near``;
    - ``form`` and ``form_n``: the canonical form and its count. This is the most frequent neighbour if it meets the
      ``dominance`` ratio, otherwise null. Ties go to the first in code point order;
    - ``root``: the last word in the chain of canonical forms. Words with the same root are a group of variants.

    Null words are ignored, duplicate rows count as separate occurrences, other columns are dropped, and empty input
    gives empty output. There is no maximum word length, and the search finds every pair of neighbours.
    """
    word = F.make_valid_utf8(F.col("word").cast("string")).alias("word")
    # Tie the length check to the count to prevent predicate pushdown, which would recompute each occurrence's word.
    is_eligible = F.when(
        F.col("n") >= settings.min_count, F.length("word") >= settings.min_length
    )
    with ScratchDir(occurrences.sparkSession) as scratch:
        word_counts = scratch.save(
            occurrences.groupBy(word).agg(F.count("*").alias("n")).filter(is_eligible)
        )
        pairs = find_near_pairs(
            word_counts, scratch, settings.list_size, settings.block_entries
        )
        word_forms = scratch.save(
            _with_canonical_forms(word_counts, pairs, settings.dominance)
        )
        with_roots = word_forms.join(_find_roots(word_forms, scratch), "word", "left")
        return save(
            with_roots.selectExpr(
                "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
            )
        )
