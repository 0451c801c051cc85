"""Jobs that run the corpus operators with production settings on a directory of tables.

The directory contains ``documents`` (doc_id, text, lang, source), ``benchmark`` (item_id, text), ``labels`` (doc_id,
quality, toxic) and ``embeddings`` (vec_id, embedding, label), each as ``<name>.parquet``. Reports return one row per
document or vector. Jobs that train a model hold out a deterministic subset of the ids, so that the model can be
evaluated on unseen documents. A null id is never held out.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattloom.llm.decontamination import find_contamination
from wattloom.llm.embedding_dedup import find_similar_embeddings
from wattloom.llm.frames import join_annotations_by_text, text_or_empty
from wattloom.llm.language_id import fit_languages, identify_languages
from wattloom.llm.language_model import (
    fit_language_model,
    score_texts,
    unigram_baseline,
)
from wattloom.llm.mixing import plan_mix
from wattloom.llm.near_dedup import find_near_duplicates
from wattloom.llm.quality import fit_quality, score_quality
from wattloom.llm.repetition import evaluate_repetition
from wattloom.llm.sharding import assign_shards
from wattloom.llm.substring_dedup import remove_repeated_passages
from wattloom.llm.token_alignment import index_links
from wattloom.llm.tokenization import load_tokenizer
from wattloom.llm.toxicity import fit_toxicity, score_toxicity
from wattloom.tuning import repartition_for_parsing

MIX_BUDGET = 1.5
SHARDS = 40
SOURCE_WEIGHTS = (5, 2, 1)
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents, repartitioned to use every core even if the input is a single file."""
    return repartition_for_parsing(read_table(spark, folder, "documents"))


def assign_source_weights(docs: DataFrame) -> DataFrame:
    """Assign ``SOURCE_WEIGHTS`` to the sources round-robin, in code point order with nulls last."""
    weight_index = (
        F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    ) % len(SOURCE_WEIGHTS)
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", F.lit(list(SOURCE_WEIGHTS))[weight_index])
    )


def _in_fold(num_folds: int, fold: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the spans of 50 bytes or more that duplicate an earlier document, and a hash of the remaining text."""
    removed_bytes = F.aggregate(
        "removed_spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    return remove_repeated_passages(read_documents(spark, folder)).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and summarise the matched items."""
    return find_contamination(
        read_documents(spark, folder), read_table(spark, folder, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report the words sampled from each document for a mix of 150% of the corpus, with at most two copies each."""
    docs = read_documents(spark, folder)
    allocations = plan_mix(docs, assign_source_weights(docs), [MIX_BUDGET]).allot(
        docs, MIX_BUDGET
    )
    sampled_words = F.col("copies") * F.col("size")
    return allocations.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under the n-gram model and under an exact unigram baseline."""
    docs = read_documents(spark, folder)
    is_held_out = _in_fold(7, 2)
    model = fit_language_model(docs.filter(~is_held_out))
    return join_annotations_by_text(
        score_texts(docs, model), unigram_baseline(docs, model, ~is_held_out)
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.smoothing.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the primary language of each document and the number of languages detected in it."""
    docs = read_documents(spark, folder)
    is_held_out = _in_fold(5, 0)
    return identify_languages(docs, fit_languages(docs.filter(~is_held_out))).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        F.size("mixture").alias("n_languages"),
    )


def shard_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a position in one of 40 shards of equal byte size.

    ``grown_shard`` is always null, because adding a shard moves every shard boundary.
    """
    return assign_shards(read_table(spark, folder, "documents"), SHARDS).select(
        "doc_id",
        "size",
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the probability that each document is toxic."""
    docs = read_documents(spark, folder)
    is_held_out = _in_fold(5, 0)
    model = fit_toxicity(docs, read_table(spark, folder, "labels").filter(~is_held_out))
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, identified by its smallest doc_id."""
    return find_near_duplicates(read_documents(spark, folder)).select(
        "doc_id", "class_id"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the probability that each document is high quality."""
    docs = read_documents(spark, folder)
    is_held_out = _in_fold(3, 1)
    model = fit_quality(docs, read_table(spark, folder, "labels").filter(~is_held_out))
    return score_quality(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def repetition_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the filter rules."""
    return evaluate_repetition(read_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "covered_fraction",
        "longest_repeat",
    )


def token_alignment_report(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token counts, link frequencies and alignment group hash for the ``ALIGNED_TOKENIZERS``.

    The tokenizer files are loaded from ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable.
    """
    a, b = (
        load_tokenizer(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))
        for name in ALIGNED_TOKENIZERS
    )
    size_columns = {"n_a": "a_ids", "n_b": "b_ids", "n_groups": "a_group_sizes"}
    report_columns = [
        *(
            F.array_size(column).cast("long").alias(name)
            for name, column in size_columns.items()
        ),
        F.when(F.col("notation") != "", F.sha2("notation", 256))
        .otherwise("")
        .alias("groups_sha256"),
    ]
    scored = index_links(read_documents(spark, folder), a, b, report_columns).scores()
    return scored.select(
        "doc_id", *size_columns, "n_links", "n_best", "count_sum", "groups_sha256"
    )


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's count of same-label neighbours (cosine similarity >= 0.98) and its connected component."""
    components = find_similar_embeddings(read_table(spark, folder, "embeddings"))
    return components.select(
        "vec_id", "n_links", F.col("component_id").cast("long"), "kept"
    )
