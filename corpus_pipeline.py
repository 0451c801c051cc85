"""From raw documents to training shards: identify languages, deduplicate, decontaminate, mix and shard.

Each stage takes the Spark session, the output of the previous stage, and the input table directory. All stages except
the last preserve their input columns, regardless of column names. Every stage processes texts of any length without
truncation and returns an empty DataFrame for empty input.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from wattloom.llm.decontamination import drop_contaminated
from wattloom.llm.jobs import (
    MIX_BUDGET,
    SHARDS,
    read_documents,
    read_table,
    assign_source_weights,
)
from wattloom.llm.language_id import fit_languages, filter_known_languages
from wattloom.llm.mixing import plan_mix
from wattloom.llm.near_dedup import drop_near_duplicates
from wattloom.llm.scratch import ScratchDir, save
from wattloom.llm.sharding import shard_with_scattered_repeats


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit language profiles on the tagged documents and drop documents not primarily in one of those languages.

    Null and empty texts are dropped. Untagged documents are classified like any other, duplicate rows are classified
    independently, and ties are broken by language name. If no document is tagged, classification is not possible and
    every document that contains a letter is kept.
    """
    profiles = fit_languages(docs)
    if profiles.languages:
        return filter_known_languages(docs, profiles)
    logging.getLogger(__name__).warning(
        "no document has a language tag, so none is rejected for its language"
    )
    return docs.filter(docs["text"].rlike(r"\pL"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Null and empty texts form one cluster. Null ids sort last, and one row is kept among duplicate rows or tied ids.
    """
    return drop_near_duplicates(docs)


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain benchmark text.

    Only the text is checked, so duplicate rows are kept or dropped together. Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to match their target weights. Each document appears zero, one or two times.

    A null source is treated as a separate source, and a null text has zero words. Duplicate rows are all counted and
    get the same sampling decision.
    """
    return plan_mix(docs, assign_source_weights(docs), [MIX_BUDGET]).draw(
        docs, MIX_BUDGET
    )


def shard_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the ``size``, ``shard`` and ``slot`` columns, replacing any existing columns with these names.

    All rows are kept. A null text has zero bytes, and each upsampled copy of a row gets its own random position.
    """
    return shard_with_scattered_repeats(docs, SHARDS)


STAGES = [
    ("language_id", filter_by_language),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate_documents),
    ("mixing", mix_sources),
    ("sharding", shard_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each output is written to the shared directory and read back."""
    *intermediate_stages, (_, final_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    with ScratchDir(spark) as scratch:
        for _, stage in intermediate_stages:
            docs = scratch.save(stage(spark, docs, sf_dir))
        return save(final_stage(spark, docs, sf_dir))
