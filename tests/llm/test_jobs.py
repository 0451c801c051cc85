"""Test every job and the pipeline on the sample tables against reference implementations and held-out labels."""

import os
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import split_words
from tests.llm.test_decontamination import reference_contamination
from tests.llm.test_embedding_dedup import reference_components
from tests.llm.test_language_model import reference_baseline
from tests.llm.test_near_dedup import reference_cluster_ids
from tests.llm.test_repetition import BASE_COLUMNS, reference_base_metrics
from tests.llm.test_sharding import group_by_shard
from tests.llm.test_substring_dedup import reference_substring_dedup
from tests.llm.test_token_alignment import reference_alignment
from wattloom.llm import jobs


@pytest.fixture(scope="module")
def folder():
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


def _read_rows(folder, name, *columns):
    table = pq.read_table(folder / f"{name}.parquet", columns=list(columns)).sort_by(
        columns[0]
    )
    return list(zip(*table.to_pydict().values()))


@pytest.fixture(scope="module")
def docs(folder):
    return _read_rows(folder, "documents", "doc_id", "text", "lang", "source")


@pytest.fixture(scope="module")
def result(spark, folder):
    """Yield a function that returns a job's output rows sorted by doc_id.

    All jobs are submitted up front, since query planning dominates their run time at this data size.
    """
    all_jobs = [
        jobs.repeated_passage_report,
        corpus_pipeline.run,
        jobs.contamination_report,
        jobs.source_mix,
        jobs.language_model_scores,
        jobs.document_languages,
        jobs.shard_layout,
        jobs.toxicity_scores,
        jobs.quality_scores,
        jobs.near_duplicate_classes,
        jobs.repetition_verdicts,
        jobs.token_alignment_report,
    ]
    pool = ThreadPoolExecutor(4)
    futures = {
        job: pool.submit(lambda job=job: job(spark, str(folder)).toArrow())
        for job in all_jobs
    }
    yield lambda job: futures[job].result().sort_by("doc_id").to_pylist()
    pool.shutdown(cancel_futures=True)


def _get_held_out_rows(rows, num_folds, fold):
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % num_folds == fold)
        for row in rows
    )
    return [row for row in rows if row["held_out"]]


def test_repeated_passage_report(result, docs):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text, *_), (spans, kept_bytes) in zip(
            docs, reference_substring_dedup(docs, 50)
        )
    ]
    assert [
        tuple(row.values()) for row in result(jobs.repeated_passage_report)
    ] == expected


def test_contamination_report(result, docs, folder):
    contamination = reference_contamination(
        docs, _read_rows(folder, "benchmark", "item_id", "text")
    )
    expected = [
        (
            doc[0],
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc, (n_words, n_hit, item_ids) in zip(docs, contamination)
    ]
    assert [
        tuple(row.values())[:6] for row in result(jobs.contamination_report)
    ] == expected


def test_source_mix(result, docs):
    rows = result(jobs.source_mix)
    assert [row["size"] for row in rows] == [len(split_words(doc[1])) for doc in docs]
    targets = {row["source"]: row["target"] for row in rows}
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(row["size"] for row in rows)
    )
    for source, target in targets.items():
        source_rows = [row for row in rows if row["source"] == source]
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2 + 1
        )
        assert all(row["taken"] <= 2 * row["size"] for row in source_rows)


def test_language_model_scores(result, docs):
    rows = result(jobs.language_model_scores)
    held_out = _get_held_out_rows(rows, 7, 2)
    training_texts = [doc[1] for doc, row in zip(docs, rows) if not row["held_out"]]
    num_tokens, expected = reference_baseline(training_texts, [doc[1] for doc in docs])
    assert [(row["n_tokens"], row["n_known"], row["base_score"]) for row in rows] == [
        *map(pytest.approx, expected)
    ]
    assert {row["train_tokens"] for row in rows} == {num_tokens}
    assert sum(row["base_score"] < row["score"] < 0 for row in held_out) > 0.9 * len(
        held_out
    )


def test_document_languages(result, docs):
    lang_by_id = {doc[0]: doc[2] for doc in docs}
    held_out = _get_held_out_rows(result(jobs.document_languages), 5, 0)
    assert sum(
        row["lang_pred"] == lang_by_id[row["doc_id"]] for row in held_out
    ) > 0.95 * len(held_out)


def test_shard_layout(result, docs):
    rows = result(jobs.shard_layout)
    assert [row["text_crc32"] for row in rows] == [
        zlib.crc32(doc[1].encode()) for doc in docs
    ]
    sizes = [
        sum(row["size"] for row in shard) for shard in group_by_shard(rows).values()
    ]
    assert sizes == pytest.approx(
        [sum(sizes) / 40] * 40, abs=max(row["size"] for row in rows)
    )


@pytest.mark.parametrize(
    "job, label, fold",
    [(jobs.toxicity_scores, "toxic", (5, 0)), (jobs.quality_scores, "quality", (3, 1))],
)
def test_classifier_scores(result, folder, job, label, fold):
    labels = dict(_read_rows(folder, "labels", "doc_id", label))
    held_out = [
        row for row in _get_held_out_rows(result(job), *fold) if row["doc_id"] in labels
    ]
    assert sum(
        row["predicted"] == labels[row["doc_id"]] for row in held_out
    ) > 0.95 * len(held_out)
    confusion_matrix = Counter(
        (labels[row["doc_id"]], row["predicted"]) for row in held_out
    )
    assert confusion_matrix[1, 1] >= 0.6 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )


def test_near_duplicate_classes(result, docs):
    assert [
        row["class_id"] for row in result(jobs.near_duplicate_classes)
    ] == reference_cluster_ids(docs)


def test_repetition_verdicts(result, docs):
    rows = result(jobs.repetition_verdicts)
    assert [[row[name] for name in BASE_COLUMNS] for row in rows] == [
        reference_base_metrics(doc[1]) for doc in docs
    ]


def test_token_alignment_report(result, docs):
    _, expected = reference_alignment([doc[1] for doc in docs])
    for doc, row in zip(docs, expected):
        notation = row.pop("notation")
        row.update(
            doc_id=doc[0],
            groups_sha256=notation and sha256(notation.encode()).hexdigest(),
        )
    assert result(jobs.token_alignment_report) == expected


def test_embedding_components(spark, folder):
    vectors = _read_rows(folder, "embeddings", "vec_id", "embedding", "label")
    actual = sorted(jobs.embedding_components(spark, str(folder)).collect())
    assert [row[1:] for row in actual] == reference_components(vectors)


def test_pipeline_mixes_and_shards_clean_documents(result, docs, folder):
    docs_with_letters = [doc for doc in docs if any(map(str.isalpha, doc[1]))]
    deduped_docs = [
        doc
        for doc, cluster_id in zip(
            docs_with_letters, reference_cluster_ids(docs_with_letters)
        )
        if doc[0] == cluster_id
    ]
    contamination = reference_contamination(
        deduped_docs, _read_rows(folder, "benchmark", "item_id", "text")
    )
    clean_texts = {
        doc[0]: doc[1]
        for doc, (_, n_hit, _) in zip(deduped_docs, contamination)
        if not n_hit
    }

    rows = result(corpus_pipeline.run)
    assert all(clean_texts.get(row["doc_id"]) == row["text"] for row in rows)
    assert set(Counter(row["doc_id"] for row in rows).values()) == {1, 2}
    total_words = sum(len(split_words(row["text"])) for row in rows)
    assert total_words == pytest.approx(
        1.5 * sum(len(split_words(text)) for text in clean_texts.values()), rel=0.02
    )
    assert group_by_shard(rows).keys() == set(range(40))
