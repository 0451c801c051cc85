"""Tests for token alignment against a Python reference that encodes whole texts with the tokenizer libraries."""

import os
import random
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    collect_in_input_order,
    generate_text,
)
from wattloom.llm.bitmaps import Bitmaps
from wattloom.llm.jobs import ALIGNED_TOKENIZERS
from wattloom.llm.token_alignment import align_tokens, index_links
from wattloom.llm.tokenization import SplitTexts, load_tokenizer

REPORT_COLUMNS = ["n_links", "n_best", "count_sum", "notation"]


@cache
def _load_tokenizers():
    return [
        load_tokenizer(Path(os.environ["TOKENIZER_DIR"], name))
        for name in ALIGNED_TOKENIZERS
    ]


@cache
def _load_reference_tokenizers():
    hf_tokenizer = tokenizers.Tokenizer.from_buffer(_load_tokenizers()[0].model)
    hf_tokenizer.encode_special_tokens = True
    sp_tokenizer = sentencepiece.SentencePieceProcessor(
        model_proto=_load_tokenizers()[1].model
    )
    return (
        hf_tokenizer,
        sp_tokenizer,
        [tokenizer.vocabulary() for tokenizer in _load_tokenizers()],
    )


def _reference_tokens(text):
    """Return a list of (token ID, start byte, end byte) tuples for each tokenizer."""
    hf_tokenizer, sp_tokenizer, vocabularies = _load_reference_tokenizers()
    tokenizations = []
    for ids, vocabulary in zip(
        (
            hf_tokenizer.encode(f" {text}", add_special_tokens=False).ids,
            sp_tokenizer.encode(text),
        ),
        vocabularies,
    ):
        if b"".join(vocabulary[token] for token in ids) != f" {text}".encode():
            return [], []
        spans = pairwise(
            accumulate((len(vocabulary[token]) for token in ids), initial=0)
        )
        tokenizations.append([(token, *span) for token, span in zip(ids, spans)])
    return tokenizations


def _reference_groups(text):
    a, b = _reference_tokens(text or "")
    shared_boundaries = {end for *_, end in a} & {end for *_, end in b}
    group_offsets = (
        [0, *(i + 1 for i, (*_, end) in enumerate(tokens) if end in shared_boundaries)]
        for tokens in (a, b)
    )
    return list(
        zip(
            *(
                [tokens[start:end] for start, end in pairwise(offsets)]
                for tokens, offsets in zip((a, b), group_offsets)
            )
        )
    )


def reference_alignment(texts):
    """Return the link counts by token pair and the alignment metrics for each text."""
    groups = list(map(_reference_groups, texts))
    links = [
        Counter(
            (x[0], y[0])
            for a, b in doc_groups
            for x in a
            for y in b
            if x[1] < y[2] and y[1] < x[2]
        )
        for doc_groups in groups
    ]
    doc_counts = Counter(pair for doc_links in links for pair in doc_links)
    max_doc_counts = defaultdict(int)
    for (a_id, _), count in doc_counts.items():
        max_doc_counts[a_id] = max(max_doc_counts[a_id], count)
    metrics = [
        {
            "n_a": sum(len(a) for a, _ in doc_groups),
            "n_b": sum(len(b) for _, b in doc_groups),
            "n_groups": len(doc_groups),
            "n_links": doc_links.total(),
            "n_best": sum(
                n_links
                for pair, n_links in doc_links.items()
                if doc_counts[pair] == max_doc_counts[pair[0]]
            ),
            "count_sum": sum(
                n_links * doc_counts[pair] for pair, n_links in doc_links.items()
            ),
            "notation": ";".join(
                "|".join(
                    ",".join(str(token[0]) for token in tokens) for tokens in group
                )
                for group in doc_groups
            ),
        }
        for doc_groups, doc_links in zip(groups, links)
    ]
    return links, metrics


def test_per_word_encoding_matches_whole_text_encoding():
    rng = random.Random(5)
    fragments = [
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\r\n",
        "\xa0",
        "　",
        "\x1c",
        "\x85",
        "'s",
        "'",
        "a",
        "the",
        "12",
        ".",
        "é",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 9))) for _ in range(5000)]
    for tokenizer in _load_tokenizers():
        assert tokenizer.keeps_words_apart
        assert tokenizer.encode_all(SplitTexts.of(pa.array(texts))).to_pylist() == list(
            map(tokenizer.encode, texts)
        )


def test_rejects_unsupported_tokenizer_format(tmp_path):
    with pytest.raises(ValueError, match="json or .model"):
        load_tokenizer(tmp_path / "ranks.txt")


def test_merged_bitmap_counts_match_reference():
    rng = np.random.default_rng(3)
    keys = rng.zipf(1.5, 40_000) % 50
    doc_ids = rng.zipf(1.3, 40_000) % 2**16
    low_mask, high_mask = doc_ids < 45, doc_ids >= 40
    merged = Bitmaps.union(
        [
            Bitmaps.of(keys[mask], doc_ids[mask])
            for mask in (high_mask, low_mask, doc_ids < 0)
        ]
    )
    assert merged.keys.tolist() == sorted(set(keys))
    assert merged.document_counts().tolist() == [
        len(set(doc_ids[keys == key])) for key in merged.keys
    ]
    assert merged.occurrence_counts().tolist() == [
        (keys == key).sum() for key in merged.keys
    ]
    assert (
        merged.document_sums(merged.keys[None], 2**16)
        == np.bincount(doc_ids, keys, 2**16)
    ).all()


@pytest.mark.scenario
def test_scores_and_postings_match_reference_on_edge_cases(spark):
    edge_cases = [
        "<|endoftext|> <s> </s> <unk> <0x0A>",
        "a▁b",
        " lead",
        "trail ",
        " ",
        "日本語のテキスト 🙂🙂",
        "the " * 300,
    ]
    texts = [
        *edge_cases,
        *(
            generate_text(seed, 30, lang)
            for seed in range(40)
            for lang in ("north", "east")
        ),
        generate_text(1, 60_000),
    ]
    # The empty rows push the input past one batch, so bitmaps from multiple chunks are merged in one segment.
    rows = [*EDGE_CASE_ROWS, *[(0, "")] * 9950, *enumerate(texts)]
    docs = (
        documents(spark, rows)
        .coalesce(1)
        .selectExpr("*", "'mine' AS n_links", "1 AS a_ids", "2 AS segment")
    )
    links, expected = reference_alignment([text for _, text in rows])
    aligned = collect_in_input_order(align_tokens(docs, *_load_tokenizers()))
    assert [(row["notation"], row["segment"]) for row in aligned] == [
        (row["notation"], 2) for row in expected
    ]
    assert {row["text"] for row in aligned if not row["a_ids"]} == {None, "", "a▁b"}
    expected_scores = Counter(
        (doc_id, *map(row.get, REPORT_COLUMNS))
        for (doc_id, _), row in zip(rows, expected)
    )
    for segment_bytes in (2**24, 1):
        index = index_links(docs, *_load_tokenizers(), ["notation"], segment_bytes)
        assert (
            Counter(
                map(tuple, index.scores().select("doc_id", *REPORT_COLUMNS).collect())
            )
            == expected_scores
        )

    pairs = {(row.a_id, row.b_id): row for row in index.pairs.collect()}
    assert {pair: row.n_links for pair, row in pairs.items()} == sum(links, Counter())
    top_pair = max(pairs, key=lambda pair: pairs[pair].n_docs)
    expected_postings = [
        (doc_id, doc_links[top_pair])
        for (doc_id, _), doc_links in zip(rows, links)
        if top_pair in doc_links
    ]
    assert Counter(map(tuple, index.documents_with(*top_pair).collect())) == Counter(
        expected_postings
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["empty", "no_tokens"])
@pytest.mark.scenario
def test_input_without_tokens_produces_empty_index(spark, rows):
    index = index_links(documents(spark, rows).coalesce(1), *_load_tokenizers())
    assert index.pairs.isEmpty()
    assert [row.count_sum for row in index.scores().collect()] == [0] * len(rows)
