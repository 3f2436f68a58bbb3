"""Searching the word index: words and phrases against a plain scan, and how much of the index a search reads."""

from __future__ import annotations

import pytest
import regex

from keyflow.plans import keywords, search_index

DOCS = [
    (1, "The cat sat. The CAT ran, the cat-flap shut"),
    (2, "cat the cat"),
    (3, None),
    (4, " ... "),
    (5, "Żółw i kot; żółw I kot"),
    (6, "the cat " * 3000),
    (7, "the the the cat"),
]


def places(text, words):
    found = [t.lower() for t in regex.findall(r"[\p{L}\p{Nd}]+", text or "")]
    return [i for i in range(len(found)) if found[i:i + len(words)] == words]


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("index") / "words")
    search_index.write_index(spark.createDataFrame(DOCS, "doc_id long, text string"), path)
    return spark.read.parquet(path)


@pytest.mark.parametrize("phrase", ["cat", "THE", "the cat", "the the", "the the cat", "żółw i", "cat sat the", "dog", "cat dog"])
def test_search_finds_all_places(index, phrase):
    words = phrase.lower().split()
    expected = {doc: places(text, words) for doc, text in DOCS if places(text, words)}
    assert {r.doc_id: r.positions for r in search_index.find_phrase(index, phrase.split()).collect()} == expected
    if len(words) == 1:
        assert {r.doc_id: r.positions for r in search_index.find_word(index, phrase).collect()} == expected


def test_an_empty_phrase_is_refused(index):
    with pytest.raises(ValueError):
        search_index.find_phrase(index, [])


def test_a_search_reads_one_folder_and_filters_row_groups(index):
    plan = search_index.find_word(index, "cat")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(part" in plan and "EqualTo(token,cat)" in plan


@pytest.mark.parametrize("count_words", [search_index.word_positions, keywords.words_per_document])
def test_texts_are_shuffled_and_not_their_words(spark, count_words):
    plan = count_words(spark.createDataFrame(DOCS, "doc_id long, text string"))._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange " in line]
    assert len(shuffles) == 1 and regex.search(r"hashpartitioning\(doc_id#\d+L, \d+\)", shuffles[0])
