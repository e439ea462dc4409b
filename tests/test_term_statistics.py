"""Test incrementally maintained term statistics against a full recomputation."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

import pytest

from siftwell import Collection, Field, FieldType, Page, Query
from siftwell.operators.inverted import InvertedIndex
from tests import notes
from tests.brute_force import split
from tests.support import assert_same_rows, column, make_df

INDEX = replace(
    notes.INDEX.plus(Field("gone", FieldType.DELETE_FLAG)),
    soft_delete="gone",
    stop_words=["the"],
)
SCHEMA = f"{notes.SCHEMA}, gone long"

INITIAL_ROWS = [(*note, int(note[0] % 7 == 0)) for note in notes.NOTES] + [
    (900, "fleeting", None, 0)
]
# Swap title and body in 30 notes (flipping some soft-delete flags), delete the next 10 and the last, and insert 2.
REPLACED_ROWS = INITIAL_ROWS[:40] + INITIAL_ROWS[-1:]
UPSERTED_ROWS = [
    (row_id, body, title, int(row_id % 2 == 0))
    for row_id, title, body, _ in INITIAL_ROWS[:30]
]
UPSERTED_ROWS += [(901, "rare", "", 0), (902, None, None, 0)]
FINAL_ROWS = UPSERTED_ROWS + INITIAL_ROWS[40:-1]


@pytest.fixture(scope="module")
def inverted(spark, tmp_path_factory):
    inverted_index = InvertedIndex(
        spark, str(tmp_path_factory.mktemp("counted")), INDEX
    ).build(make_df(spark, SCHEMA, INITIAL_ROWS))
    for _ in range(2):
        inverted_index.update(
            make_df(spark, SCHEMA, UPSERTED_ROWS),
            make_df(spark, SCHEMA, REPLACED_ROWS),
            "repeated",
        )
    return inverted_index


def compute_expected_statistics(rows):
    for column_index, field in enumerate(("title", "body"), 1):
        docs = [
            [token for token in split(row[column_index]) if token != "the"]
            for row in rows
        ]
        doc_freq, term_freq = (
            Counter(token for doc in docs for token in container(doc))
            for container in (set, list)
        )
        field_stats = (
            len(doc_freq),
            len(rows),
            term_freq.total() / len(rows),
            doc_freq.total(),
        )
        yield from (
            (field, term, doc_freq[term], term_freq[term], *field_stats)
            for term in doc_freq
        )


def test_statistics_match_recomputation_after_upserts_and_deletes(inverted):
    assert_same_rows(
        inverted.statistics.report(),
        compute_expected_statistics([row for row in FINAL_ROWS if not row[3]]),
    )
    assert_same_rows(
        inverted.statistics.report(with_deleted=True),
        compute_expected_statistics(FINAL_ROWS),
    )


@pytest.mark.parametrize(
    "query", [Query().matching("b c"), Query().where_raw("rar* | ab").with_deleted()]
)
def test_scores_match_full_scan(spark, inverted, query):
    query = query.explain_scores().returning("gone")
    expected_df = Collection(INDEX, make_df(spark, SCHEMA, FINAL_ROWS)).search(
        query, Page(1, 40)
    )
    assert_same_rows(inverted.search(query, Page(1, 40)), expected_df)


def test_scored_search_joins_only_matching_documents(inverted):
    assert column(
        inverted.collection(Query().matching("rare").with_scores()).rows, "id"
    ) == [901]
