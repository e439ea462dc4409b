"""Tests for replacing spelling variants in text. All misspellings are synthetic."""

from siftwell.llm.spelling import VariantGrouper
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support import assert_same_rows, make_df

ROOTS = [("gardning", "gardening"), ("gardening", "gardening"), ("fenêtrs", "fenêtres")]
# (input text, expected output) pairs.
TEXTS = [
    ("Gardning,\tGARDNING  (gardning)!", "Gardening,\tGARDENING  (gardening)!"),
    ("gardnings égardning GaRdening", "gardnings égardning GaRdening"),
    ("😀fenêtrs2Fenêtrs\n", "😀fenêtres2Fenêtres\n"),
    ("gardning " * 100_000, "gardening " * 100_000),
]


def test_respell_replaces_only_variants_and_preserves_case(spark, at_any_scale):
    def make_docs(texts):
        return documents(
            spark,
            [{"doc_id": n, "text": text} for text in texts for n in (None, 7, 7)]
            + make_edge_case_rows(),
        )

    input_df, expected_df = map(make_docs, zip(*TEXTS))
    respelled_df = VariantGrouper().respell(
        input_df, make_df(spark, "word string, root string", ROOTS)
    )
    assert respelled_df.dtypes == input_df.dtypes
    assert_same_rows(respelled_df, expected_df)


def test_respell_with_corpus_groups_handles_conflicting_column_names(spark):
    grouper = VariantGrouper()
    schema = "doc_id bigint, text string, row int, roots int, document int, word int"
    docs = make_df(
        spark,
        schema,
        [(1, "gardening " * 20, 1, 2, 3, 4), (2, "Gardning gardning", 1, 2, 3, 4)],
    )
    groups = grouper.groups(grouper.occurrences(docs))
    assert_same_rows(
        grouper.respell(docs, groups),
        docs.replace("Gardning gardning", "Gardening gardening"),
    )
    assert grouper.respell(docs.limit(0), groups).collect() == []
