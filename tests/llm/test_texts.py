"""Check byte-level tokenization, line splitting and hashing against plain string operations."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from siftwell.llm.tasks import rebatch_by_bytes, slice_by_bytes
from siftwell.llm.texts import Texts
from tests.llm.corpus import words

TEXTS = st.lists(
    st.none() | st.text("ab \n\t\x00é😀", max_size=40), min_size=1, max_size=8
)


def decode_spans(texts, spans):
    return [
        texts.data[start:end].tobytes().decode()
        for start, end in zip(spans.starts, spans.ends)
    ]


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_and_line_spans_match_string_splitting(strings):
    texts = Texts.of(pa.array(["before", *strings], pa.string())[1:])
    assert decode_spans(texts, texts.words()) == [
        word for text in strings for word in words(text)
    ]
    assert texts.words().counts.tolist() == [len(words(text)) for text in strings]
    assert decode_spans(texts, texts.lines()) == [
        line for text in strings for line in (text or "").split("\n")
    ]


@settings(deadline=None, database=None)
@given(TEXTS)
def test_hashes_are_equal_iff_bytes_are_equal(strings):
    texts = Texts.of(pa.array(strings * 2, pa.string()))
    lines = decode_spans(texts, texts.lines())
    hashes = texts.hashes(texts.lines()).tolist()
    assert len(set(lines)) == len(set(hashes)) == len(set(zip(lines, hashes)))


def test_normalization_lowercases_and_strips_punctuation_in_any_script():
    texts = Texts.folded(pa.array(["“Über-Maß”, 42 ДА!", None]))
    assert decode_spans(texts, texts.words()) == ["über", "maß", "42", "да"]


def test_slices_cover_all_rows_and_isolate_oversized_text():
    strings = pa.array(["a", "b", "x" * 10_000, None, ""])
    assert list(slice_by_bytes(strings, 4000)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]


def test_rebatching_does_not_depend_on_input_batch_boundaries():
    rows = pa.record_batch({"text": ["a", "b", "x" * 10_000, None, "", "c", "d"]})
    for batches in ([rows], [rows[start : start + 1] for start in range(len(rows))]):
        assert [len(batch) for batch in rebatch_by_bytes(batches, 4000)] == [2, 1, 3, 1]
