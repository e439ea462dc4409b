"""Stage-by-stage tests for the corpus pipeline, using injected duplicates, contamination and edge cases."""

from collections import Counter

import corpus_pipeline
from siftwell.llm.jobs import N_SHARDS, SCHEMAS
from siftwell.sources.scratch import materialize
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    make_edge_case_rows,
    generate_text,
    words,
)
from tests.support import make_df

PASSAGE = generate_text(7000, 40)
CLEAN_ROWS = [
    {
        "doc_id": 20 * lang_index + n,
        "text": generate_text(n, 120, lang),
        "lang": lang,
        "source": lang,
    }
    for lang_index, lang in enumerate(SYLLABLES)
    for n in range(20)
]
DIRTY_ROWS = [
    {**CLEAN_ROWS[0], "doc_id": 100},
    {**CLEAN_ROWS[1], "doc_id": 101, "text": CLEAN_ROWS[1]["text"] + " kalo"},
    {**CLEAN_ROWS[2], "doc_id": 102, "text": f"{generate_text(7001, 200)} {PASSAGE}"},
]


def write_benchmark(spark, data_dir):
    make_df(spark, SCHEMAS["benchmark"], [(1, PASSAGE)]).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    write_benchmark(spark, tmp_path)
    docs = documents(spark, CLEAN_ROWS + DIRTY_ROWS + make_edge_case_rows())
    columns, results = docs.columns, [docs.collect()]
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, str(tmp_path)))
        results.append(docs.collect())

    ids = [Counter(row.doc_id for row in rows) for rows in results]
    # Four edge-case texts are not in any known language, so the language filter may keep or drop them.
    assert set(ids[0] - ids[1]) - {1004, 1005, 1006, 1007} == {
        1000,
        1001,
        1002,
        1003,
        None,
    }
    assert ids[1] - ids[2] == Counter([100, 101, 2000])
    assert ids[2] - ids[3] == Counter([102])

    words_before, words_after = (
        sum(len(words(row.text)) for row in rows) for rows in results[3:5]
    )
    assert (
        abs(words_before - words_after) <= 3
        and set(ids[4]) <= set(ids[3])
        and ids[4][0] == 3
    )
    assert all(row.n_chars == len(row.text) for row in results[4])

    assert ids[5] == ids[4]
    assert sorted(row.slot * N_SHARDS + row.shard for row in results[5]) == list(
        range(len(results[5]))
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    write_benchmark(spark, tmp_path)
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []
