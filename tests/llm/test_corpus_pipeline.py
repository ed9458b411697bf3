"""Stage-by-stage tests of the corpus pipeline, using injected synthetic cases."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from ebbwatch.llm.plans import read_corpus_table
from ebbwatch.runtime import create_local_df, materialize_as_parquet
from tests.llm.corpus import make_edge_case_rows, make_random_text, add_clashing_columns


def test_each_stage_drops_expected_rows_and_retains_clean_rows(spark, medium_tables):
    benchmark_text = read_corpus_table(spark, medium_tables, "benchmark").first().text
    clean_rows = [
        *((n, make_random_text(n, 200)) for n in range(300)),
        *make_edge_case_rows(1000),
    ]
    expected_drops = {
        "toxicity": [
            (
                400,
                make_random_text(400, 100)
                + " stupid idiot, pathetic loser and worthless clown",
            )
        ],
        "near_duplicates": [
            (401, make_random_text(1, 200)),
            (402, make_random_text(2, 200) + " and more"),
        ],
        "decontamination": [(403, f"{make_random_text(403, 100)} {benchmark_text}")],
    }
    rows = [*clean_rows, *(row for cases in expected_drops.values() for row in cases)]
    sources = [None, "small", *["large"] * 8]
    rows_with_metadata = [
        (*row, sources[n % 10], "en" if n % 7 else None) for n, row in enumerate(rows)
    ]
    schema = "doc_id long, text string, source string, lang string"
    docs_df = add_clashing_columns(create_local_df(spark, rows_with_metadata, schema))
    expected_drops["near_duplicates"].append((1005, "twice over"))

    input_dtypes = docs_df.dtypes
    retained_rows = Counter(rows)
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize_as_parquet(stage(spark, docs_df, medium_tables))
        previous_rows = retained_rows
        retained_rows = Counter((row.doc_id, row.text) for row in docs_df.collect())
        assert (
            docs_df.drop("shard", "slot").dtypes == input_dtypes
            and retained_rows <= previous_rows
        )
        if name == "mixing":
            assert 0.3 < retained_rows.total() / previous_rows.total() < 0.7
        else:
            assert previous_rows - retained_rows == Counter(
                expected_drops.get(name, [])
            )
    assert docs_df.select("shard", "slot").distinct().count() == retained_rows.total()


def test_empty_corpus(spark, small_tables, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_corpus_table(spark, small_tables, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
