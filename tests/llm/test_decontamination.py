"""Tests for benchmark decontamination. The questions are synthetic."""

from __future__ import annotations

from pyspark.sql.functions import lit

from ebbwatch.llm import plans
from ebbwatch.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    mark_contaminated,
)
from ebbwatch.llm.templates import Lexicon
from ebbwatch.runtime import create_local_df
from tests.compare import assert_rows_equal, query_duckdb
from tests.llm.corpus import (
    assert_retained_docs,
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    add_clashing_columns,
)

TEMPLATE = "{} has {} {} of rice and gives {} {} to {}. How much has {} left, and how much has {}?"
QUESTION = TEMPLATE.format("Tom", 12, "kg", 3.5, "kg", "Ann", "Tom", "Ann")
REWRITTEN = TEMPLATE.format(
    "Maria", "forty", "pounds", 7, "pounds", "Li", "Maria", "Li"
)
PASSAGE = "Die große Straße führt am alten Markt vorbei und endet erst hinter dem kleinen Fluss."
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (1, QUESTION),
    (2, PASSAGE),
    (3, "which planet lies closest to us"),
    (4, "too short"),
    (5, None),
    (6, ""),
    (7, "2 3 5 7 11 13 17 19 23"),
]
CONTAMINATION_CASES = {
    f"{make_random_text(1, 20_000)} {QUESTION}": [1],
    REWRITTEN: [1],
    f"{REWRITTEN} {QUESTION}\n{PASSAGE}": [1, 2],
    PASSAGE.upper(): [2],
    PASSAGE.title(): [2],
    PASSAGE.lower().replace(" ", " |\n "): [2],
    PASSAGE.rsplit(" ", 3)[0]: [2],
    "So, which planet lies closest to us?": [3],
    "2, 3, 5, 7, 11, 13, 17, 19, 23": [7],
    TEMPLATE.format("Maria", 4, "kg", 7, "miles", "Li", "Bob", "Eve"): [],
    TEMPLATE.format("Maria", 4, "kg", 7, "kg", "Maria", "Maria", "Maria"): [],
    "Tom has 12 kg of rice and gives it all away, too short a story": [],
    "1 2 3 4 5 6 7 8 9 10 11 12": [],
}


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return add_clashing_columns(
        create_local_df(spark, items, "item_id long, text string")
    )


def test_flags_contamination_without_false_positives(spark, either_join):
    docs_df = make_documents_df(
        spark, [*enumerate(CONTAMINATION_CASES), *make_edge_case_rows(100)]
    )
    expected = [
        *enumerate(CONTAMINATION_CASES.values()),
        *((doc_id, []) for doc_id, _ in make_edge_case_rows(100)),
    ]
    marked_df = mark_contaminated(docs_df, make_benchmark_df(spark)).select(
        "doc_id", "item_ids", "contaminated"
    )
    assert_rows_equal(
        marked_df, [(doc_id, item_ids, bool(item_ids)) for doc_id, item_ids in expected]
    )


def test_counts_changed_template_slots(spark):
    matches_df = find_contamination(
        make_documents_df(spark, [(0, QUESTION), (1, REWRITTEN)]),
        make_benchmark_df(spark),
    )
    assert_rows_equal(
        matches_df.drop("text_hash"), [(0, 1, 22, 22, 0), (1, 1, 22, 22, 8)]
    )


def test_matches_slot_values_with_different_word_counts(spark):
    template = "{} pays {} to {} and gets {} from {}, so {} owes {} how much?"
    short_text = template.format("Tom", "$12", "Ann", "$3", "Li", "Tom", "Li")
    long_text = template.format(
        "Mary Jane Hill",
        "twenty-five euros",
        "Jean-Luc",
        "1/2 euro",
        "Bo\nWu",
        "Mary",
        "Bo Wu",
    )
    inconsistent_text = template.format(
        "Mary Hill", "$2 million", "Al Fox", "$4", "Bo Wu", "Eve Ray", "Al Fox"
    )
    docs_df = make_documents_df(
        spark,
        [(0, short_text), (1, f"Problem One\n{long_text}"), (2, inconsistent_text)],
    )
    matches_df = find_contamination(
        docs_df, make_benchmark_df(spark, [(1, short_text)])
    ).drop("text_hash")
    assert_rows_equal(matches_df, [(0, 1, 18, 18, 0), (1, 1, 18, 18, 9)])
    full_name_text = long_text.replace("Mary owes", "Mary Jane Hill owes")
    assert_rows_equal(
        find_contamination(
            docs_df, make_benchmark_df(spark, [(1, full_name_text)])
        ).select("doc_id"),
        [(0,), (1,)],
    )


def test_matches_items_with_multiword_names_regardless_of_case_and_formatting(spark):
    items = [
        (0, "Where is New York City located?"),
        (
            1,
            "Ann Lee, Bob Fox and Eve Ray met in San Remo, then in Las Vegas, and why?",
        ),
    ]
    transforms = (
        str,
        str.upper,
        str.lower,
        str.title,
        lambda text: text.replace(" ", " | "),
    )
    headings = ("Quiz", "The Big Quiz")
    variants = [
        (item_id, transform(text))
        for item_id, text in items
        for transform in transforms
    ]
    variants += [
        (item_id, f"{heading}\n{text}")
        for item_id, text in items
        for heading in headings
    ]
    docs_df = make_documents_df(spark, enumerate(text for _, text in variants))
    matches_df = find_contamination(docs_df, make_benchmark_df(spark, items)).select(
        "doc_id", "item_id"
    )
    assert_rows_equal(matches_df, list(enumerate(item_id for item_id, _ in variants)))


def test_tokenization_depends_on_lexicon(spark):
    text = lit("one two, Two Hundred six or $3 million at 10:30 in Den  Haag")
    lexicons = (Lexicon(), Lexicon((), (), ()))
    default_tokens, empty_lexicon_tokens = (
        spark.range(1).select(*(x.tokens(x.tidy(text)) for x in lexicons)).first()
    )
    assert (
        "|".join(default_tokens)
        == "one|two|Two Hundred six|or|3 million|$|at|10:30|in|Den Haag"
    )
    assert (
        "|".join(empty_lexicon_tokens)
        == "one|two|Two Hundred|six|or|3|$|million|at|10:30|in|Den Haag"
    )


def test_drops_only_contaminated_rows_when_doc_ids_are_duplicated(spark):
    docs_df = make_documents_df(
        spark, [(None, REWRITTEN), (0, PASSAGE), (0, PASSAGE), *make_edge_case_rows(0)]
    )
    assert_retained_docs(
        drop_contaminated(docs_df, make_benchmark_df(spark)),
        docs_df,
        make_edge_case_rows(0),
    )


def test_empty_tables(spark):
    assert mark_contaminated(
        make_documents_df(spark, []), make_benchmark_df(spark)
    ).isEmpty()
    assert (
        drop_contaminated(
            make_documents_df(spark, [(0, QUESTION)]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )


def test_plan_flags_exactly_the_documents_that_contain_an_item(spark, medium_tables):
    sql = "FROM documents d JOIN benchmark b ON contains(lower(d.text), lower(b.text))"
    flagged_pdf = (
        plans.benchmark_contamination(spark, medium_tables)
        .where("contaminated")
        .toPandas()
    )
    assert (
        set(flagged_pdf.doc_id) == set(query_duckdb(medium_tables, sql).doc_id) != set()
    )
