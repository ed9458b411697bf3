"""Detect benchmark items in documents, even when their numbers, names and units were changed.

Both sides are converted to templates (`templates.py`): case and punctuation are removed from
tokens, and numbers, names and units become typed slots. Sliding windows over the templates are
joined by hash. Matches at the same offset between a document and an item form an alignment, which
is accepted if its slot substitutions are consistent, as in a rewritten question: a value always has
the same replacement, and distinct names stay distinct. Verbatim window matches always count.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    arrays_overlap,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    explode,
    expr,
    initcap,
    inline,
    isnotnull,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from ebbwatch.errors import SettingsError
from ebbwatch.llm.frames import DOCUMENT_KEY, document_key, text_or_empty, row_struct
from ebbwatch.llm.templates import NAME, UNIT, Lexicon, literal_code
from ebbwatch.operators.joins import (
    can_broadcast,
    heavy_key_count,
    null_safe_join,
    broadcast_if_small,
)
from ebbwatch.runtime import materialize_as_parquet

_ITEM_KEY = ("item_id", "item_hash")
_VARIANT_KEY = (*_ITEM_KEY, "reading", "item_tokens")
_BLOOM_FILTER_WORDS = 2**21


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for deciding whether a document contains a benchmark item.

    Attributes:
        window: Window size in tokens. A shorter item forms a single window.
        min_item_tokens: Shorter items, including null and empty ones, are skipped as too generic.
        min_unchanged: Minimum number of tokens in a window that must be identical on both sides.
        min_consistency: Minimum fraction of an alignment's slots with consistent substitutions.
        min_tokens, min_share: Matches must cover this many of the item's tokens, or this fraction.
    """

    window: int = 8
    min_item_tokens: int = 5
    min_unchanged: int = 3
    min_consistency: float = 0.8
    min_tokens: int = 13
    min_share: float = 0.6
    lexicon: Lexicon = Lexicon()

    def __post_init__(self) -> None:
        if not 1 <= self.min_unchanged <= self.min_item_tokens <= self.window:
            raise SettingsError(
                "Expected 1 <= min_unchanged <= min_item_tokens <= window"
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return one row per document and `benchmark` item (item_id, text) found in it.

    The columns are `doc_id`, `text_hash`, `item_id`, `item_tokens`, `matched_tokens`, and
    `changed_tokens`, the number of substituted slots. Duplicate rows on either side count once.
    """
    item_windows = materialize_as_parquet(_item_windows(benchmark, rule))
    widths = sorted(
        row[0] for row in item_windows.select(size("item_values")).distinct().collect()
    )
    tokens = rule.lexicon.tokens(rule.lexicon.tidy(text_or_empty())).alias("tokens")
    templates = rule.lexicon.templates(docs.select(*document_key(), tokens))
    doc_windows = _explode_windows(templates, widths or [rule.window]).select(
        *DOCUMENT_KEY,
        "start",
        _window_hash("codes").alias("window"),
        _slice_window("values"),
    )
    if can_broadcast(item_windows):
        matches = doc_windows.join(broadcast(item_windows), "window")
    else:
        matches = _salted_join(
            materialize_as_parquet(_apply_bloom_filter(doc_windows, item_windows)),
            item_windows,
        )

    # Avoiding a lambda keeps the join in whole-stage codegen, which slices only matching windows.
    equality_exprs = (
        f"IF(get(values, {i}) = get(item_values, {i}), 1, 0)"
        for i in range(rule.window)
    )
    min_unchanged = least(lit(rule.min_unchanged), "item_tokens")
    coverage = (
        _align_tokens(
            matches.filter(expr(" + ".join(equality_exprs)) >= min_unchanged), rule
        )
        .groupBy(*DOCUMENT_KEY, *_VARIANT_KEY)
        .agg(
            size(collect_set("place")).alias("matched_tokens"),
            size(collect_set(expr("IF(found = original, place, NULL)"))).alias(
                "unchanged"
            ),
        )
    )
    min_matched = least(lit(rule.min_tokens), rule.min_share * col("item_tokens"))
    n_changed = expr("matched_tokens - unchanged")
    counts = struct("item_tokens", "matched_tokens", n_changed.alias("changed_tokens"))
    match_score = struct(expr("matched_tokens / item_tokens"), -n_changed, "reading")
    return (
        coverage.filter(col("matched_tokens") >= min_matched)
        .groupBy(*DOCUMENT_KEY, *_ITEM_KEY)
        .agg(max_by(counts, match_score).alias("best"))
        .select(*DOCUMENT_KEY, "item_id", "best.*")
    )


def mark_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `item_ids` and the total token counts for each input row.

    Null and empty texts are clean, as is every document if the benchmark is empty. Rows with null
    or duplicate ids are evaluated on their own text. Other columns are ignored, and empty input
    returns no rows.
    """
    count_cols = ("matched_tokens", "changed_tokens")
    matches_by_doc = find_contamination(docs, benchmark, rule).groupBy(*DOCUMENT_KEY)
    doc_totals = matches_by_doc.agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        *(F.sum(name).alias(name) for name in count_cols),
    )
    return null_safe_join(
        docs.select(*document_key()),
        broadcast_if_small(materialize_as_parquet(doc_totals)),
        DOCUMENT_KEY,
        "left",
    ).select(
        "doc_id",
        isnotnull("item_ids").alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        *(zeroifnull(name).alias(name) for name in count_cols),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return the rows that `mark_contaminated` considers clean, preserving all columns."""
    contaminated_keys = materialize_as_parquet(
        find_contamination(docs, benchmark, rule).select(*DOCUMENT_KEY).distinct()
    )
    keyed_docs = docs.select(*document_key(), row_struct())
    return null_safe_join(
        keyed_docs, broadcast_if_small(contaminated_keys), DOCUMENT_KEY, "anti"
    ).select("row.*")


def _explode_windows(templates: DataFrame, widths: Sequence[Column | int]) -> DataFrame:
    """Return a row with `width` and `start` for every sliding window that fits within its text."""
    last_start = size("values") - col("width")
    return templates.withColumn("width", explode(array(*map(lit, widths)))).withColumn(
        "start", explode(when(last_start >= 0, sequence(lit(0), last_start)))
    )


def _slice_window(column: str) -> Column:
    return F.slice(column, col("start") + 1, col("width")).alias(column)


def _window_hash(codes_col: str) -> Column:
    """Hash a window's template codes, or its values if it contains only slots.

    The codes of a slot-only window would match any list of numbers.
    """
    has_literal = array_min(_slice_window(codes_col)) < 0
    return when(has_literal, xxhash64(_slice_window(codes_col))).otherwise(
        xxhash64(_slice_window("values"))
    )


def _tokenize_item_variants(benchmark: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Return each item's `tokens` variants, since a document's capitalization affects tokenization.

    `reading` 0 splits names into words, 1 keeps names whole, and 2 converts the item to title case.
    """
    text = rule.lexicon.tidy(text_or_empty())
    tokenize = rule.lexicon.tokens
    variants = array(
        tokenize(text, whole_names=False), tokenize(text), tokenize(initcap(text))
    )
    return (
        benchmark.select("item_id", "text")
        .distinct()
        .select(
            "item_id", xxhash64("text").alias("item_hash"), variants.alias("readings")
        )
        .select("*", posexplode("readings").alias("reading", "tokens"))
        .filter(f"size(readings[0]) >= {rule.min_item_tokens}")
        .filter("reading = 0 OR size(tokens) < size(readings[0])")
        .selectExpr(*_ITEM_KEY, "reading", "reading = 2 AS is_headline", "tokens")
    )


def _item_windows(benchmark: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Return the items' windows, hashed to match original-case, single-case and title-case text."""

    def name_to_literal(code: Column, value: Column) -> Column:
        return when(code == NAME, literal_code(value)).otherwise(code)

    items = (
        rule.lexicon.templates(_tokenize_item_variants(benchmark, rule))
        .withColumn("item_tokens", size("values"))
        .withColumn("caseless", zip_with("codes", "values", name_to_literal))
    )
    verbatim_hash = xxhash64(_slice_window("values"))
    hashes = when(col("is_headline"), array(verbatim_hash)).otherwise(
        array(_window_hash("codes"), _window_hash("caseless"), verbatim_hash)
    )
    return _explode_windows(items, [least("item_tokens", lit(rule.window))]).select(
        *_VARIANT_KEY,
        col("start").alias("item_start"),
        _slice_window("codes").alias("item_codes"),
        _slice_window("values").alias("item_values"),
        explode(array_distinct(hashes)).alias("window"),
    )


def _apply_bloom_filter(doc_windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Drop most non-matching windows before the shuffle, using a fixed-size Bloom filter."""
    word_index = pmod("window", lit(_BLOOM_FILTER_WORDS)).alias("word")
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(window >> {shift} & 63))" for shift in (32, 40, 48)
        )
    )
    bloom_filter = materialize_as_parquet(
        item_windows.groupBy(word_index).agg(bit_or(bitmask).alias("bits"))
    )
    probed = doc_windows.select("*", word_index).join(broadcast(bloom_filter), "word")
    return probed.filter(col("bits").bitwiseAND(bitmask) == bitmask).drop(
        "word", "bits"
    )


def _salted_join(doc_windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Join on `window`, salting skewed keys to spread them across several tasks."""
    rows_per_salt = max(
        doc_windows.count() / heavy_key_count(doc_windows.sparkSession), 1
    )
    salt_counts = doc_windows.groupBy("window").agg(
        ceil(count("*") / rows_per_salt).alias("lanes")
    )
    # Safe to broadcast: at most `heavy_key_count` keys can exceed `rows_per_salt`.
    skewed_keys = broadcast(materialize_as_parquet(salt_counts.filter("lanes > 1")))
    n_salts = coalesce("lanes", lit(1))
    doc_salt = pmod(xxhash64(*DOCUMENT_KEY), n_salts)
    all_salts = explode(sequence(lit(0), n_salts - 1))
    salted, replicated = (
        df.join(skewed_keys, "window", "left").withColumn("salt", salt).drop("lanes")
        for df, salt in ((doc_windows, doc_salt), (item_windows, all_salts))
    )
    return salted.join(replicated, ["window", "salt"])


def _align_tokens(matches: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Return accepted token matches with their item position (`place`), `original` and `found`."""

    def build_token_struct(doc_value: Column, index: Column) -> Column:
        return struct(
            (col("item_start") + index).alias("place"),
            col("item_codes")[index].alias("code"),
            col("item_values")[index].alias("original"),
            doc_value.alias("found"),
        )

    alignments = (
        matches.withColumn("is_verbatim", col("values") == col("item_values"))
        .withColumn("token", explode(transform("values", build_token_struct)))
        .groupBy(*DOCUMENT_KEY, *_VARIANT_KEY, col("start") - col("item_start"))
        .agg(
            collect_set("token").alias("tokens"),
            collect_set(expr("IF(token.code > 0, token, NULL)")).alias("slots"),
            collect_set(expr("IF(is_verbatim, token, NULL)")).alias("verbatim"),
        )
    )

    consistent_slots = F.filter(
        "slots", lambda a: ~exists("slots", lambda b: _slots_conflict(a, b))
    )
    is_consistent = size(consistent_slots) >= rule.min_consistency * size("slots")
    accepted_tokens = when(is_consistent, col("tokens")).otherwise(col("verbatim"))
    return alignments.select(*DOCUMENT_KEY, *_VARIANT_KEY, inline(accepted_tokens))


def _slots_conflict(a: Column, b: Column) -> Column:
    """Check whether two slots map one value to different values, or two values to the same name."""

    def singularize(unit: Column) -> Column:
        return regexp_replace(unit, "(?<=..)e?s?$", "")

    # A name may appear in full once and only in part later.
    is_equivalent = (
        when(a.found == b.found, True)
        .when(a.code == NAME, arrays_overlap(split(a.found, " "), split(b.found, " ")))
        .otherwise((a.code == UNIT) & (singularize(a.found) == singularize(b.found)))
    )
    is_name_collision = (a.code == NAME) & (a.found == b.found)
    return when(a.original == b.original, ~is_equivalent).otherwise(is_name_collision)
