"""Quality filters with adaptive thresholds per language and source. Uses no Python UDFs.

Typical values vary by group: German words are long, and a programming forum is full of symbols. So
each rule sketches the distribution of a ratio per language and source, and sets outlier thresholds
(*fences*) far beyond that group's tail quantiles. Unlike a fixed percentile cutoff, they reject
nothing from a clean group.

Many signals are zero for most texts, so both quantiles coincide. The spread then falls back to the
contribution of one occurrence in the group's longer texts, estimated from a sketch of text lengths.
No rule has a hard-coded cutoff. A text violates a rule only if its count is beyond the fence by a
statistically significant margin, so one duplicate line in three passes but twelve in thirty-five
do not.

The sketch counts values in buckets of equal relative width (DDSketch: Masson, Rim and Lee, 2019).
Its size does not depend on the number of documents, and sketches merge exactly by adding counts,
so thresholds are independent of partitioning, retries and merge order.
"""

from collections.abc import Sequence
from math import log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    ceil,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    get,
    greatest,
    inline,
    lag,
    least,
    length,
    lit,
    ln,
    map_from_entries,
    monotonically_increasing_id,
    nullifzero,
    octet_length,
    posexplode,
    regexp_replace,
    row_number,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from aislewise.llm.key_filter import may_match
from aislewise.llm.tables import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    pack_rows,
    stage_low_footprint,
    unpack_rows,
)
from aislewise.llm.text import (
    WORD,
    indices,
    let,
    split_line_chunks,
    or_empty,
    shingle,
    split_word_chunks,
    words,
)
from aislewise.operators.dedupe import sum_per_key
from aislewise.operators.joins import join_on_key
from aislewise.operators.skew import salted_join, get_shuffle_partitions
from aislewise.sources.scratch import tidying

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = "#*$%&|<>"
# Holding a text's tokens and shingles in one row takes about 30 times the size of the text.
MAX_SINGLE_ROW_BYTES = 2**22

SKETCH_ERROR = 0.005
_BUCKET_RATIO = (1 + SKETCH_ERROR) / (1 - SKETCH_ERROR)
# How many standard errors a count must lie beyond its fence to violate a rule.
STANDARD_ERRORS = 4.0
# Pseudo-rule name under which word counts are sketched alongside the real rules.
LENGTH_RULE = "length"

_GROUP_KEY = ["lang", "source"]


class QualityRule(NamedTuple):
    """A ratio of two signals that flags high outliers, and also low ones if `both_sides` is set.

    `unit` is the amount a single occurrence adds to the numerator.
    """

    name: str
    numerator: str
    denominator: str
    unit: int = 1
    both_sides: bool = False

    def value(self) -> Column:
        return try_divide(self.numerator, self.denominator)

    def plausible(self, z_score: float) -> Column:
        """Return the confidence bound of the ratio at `z_score` standard errors.

        Uses the square-root transform, under which a count has a standard error of 0.5.
        """
        shifted_sqrt = sqrt(col(self.numerator) / self.unit) + z_score / 2
        return try_divide(
            self.unit * greatest(shifted_sqrt, lit(0.0)) ** 2, self.denominator
        )


RULES = (
    QualityRule("word_length", "word_chars", "n_words", both_sides=True),
    QualityRule("symbols", "n_symbols", "n_words"),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines"),
    QualityRule("repeated_words", "n_repeat_words", "n_words", unit=2 * REPEAT_WINDOW),
    QualityRule("capitals", "n_capitals", "word_chars"),
    QualityRule("stutter", "n_stutters", "n_words"),
)


class QualityPolicy(NamedTuple):
    """Settings for deriving outlier fences from sketches.

    The quantiles exclude a fraction `tail` at each end, so fences are robust to low-quality
    documents that make up less than that fraction of a group. Each fence lies `reach` times the
    interquantile range beyond its quantile. A group with fewer than `min_group` documents is
    smoothed toward its language's distribution, and a small language toward the corpus's.
    """

    rules: Sequence[QualityRule] = RULES
    tail: float = 0.15
    reach: float = 4.0
    min_group: int = 30


def evaluate_quality(
    docs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return each row's `quality_signals`, violated rule names (`broken`) and `kept` flag.

    A null language or source is treated as a regular group value. Duplicate rows are each counted
    and get the same result. Null and empty texts have no words and fail the base rules. Very long
    texts are split across tasks and measured exactly, without truncation.
    """
    return _apply_quality_rules(docs, policy).drop(*DOCUMENT_KEY_COLUMNS, "group")


def filter_by_quality(
    docs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return the input rows that pass `evaluate_quality`, unchanged."""
    key = [*DOCUMENT_KEY_COLUMNS, "group"]
    with tidying(docs.sparkSession) as keep:
        rejected = _apply_quality_rules(docs, policy).filter(~col("kept")).select(*key)
        rejected = keep(stage_low_footprint(rejected.distinct()))
    rows = pack_rows(docs).withColumn(
        "group", _group_join_key("row.lang", "row.source")
    )
    maybe_rejected = may_match(rejected.select("doc"))
    passed = rows.filter(maybe_rejected).join(rejected, key, "left_anti")
    return unpack_rows(passed).union(unpack_rows(rows.filter(~maybe_rejected)))


def quality_signals(
    docs: DataFrame, *extra_cols: Column, bytes_in_one_row: int = MAX_SINGLE_ROW_BYTES
) -> DataFrame:
    """Return `doc_id`, `lang`, `source`, the signal counts and `base_failed` for each document.

    A text fails the base rules if it has fewer than ten words, or if more than 20% of its words are
    in repeated five-word shingles. For texts larger than `bytes_in_one_row`, lines and shingles are
    exploded into separate rows so that Spark can spill them. Both paths give the same counts.
    """
    rows = docs.select(
        struct("doc_id", *_GROUP_KEY, *extra_cols), or_empty("text")
    ).toDF("row", "text")
    text = col("text")
    is_long = octet_length(text) > bytes_in_one_row
    counts = rows.filter(~is_long).select("row", inline(_single_row_counts(text)))
    with tidying(docs.sparkSession) as keep:
        long_docs = stage_low_footprint(
            rows.filter(is_long).withColumn("serial", monotonically_increasing_id())
        )
        if not long_docs.isEmpty():
            counts = counts.unionByName(
                keep(stage_low_footprint(_chunked_counts(long_docs)))
            )
    n_words = col("n_words")
    n_repeated = col("n_repeat_words")
    return counts.select("row.*", *counts.columns[1:]).withColumn(
        "base_failed",
        (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEAT_PERCENT * n_words),
    )


def sketch_signals(
    signals: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Count the values in each `bucket` per `lang`, `source` and `rule`. Zeros get a null bucket.

    Only documents that pass the base rules are counted. Sketches from multiple batches can be
    stored and combined with `union`; `group_quantiles` merges them.
    """
    values = {rule.name: rule.value() for rule in rules} | {LENGTH_RULE: col("n_words")}
    rule_buckets = [
        struct(
            lit(name).alias("rule"),
            ceil(ln(nullifzero(value)) / log(_BUCKET_RATIO)).alias("bucket"),
        )
        for name, value in values.items()
    ]
    passed = signals.filter(~col("base_failed")).select(
        *_GROUP_KEY, inline(array(*rule_buckets))
    )
    return passed.groupBy(*passed.columns).count()


def group_quantiles(
    sketches: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Estimate the `lower` and `upper` tail quantiles per `lang`, `source` and `rule`, within 0.5%.

    A small group is padded to `min_group` documents with pseudo-counts from its language's
    distribution, so its own sketch gains weight gradually as it grows.
    """
    bucket_key = ["rule", "bucket"]
    min_size = policy.min_group
    merged = stage_low_footprint(
        sketches.groupBy(*_GROUP_KEY, *bucket_key).agg(F.sum("count").alias("count"))
    )

    def smooth_sketches(key: list[str], prior: DataFrame) -> DataFrame:
        """Return sketches by `key`, padded from `prior`. Counts are scaled by `min_size` to stay integers."""
        observed = merged.groupBy(*key, *bucket_key).agg(F.sum("count").alias("count"))
        shortfall = observed.groupBy(*key, "rule").agg(
            (min_size - F.sum("count")).alias("count")
        )
        prior_key = [*key[:-1], "rule"]
        prior_buckets = stage_low_footprint(
            _quantile_buckets(
                prior, prior_key, [(i + 0.5) / min_size for i in range(min_size)]
            )
        )
        pseudo_counts = join_on_key(
            shortfall.filter("count > 0"), prior_buckets, prior_key
        )
        return observed.withColumn("count", min_size * col("count")).unionByName(
            pseudo_counts.withColumn("bucket", explode("buckets")).drop("buckets")
        )

    corpus_sketch = merged.groupBy(*bucket_key).agg(F.sum("count").alias("count"))
    group_sketches = smooth_sketches(
        _GROUP_KEY, smooth_sketches(["lang"], corpus_sketch)
    )
    tail_buckets = _quantile_buckets(
        group_sketches, [*_GROUP_KEY, "rule"], [policy.tail, 1 - policy.tail]
    )
    lower, upper = (
        zeroifnull(2 * F.pow(_BUCKET_RATIO, col("buckets")[i]) / (1 + _BUCKET_RATIO))
        for i in (0, 1)
    )
    return tail_buckets.select(
        *_GROUP_KEY, "rule", lower.alias("lower"), upper.alias("upper")
    )


def group_thresholds(
    sketches: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return a `fences` map from rule name to `low` and `high` thresholds per `lang` and `source`."""
    quantiles = col("quantiles")

    def compute_fences(rule: QualityRule) -> Column:
        lower = quantiles[rule.name]["lower"]
        upper = quantiles[rule.name]["upper"]
        margin = policy.reach * greatest(
            upper - lower, rule.unit / quantiles[LENGTH_RULE]["upper"]
        )
        low = lower - margin if rule.both_sides else lit(0.0)
        return struct(low.alias("low"), (upper + margin).alias("high"))

    entries = collect_list(struct("rule", struct("lower", "upper")))
    map_args = (
        arg for rule in policy.rules for arg in (lit(rule.name), compute_fences(rule))
    )
    return (
        group_quantiles(sketches, policy)
        .groupBy(*_GROUP_KEY)
        .agg(map_from_entries(entries).alias("quantiles"))
        .select(*_GROUP_KEY, create_map(*map_args).alias("fences"))
    )


def _quantile_buckets(
    sketches: DataFrame, key: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Return the `buckets` that contain the quantiles at `probabilities`, for each sketch."""
    sketch_window = Window.partitionBy(*key)
    cumulative_window = sketch_window.orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = sketches.withColumns(
        {
            "rank": F.sum("count").over(cumulative_window),
            "size": F.sum("count").over(sketch_window),
        }
    )

    def contains_quantile(probability: Column) -> Column:
        target_rank = probability * col("size")
        return (col("rank") - col("count") < target_rank) & (target_rank <= col("rank"))

    matched = ranked.withColumn(
        "share", explode(F.filter(lit(list(probabilities)), contains_quantile))
    )
    sorted_buckets = sort_array(collect_list(struct("share", "bucket")))
    return matched.groupBy(*key).agg(sorted_buckets["bucket"].alias("buckets"))


def _apply_quality_rules(docs: DataFrame, policy: QualityPolicy) -> DataFrame:
    signals = stage_low_footprint(quality_signals(docs, *document_key()))
    group = _group_join_key(*_GROUP_KEY).alias("group")
    with tidying(docs.sparkSession) as keep:
        fences = group_thresholds(sketch_signals(signals, policy.rules), policy)
        fences = keep(stage_low_footprint(fences.select(group, "fences")))

    def flag_violation(rule: QualityRule) -> Column:
        fence = col("fences")[rule.name]
        too_high = rule.plausible(-STANDARD_ERRORS) > fence["high"]
        return when(
            too_high | (rule.plausible(STANDARD_ERRORS) < fence["low"]), rule.name
        )

    return (
        salted_join(signals.select("*", group), fences, ["group"], "left")
        .withColumn("broken", array_compact(array(*map(flag_violation, policy.rules))))
        .withColumn("kept", ~col("base_failed") & (size("broken") == 0))
        .drop("fences")
    )


def _group_join_key(lang_col: str, source_col: str) -> Column:
    """Build a null-safe join key. The struct is non-null even if its fields are null."""
    return struct(col(lang_col).alias("lang"), col(source_col).alias("source"))


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD))


def _additive_counts(text: Column, tokens: Column) -> dict[str, Column]:
    """Return the counts that can be summed across chunks.

    `n_stutters` (consecutive duplicate words) misses pairs that span a chunk boundary.
    """

    def count_chars(char_class: str) -> Column:
        return length(regexp_replace(text, f"[^{char_class}]+", ""))

    return {
        "n_words": size(tokens),
        "word_chars": length(array_join(tokens, "")),
        "n_symbols": count_chars(SYMBOLS),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_stutters": size(
            F.filter(tokens, lambda word, i: word == get(tokens, i - 1))
        ),
    }


def _single_row_counts(text: Column) -> Column:
    """Return all counts for a text as a single-element array of structs."""

    def build_counts(tokens: Column, lines: Column) -> Column:
        counts = _additive_counts(text, tokens) | {
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(tokens),
        }
        return array(
            struct(*(n.cast("long").alias(name) for name, n in counts.items()))
        )

    return let(
        words(text),
        lambda tokens: let(
            _non_blank_lines(text), lambda lines: build_counts(tokens, lines)
        ),
    )


def _chunked_counts(texts: DataFrame) -> DataFrame:
    """Compute the same counts as `_single_row_counts`, chunk by chunk. `serial` is a unique row id."""
    num_partitions = get_shuffle_partitions(texts.sparkSession)
    chunk_text = col("col.own")
    tokens = col("tokens")
    lookahead = col("ahead")
    additive = _additive_counts(chunk_text, tokens)
    repeats_at_boundary = get(tokens, size(tokens) - 1) == get(lookahead, 0)
    additive["n_stutters"] += when(repeats_at_boundary, 1).otherwise(0)
    cumulative_words = F.sum("n_words").over(
        Window.partitionBy("serial").orderBy("pos")
    )
    chunks = stage_low_footprint(
        texts.select("serial", posexplode(split_word_chunks("text", REPEAT_WINDOW - 1)))
        .repartition(num_partitions, "serial", "pos")
        .withColumns({"tokens": words(chunk_text), "ahead": words("col.ahead")})
        .withColumns(additive)
        .select(
            "serial", "pos", *additive, concat(chunk_text, "col.ahead").alias("text")
        )
    )
    chunk_offsets = chunks.select(
        "serial", "pos", (cumulative_words - col("n_words")).alias("first")
    )
    line_counts = (
        texts.select("serial", posexplode(split_line_chunks("text")))
        .repartition(num_partitions, "serial", "pos")
        .select("serial", explode(_non_blank_lines(col("col"))).alias("line"))
        .groupBy("serial")
        .agg(
            count("*").alias("n_lines"), count_distinct("line").alias("distinct_lines")
        )
    )
    counts = (
        texts.select("serial", "row")
        .join(sum_per_key(chunks.select("serial", *additive), ["serial"]), "serial")
        .join(line_counts, "serial", "left")
        .join(
            _count_unrepeated_words(chunks.join(chunk_offsets, ["serial", "pos"])),
            "serial",
            "left",
        )
        .fillna(0)
    )
    repeat_counts = {
        "n_dup_lines": col("n_lines") - col("distinct_lines"),
        "n_repeat_words": col("n_words") - col("unrepeated"),
    }
    return counts.withColumns(repeat_counts).drop(
        "serial", "distinct_lines", "unrepeated"
    )


def _count_unrepeated_words(chunks: DataFrame) -> DataFrame:
    """Count the words covered only by unique shingles, per `serial`.

    Counting these avoids a join on frequent shingles, which are partially aggregated before the
    shuffle. A shingle starts at every word; the last four in a text are shorter, so always unique.
    """

    def build_shingles(tokens: Column) -> Column:
        return transform(
            indices(col("n_words")), lambda i: shingle(tokens, i, REPEAT_WINDOW)
        )

    start = col("start")
    doc_window = Window.partitionBy("serial").orderBy("start")
    ends_unique_run = (
        start - lag(start, REPEAT_WINDOW - 1).over(doc_window) == REPEAT_WINDOW - 1
    )
    in_unique_prefix = row_number().over(doc_window) == start + 1
    return (
        chunks.repartition(
            get_shuffle_partitions(chunks.sparkSession), "serial", "first"
        )
        .select("serial", "first", posexplode(let(words("text"), build_shingles)))
        .groupBy("serial", "col")
        .agg(count("*").alias("count"), F.min(col("first") + col("pos")).alias("start"))
        .filter("count = 1")
        .select("serial", (ends_unique_run | in_unique_prefix).alias("is_unrepeated"))
        .groupBy("serial")
        .agg(count_if("is_unrepeated").alias("unrepeated"))
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by repeated shingles, including their first occurrence."""
    starts = indices(size(tokens) - REPEAT_WINDOW + 1)

    def find_repeated_starts(sorted_shingles: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return item["window"].isin(
                *(get(sorted_shingles, i + offset)["window"] for offset in (-1, 1))
            )

        return sort_array(F.filter(sorted_shingles, is_duplicate)["start"])

    def count_covered_words(repeated_starts: Column) -> Column:
        increments = transform(
            repeated_starts,
            lambda start, i: least(
                start - get(repeated_starts, i - 1), lit(REPEAT_WINDOW)
            ),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_from_shingles(shingles: Column) -> Column:
        indexed = transform(
            shingles,
            lambda ngram, start: struct(ngram.alias("window"), start.alias("start")),
        )
        # Most texts have no repeated shingles, so skip the sort for them.
        return when(size(array_distinct(shingles)) == size(shingles), 0).otherwise(
            let(let(sort_array(indexed), find_repeated_starts), count_covered_words)
        )

    return let(
        transform(starts, lambda start: shingle(tokens, start, REPEAT_WINDOW)),
        count_from_shingles,
    )
