"""Filter pages with URL allow and block rules, without running Python on executors.

Comparing every URL with every rule does not scale to millions of rules. Instead, each URL is
expanded into the few expressions (a host suffix plus a path prefix) that a rule could match. These
are equi-joined with the rules on the first four bytes of their SHA-256, and candidate matches are
verified against the full digest. Short expressions such as "com/" are hot keys shared by a large
fraction of URLs, so the join is salted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    explode,
    least,
    left,
    length,
    lit,
    raise_error,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from aislewise.functions import ColumnOrName
from aislewise.llm.tables import stage_low_footprint
from aislewise.llm.text import ascii_lower, indices, or_empty
from aislewise.operators.skew import salted_join

VERDICTS = ("allow", "block")
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_URL_KEY = ["host", "path"]


def host_and_path(url: ColumnOrName) -> list[Column]:
    """Extract the ASCII-lowercased `host` and the `path` from a URL.

    Both are empty if the URL is null or has no "://". The host runs from the first "://" to the
    next "/", "?" or "#", so it includes any port or user name.
    """
    host, path = (
        regexp_extract(or_empty(url), _HOST_AND_PATH, group) for group in (1, 2)
    )
    return [ascii_lower(host).alias("host"), path.alias("path")]


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Return `page_id`, `host`, `path`, the winning `rule` (if any) and `verdict` for each row.

    `rules` has columns `verdict`, `host` and `path`. A rule matches its host and all subdomains
    when the URL path starts with the rule's path. The longest matching rule takes precedence; ties
    go to block rules, then to the longer host. A null rule path matches all paths. A rule with no
    host, or with a verdict other than allow or block, raises an error.

    Pages that match no rule, including those with a null URL, get the `default` verdict. Null and
    duplicate ids do not affect the result.
    """
    if default not in VERDICTS or not 1 <= prefix_bytes <= 7:
        raise ValueError("default must be allow or block, and prefix_bytes from 1 to 7")
    rules = stage_low_footprint(_hash_rules(rules, prefix_bytes))
    # Both are bounded by the longest rule's length, and they limit the expressions per URL.
    max_labels, path_lengths = rules.agg(
        F.max("labels"), collect_set("path_length")
    ).first()

    page_urls = pages.select("page_id", *host_and_path("url"))
    expressions = _expand_url_expressions(
        page_urls.select(*_URL_KEY).distinct(), max_labels or 0, path_lengths
    )
    probes = expressions.withColumn(
        "prefix", _digest_prefix(col("digest"), prefix_bytes)
    )
    match_precedence = when(col("digest") == col("rule_digest"), col("precedence"))
    url_verdicts = stage_low_footprint(
        salted_join(probes, rules, ["prefix"])
        .groupBy(*_URL_KEY)
        .agg(F.max(match_precedence).alias("best"))
        .select(*_URL_KEY, "best.rule", "best.verdict")
    )
    # Hint a sort-merge join: this table grows with the pages, and URLs compress so well that Spark
    # would underestimate its size.
    return salted_join(page_urls, url_verdicts.hint("merge"), _URL_KEY, "left").select(
        "page_id", *_URL_KEY, "rule", coalesce("verdict", lit(default)).alias("verdict")
    )


def _url_digest(host: Column, path: Column) -> Column:
    return unhex(sha2(concat_ws("#", host, path), 256))


def _digest_prefix(digest: Column, num_bytes: int) -> Column:
    return conv(F.hex(substring(digest, 1, num_bytes)), 16, 10).cast("long")


def _hash_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Validate, hash and deduplicate rules, keeping the highest `precedence` per expression."""
    host = ascii_lower(or_empty("host"))
    path = or_empty("path")
    rule_text = concat(host, path)
    verdict = when(
        (host != "") & col("verdict").isin(*VERDICTS), col("verdict")
    ).otherwise(
        raise_error(
            concat(lit("a URL rule needs a host and allow or block: "), rule_text)
        )
    )
    precedence = struct(
        length(rule_text).alias("length"),
        verdict.alias("verdict"),
        length(host).alias("host_length"),
        rule_text.alias("rule"),
    )
    return (
        rules.groupBy(
            _url_digest(host, path).alias("rule_digest"),
            size(split(host, r"\.")).alias("labels"),
            length(path).alias("path_length"),
        )
        .agg(F.max(precedence).alias("precedence"))
        .withColumn("prefix", _digest_prefix(col("rule_digest"), prefix_bytes))
    )


def _expand_url_expressions(
    urls: DataFrame, max_labels: int, path_lengths: list[int]
) -> DataFrame:
    """Explode each URL into one `digest` per combination of host suffix and path prefix.

    Host suffixes have up to `max_labels` labels, and path prefixes have a length in `path_lengths`.
    """
    host, path = col("host"), col("path")
    suffixes = transform(
        indices(least(size(split(host, r"\.")), lit(max_labels))),
        lambda i: call_function("substring_index", host, lit("."), -1 - i),
    )
    prefix_lengths = F.filter(
        lit(sorted(path_lengths)).cast("array<int>"), lambda n: n <= length(path)
    )
    return (
        urls.withColumn("suffix", explode(suffixes))
        .withColumn("length", explode(prefix_lengths))
        .select(
            *_URL_KEY,
            _url_digest(col("suffix"), left(path, col("length"))).alias("digest")
        )
    )
