"""Allow or block URLs using host and path rules.

Each URL is expanded into the `host suffix + path prefix` expressions that a rule could match. These are equi-joined
to the rules on a SHA-256 hash prefix, matches are verified against the full digest, and precedence selects one rule.
A URL's canonical form is expanded too, so that a port or percent-encoded character cannot bypass the rules.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.expressions import ascii_lower
from orderlake.operators.dedup import first_per_key
from orderlake.operators.joins import join_nulls_equal, lookup
from orderlake.support.scratch import materialize

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Maximum number of labels in a host name, and maximum length of a rule's path.
MAX_RULE_LABELS, MAX_RULE_PATH = 127, 2_048


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small list of (verdict, host, path) rules."""
    rule_array = F.array(*[F.struct(*map(F.lit, rule)) for rule in rules])
    typed_rules = rule_array.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(typed_rules))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Return `page_id`, `host`, `path`, the matched `rule`, `verdict` and `fallback_rule` for each row of `pages`.

    A rule (`verdict`, `host`, `path`) matches its host and all subdomains if its path is a prefix of the URL's.
    Precedence goes to the longest rule, then the longer host, then `block`. If no rule matches the raw URL, `rule`
    is null and the verdict comes from `fallback_rule`, the best match for the canonical URL, or else from `default`.
    Any number of rules is supported: they are broadcast only if small, and hot hosts are salted otherwise. Rules
    without a host or verdict are skipped, and a null path matches every path.

    The host runs from the first `://` to the next `/`, `?` or `#` and is ASCII-lowercased. The path continues to `?`
    or `#`. Both are empty if the URL is null or has no `://`. Duplicate rows and null ids are evaluated normally,
    extra columns are ignored, and empty input yields empty output.
    """
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    urls = pages.select("page_id", ascii_lower(host).alias("host"), path.alias("path"))
    hashed_rules = materialize(_hash_rules(rules, prefix_bytes), "rules")
    url_digests = _build_lookup_digests(_with_url_forms(urls), hashed_rules).withColumn(
        "prefix", F.substring("digest", 1, prefix_bytes)
    )
    matches = lookup(url_digests, hashed_rules, ["prefix"], "inner").where(
        F.col("digest") == F.col("rule_digest")
    )
    is_raw, rule = F.col("as_written"), F.col("rule")
    precedence = [
        is_raw.desc(),
        F.length(rule).desc(),
        F.desc("n_labels"),
        (F.col("verdict") == BLOCK).desc(),
    ]
    result_columns = [
        F.when(is_raw, rule).alias("rule"),
        "verdict",
        F.when(~is_raw, rule).alias("fallback_rule"),
    ]
    best_matches = first_per_key(matches, urls.columns, precedence).select(
        *urls.columns, *result_columns
    )
    return join_nulls_equal(urls, best_matches, urls.columns, "left").fillna(
        {"verdict": default}
    )


def _with_url_forms(urls: DataFrame) -> DataFrame:
    """Explode each URL into one row for its raw `form` and, if different, one for its canonical form."""
    canonical = F.struct(
        _normalize_host(F.col("host")).alias("host"),
        _normalize_path(_percent_decode(F.col("path"))).alias("path"),
    )
    return urls.withColumn(
        "form",
        F.explode(F.array_distinct(F.array(F.struct("host", "path"), canonical))),
    )


def _normalize_host(host: Column) -> Column:
    """Strip the user info, port and trailing dots from the host."""
    return F.regexp_replace(
        F.substring_index(host, "@", -1), r"(?<!\.)\.*+(:[0-9]*+)?\z", ""
    )


def _percent_decode(path: Column) -> Column:
    """Percent-decode the path, preserving plus signs and percent signs that do not start a valid escape."""
    escaped = F.regexp_replace(path, "%(?![0-9A-Fa-f]{2})", "%25")
    return F.url_decode(F.replace(escaped, F.lit("+"), F.lit("%2B")))


def _normalize_path(path: Column) -> Column:
    """Resolve empty, `.` and `..` segments from right to left, truncating the path to `MAX_RULE_PATH` characters."""

    def make_state(skip_count: Column, suffix: Column) -> Column:
        return F.struct(skip_count.alias("skips"), suffix.alias("rest"))

    def merge_segment(acc: Column, segment: Column) -> Column:
        skip_count, suffix = acc["skips"], acc["rest"]
        return (
            F.when(segment.isin("", "."), acc)
            .when(segment == "..", make_state(skip_count + 1, suffix))
            .when(skip_count > 0, make_state(skip_count - 1, suffix))
            .otherwise(
                make_state(
                    skip_count,
                    F.substring(
                        F.concat(F.lit("/"), segment, suffix), 1, MAX_RULE_PATH
                    ),
                )
            )
        )

    trailing_slash = F.when(path.rlike(r"(^|/\.{0,2})\z"), "/").otherwise("")
    return F.aggregate(
        F.reverse(F.split(path, "/")),
        make_state(F.lit(0), trailing_slash),
        merge_segment,
    )["rest"]


def _hash_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    host = ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    return rules.where((F.col("host") != "") & F.col("verdict").isNotNull()).select(
        F.substring(_hash_host_and_path(host, path), 1, prefix_bytes).alias("prefix"),
        _hash_host_and_path(host, path).alias("rule_digest"),
        F.concat(host, path).alias("rule"),
        "verdict",
        F.size(F.split(host, r"\.")).alias("n_labels"),
        F.length(path).alias("path_length"),
    )


def _build_lookup_digests(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return a digest for each combination of host suffix and path prefix of each `form`.

    Only sizes that occur in the rules are generated, which bounds the fan-out regardless of URL length.
    """
    if not rules.where(
        (F.col("n_labels") > MAX_RULE_LABELS) | (F.col("path_length") > MAX_RULE_PATH)
    ).isEmpty():
        raise ValueError(
            f"a rule has over {MAX_RULE_LABELS} labels or a path of over {MAX_RULE_PATH} characters"
        )
    label_counts, path_lengths, non_directory_lengths = rules.agg(
        F.collect_set("n_labels"),
        F.collect_set("path_length"),
        F.collect_set(F.when(~F.col("rule").endswith("/"), F.col("path_length"))),
    ).first()

    def to_int_array(values: list[int]) -> Column:
        return F.lit(sorted(values)).cast("array<int>")

    def is_candidate_length(length: Column) -> Column:
        is_directory = F.substring("form.path", length, 1) == "/"
        return (length <= F.length("form.path")) & (
            is_directory | F.array_contains(to_int_array(non_directory_lengths), length)
        )

    labels = F.split("form.host", r"\.")
    suffix_sizes = F.filter(
        to_int_array(label_counts), lambda count: count <= F.size(labels)
    )
    suffixes = F.transform(
        suffix_sizes, lambda count: F.array_join(F.slice(labels, -count, count), ".")
    )
    prefixes = F.transform(
        F.filter(to_int_array(path_lengths), is_candidate_length),
        lambda length: F.left("form.path", length),
    )
    expanded = urls.withColumn("suffix", F.explode(suffixes)).withColumn(
        "start", F.explode(prefixes)
    )
    is_raw = F.col("form") == F.struct("host", "path")
    digest = _hash_host_and_path(F.col("suffix"), F.col("start"))
    return expanded.withColumns({"as_written": is_raw, "digest": digest}).drop(
        "form", "suffix", "start"
    )


def _hash_host_and_path(host: Column, path: Column) -> Column:
    return F.unhex(F.sha2(F.concat(host, F.lit("#"), path), 256))
