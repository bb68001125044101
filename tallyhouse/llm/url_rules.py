"""Filter URLs against large rule lists, using an inverted index to avoid evaluating every rule on every URL.

A rule consists of a regex and the literal tokens a URL must contain to match it. Each rule is indexed by its least
frequent token across the URLs. A join on token finds each URL's candidate rules, and only those are evaluated. Rules
are DataFrame rows and every step uses built-in functions, so neither rules nor URLs have to fit on one machine.

Rules match against a URL's host, path and query; the scheme and fragment are excluded.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    length,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    translate,
    when,
    zeroifnull,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize

_HOST_LABEL_START = r"\A(?:[^/?]*?\.)??"
_TOKEN_BOUNDARY = r"(?:(?<![a-z0-9])|(?![a-z0-9]))"
# Added to every URL's tokens, and used as the index key for rules with no literal token.
_CATCH_ALL_TOKEN = ""


def extract_host(url: Column | str) -> Column:
    """Return the ASCII-lowercased text from the first `://` up to `/`, `?` or `#`; empty if there is none."""
    return _ascii_lower(_extract(url, r"://([^/?#]*)"))


def extract_path(url: Column | str) -> Column:
    """Return the text after the host up to `?` or `#`; empty if the URL is null or has no `://`."""
    return _extract(url, r"://[^/?#]*([^?#]*)")


def compile_site_rules(sites: DataFrame) -> DataFrame:
    """Compile rows of `host`, `path` and `verdict` into rules matching that path prefix on the host and subdomains."""
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    host_boundary = when(path == "", r"(?![^/?])").otherwise("")
    regex = concat(
        lit(_HOST_LABEL_START), _escape_regex(concat(host, path)), host_boundary
    )
    return _build_rules(
        sites,
        "site",
        concat(host, path),
        regex,
        _extract_literal_tokens(concat_ws("|", lit(""), host, path)),
    )


def compile_pattern_rules(patterns: DataFrame) -> DataFrame:
    """Compile rows of `pattern` and `verdict` into rules. Patterns can match anywhere and ignore ASCII case.

    `*` matches any text, `^` an alphanumeric token boundary, a leading `||` the start of the host or of one
    of its labels, and a trailing `|` the end of the URL.
    """
    pattern = col("pattern")
    body = _escape_regex(regexp_replace(pattern, r"\A\|\||\|\z", ""))
    # Wrap each segment between wildcards in an atomic group that commits to its earliest match. A later match only
    # leaves less input for the remaining segments, and backtracking would take time polynomial in the URL length.
    regex = concat(
        lit(r"(?is)\A(?>"),
        when(pattern.startswith("||"), _HOST_LABEL_START).otherwise(".*?"),
        replace(
            replace(body, lit(r"\*"), lit(")(?>.*?")), lit(r"\^"), lit(_TOKEN_BOUNDARY)
        ),
        when(pattern.endswith("|"), r"\z)").otherwise(")"),
    )
    return _build_rules(
        patterns, "pattern", pattern, regex, _extract_literal_tokens(pattern)
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return each row's `page_id` and `url` with the `rule_kind`, `rule` and `verdict` of its best compiled rule match.

    Site rules take precedence over patterns, then longer rules over shorter ones, then `block` over `allow`. If no
    rule matches, `rule` is null and the verdict is `default`. A URL that is null or has no `://` is matched as an
    empty string. Duplicate rows are preserved, rules containing nulls are skipped, and other columns are ignored.
    """
    target = concat(extract_host("url"), _extract("url", r"://[^/?#]*([^#]*)")).alias(
        "target"
    )
    targets = pages.select("page_id", "url", target)
    priority = struct(
        col("rule_kind") == "site", length("rule"), "verdict", "rule", "rule_kind"
    )
    best_matches = materialize(
        find_candidate_rules(targets, rules)
        .filter(regexp_like("target", "regex"))
        .groupBy("target")
        .agg(F.max(priority).alias("best"))
        .select("target", "best.rule_kind", "best.rule", "best.verdict")
    )
    joined_df = lookup_join(targets, best_matches, "target", "left", hot_in=targets)
    return joined_df.select(
        "page_id",
        "url",
        "rule_kind",
        "rule",
        coalesce("verdict", lit(default)).alias("verdict"),
    )


def find_candidate_rules(targets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each `target` to the rules indexed by any of its tokens."""
    tokens = array_distinct(
        regexp_extract_all(_ascii_lower(col("target")), lit("[a-z0-9]+"), 0)
    )
    target_tokens = targets.select(
        "target", explode(array_append(tokens, _CATCH_ALL_TOKEN)).alias("token")
    )
    token_counts = target_tokens.groupBy("token").agg(count("*").alias("urls"))
    rule_tokens = rules.withColumn(
        "token", explode(array_append("tokens", _CATCH_ALL_TOKEN))
    )
    sort_key = struct(zeroifnull("urls"), -length("token"), "token")
    rule_index = (
        lookup_join(rule_tokens, token_counts, "token", "left")
        .groupBy("rule_kind", "rule", "verdict", "regex")
        .agg(min_by("token", sort_key).alias("token"))
    )
    return lookup_join(
        target_tokens, materialize(rule_index), "token", hot_in=target_tokens
    )


def _build_rules(
    df: DataFrame, kind: str, rule: Column, regex: Column, tokens: Column
) -> DataFrame:
    columns = {
        "rule_kind": lit(kind),
        "rule": rule,
        "verdict": col("verdict"),
        "regex": regex,
        "tokens": tokens,
    }
    return df.select(*(column.alias(name) for name, column in columns.items())).dropna()


def _extract_literal_tokens(pattern: Column) -> Column:
    """Extract complete alphanumeric tokens, skipping those next to a wildcard or an unanchored end of the pattern."""
    return regexp_extract_all(
        _ascii_lower(pattern), lit(r"(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])"), 0
    )


def _extract(url: Column | str, regex: str) -> Column:
    return coalesce(regexp_extract(url, regex, 1), lit(""))


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _escape_regex(text: Column) -> Column:
    return regexp_replace(text, r"\p{Punct}", r"\\$0")
