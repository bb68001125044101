"""Tests for URL rules on handwritten cases, and the token index against brute force. All URLs are synthetic."""

from __future__ import annotations

from random import Random

from tallyhouse.llm.url_rules import (
    find_candidate_rules,
    extract_host,
    apply_url_rules,
    extract_path,
    compile_pattern_rules,
    compile_site_rules,
)
from tests.llm.corpus import add_conflicting_columns
from tests.support import (
    CLUSTER_LIKE_CONF,
    get_executed_plan,
    create_df,
    collect_rows,
    settings,
    collect_sorted_rows,
)


def create_block_rules(spark, patterns):
    return compile_pattern_rules(
        create_df(
            spark,
            "pattern string, verdict string",
            [(pattern, "block") for pattern in patterns],
        )
    )


def judged(spark, urls, rules_df):
    return apply_url_rules(
        add_conflicting_columns(
            create_df(spark, "page_id long, url string", list(enumerate(urls)))
        ),
        rules_df,
    )


def matches_pattern(pattern: str, target: str) -> bool:
    """Return whether `pattern` matches `target`, using a character-by-character reference matcher."""

    def matches_at(remaining: str, pos: int) -> bool:
        if remaining in ("", "|"):
            return not remaining or pos == len(target)
        if remaining[0] == "*":
            return any(
                matches_at(remaining[1:], next_pos)
                for next_pos in range(pos, len(target) + 1)
            )
        if remaining[0] == "^":
            return not (
                0 < pos < len(target) and target[pos - 1 : pos + 1].isalnum()
            ) and matches_at(remaining[1:], pos)
        return target[pos : pos + 1].lower() == remaining[0] and matches_at(
            remaining[1:], pos + 1
        )

    label_starts = [0] + [
        pos + 1 for pos, char in enumerate(target.partition("/")[0]) if char == "."
    ]
    starts = label_starts if pattern.startswith("||") else range(len(target) + 1)
    return any(matches_at(pattern.removeprefix("||"), start) for start in starts)


def test_extracts_host_and_path(spark):
    expected = [
        ("HTTP://WWW.Éx.COM/En/a?x=/1#y", "www.Éx.com", "/En/a"),
        ("a://user@host:80?u=http://other/x", "user@host:80", ""),
        ("://h#/x", "h", ""),
        ("x:///line\nbreak", "", "/line\nbreak"),
        ("example.com/en/", "", ""),
        (None, "", ""),
    ]
    urls_df = create_df(spark, "url string", [row[:1] for row in expected])
    assert (
        collect_rows(urls_df.select("url", extract_host("url"), extract_path("url")))
        == expected
    )


def test_longest_site_rule_takes_precedence_with_pattern_fallback(spark):
    sites = [
        ("com", "/", "allow"),
        ("Shop.com", "/en/", "block"),
        ("www.shop.com", "/en/", "allow"),
    ]
    sites += [
        ("tie.org", None, "allow"),
        ("tie.org", "", "block"),
        ("a.org", "/*(", "block"),
        (None, "/", "block"),
    ]
    rules_df = compile_site_rules(
        create_df(spark, "host string, path string, verdict string", sites)
    )
    expected = [
        ("http://shop.com/en/1", "shop.com/en/", "block"),
        ("http://shop.com/en/1", "shop.com/en/", "block"),
        ("http://a.WWW.shop.com/en/" + "long/" * 50_000, "www.shop.com/en/", "allow"),
        ("http://myshop.com/en/casino", "com/", "allow"),
        ("http://shop.com/EN/", "com/", "allow"),
        ("http://shop.com", None, "allow"),
        ("http://x.org?to=a.shop.com/en/", None, "allow"),
        ("http://tie.org?x", "tie.org", "block"),
        ("http://tie.organic/", None, "allow"),
        ("http://a.org/*(x", "a.org/*(", "block"),
        ("http://a.org/x(", None, "allow"),
        ("http://my-CASINO.org/", "^casino^", "block"),
        ("http://occasinoal.org/#casino", None, "allow"),
        (None, None, "allow"),
    ]
    result_df = judged(
        spark,
        [row[0] for row in expected],
        rules_df.unionByName(create_block_rules(spark, ["^casino^", None])),
    )
    assert [
        row[1:] for row in collect_sorted_rows(result_df.drop("rule_kind"))
    ] == expected


def test_token_index_matches_brute_force(spark):
    rng = Random(0)
    words = ["ad", "ads", "bad", "a1", "x", "Shop"]
    templates = [
        "||{}.{}/",
        "^{}^*^{}|",
        "/{}/{}",
        "{}.{}",
        "||{}*/{}^",
        "/{}*{}/",
        "{}/{}?",
        "{}*{}|",
    ]
    patterns = {
        rng.choice(templates).format(*rng.choices(words, k=2)).lower()
        for _ in range(30)
    }
    targets = ["{}.{}/{}/{}?{}".format(*rng.choices(words, k=5)) for _ in range(400)]
    with settings(spark, CLUSTER_LIKE_CONF):
        result_df = judged(
            spark,
            [f"https://{target}" for target in targets],
            create_block_rules(spark, patterns),
        )
        assert "Cartesian" not in get_executed_plan(
            result_df
        ) and "Python" not in get_executed_plan(result_df)
    expected = [
        max(
            ((len(p), p) for p in patterns if matches_pattern(p, target)),
            default=(0, None),
        )[1]
        for target in targets
    ]
    assert [
        row[3] for row in collect_sorted_rows(result_df)
    ] == expected and 20 < expected.count(None) < 380


def test_wildcards_avoid_catastrophic_backtracking_on_long_urls(spark):
    long_url = "http://a.a.test" + "/a" * 100_000
    rules_df = create_block_rules(spark, ["/a/*a*a*a*b", "||a.*a*a*c|"])
    result_df = judged(
        spark, [long_url, f"{long_url}b", f"{long_url}cc", f"{long_url}ca"], rules_df
    ).select("page_id", "rule")
    assert collect_sorted_rows(result_df) == [
        (0, None),
        (1, "/a/*a*a*a*b"),
        (2, "||a.*a*a*c|"),
        (3, None),
    ]


def test_candidate_rules_are_selected_by_rarest_token(spark):
    targets_df = create_df(
        spark, "target string", [(f"www.site{i}.com/page",) for i in range(300)]
    )
    rules_df = create_block_rules(
        spark, [f"||www.site{i}.com/" for i in range(0, 600, 2)]
    )
    assert find_candidate_rules(targets_df, rules_df).count() == 150
