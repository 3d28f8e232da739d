"""Tests for URL rules and the path template tree. All URLs are synthetic."""

import math
import random
from collections import defaultdict

import pytest

from forecourt.llm import queries
from forecourt.llm.url_filter import TemplateTree, UrlRule, classify_urls
from forecourt.operators.frames import create_local_dataframe, project
from forecourt.sources.tables import load_table
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    run_reference_sql,
    get_physical_plan,
    random_text,
    with_clashing_columns,
)

SCHEMA = "page_id long, url string, is_good boolean"


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "https://WWW.Example.com/en/A?x#y": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
        ),
        "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/"),
        "http://example.com?to=http://a.net/es/": ("example.com", "", None),
        "http://a.com:80/": ("a.com:80", "/", None),
        "://net/fr/\n1#/": ("net", "/fr/\n1", "net/fr/"),
        "ftp://ÄB.planet/es/": ("Äb.planet", "/es/", None),
        "http://deep.org" + "/a" * 5_000: ("deep.org", "/a" * 5_000, None),
        "example.com/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    rows = [(page_id, url, None) for page_id, url in enumerate(cases)]
    pages = with_clashing_columns(
        create_local_dataframe(spark, SCHEMA, [*rows, rows[-1]])
    )
    actual = sorted(
        classify_urls(pages, queries.URL_RULES, TemplateTree(max_wildcards=1)).collect()
    )
    assert [row[1:4] for row in actual] == [*cases.values(), ("", "", None)]
    assert [row.page_id for row in actual if row.verdict == "block"] == [1, 6]
    assert (actual[8].template, actual[9].template, actual[9].purity) == (
        "/*/**",
        "/",
        0.8,
    )


@pytest.mark.usefixtures("as_if_large")
def test_templates_are_generalised_merged_and_classified(spark):
    usernames = random_text(1, 40).split()
    labelled = [
        *((f"a.org/news/{n}", True) for n in range(60)),
        *(
            (f"a.org/{section}/{n}.html", False)
            for section in ("ads", "promo")
            for n in range(20)
        ),
        # No single user has enough pages to classify, but all users combined do.
        *(
            (f"b.org/{name}/{page}", page == "blog")
            for name in usernames
            for page in ("blog", "shop")
        ),
        ("c.org/only", False),
    ]
    unlabelled = [
        "a.org/news/99",
        "a.org/promo/99.html",
        "b.org/new/shop",
        "b.org/new/blog",
        "c.org/x",
    ]
    rows = [(None, f"http://{url}", is_good) for url, is_good in labelled]
    rows += [(page_id, f"http://{url}", None) for page_id, url in enumerate(unlabelled)]
    actual = sorted(
        classify_urls(create_local_dataframe(spark, SCHEMA, rows))
        .dropna(subset="page_id")
        .collect()
    )

    assert [(row.template, row.verdict) for row in actual] == [
        ("/news/*", "allow"),
        ("/ads|…/*", "block"),
        ("/*/shop", "block"),
        ("/*/blog", "allow"),
        ("/*", "allow"),
    ]
    assert actual[1].purity == pytest.approx(5 * (60 + 4) / (60 + 5) / (40 + 5))
    assert actual[4].purity == pytest.approx(4 / 6)


def test_query_rule_results_match_reference_sql(spark, data_dir):
    classified_df = queries.url_verdicts(spark, data_dir)
    rule_matches_df = project(
        classified_df,
        "page_id",
        "host",
        "path",
        "rule",
        verdict="nvl2(rule, verdict, NULL)",
    )
    pages = load_table(spark, data_dir, "pages")
    assert_same_rows(
        rule_matches_df, run_reference_sql("url_rule_matches", pages=pages)
    )
    assert classified_df.select("purity").distinct().count() > 5
    assert "Python" not in get_physical_plan(classified_df)


def reference_templates(
    pages: list[tuple], depth: int = 0, prefix: str = "", prefix_depth: int = 0
) -> dict:
    """Return templates by page ID for one host's (id, segments, label) tuples, recursing per segment."""
    config = TemplateTree()
    templates = {}
    branches = defaultdict(list)
    for page in pages:
        if len(page[1]) > depth:
            branches[page[1][depth]].append(page)
        else:
            wildcards = ["*"] * config.max_wildcards + ["**"]
            templates[page[0]] = (
                "/".join([prefix, *wildcards[: depth - prefix_depth]]) or "/"
            )

    labels_by_segment = {
        name: [p[2] for p in branch if p[2] is not None]
        for name, branch in branches.items()
    }
    all_labels = sum(labels_by_segment.values(), [])
    purity_buckets = defaultdict(list)
    for name, labels in labels_by_segment.items():
        bucket = None
        if len(branches[name]) >= config.min_pages and 0 < len(labels) < len(
            all_labels
        ):
            pooled_rate = sum(all_labels) / len(all_labels)
            other_count = len(all_labels) - len(labels)
            std_error = math.sqrt(
                pooled_rate * (1 - pooled_rate) * (1 / len(labels) + 1 / other_count)
            )
            if (
                abs(
                    sum(labels) / len(labels)
                    - (sum(all_labels) - sum(labels)) / other_count
                )
                > config.min_z * std_error
            ):
                bucket = math.floor(
                    sum(labels) / len(labels) * config.purity_steps + 0.5
                )
        purity_buckets[bucket].append(name)
    for bucket, names in purity_buckets.items():
        segment_pattern = (
            "*" if bucket is None else min(names) + "|…" * (len(names) > 1)
        )
        extended_prefix = (
            "/".join([prefix, *"*" * (depth - prefix_depth), segment_pattern]),
            depth + 1,
        )
        child_prefix = (
            (prefix, prefix_depth)
            if list(purity_buckets) == [None]
            else extended_prefix
        )
        templates |= reference_templates(
            [p for n in names for p in branches[n]], depth + 1, *child_prefix
        )
    return templates


def test_template_tree_matches_python_reference_and_handles_deep_paths(spark):
    rng, pages = random.Random(1), []
    for page_id in range(900):
        segments = rng.choices(["p", "q", "r"], k=rng.randint(0, 9))
        prob_good = (
            0.9 - 0.5 * (segments[1:2] == ["q"]) - 0.35 * (segments[7:8] == ["r"])
        )
        pages.append(
            (page_id, segments, rng.choice([rng.random() < prob_good] * 4 + [None]))
        )
    rows = [
        (n, "http://a.org/" + "/".join(segments), label) for n, segments, label in pages
    ]
    for depth in (7, 10, 300):
        prefix = f"http://deep{depth}.org" + "/x" * (depth - 1)
        rows += [(-1, f"{prefix}/spam/", False), (-2, f"{prefix}/news/", True)] * 100

    actual = classify_urls(create_local_dataframe(spark, SCHEMA, rows)).collect()
    assert {
        row[0]: row.template for row in actual if row[0] >= 0
    } == reference_templates(pages)
    assert {(row[0], row.verdict) for row in actual if row[0] < 0} == {
        (-1, "block"),
        (-2, "allow"),
    }


def test_first_listed_rule_takes_precedence_on_equal_length(spark):
    rules = [UrlRule("block", "a.org", "/"), UrlRule("allow", "org", "/x/")]
    pages = create_local_dataframe(spark, SCHEMA, [(1, "http://a.org/x/", None)])
    verdicts = [
        classify_urls(pages, ordered_rules).first().verdict
        for ordered_rules in (rules, rules[::-1])
    ]
    assert verdicts == ["block", "allow"]
