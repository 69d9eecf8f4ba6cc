"""Tests for URL rule matching and verdict propagation to URL aliases. All URLs are synthetic."""

import random
from urllib.parse import urljoin

from pyspark.sql import functions as F

from orderpulse.llm import jobs, jobs_sql
from orderpulse.llm.url_filter import apply_url_rules, create_rules_df
from orderpulse.llm.urls import address_of, declared_aliases, resolve_url
from tests.comparing import assert_same_rows, collect_sorted
from tests.llm.corpus import run_sql, table, add_conflicting_columns


def make_pages_df(spark, rows):
    return table(spark, "page_id bigint, url string, html string", rows)


def make_canonical_html(target: str) -> str:
    return f'<head><link rel="canonical" href="{target}"></head>'


def apply_column_function(spark, function, values: list[str]) -> list:
    return [
        row[0]
        for row in table(spark, "value string", zip(values))
        .select(function(F.col("value")))
        .collect()
    ]


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "HTTP://A.Example.NET/en/x?y=/de/#z": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://bare.net?to=http://b.net/": ("bare.net", "", None, "allow"),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "ftp://Ä.org/fr/": ("Ä.org", "/fr/", "org/fr/", "allow"),
        "example.net/": ("", "", None, "allow"),
    }
    pages_df = make_pages_df(
        spark, [(page_id, url, "") for page_id, url in enumerate(cases)]
    )
    verdicts_df = apply_url_rules(pages_df, create_rules_df(spark, jobs.URL_RULES))
    assert [row[1:5] for row in collect_sorted(verdicts_df)] == list(cases.values())


def test_verdicts_match_reference_traversal_of_random_alias_graph(spark):
    rng = random.Random(4)
    hosts = [
        *["a.io", "b.io", "c.org"] * 4,
        "spam.net",
        "example.net",
        "shop.example.com",
    ]
    url_parts = [
        (rng.choice(hosts), f"{rng.choice(['/', '/en/', '/de/', '/fr/'])}{n}")
        for n in range(400)
    ]
    urls = [f"http://{host}{path}" for host, path in url_parts]
    canonicals = {n: rng.randrange(400) for n in rng.sample(range(300), 110)}
    redirects = [rng.choices(range(400), k=2) for _ in range(90)]

    def get_direct_action(node: int) -> str | None:
        host, path = url_parts[node]
        matching_rules = [
            rule
            for rule in jobs.URL_RULES
            if f".{host}".endswith(f".{rule[1]}") and path.startswith(rule[2])
        ]
        return (
            max(matching_rules, key=lambda rule: len(rule[1] + rule[2]))[0]
            if matching_rules
            else None
        )

    def get_expected_verdict(node: int) -> str:
        visited, edges = {node}, list(map(set, [*canonicals.items(), *redirects]))
        while frontier_edges := [
            edge for edge in edges if edge & visited and edge - visited
        ]:
            visited = visited.union(*frontier_edges)
        return get_direct_action(node) or (
            "block"
            if set(map(get_direct_action, visited)) - {None} == {"block"}
            else "allow"
        )

    page_rows = [
        (
            n,
            urls[n],
            make_canonical_html(urls[canonicals[n]]) if n in canonicals else "",
        )
        for n in range(300)
    ]
    redirects_df = table(
        spark,
        "url string, target string",
        [(urls[source], urls[target]) for source, target in redirects],
    )
    verdicts_df = apply_url_rules(
        make_pages_df(spark, page_rows),
        create_rules_df(spark, jobs.URL_RULES),
        redirects_df,
    )
    assert (
        sum(
            get_expected_verdict(n) == "block" and not get_direct_action(n)
            for n in range(300)
        )
        > 10
    )
    assert collect_sorted(verdicts_df, "page_id", "verdict") == [
        (n, get_expected_verdict(n)) for n in range(300)
    ]


def test_block_propagates_to_aliases_unless_one_is_allowed(spark):
    page_rows = [
        (1, "http://a.io/1", make_canonical_html("http://a.io/2")),
        (
            2,
            "https://www.a.io/2/?utm_source=x",
            "<META HTTP-EQUIV=Refresh CONTENT=\"0; URL='//hop.io/3'\">",
        ),
        (3, "http://a.io/deep/4", make_canonical_html("../1")),
        (
            4,
            "http://b.io/1",
            make_canonical_html("http://spam.net/b")
            + make_canonical_html("http://good.org/fr/b"),
        ),
        (5, "http://spam.net/b", ""),
        (6, "http://good.org/fr/b", ""),
        (
            7,
            "http://c.io/1",
            f"<!-- {make_canonical_html('http://spam.net/a')} --><script>'{make_canonical_html('/2')}'</script>",
        ),
        (8, "http://c.io/2", ""),
        (9, "http://spam.net/c", make_canonical_html("http://c.io/2")),
    ]
    redirect_chain = [
        (f"http://hop.io/{n}", f"http://hop.io/{n + 1}") for n in range(3, 9)
    ]
    redirects_df = table(
        spark,
        "url string, target string",
        [*redirect_chain, ("http://hop.io/9", "http://spam.net/a"), (None, "")],
    )
    verdicts_df = apply_url_rules(
        make_pages_df(spark, page_rows),
        create_rules_df(spark, jobs.URL_RULES),
        redirects_df,
    )
    assert [
        row[1:]
        for row in collect_sorted(verdicts_df, "page_id", "verdict", "inherited_rule")
    ] == [
        *[("block", "net/")] * 3,
        ("allow", "org/fr/"),
        ("block", None),
        ("allow", None),
        ("allow", None),
        ("block", "net/"),
        ("block", None),
    ]


def test_resolve_url_matches_urljoin(spark):
    base = "https://a.io/b/c/d?q=1"
    references = [
        "g",
        "./g/",
        "/g",
        "//h.io/g",
        "?y",
        "g?y#s",
        "..",
        "../g",
        "../../../g",
        "g/../h",
        "ftp://x.io/",
    ]
    actual = apply_column_function(
        spark, lambda reference: resolve_url(F.lit(base), reference), references
    )
    assert actual == [urljoin(base, reference) for reference in references]


def test_equivalent_urls_normalize_to_same_address(spark):
    equivalent_urls = [
        "http://a.io/x?b=2&a=1",
        "https://me@WWW.A.io:443/x/?a=1&gclid=7&b=2#top",
    ]
    actual = apply_column_function(
        spark,
        address_of,
        [
            *equivalent_urls,
            "http://a.io./x/index.html?a=1&b=2",
            "http://a.io:81/",
            "mailto:x",
        ],
    )
    assert actual == [*["a.io/x?a=1&b=2"] * 3, "a.io:81", None]


def test_extracts_aliases_only_from_canonical_and_meta_refresh_targets(spark):
    html = """<link href='/a?x=1&amp;y=2' rel='alternate Canonical'><link rel=stylesheet href=/b>
        <meta http-equiv="refresh" content="30"><meta content="5;url=/c" http-equiv="refresh"><link rel=canonical>"""
    assert apply_column_function(spark, declared_aliases, [html]) == [
        ["/a?x=1&y=2", "/c"]
    ]


def test_edge_case_rows(spark):
    long_html = "<p>text</p>" * 200_000 + make_canonical_html("http://bad.io/x")
    rows = [
        (1, None, make_canonical_html("http://bad.io/")),
        (2, "", None),
        (3, "http://a.io/", long_html),
    ]
    rows += [(None, "http://tie.io/", "")]
    pages_df = add_conflicting_columns(
        make_pages_df(spark, [*rows, rows[2]]),
        "host path rule action verdict target alias_group",
    )
    rule_rows = [
        ("block", "BAD.io", None),
        ("block", "tie.io", "/"),
        ("allow", "tie.io", "/"),
        (None, "a.io", "/"),
    ]
    rules_df = add_conflicting_columns(
        create_rules_df(spark, [*rule_rows, *rule_rows, ("block", None, "")]),
        "url domain",
    )
    actual = collect_sorted(
        apply_url_rules(pages_df, rules_df), "page_id", "host", "verdict"
    )
    assert actual == [
        (None, "tie.io", "allow"),
        (1, "", "allow"),
        (2, "", "allow"),
        *[(3, "a.io", "block")] * 2,
    ]


def test_empty_tables(spark):
    pages_df = make_pages_df(spark, [(1, "http://a.net/", "")])
    assert collect_sorted(
        apply_url_rules(pages_df, create_rules_df(spark, [])), "verdict"
    ) == [("allow",)]
    assert (
        collect_sorted(
            apply_url_rules(pages_df.limit(0), create_rules_df(spark, jobs.URL_RULES))
        )
        == []
    )


def test_job_matches_reference_sql(spark, large_dir):
    expected = run_sql(large_dir, jobs_sql.URL_RULE_MATCHES)
    matched_df = jobs.url_verdicts(spark, large_dir).filter("rule IS NOT NULL")
    assert_same_rows(matched_df.select(*expected.column_names), expected)
