import re
from itertools import product
from urllib.parse import urljoin

from pyspark.sql import functions as F

from spokehouse.llm.queries import URL_RULES, url_verdicts
from spokehouse.llm.url_filter import filter_urls, build_rule_table
from spokehouse.llm.urls import resolve
from tests.llm.corpora import assert_rows_equal, read_sample_rows, table
from tests.support import make_df

COLUMNS = ("page_id", "url", "html")
RESULT = ("page_id", "host", "path", "rule", "verdict")


def brute_force_filter(rows, rules):
    for page_id, url, _ in rows:
        parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
        host, path = (
            (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
        )
        matching_rules = [
            (len(rule), verdict == "allow", rule, verdict)
            for verdict, rule in rules
            if f".{host}".endswith(f".{rule.split('/')[0]}")
            and path.startswith(rule[rule.index("/") :])
        ]
        yield page_id, host, path, *max(matching_rules, default=(None, "allow"))[-2:]


def test_edge_case_urls_match_brute_force(spark):
    # All URLs in these tests are fictitious.
    urls = [
        None,
        "",
        "example.org/es/1",
        "https://EXAMPLE.org/es/1",
        "https://example.org/ES/1",
        "http://example.org",
    ]
    urls += [
        "http://notexample.org/es/",
        "http://a.b.example.org/en/12?x#y",
        "http://Ä.example.com?/de/",
        "x://",
    ]
    urls += [
        "http://example.com:8080/de/",
        "a?b://example.com/de/x://y",
        f"http://{'a.' * 50_000}com/de/{'b' * 10**5}",
    ]
    rows = [
        (i % 9 or None, url, None if i % 2 else "<link " * 20_000)
        for i, url in enumerate(urls * 2)
    ]
    rules = [*URL_RULES, ("allow", "example.org/en/1")]
    verdicts_df = filter_urls(
        table(spark, rows, COLUMNS), build_rule_table(spark, rules)
    )
    assert_rows_equal(verdicts_df.select(*RESULT), brute_force_filter(rows, rules))


def test_block_rules_propagate_to_aliases_unless_one_is_allowed(spark):
    make_blocked_link = '<link href="https://bad.example/{}" rel="Canonical">'.format
    rows = [
        (1, "http://mirror.example/a", make_blocked_link("a")),
        (
            2,
            "http://mirror.example/x/b",
            "<META http-equiv=refresh content=\"0; URL='../a'\">",
        ),
        (3, "https://www.mirror.example/x/b/?utm_source=feed#top", None),
        (4, "http://hop.example/0", ""),
        (5, "http://good.example/c", make_blocked_link("c")),
        (6, "http://mirror.example/c", make_blocked_link("c")),
        (7, "https://bad.example/c", ""),
        (
            8,
            "http://mirror.example/d",
            f"<!-- {make_blocked_link('a')} --><script>'{make_blocked_link('a')}'</script><link rel=icon href=a>",
        ),
    ]
    redirects = [
        (f"http://hop.example/{n}", f"http://hop.example/{(n + 1) % 20}")
        for n in range(20)
    ]
    redirects += [
        ("http://hop.example/10", "http://bad.example/z"),
        (None, "http://bad.example/z"),
    ]
    rules = build_rule_table(
        spark, [("block", "bad.example/"), ("allow", "good.example/")]
    )
    verdicts_df = filter_urls(
        table(spark, rows, COLUMNS),
        rules,
        make_df(spark, "source string, target string", redirects),
    )
    expected = [(page_id, None, "block", "bad.example/") for page_id in (1, 2, 3, 4)]
    expected += [
        (5, "good.example/", "allow", None),
        (6, None, "allow", "good.example/"),
    ]
    expected += [(7, "bad.example/", "block", None), (8, None, "allow", None)]
    assert_rows_equal(
        verdicts_df.select("page_id", "rule", "verdict", "alias_rule"), expected
    )


def test_reference_resolution_matches_urljoin(spark):
    references = [
        "g",
        "./g",
        "g/",
        "/g",
        "//h.example/g",
        "?y",
        "g?y#s",
        "#s",
        ".",
        "..",
        "../../../g",
        "ftp://h/",
    ]
    pairs = list(product(("http://a.example/b/c/d?q", "https://a.example"), references))
    df = make_df(spark, "base string, reference string", pairs)
    resolved_df = df.withColumn("url", resolve(F.col("base"), F.col("reference")))
    assert_rows_equal(resolved_df, [(*pair, urljoin(*pair)) for pair in pairs])


def test_empty_tables(spark):
    assert (
        filter_urls(
            table(spark, [], COLUMNS), build_rule_table(spark, URL_RULES)
        ).collect()
        == []
    )
    page_df = table(spark, [(1, "http://a.example/", "")], COLUMNS)
    assert filter_urls(page_df, build_rule_table(spark, [])).first().rule is None


def test_query_matches_brute_force(spark, sample_dir):
    expected = brute_force_filter(
        read_sample_rows(sample_dir, "pages", COLUMNS), URL_RULES
    )
    assert_rows_equal(url_verdicts(spark, sample_dir).select(*RESULT), expected)
