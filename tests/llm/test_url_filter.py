import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.llm.corpora import table
from tests.rows import FORCE_LARGE_DATA_CONFIG
from tickloom.llm.plans import URL_RULES
from tickloom.llm.url_filter import UrlRule, TemplateSettings, classify_urls
from tickloom.session import temporary_settings

PAGE_SCHEMA = "page_id long, url string"


def test_longest_matching_rule_takes_precedence(spark):
    deep_path = "/a" * 5000
    cases = [
        (
            "HTTP://M.Example.ORG/es/X?q=/#f",
            "m.example.org",
            "/es/X",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/en/2#a://b", "example.org", "/en/2", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
        ("://com/de/\n", "com", "/de/\n", "com/de/", "block"),
        ("http://É.com/DE/", "É.com", "/DE/", None, "allow"),
        (f"http://deep.net{deep_path}", "deep.net", deep_path, None, "allow"),
        *((url, "", "", None, "allow") for url in (None, None, "", "example.org/es/")),
    ]
    ids = [*range(len(cases) - 4), None, None, 1, 1]
    pages_df = table(
        spark, PAGE_SCHEMA, [(page_id, case[0]) for page_id, case in zip(ids, cases)]
    )
    classified_df = classify_urls(
        pages_df, URL_RULES, settings=TemplateSettings(levels=1)
    )
    expected = [(page_id, *case[1:]) for page_id, case in zip(ids, cases)]
    assert_same_rows(classified_df.drop("template", "purity"), expected)


def test_templates_propagate_labels_to_unseen_urls(spark):
    users = ["ann", "bob", "cy", "di", "ed", "flo", "gus", "hal"]
    labelled_urls = [
        *((f"a.net/user/{name}/ads", True) for name in users),
        *((f"a.net/user/{name}/posts", False) for name in users),
        *(
            (f"a.net/shop/{kind}/{n}", True)
            for kind in ("hats", "cups")
            for n in range(2)
        ),
        *((f"a.net/shop/help/{n}", False) for n in range(60)),
        *(
            (f"b.net/{kind}/{n}.html", True)
            for kind in ("tag", "sort")
            for n in range(3)
        ),
        ("c.net/once", True),
    ]
    expected = {
        "a.net/user/zoe/ads": ("/user/*/ads", 9 / 10, "block"),
        "a.net/user/zoe/posts": ("/user/*/posts", 1 / 10, "allow"),
        "a.net/shop/help/77": ("/shop/help/{n}", 1 / 62, "allow"),
        "a.net/shop/hats/77": ("/shop/hats/{n}", 3 / 4, "allow"),
        "b.net/tag/900.html": ("/*/{n}.html", 7 / 8, "block"),
        "b.net/about/0123456789abcdef0": ("/about/{id}", 1 / 2, "allow"),
        "c.net/once": ("/once", 2 / 3, "allow"),
        "d.net/user/zoe/ads": ("/user/zoe/ads", 1 / 2, "allow"),
    }
    rows = [(0, f"https://{url}", label) for url, label in labelled_urls]
    rows += [
        (page_id, f"https://{url}", None) for page_id, url in enumerate(expected, 1)
    ]
    with temporary_settings(spark, FORCE_LARGE_DATA_CONFIG):
        classified_df = classify_urls(
            table(spark, f"{PAGE_SCHEMA}, bad boolean", rows), is_unwanted=F.col("bad")
        )
        assert_same_rows(
            classified_df.filter("page_id > 0").select(
                "page_id", "template", "purity", "verdict"
            ),
            [(page_id, *result) for page_id, result in enumerate(expected.values(), 1)],
        )


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(table(spark, PAGE_SCHEMA, []), URL_RULES).isEmpty()


def test_rejects_unknown_verdict(spark):
    with pytest.raises(ValueError, match="verdict"):
        classify_urls(table(spark, PAGE_SCHEMA, []), [UrlRule("org", "/", "maybe")])
