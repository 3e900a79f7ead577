import random
from statistics import fmean

from pyspark.sql import functions as F

from logtally.llm import queries, queries_sql
from logtally.llm.host_reputation import UrlRule, host_reputation, classify_urls
from logtally.llm.urls import extract_domain_and_suffix
from tests.llm.corpora import sort_rows, table, with_clashing_columns
from tests.support import assert_matches_sql

OUTCOMES_SCHEMA = "url string, bad boolean"


def create_pages_df(spark, urls):
    return with_clashing_columns(
        table(spark, "page_id bigint, url string", enumerate(urls))
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        None: ("", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "X://É.Example.COM/en/A?u=a://b#c": (
            "É.example.com",
            "/en/A",
            "example.com/en/",
            "block",
        ),
        "x://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "x://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "x://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "x://example.com?/en/": ("example.com", "", None, "allow"),
        "x://a.net:80/fr/": ("a.net:80", "/fr/", None, "allow"),
        "x://net/fr/\nx": ("net", "/fr/\nx", "net/fr/", "block"),
    }
    rules = [UrlRule("allow", "net", "/fr/"), *queries.URL_RULES]
    classified_df = classify_urls(
        create_pages_df(spark, [*cases, None]), table(spark, OUTCOMES_SCHEMA, []), rules
    )
    assert [row[1:5] for row in sorted(classified_df.collect())] == [
        *cases.values(),
        cases[None],
    ]
    assert classify_urls(
        create_pages_df(spark, []), table(spark, OUTCOMES_SCHEMA, [])
    ).isEmpty()


def test_extracts_registered_domain_and_suffix(spark):
    cases = [
        ("", "", ""),
        ("10.0.0.1:80", "10.0.0.1", ""),
        ("a.b.example.co.uk", "example.co.uk", "co.uk"),
        ("localhost", "localhost", "localhost"),
        ("me@www.example.org.:8080", "example.org", "org"),
    ]
    hosts_df = table(spark, "host string", cases)
    assert (
        sort_rows(
            hosts_df.select("host", *extract_domain_and_suffix(F.col("host"))).collect()
        )
        == cases
    )


def test_hosts_with_few_labels_inherit_domain_reputation(either_spark):
    def make_outcomes(host, n_bad, n_pages):
        return [(f"http://{host}/{page}", page < n_bad) for page in range(n_pages)]

    outcomes = [(None, True), ("http://silent.good0.com/", None)]
    for n in range(40):
        outcomes += make_outcomes(f"h{n}.good{n % 10}.com", n % 3, 20)
    for n in range(6):
        outcomes += make_outcomes(f"h{n}.farm.com", 19, 20)
    outcomes += make_outcomes("unlucky.good1.com", 1, 1) + make_outcomes(
        "hacked.good2.com", 190, 200
    )
    expected = {
        "new.farm.com": "block",
        "hacked.good2.com": "block",
        "unlucky.good1.com": "allow",
        "h2.good2.com": "allow",
        "new.elsewhere.org": "allow",
        "h0.farm.com": "allow",
    }
    pages_df = create_pages_df(
        either_spark, [f"https://{host}/" for host in expected] * 30
    )
    rules = [UrlRule("allow", "h0.farm.com")]
    classified_df = classify_urls(
        pages_df, table(either_spark, OUTCOMES_SCHEMA, outcomes), rules
    )
    assert sort_rows(classified_df["host", "verdict"].collect()) == sort_rows(
        [*expected.items()] * 30
    )
    assert "Python" not in classified_df._jdf.queryExecution().toString()


def test_shrinkage_reduces_error_and_lower_bounds_are_calibrated(spark):
    rng = random.Random(1)
    true_rates = {}
    for domain in range(600):
        domain_mean = rng.betavariate(2, 4)
        for host in range(10):
            true_rates[f"h{host}.d{domain}.org"] = rng.betavariate(
                20 * domain_mean, 20 * (1 - domain_mean)
            )
    outcomes = [
        (f"http://{host}/", rng.random() < rate)
        for host, rate in true_rates.items()
        for _ in range(rng.randint(1, 8))
    ]
    host_rows = host_reputation(table(spark, OUTCOMES_SCHEMA, outcomes)).collect()
    shrinkage_mse = fmean(
        (row.bad_rate - true_rates[row.host]) ** 2 for row in host_rows
    )
    raw_mse = fmean(
        (row.n_bad / row.n_labelled - true_rates[row.host]) ** 2 for row in host_rows
    )
    assert shrinkage_mse < raw_mse / 4
    assert (
        0.92
        < fmean(row.bad_rate_low <= true_rates[row.host] for row in host_rows)
        < 0.99
    )


def test_sample_pages_match_reference_sql(spark, usual_archive):
    verdicts_df = queries.url_verdicts(spark, usual_archive)
    matches_df = verdicts_df.select("page_id", "host", "path", "rule")
    assert_matches_sql(matches_df, queries_sql.URL_RULE_MATCHES, usual_archive)
    assert not verdicts_df.filter("n_bad > 0 AND n_bad < n_labelled").isEmpty()
