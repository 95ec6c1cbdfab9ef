"""Test URL rules against SQL, segmentation against brute force, and the classifier on unseen hosts. All URLs are synthetic."""

import math
from itertools import combinations, pairwise, product

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, isnotnull, when

from clickmill.llm import queries, queries_sql, url_filter
from clickmill.llm.url_filter import Classifier, Lexicon, Rule
from tests.builders import make_df
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.llm.corpora import (
    PAGES_SCHEMA,
    preserves_passthrough_columns,
    add_passthrough_columns,
)

SUSPICIOUS_WORDS = ["cheap", "win", "bonus", "hot"]
BENIGN_WORDS = ["garden", "roads", "library", "news", "essex"]
EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.org/es/",
        "://",
        "http://org",
        "http://org/",
        "HTTP://WWW.Example.ORG/es/1?x#y",
    ),
    *(
        "http://example.org/ES/",
        "http://badexample.org/es/",
        "http://example.org/en/12",
        "http://a.com/fr",
    ),
    *(
        "http://a.com?/de/",
        "http://a.com#/de/",
        "http://u@a.com:80/de/",
        "x://É.com/de/\n://b.org/",
        "http://.com/fr/",
    ),
    "http://" + "longname" * 2_000 + ".net/" + "x" * 50_000,
]


def select_rule_columns(classified_df):
    rule_verdict = when(isnotnull("rule"), classified_df.verdict)
    return classified_df.select(
        "page_id", "host", "path", "rule", rule_verdict.alias("verdict")
    )


def open_tables_with_pages(pages_df):
    conn = duckdb.connect()
    conn.register("pages", pages_df.toArrow())
    return conn


@settings(max_examples=100)
@given(
    st.text("abc", min_size=1, max_size=9),
    st.dictionaries(st.text("abc", max_size=3), st.floats(-9, -1)),
)
def test_segmentation_maximizes_log_probability(text, log_probs):
    lexicon = Lexicon(log_probs, -10.0)
    candidate_splits = (
        split
        for count in range(len(text))
        for split in combinations(range(1, len(text)), count)
    )
    max_log_prob = max(
        sum(
            lexicon.log_chance(text[start:end])
            for start, end in pairwise([0, *split, len(text)])
        )
        for split in candidate_splits
    )
    words = lexicon.segment(text)
    assert "".join(words) == text and math.isclose(
        sum(map(lexicon.log_chance, words)), max_log_prob
    )


def test_classifies_unseen_hosts_by_seed_word_cooccurrence(spark):
    word_pairs = [
        *product(SUSPICIOUS_WORDS, ["pills", "casino"]),
        *combinations(BENIGN_WORDS, 2),
    ]
    train_df = make_df(
        spark,
        PAGES_SCHEMA,
        ((0, f"http://www.{a}{b}.net/index", f"{a} and {b}") for a, b in word_pairs),
    )
    lexicon = url_filter.learn_lexicon(train_df, col("html"))
    assert lexicon.words_of("cheappills24.essexroads.net/a-b")[0] == [
        "cheap",
        "pills",
        "essex",
        "roads",
        "net",
    ]
    unseen_hosts = ["hotbonuswin", "pillscasino", "newsgardenroads", "somethingelse"]
    test_df = make_df(
        spark,
        PAGES_SCHEMA,
        [
            *(
                (page_id, f"http://{host}.net/", None)
                for page_id, host in enumerate(unseen_hosts)
            ),
            (9, None, None),
        ],
    )
    classified_df = url_filter.classify_urls(
        test_df, url_filter.train(train_df, lexicon, url_filter.has_seed_word())
    )
    assert [
        verdict
        for _, verdict in collect_sorted_rows(
            classified_df.select("page_id", "verdict")
        )
    ] == ["block"] * 2 + ["allow"] * 3


def test_reloaded_classifier_segments_concatenated_path_words(spark, tmp_path):
    word_pairs = [
        *product(SUSPICIOUS_WORDS, ["pills", "casino"]),
        *combinations(BENIGN_WORDS, 2),
    ]
    train_df = make_df(
        spark,
        PAGES_SCHEMA,
        (
            (0, f"http://{a}{b}.net/{b}{a}", f"<title>{a} {b}</title>")
            for a, b in word_pairs
        ),
    )
    trained = url_filter.train_from_seeds(train_df)
    trained.save(spark, str(tmp_path))
    loaded = Classifier.load(spark, str(tmp_path))
    assert loaded == trained and loaded.lexicon.words_of("x/pillscheap/1")[1] == [
        "pills",
        "cheap",
    ]
    test_df = make_df(
        spark,
        PAGES_SCHEMA,
        [
            (1, "http://other.net/hotbonuswin", None),
            (2, "http://other.net/essexnews", None),
        ],
    )
    assert collect_sorted_rows(
        url_filter.classify_urls(test_df, loaded).select("page_id", "verdict")
    ) == [(1, "block"), (2, "allow")]


def test_parses_rules_from_strings():
    assert Rule.parse("block:Example.org/ES/") == Rule("block", "example.org", "/ES/")
    assert Rule.parse("allow:org") == Rule("allow", "org", "/")
    with pytest.raises(ValueError, match="not of the form"):
        Rule.parse("deny:org/")


def test_rules_match_sql_on_edge_case_urls(spark):
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        ((page_id, url, None) for page_id, url in enumerate(EDGE_CASE_URLS * 2)),
    )
    lexicon = url_filter.learn_lexicon(pages_df, col("html"))
    input_df = add_passthrough_columns(pages_df, "host", "rule", "verdict", "word")
    classified_df = url_filter.classify_urls(
        input_df,
        url_filter.train(input_df, lexicon, col("page_id") == 7),
        queries.URL_RULES,
    )
    assert_matches_sql(
        select_rule_columns(classified_df),
        open_tables_with_pages(pages_df),
        queries_sql.URL_RULE_VERDICTS_SQL,
    )
    assert preserves_passthrough_columns(classified_df)


def test_rule_overrides_classifier(spark):
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [(None, "http://a.org/", None), (None, "http://a.net/", None)],
    )
    classified_df = url_filter.classify_urls(
        pages_df, Classifier(Lexicon({}, -10.0), 5.0, {}), queries.URL_RULES
    )
    assert collect_sorted_rows(classified_df.select("rule", "verdict")) == [
        (None, "block"),
        ("org/", "allow"),
    ]


def test_empty_input_yields_empty_model_and_no_verdicts(spark):
    empty_df = make_df(spark, PAGES_SCHEMA, [])
    classifier = url_filter.train(
        empty_df,
        url_filter.learn_lexicon(empty_df, col("html")),
        url_filter.has_seed_word(),
    )
    assert (classifier.prior, classifier.weights) == (
        0,
        {},
    ) and url_filter.classify_urls(empty_df, classifier).isEmpty()


def test_query_applies_rules_and_blocks_only_suspicious_hosts(spark, sample_dir):
    classified_df = queries.url_verdicts(spark, sample_dir)
    conn = open_tables_with_pages(queries.read_table(spark, sample_dir, "pages"))
    assert_matches_sql(
        select_rule_columns(classified_df), conn, queries_sql.URL_RULE_VERDICTS_SQL
    )
    model_verdicts_df = (
        classified_df.filter("rule IS NULL")
        .select(col("host").contains("-"), "verdict")
        .distinct()
    )
    assert collect_sorted_rows(model_verdicts_df) == [(False, "allow"), (True, "block")]
