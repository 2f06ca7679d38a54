"""Tests for URL rules, word segmentation and naive Bayes classification on synthetic URLs."""

import math
import random
from itertools import combinations, islice, pairwise, product

import pytest

from parcelscope.llm.queries import URL_RULES
from parcelscope.llm.segmentation import (
    LISTED_WORD_SHARE,
    UNKNOWN_LETTER_COST,
    UNKNOWN_WORD_PENALTY,
    UnigramModel,
    compute_unigram_costs,
    segment_names,
)
from parcelscope.llm.url_filter import (
    UNWANTED_WORDS,
    Rule,
    apply_rules,
    classify_urls,
    train_url_classifier,
)
from parcelscope.operators.staging import BROADCAST_LIMIT_SETTING
from tests.llm.support import table
from tests.support import settings

PAGES_SCHEMA = "page_id long, url string"
LABELLED_URLS_SCHEMA = "host string, path string, ruling string"
RULES_SCHEMA = "verdict string, host string, path string"


@pytest.fixture(scope="module")
def unigrams(spark):
    texts = [
        ("The best online garden news, the alphabet of cheap loans.",),
        (None,),
        ("",),
    ]
    return compute_unigram_costs(table(spark, texts, "text string"), UNWANTED_WORDS)


def make_distinct_words(count):
    """Return `count` distinct synthetic words of six consonants each."""
    return ["".join(x) for x in islice(product("jkmqvwz", repeat=6), count)]


def test_viterbi_finds_minimum_cost_segmentation():
    rng = random.Random(0)
    vocabulary = ["".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(9)]
    costs = {word: rng.uniform(2, 14) for word in vocabulary}

    def compute_cost(words):
        oov_costs = [
            math.log(UNKNOWN_WORD_PENALTY) + UNKNOWN_LETTER_COST * len(word)
            for word in words
        ]
        return sum(
            min(costs.get(word, oov_cost), oov_cost)
            for word, oov_cost in zip(words, oov_costs)
        )

    all_boundaries = [
        boundaries
        for count in range(8)
        for boundaries in combinations(range(1, 8), count)
    ]
    for name in ("".join(rng.choices("abc", k=8)) for _ in range(100)):
        result = UnigramModel(costs).segment(name)
        segmentations = (
            [name[a:b] for a, b in pairwise([0, *boundaries, 8])]
            for boundaries in all_boundaries
        )
        assert "".join(result) == name and compute_cost(result) == pytest.approx(
            min(map(compute_cost, segmentations))
        )


def test_host_segmentation_uses_rarest_words_in_large_vocabulary(spark):
    texts = [(" ".join(make_distinct_words(101_000)),), ("garden lantern",)]
    unigrams = compute_unigram_costs(table(spark, texts, "text string"))
    classifier = train_url_classifier(table(spark, [], LABELLED_URLS_SCHEMA), unigrams)
    (result,) = classify_urls(
        table(spark, [(1, "x://gardenlantern")], PAGES_SCHEMA), [], classifier
    ).collect()
    assert result.tokens == ["host:garden", "host:lantern"]


def test_join_based_segmentation_matches_full_vocabulary_model(spark):
    rng = random.Random(2)
    corpus_words = [
        "".join(rng.choices("abé", k=rng.randint(1, 5))) for _ in range(60)
    ] + ["c" * 24]
    frequencies = {
        word: corpus_words.count(word) / len(corpus_words) for word in corpus_words
    } | {"cc": LISTED_WORD_SHARE}
    unigrams = compute_unigram_costs(
        table(spark, [(" ".join(corpus_words),)], "text string"),
        ["cc", corpus_words[0]],
    )
    costs = dict(unigrams.collect())
    assert costs == pytest.approx(
        {word: -math.log(frequency) for word, frequency in frequencies.items()}
    )
    names = ["".join(rng.choices("abcé", k=size)) for size in range(90)] + [
        "c" * 26
    ] * 2
    with settings(spark, {BROADCAST_LIMIT_SETTING: "0"}):
        result = segment_names(
            table(spark, zip(names), "name string"), unigrams
        ).collect()
    assert sorted(result) == [
        (name, UnigramModel(costs).segment(name)) for name in sorted(set(names))
    ]


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://WWW.Example.org/es/1?a": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
        ),
        "http://example.org/en/17#/es/": ("example.org", "/en/17", "example.org/en/1"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/"),
        "http://example.org?/es/": ("example.org", "", None),
        "x://com/de/a://b\n": ("com", "/de/a://b\n", "com/de/"),
        "http://É.com:80/fr/": ("É.com:80", "/fr/", None),
        "example.org/es/": ("", "", None),
        None: ("", "", None),
    }
    result = apply_rules(table(spark, enumerate(expected), PAGES_SCHEMA), URL_RULES)
    assert [row[1:4] for row in sorted(result.collect())] == list(expected.values())


def test_weights_match_multinomial_naive_bayes(spark, unigrams):
    rows = [
        ("cheaploans", "/loans", "block"),
        ("cheapnews", "", "allow"),
        ("news", None, None),
    ]
    labelled = table(spark, rows, LABELLED_URLS_SCHEMA)
    classifier = train_url_classifier(labelled, unigrams, unwanted_words=[])
    likelihood_ratios = {
        "host:cheap": 1,
        "host:loans": 2,
        "path:loans": 2,
        "host:news": 1 / 3,
    }
    assert classifier.bias == pytest.approx(math.log(2 / 3))
    weights = dict(classifier.weights.collect())
    assert weights == pytest.approx(
        {token: math.log(ratio) for token, ratio in likelihood_ratios.items()}
    )


def test_embedded_unwanted_words_block_url_unless_allowed_by_rule(spark, unigrams):
    classifier = train_url_classifier(table(spark, [], LABELLED_URLS_SCHEMA), unigrams)
    expected = {
        "http://bestonlinecasino.test/": "block",
        "http://bestonlinecasino.org/": "allow",
        "http://thealphabet.test/": "allow",
        f"http://garden.test/{'news' * 5000}%20cheappills": "block",
        "": "allow",
        None: "allow",
    }
    pages = table(
        spark,
        [*enumerate(expected), (None, ""), (None, "")],
        PAGES_SCHEMA,
        clashing=True,
    )
    result = (
        classify_urls(pages, URL_RULES, classifier).orderBy("page_id").collect()[2:]
    )
    assert [row.verdict for row in result] == list(expected.values())
    assert result[0].tokens == ["host:best", "host:online", "host:casino", "host:test"]
    assert classify_urls(pages.limit(0), [], classifier).collect() == []


def test_learns_words_that_cooccur_with_unwanted_words(spark, unigrams):
    rows = [("cheapcasinoloans", "", None)] * 5 + [("gardennews", "", None)] * 20
    classifier = train_url_classifier(
        table(spark, rows, LABELLED_URLS_SCHEMA), unigrams
    )
    pages = table(spark, enumerate(["x://cheaploans", "x://thegarden"]), PAGES_SCHEMA)
    verdicts = classify_urls(pages, [], classifier).select("page_id", "verdict")
    assert dict(verdicts.collect()) == {0: "block", 1: "allow"}


@pytest.mark.parametrize("broadcast_limit", ["0", "100000000"])
def test_rare_host_token_retains_weight_in_large_vocabulary(
    spark, unigrams, broadcast_limit
):
    common_words = make_distinct_words(101_000)
    paths = [
        "/".join(common_words[i : i + 500]) for i in range(0, len(common_words), 500)
    ]
    rows = [
        ("", path, label) for path in paths for label in ("allow", "allow", "block")
    ]
    rows += [("ruru", "", "block")] * 2
    pages = table(
        spark,
        enumerate(["x://ruru", "x://ruru/1", "x://ruru.ruru", "x://dudu"]),
        PAGES_SCHEMA,
    )
    with settings(spark, {BROADCAST_LIMIT_SETTING: broadcast_limit}):
        classifier = train_url_classifier(
            table(spark, rows, LABELLED_URLS_SCHEMA), unigrams, unwanted_words=[]
        )
        result = sorted(classify_urls(pages, [], classifier).collect())
    assert [row.verdict for row in result] == ["block", "block", "block", "allow"]
    assert classifier.weights.count() == len(common_words) + 1
    prior_odds = (len(paths) + 3) / (2 * len(paths) + 1)
    likelihood_ratio = 3 * (3 * len(common_words) + 2) / (2 * len(common_words) + 4)
    posterior_odds = [prior_odds * likelihood_ratio**count for count in (1, 1, 2, 0)]
    assert [row.block_probability for row in result] == pytest.approx(
        [x / (1 + x) for x in posterior_odds]
    )


@pytest.mark.parametrize("broadcast_limit", ["0", "1000000"])
def test_rules_dataframe_is_equivalent_to_rules_list(spark, broadcast_limit):
    rng = random.Random(1)

    def random_host_and_path(max_labels, max_path_chars):
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, max_labels)))
        return host, "/" + "".join(rng.choices("xy", k=rng.randint(0, max_path_chars)))

    rows = [
        (rng.choice(["allow", "block"]), *random_host_and_path(2, 3)) for _ in range(25)
    ]
    rows += [("allow", "a.a", "/"), ("block", "a.a", "/"), ("block", "b.b.b", "")]
    malformed_rows = [
        ("block", "b.b.b", None),
        ("block", None, "/"),
        (None, "a", "/"),
        ("maybe", "b", "/"),
    ]
    urls = [
        *enumerate("x://" + "".join(random_host_and_path(4, 4)) for _ in range(400)),
        (-1, None),
    ] * 2
    pages = table(spark, urls, PAGES_SCHEMA, clashing=True)
    expected = sorted(apply_rules(pages, [Rule(*row) for row in rows]).collect())
    assert {row.ruling for row in expected} == {"allow", "block", None}
    with settings(spark, {BROADCAST_LIMIT_SETTING: broadcast_limit}):
        assert (
            sorted(
                apply_rules(
                    pages, table(spark, rows + malformed_rows, RULES_SCHEMA)
                ).collect()
            )
            == expected
        )
        assert {
            row.rule
            for row in apply_rules(pages, table(spark, [], RULES_SCHEMA)).collect()
        } == {None}
