"""Hand-worked analysis cases."""

import time
import unicodedata

import pytest
from pyspark.sql import functions as F

from docsift.functions import analyzers as A
from docsift.functions import text


def _one(spark, col_fn, value):
    return spark.createDataFrame([(value,)], "v string").select(col_fn(F.col("v")).alias("r")).first()["r"]


def _terms(spark, analyzer, value):
    return [t["term"] for t in _one(spark, analyzer, value)]


@pytest.mark.parametrize("value, expected", [
    ("L'été 3.14 a_b e-mail x@y.com", ["L'été", "3.14", "a_b", "e", "mail", "x", "y.com"]),
    ("", []),
    ("亷脉 abc", ["亷脉", "abc"]),
])
def test_standard_tokenizer(spark, value, expected):
    assert _one(spark, text.standard_tokens, value) == expected


def test_icu_splits_han(spark):
    assert _one(spark, text.icu_tokens, "亷脉abc 詃") == ["亷", "脉", "abc", "詃"]


def test_unicode_folding(spark):
    assert _terms(spark, A.icu, "Đường Straße") == ["duong", "strasse"]
    assert _terms(spark, A.icu, "Été ÉTÉ") == ["ete", "ete"]


def test_ascii_folding_keeps_case(spark):
    assert _one(spark, text.ascii_fold, "Œuvre Ærø café") == "OEuvre AEro cafe"


def test_autocomplete_is_asymmetric(spark):
    assert _terms(spark, A.autocomplete_index, "Été") == ["e", "et", "ete"]
    assert _terms(spark, A.autocomplete_search, "Été") == ["ete"]


def test_trigrams_and_ngrams(spark):
    assert [g["term"] for g in _one(spark, lambda c: text.ngrams(c, 3, 3), "spark")] == ["spa", "par", "ark"]
    assert _one(spark, lambda c: text.ngrams(c, 3, 3), "ab") == []
    assert _one(spark, lambda c: text.ngram_tokens(c, 1, 2), "abc") == ["a", "ab", "b", "bc", "c"]
    assert _one(spark, lambda c: text.edge_ngram_tokens(c, 1, 2), "ab1 x") == ["a", "ab", "x"]


def test_stop_words_keep_gaps_and_trailing_option(spark):
    rules = A.AnalysisRules(stopwords={"en": frozenset({"a", "the"})})

    def toks(c):
        return text.map_terms(text.positioned(text.standard_tokens(c)), F.lower)

    removed = _one(spark, lambda c: rules.stop_filter("en")(toks(c)), "the green a")
    assert [(t["pos"], t["term"]) for t in removed] == [(1, "green")]
    kept = _one(spark, lambda c: rules.stop_filter("en", remove_trailing=False)(toks(c)), "green a")
    assert [t["term"] for t in kept] == ["green", "a"]


@pytest.mark.parametrize("host, found", [
    ("a." * 100_000 + "b", True), ("a1-" * 70_000 + "b.9", True), ("9." * 100_000, False), ("a" * 200_000, True)])
def test_very_long_mail_hosts(spark, host, found):
    tokens = _one(spark, text.url_email_tokens, f"me@{host}")
    assert (tokens[0] == "me@" + host.removesuffix(".9")) == found


def test_mail_hosts_end_in_their_last_letter(spark):
    hosts = ["a.b", "a..b", ".a", "a.1b2.3", "-a-.b-", "a.b.", "1.2", "a-.-", "x.y1.z"]
    want = ["a.b", "a", None, "a.1b", "-a-.b", "a.b", None, "a", "x.y1.z"]
    for host, end in zip(hosts, want):
        mails = [t for t in _one(spark, text.url_email_tokens, f"me@{host} ") if "@" in t]
        assert mails == ([f"me@{end}"] if end else [])


def test_url_email_tokens(spark):
    value = "see http://a.b/c?d=1). and john.doe@ex-ample.com. Ñab@x.com"
    assert _one(spark, text.url_email_tokens, value) == [
        "see", "http://a.b/c?d=1", "and", "john.doe@ex-ample.com", "Ñ", "ab@x.com"]


def test_whitespace_keeps_no_break_space(spark):
    assert _one(spark, text.whitespace_tokens, "a b c\td e") == ["a b", "c", "d", "e"]


LONG_WORDS = ["a1" * 50_000, "a." * 50_000 + "b", "é" * 100_000, "亷a1_" * 20_000]


@pytest.mark.parametrize("analyzer", [A.standard, A.simple, A.icu, A.AnalysisRules().html_standard])
def test_very_long_words(spark, analyzer):
    df = spark.createDataFrame([(w,) for w in LONG_WORDS], "v string")
    assert all(r[0] > 0 for r in df.select(F.size(analyzer(F.col("v")))).collect())


def test_addresses_in_long_runs(spark):
    assert len(_one(spark, text.url_email_tokens, "ab.1" * 20_000)) > 0
    assert _one(spark, text.url_email_tokens, "x@y.com1@z.org, (q@w.de)") == ["x@y.com", "1@z.org", "q@w.de"]


def test_hangul_folds_alike_in_both_forms(spark):
    word = "\uac00\uac01 \ud7a3x"
    assert _terms(spark, A.icu, word) == _terms(spark, A.icu, unicodedata.normalize("NFD", word))
    assert _one(spark, text.ascii_fold, "\U0001109a") == "\U00011099"  # decomposes into itself and a mark
