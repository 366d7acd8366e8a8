"""Corpus analysis jobs over the article documents.

Each job reads the articles table, analyzes ``title`` and/or ``body`` with one
analyzer configuration and returns a token table
``(index_name, doc_type, doc_id, field, pos, term)``; the corpus jobs return
the cleaned text instead. All of them are narrow: one scan and one projection,
no shuffle, so they scale with the number of executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsift import KEY
from docsift.functions import analyzers as A
from docsift.functions import markup, text
from docsift.operators.tokens import tokenize
from docsift.sources.news import article_language, articles, rules

TITLE_BODY = {"title": "title", "body": "body"}
TITLE = {"title": "title"}
# Minimum token length of the length filter job; the maximum is the largest int.
LENGTH_MIN = 2
LENGTH_MAX = 2147483647


def _tokens(spark: SparkSession, data_dir: str, fields, analyzer) -> DataFrame:
    docs = articles(spark, data_dir, *fields.values())
    return tokenize(docs, fields, analyzer)


def tokens_standard(spark, data_dir):
    """Words of titles and bodies, unchanged."""
    return _tokens(spark, data_dir, TITLE_BODY, lambda v: text.positioned(text.standard_tokens(v)))


def tokens_icu(spark, data_dir):
    """Words with every Han ideograph on its own, case and accents kept."""
    return _tokens(spark, data_dir, TITLE_BODY, lambda v: text.positioned(text.icu_tokens(v)))


def tokens_lowercase(spark, data_dir):
    """Lowercased runs of letters."""
    return _tokens(spark, data_dir, TITLE_BODY, lambda v: text.positioned(text.lowercase_letter_tokens(v)))


def tokens_url_email(spark, data_dir):
    """Words, with URLs and e-mail addresses kept whole."""
    return _tokens(spark, data_dir, TITLE_BODY, lambda v: text.positioned(text.url_email_tokens(v)))


def tokens_whitespace(spark, data_dir):
    """Runs of non white space."""
    return _tokens(spark, data_dir, TITLE_BODY, lambda v: text.positioned(text.whitespace_tokens(v)))


def tokens_keyword(spark, data_dir):
    """Each title and body whole, as one token."""
    return _tokens(spark, data_dir, TITLE_BODY, lambda v: text.positioned(text.keyword_tokens(v)))


def tokens_edge_ngram(spark, data_dir):
    """Leading 1-2 character n-grams of each letter/digit run of titles."""
    return _tokens(spark, data_dir, TITLE, lambda v: text.positioned(text.edge_ngram_tokens(v, 1, 2)))


def tokens_ngram(spark, data_dir):
    """All 1-2 character n-grams of each letter/digit run of titles."""
    return _tokens(spark, data_dir, TITLE, lambda v: text.positioned(text.ngram_tokens(v, 1, 2)))


def _std(v):
    return text.positioned(text.standard_tokens(v))


def tokens_ascii_folded(spark, data_dir):
    """Standard words folded to ASCII, case kept."""
    return _tokens(spark, data_dir, TITLE_BODY, lambda v: text.map_terms(_std(v), text.ascii_fold))


def tokens_unicode_folded(spark, data_dir):
    """Standard words lowercased and folded."""
    return _tokens(spark, data_dir, TITLE_BODY, lambda v: text.map_terms(_std(v), text.unicode_fold))


def tokens_lowercased(spark, data_dir):
    """Standard words lowercased, accents kept."""
    return _tokens(spark, data_dir, TITLE_BODY, lambda v: text.map_terms(_std(v), F.lower))


def tokens_length_filtered(spark, data_dir):
    """Standard words of at least two characters; positions keep their gaps."""
    return _tokens(spark, data_dir, TITLE_BODY,
                   lambda v: text.keep_terms(_std(v), lambda t: F.length(t).between(LENGTH_MIN, LENGTH_MAX)))


def tokens_prefixes(spark, data_dir):
    """Each standard word expanded to its 1-2 character prefixes at its pos."""
    return _tokens(spark, data_dir, TITLE_BODY, lambda v: text.expand_prefixes(_std(v), 1, 2))


def tokens_substrings(spark, data_dir):
    """Each standard word expanded to all 1-2 character n-grams with offsets."""
    df = _tokens(spark, data_dir, TITLE_BODY, lambda v: text.expand_ngrams(_std(v), 1, 2))
    return df.select(*KEY, "field", "pos", "term", "offset")


def tokens_trigrams(spark, data_dir):
    """Each standard word expanded to its character trigrams with offsets."""
    df = _tokens(spark, data_dir, TITLE_BODY, lambda v: text.expand_ngrams(_std(v), 3, 3))
    return df.select(*KEY, "field", "pos", "term", "offset")


def tokens_stop_filtered(spark, data_dir):
    """Lowercased words minus the English stop list; gaps stay."""
    stop = A.AnalysisRules.from_table(rules(spark, data_dir)).stop_filter("en_stop")
    return _tokens(spark, data_dir, TITLE_BODY, lambda v: stop(text.map_terms(_std(v), F.lower)))


def analyze_standard(spark, data_dir):
    return _tokens(spark, data_dir, TITLE_BODY, A.standard)


def analyze_simple(spark, data_dir):
    return _tokens(spark, data_dir, TITLE_BODY, A.simple)


def analyze_icu(spark, data_dir):
    return _tokens(spark, data_dir, TITLE_BODY, A.icu)


def analyze_autocomplete(spark, data_dir):
    """Index-side autocomplete terms of titles (prefixes of folded words)."""
    return _tokens(spark, data_dir, TITLE, A.autocomplete_index)


def analyze_custom(spark, data_dir):
    """Bodies through the custom html_standard analyzer."""
    analysis = A.AnalysisRules.from_table(rules(spark, data_dir))
    return _tokens(spark, data_dir, {"body": "body"}, analysis.html_standard)


def analyze_chains(spark, data_dir, chains=None):
    """Bodies through analyzers that the caller assembles (name -> analyzer, see ``analyzers.chain``).

    The default ones fold bodies but keep the original words, keep links whole,
    and drop stop words before lowercasing."""
    analysis = A.AnalysisRules.from_table(rules(spark, data_dir))
    lower = lambda tokens: text.map_terms(tokens, F.lower)
    chains = chains or {
        "folded": A.chain([markup.html_strip, analysis.mapping("html_standard")], text.standard_tokens,
                          [text.fold_keeping_original]),
        "links": A.chain([markup.html_strip], text.url_email_tokens,
                         [lower, lambda tokens: text.keep_terms(tokens, lambda t: F.length(t) >= 3)]),
        "stopped": A.chain([], text.whitespace_tokens, [analysis.stop_filter("en_stop"), lower]),
    }
    bodies = articles(spark, data_dir, "body")
    out = [bodies.select(F.lit(name).alias("analyzer"), *KEY, F.inline(analyzer(F.col("body"))))
           for name, analyzer in chains.items()]
    return reduce(DataFrame.unionByName, out)


def analyze_language(spark, data_dir):
    """Titles through the language analyzer of their index, into title.lang_<code>."""
    docs = article_language(spark, data_dir, "title")
    analyzed = docs.select(
        *KEY,
        F.concat(F.lit("title.lang_"), F.col("lang_code")).alias("field"),
        F.concat(F.col("lang_code"), F.lit("_index_standard")).alias("analyzer"),
        F.inline(A.language_analyzer(None)(F.col("title"))),
    )
    return analyzed.where(F.col("field").isNotNull()).select(*KEY, "field", "pos", "term", "analyzer")


def corpus_html_strip(spark, data_dir):
    """Article bodies without markup, references decoded."""
    docs = articles(spark, data_dir, "body").where(F.col("body").isNotNull())
    return docs.select(*KEY, markup.html_strip(F.col("body")).alias("text"))


def corpus_char_mapping(spark, data_dir):
    """Article bodies rewritten by the html_standard character mapping rules."""
    analysis = A.AnalysisRules.from_table(rules(spark, data_dir))
    docs = articles(spark, data_dir, "body").where(F.col("body").isNotNull())
    return docs.select(*KEY, analysis.mapping("html_standard")(F.col("body")).alias("text"))


# --- reference SQL (DuckDB) for the jobs SQL can state --------------------------

def _sql_str(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_FIELD_VALUES_SQL = """
    fv AS (SELECT index_name, doc_type, doc_id, 'title' AS field, title AS v FROM articles
           UNION ALL SELECT index_name, doc_type, doc_id, 'body', body FROM articles)"""


def _tokens_sql(tokens: str, where: str = "TRUE") -> str:
    return f"""
WITH {_FIELD_VALUES_SQL.strip()},
    t AS (SELECT index_name, doc_type, doc_id, field, {tokens} AS toks FROM fv WHERE v IS NOT NULL),
    p AS (SELECT index_name, doc_type, doc_id, field, unnest(generate_series(0, len(toks) - 1)) AS pos,
                 unnest(toks) AS term FROM t)
SELECT index_name, doc_type, doc_id, field, pos::INTEGER AS pos, term FROM p WHERE {where}"""


_WORDS = f"regexp_extract_all(v, {_sql_str(text.PLAIN_WORD)})"
# Java's white space: space, line and paragraph separators except the no-break
# spaces, plus tab, LF, VT, FF, CR and U+001C-U+001F.
_JAVA_SPACE = r"\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}"

TOKENS_STANDARD_SQL = _tokens_sql(_WORDS)
TOKENS_LOWERCASED_SQL = _tokens_sql(f"list_transform({_WORDS}, lambda x: lower(x))")
ANALYZE_STANDARD_SQL = TOKENS_LOWERCASED_SQL
TOKENS_KEYWORD_SQL = _tokens_sql("CASE WHEN v = '' THEN []::VARCHAR[] ELSE [v] END")
TOKENS_WHITESPACE_SQL = _tokens_sql(f"regexp_extract_all(v, {_sql_str('[^' + _JAVA_SPACE + ']+')})")
TOKENS_LENGTH_FILTERED_SQL = _tokens_sql(_WORDS, f"length(term) BETWEEN {LENGTH_MIN} AND {LENGTH_MAX}")
TOKENS_STOP_FILTERED_SQL = _tokens_sql(
    f"list_transform({_WORDS}, lambda x: lower(x))",
    "term NOT IN (SELECT source FROM analysis_rules WHERE kind = 'stopword' AND analyzer = 'en_stop')")
TOKENS_PREFIXES_SQL = f"""
WITH base AS ({_tokens_sql(_WORDS)})
SELECT index_name, doc_type, doc_id, field, pos, left(term, n::INTEGER) AS term
FROM base, LATERAL (SELECT unnest(generate_series(1, least(2, length(term)))) AS n)"""
