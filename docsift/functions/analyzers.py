"""Named analyzers: char filters, one tokenizer and token filters composed into a
single Column expression ``string -> array<struct<pos:int, term:string>>``.

Built-in analyzers need nothing but the text. The custom ``html_standard``
analyzer and the stop-word filters read their rules from the analysis rules
table, which is small, fixed configuration (see :class:`AnalysisRules`).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsift.functions import markup, text
from docsift.sources.tables import config_rows

Analyzer = Callable[[Column], Column]

# Longest autocomplete prefix indexed for a word.
AUTOCOMPLETE_MAX_PREFIX = 20
# Languages with their own analyzer; every other language falls back to the first.
LANGUAGE_ANALYZED = ("en_us", "vi_vn")


def standard(v: Column) -> Column:
    """Standard analyzer: standard words, lowercased."""
    return text.map_terms(text.positioned(text.standard_tokens(v)), F.lower)


def simple(v: Column) -> Column:
    """Simple analyzer: lowercased runs of letters."""
    return text.positioned(text.lowercase_letter_tokens(v))


def icu(v: Column) -> Column:
    """Multilingual preset: Han split per character, then Unicode folding."""
    return text.map_terms(text.positioned(text.icu_tokens(v)), text.unicode_fold)


def autocomplete_index(v: Column) -> Column:
    """Index side of autocomplete: folded words expanded to 1..20-char prefixes."""
    return text.expand_prefixes(icu(v), 1, AUTOCOMPLETE_MAX_PREFIX)


def autocomplete_search(v: Column) -> Column:
    """Search side of autocomplete: folded words, no prefixes."""
    return icu(v)


def keyword(v: Column) -> Column:
    """Not analyzed: the whole value, the empty string included."""
    return F.when(v.isNull(), F.array().cast("array<struct<pos:int,term:string>>")).otherwise(
        text.positioned(F.array(v)))


def language_analyzer(lang_code: str | None) -> Analyzer:
    """``<lang>_index_standard`` / ``<lang>_search_standard``. Both supported
    languages use the multilingual preset without stemming, and unknown
    languages fall back to ``en_us``, so every code resolves to :func:`icu`."""
    return icu


def chain(char_filters: Iterable[Callable[[Column], Column]], tokenizer: Callable[[Column], Column],
          token_filters: Iterable[Callable[[Column], Column]]) -> Analyzer:
    """An analyzer from any character filters (text to text), a tokenizer (text to
    tokens) and token filters (positioned tokens to positioned tokens), applied
    in the order given. Filters never renumber positions."""
    char_filters, token_filters = tuple(char_filters), tuple(token_filters)

    def analyze(v: Column) -> Column:
        for f in char_filters:
            v = f(v)
        tokens = text.positioned(tokenizer(v))
        for f in token_filters:
            tokens = f(tokens)
        return tokens
    return analyze


@dataclass(frozen=True)
class AnalysisRules:
    """Character-mapping rules per analyzer and stop-word lists per name."""

    char_mappings: dict[str, tuple[tuple[str, str], ...]] = field(default_factory=dict)
    stopwords: dict[str, frozenset[str]] = field(default_factory=dict)

    @staticmethod
    def from_table(rules: DataFrame) -> AnalysisRules:
        rows = sorted(config_rows(rules.select("rule_id", "analyzer", "kind", "source", "target")),
                      key=lambda r: r["rule_id"])
        maps: dict[str, list[tuple[str, str]]] = {}
        stops: dict[str, set[str]] = {}
        for r in rows:
            if r["kind"] == "char_mapping" and r["source"]:
                maps.setdefault(r["analyzer"], []).append((r["source"], r["target"] or ""))
            elif r["kind"] == "stopword" and r["source"] is not None:
                stops.setdefault(r["analyzer"], set()).add(r["source"])
        return AnalysisRules({k: tuple(v) for k, v in maps.items()},
                             {k: frozenset(v) for k, v in stops.items()})

    def mapping(self, analyzer: str) -> Callable[[Column], Column]:
        rules = self.char_mappings.get(analyzer, ())
        return lambda c: markup.char_mapping(c, rules)

    def stop_filter(self, list_name: str, remove_trailing: bool = True) -> Callable[[Column], Column]:
        """Positioned tokens minus stop words; with remove_trailing off the last
        token stays even when it is a stop word."""
        words = sorted(self.stopwords.get(list_name, frozenset()))

        def apply(ptoks: Column) -> Column:
            if not words:
                return ptoks
            stop = F.array(*[F.lit(w) for w in words])
            if remove_trailing:
                return F.filter(ptoks, lambda t: ~F.array_contains(stop, t.getField("term")))
            last = F.size(ptoks) - 1
            return F.filter(ptoks, lambda t, i: ~F.array_contains(stop, t.getField("term")) | (i == last))

        return apply

    def html_standard(self, v: Column) -> Column:
        """Custom analyzer: HTML strip, character mapping, standard tokenizer,
        lowercase and ASCII folding."""
        cleaned = self.mapping("html_standard")(markup.html_strip(v))
        toks = text.positioned(text.standard_tokens(cleaned))
        return text.map_terms(text.map_terms(toks, F.lower), text.ascii_fold)

    def resolve(self, name: str | None) -> Analyzer:
        """An analyzer by its declared name."""
        if name is None or name == "standard":
            return standard
        if name == "simple":
            return simple
        if name == "html_standard":
            return self.html_standard
        if name in ("icu", "icu-analyzer"):
            return icu
        if name == "general_index_autocomplete":
            return autocomplete_index
        if name == "general_search_autocomplete":
            return autocomplete_search
        for suffix in ("_index_standard", "_search_standard"):
            if name.endswith(suffix):
                return language_analyzer(name[: -len(suffix)])
        raise ValueError(f"unknown analyzer {name!r}")
