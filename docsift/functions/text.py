"""Tokenizers and token filters as Spark Column expressions.

Every function here maps a string (or token) Column to a Column, so a whole
analysis chain compiles into one projection that runs inside the JVM: no Python
is called per row. Token arrays are ``array<string>``; filters that must keep
position gaps work on ``array<struct<pos:int, term:string>>`` ("positioned
tokens", see :func:`positioned`).
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word boundaries approximating Unicode UAX #29 without lookaround: letter runs
# (with marks) joined by ' . :, digit runs joined by ' . , ;, and underscores.
# Possessive repeats keep the matcher's stack flat however long a word is.
WORD = r"(?:[\p{L}\p{M}]++(?:['.:][\p{L}\p{M}]++)*+|\p{N}++(?:['.,;]\p{N}++)*+|_++)++"
# The same words for regex engines without possessive repeats.
PLAIN_WORD = WORD.replace("++", "+").replace("*+", "*")

# Han ideograph ranges that the script-aware tokenizer cuts one character at a time.
HAN = r"\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{F900}-\x{FAFF}"
_LM_NO_HAN = r"[\p{L}\p{M}&&[^" + HAN + r"]]"
WORD_HAN_SPLIT = (
    r"[" + HAN + r"]|(?:" + _LM_NO_HAN + r"++(?:['.:]" + _LM_NO_HAN + r"++)*+"
    r"|\p{N}++(?:['.,;]\p{N}++)*+|_++)++"
)

# White space for URL ends: Unicode white space, U+001C-U+001F and the no-break spaces.
_URL_SPACE = r"\p{javaWhitespace}\x{85}\x{A0}\x{2007}\x{202F}"
URL = r"https?://(?:[^" + _URL_SPACE + r"<>\"]*[^" + _URL_SPACE + r"<>\".,;!?)])?"
# An address starts where its run of characters starts, or right after the last match. Its host is read in stretches that
# end in a letter, so that no match has to be given back, however long the host is.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+\-]))[A-Za-z0-9._%+\-]++@(?=[A-Za-z0-9\-])"
         r"(?:(?:[0-9\-]++|\.(?=[A-Za-z0-9\-]))*+[A-Za-z]++)++")

# Letter-to-ASCII replacements that canonical decomposition does not provide:
# ligatures and letters with a stroke, as used by ASCII folding.
FOLD_EXTRA_SINGLE = {"ø": "o", "Ø": "O", "đ": "d", "Đ": "D", "ł": "l", "Ł": "L"}
FOLD_EXTRA_MULTI = {"ß": "ss", "æ": "ae", "Æ": "AE", "œ": "oe", "Œ": "OE", "ﬁ": "fi", "ﬂ": "fl"}


@lru_cache(maxsize=1)
def _decomposition_table() -> tuple[str, str]:
    """Characters whose canonical decomposition, minus combining marks, is one
    different character; derived from the Unicode database of this Python."""
    src, dst = [], []
    for cp in range(0x80, 0x110000):
        ch = chr(cp)
        if 0xD800 <= cp <= 0xDFFF:
            continue
        nfd = unicodedata.normalize("NFD", ch)
        if nfd == ch:
            continue
        base = "".join(c for c in nfd if not unicodedata.category(c).startswith("M"))
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    for k, v in FOLD_EXTRA_SINGLE.items():
        src.append(k)
        dst.append(v)
    return "".join(src), "".join(dst)


def is_blank(c: Column) -> Column:
    return c.isNull() | (c == F.lit(""))


# --- tokenizers: string -> array<string> ------------------------------------

def standard_tokens(c: Column) -> Column:
    """Words by the WORD pattern, unchanged."""
    return F.regexp_extract_all(c, F.lit(WORD), 0)


def icu_tokens(c: Column) -> Column:
    """Standard words, but every Han ideograph is a token of its own."""
    return F.regexp_extract_all(c, F.lit(WORD_HAN_SPLIT), 0)


def lowercase_letter_tokens(c: Column) -> Column:
    """Maximal runs of letters after lowercasing (the simple analyzer)."""
    return F.regexp_extract_all(F.lower(c), F.lit(r"\p{L}+"), 0)


def whitespace_tokens(c: Column) -> Column:
    """Runs of non white space; no-break spaces stay inside tokens."""
    return F.regexp_extract_all(c, F.lit(r"\P{javaWhitespace}+"), 0)


def keyword_tokens(c: Column) -> Column:
    """The whole value as one token; null or empty gives none."""
    return F.when(is_blank(c), F.array().cast("array<string>")).otherwise(F.array(c))


def url_email_tokens(c: Column) -> Column:
    """URLs and e-mail addresses whole; the text between them as standard words.

    The specials are found left to right first; ``split`` on the same pattern
    yields the gaps between them, so gap ``i`` is followed by special ``i``.
    """
    special = f"(?:{URL})|(?:{EMAIL})"
    specials = F.regexp_extract_all(c, F.lit(special), 0)
    gaps = F.split(c, special, -1)
    return F.flatten(
        F.transform(
            gaps,
            lambda g, i: F.concat(
                standard_tokens(g),
                F.when(i < F.size(specials), F.array(F.element_at(specials, i + 1))).otherwise(
                    F.array().cast("array<string>")
                ),
            ),
        )
    )


def char_class_runs(c: Column, token_chars: tuple[str, ...] = ("letter", "digit")) -> Column:
    """Maximal runs of the given character classes (for the n-gram tokenizers).

    With no classes the whole value is one run.
    """
    classes = {
        "letter": r"\p{L}",
        "digit": r"\p{Nd}",
        "whitespace": r"\p{javaWhitespace}",
        "punctuation": r"\p{P}",
        "symbol": r"\p{S}",
    }
    if not token_chars:
        return keyword_tokens(c)
    cls = "".join(classes[t] for t in token_chars)
    return F.regexp_extract_all(c, F.lit(f"[{cls}]+"), 0)


def edge_ngram_tokens(c: Column, min_gram: int = 1, max_gram: int = 2,
                      token_chars: tuple[str, ...] = ("letter", "digit")) -> Column:
    """Prefixes of each run, shortest first, run by run."""
    return F.flatten(F.transform(char_class_runs(c, token_chars),
                                 lambda r: prefixes(r, min_gram, max_gram)))


def ngram_tokens(c: Column, min_gram: int = 1, max_gram: int = 2,
                 token_chars: tuple[str, ...] = ("letter", "digit")) -> Column:
    """All substrings of each run by start, then length."""
    return F.flatten(F.transform(char_class_runs(c, token_chars),
                                 lambda r: F.transform(ngrams(r, min_gram, max_gram),
                                                       lambda s: s.getField("term"))))


# --- per-token expansions ----------------------------------------------------

def prefixes(tok: Column, min_gram: int, max_gram: int) -> Column:
    """Prefixes of length min_gram..min(max_gram, length); empty when too short."""
    n = F.length(tok)
    return F.when(
        n >= min_gram,
        F.transform(F.sequence(F.lit(min_gram), F.least(F.lit(max_gram), n)),
                    lambda k: F.substring(tok, 1, k)),
    ).otherwise(F.array().cast("array<string>"))


def ngrams(tok: Column, min_gram: int, max_gram: int) -> Column:
    """Substrings with length in [min_gram, max_gram] as struct(offset, term),
    ordered by start offset then length."""
    n = F.length(tok)
    empty = F.array().cast("array<struct<offset:int,term:string>>")
    return F.when(
        n >= min_gram,
        F.flatten(
            F.transform(
                F.sequence(F.lit(0), n - min_gram),
                lambda s: F.transform(
                    F.sequence(F.lit(min_gram), F.least(F.lit(max_gram), n - s)),
                    lambda k: F.struct(s.cast("int").alias("offset"),
                                       F.substring(tok, s + 1, k).alias("term")),
                ),
            )
        ),
    ).otherwise(empty)


# --- token filters: string -> string -----------------------------------------

@lru_cache(maxsize=1)
def _hangul_tables() -> tuple[str, str, str, str]:
    """All Hangul syllables, and for each its leading consonant, vowel and final consonant (a space for none)."""
    syllables = [chr(cp) for cp in range(0xAC00, 0xD7A4)]
    letters = [unicodedata.normalize("NFD", s).ljust(3) for s in syllables]
    return "".join(syllables), *("".join(x[i] for x in letters) for i in range(3))


def _hangul_letters(c: Column) -> Column:
    """Hangul syllables as their letters, so that composed and decomposed text are the same."""
    src, *letters = _hangul_tables()
    split = F.transform(F.split(c, ""), lambda ch: F.when(
        ch.rlike(r"[\x{AC00}-\x{D7A3}]"), F.rtrim(F.concat(*(F.translate(ch, src, x) for x in letters)))).otherwise(ch))
    return F.when(c.rlike(r"[\x{AC00}-\x{D7A3}]"), F.array_join(split, "")).otherwise(c)


def ascii_fold(c: Column) -> Column:
    """Canonical decomposition with combining marks dropped, then the ligature
    and stroke-letter replacements; case is kept and Han stays."""
    src, dst = _decomposition_table()
    out = F.regexp_replace(F.translate(_hangul_letters(c), src, dst), r"\p{M}", "")
    for k, v in FOLD_EXTRA_MULTI.items():
        out = F.replace(out, F.lit(k), F.lit(v))
    return F.when(F.octet_length(c) == F.length(c), c).otherwise(out)  # ASCII, as most words are, has nothing to fold


def unicode_fold(c: Column) -> Column:
    """Lowercase, then ASCII folding: case, accents and NFC/NFD do not matter."""
    return ascii_fold(F.lower(c))


def fold_keeping_original(ptoks: Column) -> Column:
    """ASCII folding of positioned tokens; where it changes a term, the original stays beside it."""
    def both(t: Column) -> Column:
        folded = F.struct(t.getField("pos").alias("pos"), ascii_fold(t.getField("term")).alias("term"))
        return F.array_distinct(F.array(folded, t))
    return F.flatten(F.transform(ptoks, both))


# --- positioned tokens ---------------------------------------------------------

def positioned(tokens: Column) -> Column:
    """array<string> -> array<struct<pos:int, term:string>> with 0-based pos."""
    return F.transform(tokens, lambda t, i: F.struct(i.cast("int").alias("pos"), t.alias("term")))


def map_terms(ptoks: Column, fn) -> Column:
    """Apply a string filter to every positioned token, keeping its pos."""
    return F.transform(ptoks, lambda t: F.struct(t.getField("pos").alias("pos"),
                                                 fn(t.getField("term")).alias("term")))


def keep_terms(ptoks: Column, pred) -> Column:
    """Drop positioned tokens failing pred; kept ones keep their pos (gaps stay)."""
    return F.filter(ptoks, lambda t: pred(t.getField("term")))


def expand_prefixes(ptoks: Column, min_gram: int, max_gram: int) -> Column:
    """Each token expands into its prefixes, all at the token's pos."""
    return F.flatten(F.transform(
        ptoks,
        lambda t: F.transform(prefixes(t.getField("term"), min_gram, max_gram),
                              lambda p: F.struct(t.getField("pos").alias("pos"), p.alias("term"))),
    ))


def expand_ngrams(ptoks: Column, min_gram: int, max_gram: int) -> Column:
    """Each token expands into its n-grams with their offsets, at the token's pos."""
    return F.flatten(F.transform(
        ptoks,
        lambda t: F.transform(ngrams(t.getField("term"), min_gram, max_gram),
                              lambda g: F.struct(t.getField("pos").alias("pos"),
                                                 g.getField("term").alias("term"),
                                                 g.getField("offset").alias("offset"))),
    ))

