"""Credentials left in texts, told from harmless strings of the same look by a random forest."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsift.llm.storage import stored

CONTEXT = 48

#: Common parts of names, paths and identifiers, which random strings hardly contain.
DICTIONARY = (
    "account", "action", "address", "admin", "app", "archive", "asset", "author", "build", "button", "cache", "category",
    "chapter", "class", "client", "code", "color", "column", "comment", "config", "content", "count", "create", "data",
    "date", "default", "delete", "detail", "device", "document", "download", "email", "error", "event", "example", "false",
    "field", "figure", "file", "filter", "folder", "font", "form", "group", "header", "height", "history", "home", "image",
    "index", "info", "input", "item", "label", "language", "level", "library", "link", "list", "local", "main", "media",
    "menu", "message", "model", "module", "month", "name", "number", "object", "option", "order", "page", "panel", "part",
    "path", "photo", "player", "post", "price", "product", "profile", "project", "public", "question", "release", "report",
    "request", "result", "sample", "script", "search", "section", "select", "server", "service", "session", "size",
    "source", "static", "status", "style", "system", "table", "target", "team", "template", "test", "text", "theme", "time",
    "title", "true", "type", "update", "upload", "user", "value", "version", "video", "view", "week", "width", "window",
)

SECRET_WORDS = (r"(?i)(?:api.?key|access.?key|auth(?!or(?!i))|bearer|credential|passphrase|passw(?:or)?d|private.?key|pwd"
                r"|secret|token)")
PUBLIC_WORDS = r"(?i)(?:build|card|checksum|commit|etag|hash|invoice|isbn|md5|order|phone|revision|serial|sha\d*|uuid)"
TEST_PATH = r"(?i)(?:^|[/_.\-])(?:docs?|examples?|fixtures?|mocks?|samples?|specs?|tests?)(?:[/_.\-]|$)"

#: A name that holds a secret word, up to two more words and perhaps a type, then what assigns a value.
ASSIGNMENT = (rf"(?<![\w.\-])(?=[\w.\-]*?{SECRET_WORDS})[\w.\-]++(?:[ \t]\w{{1,15}}){{0,2}}+[\\\"'`\])]{{0,4}}+"
              r"(?:\s*+:\s*+[\w.\[\]|?]++(?=[ \t]+=[ \t]))?+\s*+(?:[:=]++>?+|>)\s*+(?:(?i:basic|bearer|token)[ \t]++)?+")
#: Where a value without quotes ends: closing marks after it, the next assignment or a closing tag.
VALUE_END = r"[,;.:)\]}>\"'`]{0,8}+(?:\s|\z)|[\"'`][,;:)\]}]|[,;&][\"'`]?[\w.\-]{1,64}+[\"'`]?[=:]|</"
VALUE = "|".join([r"(?<=\\[\"'])[^\"'\\\r\n]++(?=\\)",
                  *(rf"(?<={quote})(?:[^{quote}\\\r\n]|\\.)++(?={quote})" for quote in "\"'`"),
                  rf"(?:(?!{VALUE_END})\S)++"])
#: Up to the value; one that is itself an assignment gives way to the inner one.
ASSIGNED = rf"{ASSIGNMENT}(?![\"'`{{\[(]*+(?:\s|{ASSIGNMENT}))(?:\"{{3}}|'{{3}}|\\?[\"'`])?+"
#: Long strings with a digit, wherever they stand. They end where an assignment begins.
PLAIN = rf"[A-Za-z_\-]|[+/=](?!{ASSIGNMENT})"
RUN = rf"(?<![A-Za-z0-9+/=_\-])(?=(?:{PLAIN})*+[0-9])(?:[0-9]|{PLAIN}){{16,}}+"
CANDIDATE = rf"{ASSIGNED}(?:{VALUE})|{RUN}"
#: All from the last candidate to the next one, and that one. The empty group is set if it is an assigned value.
NEXT = rf"\G((?s:.*?)(?:{ASSIGNED}()|(?={RUN})))(\2(?:{VALUE})|(?!\2){RUN})"


def candidates(docs: DataFrame, path: Column | None = None) -> DataFrame:
    """Strings that may be secrets: what is assigned to a name with a secret word in it, whatever its length and
    characters, and elsewhere strings of at least 16 letters, digits and + / = _ - with a digit in them.

    Returns doc_id, path, nth (from 0, in the order of the text), before (up to 48 characters) and candidate.
    """
    found = F.arrays_zip(F.regexp_extract_all("text", F.lit(NEXT), F.lit(1)).alias("before"),
                         F.regexp_extract_all("text", F.lit(NEXT), F.lit(3)).alias("candidate"))
    rows = docs.where(F.col("text").rlike(CANDIDATE)).select(
        "doc_id", F.coalesce(path if path is not None else F.lit(""), F.lit("")).alias("path"),
        F.posexplode(found).alias("nth", "found"))
    return rows.select("doc_id", "path", "nth", F.right("found.before", F.lit(CONTEXT)).alias("before"),
                       F.col("found.candidate").alias("candidate"))


def _features() -> dict[str, Column]:
    text, before = F.col("candidate"), F.col("before")
    length = F.greatest(F.length(text), F.lit(1)).cast("double")
    changes = {  # character transitions
        "digit_changes": r"(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])",
        "case_changes": r"(?<=[a-z])(?=[A-Z])",
        "syllables": r"(?i)(?<=[bcdfghjklmnpqrstvwxz])(?=[aeiouy])",
        "marks": r"[+/=_\-]",
    }
    last = F.regexp_extract(before, r"(?s)(\S*\s+\S*\s*\S{0,3})$", 1)
    near = F.when(last == "", before).otherwise(last)
    return {
        "length": length,
        **{name: F.regexp_count(text, F.lit(pattern)) / length for name, pattern in changes.items()},
        "letters": F.regexp_count(text, F.lit("[A-Za-z]")) / length,
        "dictionary": 1 - F.length(F.regexp_replace(F.lower(text), "|".join(sorted(DICTIONARY, key=len)[::-1]), "")) / length,
        "test_path": F.col("path").rlike(TEST_PATH).cast("double"),
        "secret_word": (near.rlike(SECRET_WORDS) | before.rlike(rf"{ASSIGNMENT}[\"'`]?$")).cast("double"),
        "public_word": near.rlike(PUBLIC_WORDS).cast("double"),
        "assigned": before.rlike(r"[=:]\s*[\"'`]?$").cast("double"),
    }


def find_secrets(docs: DataFrame, findings: DataFrame, path: Column | None = None, most: int = 20_000,
                 seed: int = 42) -> DataFrame:
    """Every string in the texts that may be a secret, with the probability that it is one.

    ``findings`` are labelled findings of earlier scans: path, before, candidate and secret (1 or 0; other values are
    ignored). A random forest learns from about ``most`` of them, drawn by hash, which marks of a string and its
    surroundings tell secrets from false positives: length, character transitions, share covered by dictionary words,
    path and neighbouring words. ``path`` is the column of docs that says where a text comes from.

    Returns doc_id, nth, candidate, before, probability and secret (probability of at least 0.5). Null and empty texts
    have no candidates; repeated rows are scanned each. If all findings have one label, every candidate gets it;
    without findings the probability is null and every candidate counts as a secret.
    """
    features = _features()
    findings = (findings.where(F.col("secret").isin(0, 1))
                .select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("path", "before", "candidate")),
                        F.col("secret").cast("double").alias("label")))
    count, low, high = findings.agg(F.count("*"), F.min("label"), F.max("label")).first()
    found = candidates(docs, path)
    if low == high:
        scored = found.withColumn("probability", F.lit(low).cast("double"))
    else:
        if count > most:
            drawn = F.pmod(F.xxhash64("path", "before", "candidate", F.lit(seed)), F.lit(1 << 30))
            findings = findings.where(drawn < int(most / count * (1 << 30)))
        forest = RandomForestClassifier(numTrees=40, maxDepth=8, seed=seed)
        steps = Pipeline(stages=[VectorAssembler(inputCols=list(features), outputCol="features"), forest])
        # Training reads its rows several times.
        model = steps.fit(stored(findings.select("label", *(c.alias(name) for name, c in features.items())), "findings"))
        scored = (model.transform(found.withColumns(features))
                  .withColumn("probability", vector_to_array("probability")[1]))
    return scored.select("doc_id", "nth", "candidate", "before", "probability",
                         F.coalesce(F.col("probability") >= 0.5, F.lit(True)).alias("secret"))
