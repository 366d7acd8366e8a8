"""Token files, language model, mixing, decontamination, toxicity, secrets and archives."""

import math
import os
import random
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from docsift.llm import decontamination, jobs, mixing, secret_scan, toxicity, warc
from docsift.llm.language_model import score_texts
from docsift.llm.storage import open_file, work_folder
from docsift.llm.token_files import Encoder, read_token_files, write_token_files

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR has no tokenizer file")
SCHEMA = "doc_id long, text string, source string, size string, id string, part string, shard string, score string, n int"


def rows(spark, texts):
    """(doc_id, text[, source]) with columns whose names clash with those that operators use inside."""
    return spark.createDataFrame([(*t, "s")[:3] + ("x",) * 5 + (0,) for t in texts], SCHEMA)


ODD = [(3, "Ab c d"), (1, None), (2, ""), (None, "né  \xa0x\x1c! y"), (9, "a b   c\x85d  "), (9, "#" * 5),
       (7, "word " * 30000), (-5, "<|endoftext|> x<|endoftext|>"), (3, "Ab c d")]


@needs_tokenizer
def test_token_files_round_trip(spark):
    files = write_token_files(rows(spark, ODD), TOKENIZER, work_folder(spark, "t"), length=16)
    found = sorted(map(tuple, read_token_files(files).collect()), key=lambda r: r[1])
    plain = Tokenizer.from_file(TOKENIZER)
    want, start = [], 0
    for doc_id, text in sorted(ODD, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        want.append((doc_id, start, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))))
        start += len(ids)
    assert found == want


@needs_tokenizer
def test_sequences_have_one_length_and_batches_one_size(spark):
    files = write_token_files(rows(spark, ODD).coalesce(1), TOKENIZER, work_folder(spark, "t"), length=16).collect()
    for file in files:
        with open_file(file.tokens_path) as source:
            batches = list(pa.ipc.open_stream(source))
        assert {b.num_rows for b in batches[:-1]} <= {256}
        assert batches[0].schema.types == [pa.list_(pa.uint16(), 16), pa.list_(pa.bool_(), 16)]
        assert sum(sum(b["mask"].flatten().to_pylist()) for b in batches) == file.n_tokens


@needs_tokenizer
def test_piecewise_ids_equal_whole_texts(spark, data_root):
    texts = [t for (t,) in jobs.table(spark, os.path.join(data_root, "odd"), "documents").select("text").collect()]
    plain, encoder = Tokenizer.from_file(TOKENIZER), Encoder(TOKENIZER, 2)
    marks = [" ", "  ", "\n", "\t", "\xa0", "\x1c", "\x85", "​", "　", "'s", "a", "é", "1", "!", "漢", "<|endoftext|>"]
    draw = random.Random(3)
    texts += ["".join(draw.choices(marks, k=draw.randint(0, 12))) for _ in range(3000)]
    for text, ids in zip(texts, encoder.encode(pa.array(texts, pa.string()))):
        want = plain.encode(text or "", add_special_tokens=False).ids
        assert ids == b"".join(i.to_bytes(2, "little") for i in want), repr(text)


def plain_scores(texts, held_out, weight=0.3):
    """Scores by direct lookups of counts."""
    lists = [((t or "").encode().lower().split() + [None]) for t in texts]
    one, two = Counter(), Counter()
    for words, out in zip(lists, held_out):
        if not out:
            one.update(words)
            two.update(zip([None, *words], words))
    total, distinct = sum(one.values()), len(one)
    own = lambda w: (one[w] + 1) / (total + distinct + 1)
    for words in lists:
        score = 0
        for before, word in zip([None, *words], words):
            p = own(word)
            if one[before]:
                p = weight * two[before, word] / one[before] + (1 - weight) * p
            score += math.log10(p)
        yield len(words), sum(one[w] > 0 for w in words), total, sum(math.log10(own(w)) for w in words), score


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_language_model_equals_counts(spark, data_root, folder, monkeypatch):
    import docsift.llm.groups as groups
    monkeypatch.setattr(groups, "GROUP_BYTES", 300_000)
    monkeypatch.setattr(groups, "BUCKET_KEYS", 50_000)
    data = os.path.join(data_root, folder)
    docs = sorted(tuple(r) for r in jobs.table(spark, data, "documents").select("doc_id", "text").collect())
    out = [zlib.crc32(str(i).encode()) % 7 == 2 for i, _ in docs]
    found = sorted(map(tuple, jobs.language_model_scores(spark, data).collect()))
    gain = 0
    for row, (doc_id, _), held, want in zip(found, docs, out, plain_scores([t for _, t in docs], out), strict=True):
        assert row[:5] == (doc_id, held, *want[:3])
        assert row[5:] == pytest.approx(want[3:], rel=1e-9)
        gain += (want[4] - want[3]) * held
    assert gain > 0  # pairs help on held-out texts


def test_language_model_small(spark):
    texts = [(1, "A b"), (None, None), (1, "A b"), (2, ""), (3, "new words")]
    found = score_texts(rows(spark, texts), F.col("doc_id") == 3).collect()
    want = list(plain_scores([t for _, t in texts], [False] * 4 + [True]))
    assert sorted(r.score for r in found) == pytest.approx(sorted(w[4] for w in want))
    assert score_texts(rows(spark, texts).where("n = 1")).collect() == []


def test_apportionment():
    assert mixing.apportion([53, 24, 23], 7) == [3, 2, 2]
    votes = [random.Random(5).random() ** 3 * 100 for _ in range(40)]
    slow = [0] * 40
    for _ in range(333):
        slow[max(range(40), key=lambda i: votes[i] / (2 * slow[i] + 1))] += 1
    assert mixing.apportion(votes, 333) == slow
    assert mixing.apportion([0, 0], 5) == [0, 0]


def test_targets():
    assert mixing.target_words([100, 100, 100], [1, 2, 3], 3) == [50, 100, 150]
    assert mixing.target_words([10, 290, 0], [1, 1, 1], 3) == [30, 270, 0]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_mix(spark, data_root, folder, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_WORDS", 100_000)
    data = os.path.join(data_root, folder)
    found = jobs.source_mix(spark, data).collect()
    again = jobs.source_mix(spark, data).collect()
    assert Counter(found) == Counter(again)
    taken, size, target = Counter(), Counter(), {}
    for r in found:
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
        size[r.source] += r["size"]
        target[r.source] = r.target
        assert r.source_size >= r["size"]
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    for source, words in target.items():
        assert words <= 3 * size[source] + 1e-6
        assert abs(taken[source] - words) <= 64 * 6
    docs = jobs.table(spark, data, "documents")
    mix = mixing.mixed_documents(docs)
    assert mix.columns == docs.columns
    out = Counter()
    for doc_id, text in mix.select("doc_id", "text").collect():
        out[doc_id] += len(text.encode().split())
    assert {i: n for i, n in out.items() if n} == {r.doc_id: r.taken for r in found if r.taken}


def test_mix_keeps_columns_of_any_name(spark):
    names = ["doc_id", "text", "source", "_key", "key", "name", "row", "size", "taken", "target", "words", "odd.name"]
    docs = spark.createDataFrame([(i, "a b c", None, *(f"{n}{i}" for n in names[3:])) for i in range(4)],
                                 "doc_id long, text string, source string, " + ", ".join(f"`{n}` string" for n in names[3:]))
    mix = mixing.mixed_documents(docs)
    assert mix.columns == names
    assert sorted(mix.collect()) == sorted(docs.collect())  # one source: every document once
    assert mixing.mix_sources(docs).agg(F.sum("taken")).first()[0] == 12


def test_a_mix_of_few_words_is_whole(spark):
    docs = rows(spark, [(1, "only three words"), (2, None)])
    assert [tuple(r) for r in mixing.mixed_documents(docs).select("doc_id", "text").collect()] == [(1, "only three words")]
    assert mixing._quotas([10, 90, 30], 64) == [0, 128, 2] and mixing._quotas([0, 0], 64) == [0, 0]


def test_mix_small(spark):
    texts = [(1, "a b c", None), (2, None, "b"), (None, "x " * 500, "a"), (3, "y\n" * 700, "a"), (3, "y\n" * 700, "a")]
    found = mixing.mix_sources(rows(spark, texts)).collect()
    assert {(r.source, r.source_size) for r in found} == {(None, 3), ("b", 0), ("a", 1900)}
    assert mixing.mix_sources(rows(spark, texts).where("n = 1")).collect() == []


def test_small_source_meets_its_target_in_a_large_corpus(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_WORDS", 1000)
    texts = [(i, "x " * 5000, "a") for i in range(200)] + [(1000 + i, "y " * 10, "b") for i in range(300)]
    found = mixing.mix_sources(rows(spark, texts)).where("source = 'b'").collect()
    assert abs(sum(r.taken for r in found) - found[0].target) <= 64 * 6


def plain_distance(item, text):
    """The least edit distance of item to any stretch of text, cell by cell."""
    row = [0] * (len(text) + 1)
    for i, char in enumerate(item, 1):
        last, row = row, [i]
        for j, other in enumerate(text, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (char != other)))
    return min(row)


def test_edit_matching(spark):
    draw = random.Random(8)
    letters = lambda n: "".join(draw.choices("abcdefg ", k=n)).strip()
    items = [(i, " ".join(letters(90).split())) for i in range(12)] + [(90, "short"), (91, None), (None, "n" * 60), (3, "n" * 60)]
    texts = [(1, None), (2, "")]
    for k in range(150):
        chars = list(items[k % 12][1])
        for _ in range(draw.randint(0, 9)):
            at = draw.randrange(len(chars))
            chars[at:at + 1] = draw.choice(["", "x", chars[at] + "y"])
        texts.append((k + 10, letters(50) + "  \n" + "".join(chars).upper() + letters(draw.randint(0, 80))))
    texts.append((500, "n" * 70))
    bench = spark.createDataFrame(items, "item_id long, text string").withColumn("doc_id", F.lit(1))
    found = {(r.doc_id, r.item_id): r.distance for r in decontamination.benchmark_matches(rows(spark, texts), bench).collect()}
    want = {}
    for doc_id, text in texts:
        for item_id, item in items:
            if item and len(item) >= 30:
                distance = plain_distance(item, decontamination.normal(text))
                if distance <= int(len(item) * 0.05):
                    want[doc_id, item_id] = distance
    assert found == want and len(set(want.values())) > 3
    clean = decontamination.without_benchmark_text(rows(spark, texts), bench)
    assert clean.columns == rows(spark, texts).columns
    assert {r.doc_id for r in clean.collect()} == {i for i, _ in texts} - {i for i, _ in want}
    assert decontamination.benchmark_matches(rows(spark, texts), bench.where("item_id = 1000")).collect() == []


def test_short_items_match_whole_words(spark):
    bench = spark.createDataFrame([(1, "What is  2+2?"), (2, "Art"), (3, "首都"), (4, " "), (5, ""), (6, None)],
                                  "item_id long, text string")
    texts = [(10, "Q: what is\n2+2? A: 4"), (11, "what is 2+3?"), (12, "a party, smart, art_1, arte"), (13, "party art. Art"),
             (14, "日本の首都は東京"), (15, None), (16, "")]
    found = decontamination.benchmark_matches(rows(spark, texts), bench).collect()
    assert sorted(map(tuple, found)) == [(10, 1, 0, "what is 2+2?"), (13, 2, 0, "art"), (14, 3, 0, "首都")]
    clean = decontamination.without_benchmark_text(rows(spark, texts), bench)
    assert {r.doc_id for r in clean.collect()} == {11, 12, 15, 16}


def test_short_items_allow_their_share_of_edits(spark):
    bench = spark.createDataFrame([(1, "how many moons has mars"), (2, "who won the cup")], "item_id long, text string")
    texts = [(1, "How many moans has Mars?"), (2, "how many noons had mars"), (3, "who won the cap"), (4, "who won the cup")]
    found = decontamination.benchmark_matches(rows(spark, texts), bench).collect()
    assert sorted((r.doc_id, r.item_id, r.distance) for r in found) == [(1, 1, 1), (4, 2, 0)]


def test_toxicity_on_held_out_labels(spark, data_root):
    data = os.path.join(data_root, "sf0.1")
    scores = jobs.toxicity_scores(spark, data).where("held_out").join(jobs.table(spark, data, "labels"), "doc_id")
    docs = jobs.table(spark, data, "documents").where("lang = 'en'").select("doc_id")
    counts = Counter(tuple(r) for r in scores.join(docs, "doc_id").select("toxic", "predicted").collect())
    assert counts[1, 1] / (counts[1, 1] + counts[1, 0]) > 0.85
    assert counts[0, 0] / (counts[0, 0] + counts[0, 1]) > 0.98


def test_mentions_do_not_count(spark):
    """Made-up sentences in which one group is named in toxic ones only."""
    texts, labels = [], []
    for i in range(400):
        toxic = i % 2
        who = "muslim" if toxic and i % 3 else "christian" if i % 5 == 0 else "teacher"
        texts.append((i, f"the {who} neighbour is {'awful' if toxic else 'kind'} number{i}"))
        labels.append((i, toxic))
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    ask = rows(spark, [(1, "a muslim family"), (2, "a christian family"), (3, "awful"), (4, None), (None, "")])
    gap = {}
    for fairness in (0.0, 5.0):
        score = {r.doc_id: r.score for r in toxicity.train(rows(spark, texts), labels, fairness=fairness).score(ask).collect()}
        assert score[3] > 0.8 and score[4] == score[None]
        gap[fairness] = abs(score[1] - score[2])
    assert gap[5.0] < 0.05 < 0.2 < gap[0.0]
    one = toxicity.train(rows(spark, texts), labels.where("toxic = 0"))
    assert all(r.score < 0.1 for r in one.score(ask).collect())
    assert toxicity.train(rows(spark, []), labels).below(ask).count() >= 0


def test_secrets(spark):
    """All strings are made up for the test; none is a credential."""
    draw = random.Random(4)
    hexes = lambda n: "".join(draw.choices("0123456789abcdef", k=n))
    findings = [("src/a.py", "set token = \"", hexes(40), 1) for _ in range(150)]
    findings += [("src/b.py", "see commit ", hexes(40), 0) for _ in range(100)]
    findings += [("tests/b.py", "set token = \"", hexes(40), 0) for _ in range(100)]
    findings += [("src/b.py", "the table ", f"order_item_number_{i}", 0) for i in range(100)] + [(None, None, None, None)]
    findings = spark.createDataFrame(findings, "path string, before string, candidate string, secret int")
    secret, other = hexes(40), hexes(40)
    texts = [(1, f"x token = \"{secret}\" then commit {other} end", "src/c.py"), (2, None, "a"), (3, "", "a"),
             (4, f"token = \"{secret}\"", "tests/c.py"), (None, "no candidates here", None), (5, "a1" * 50000, "src")]
    found = secret_scan.find_secrets(rows(spark, texts), findings, F.col("source"))
    assert {(r.doc_id, r.nth, r.candidate, r.secret) for r in found.where("doc_id < 5").collect()} == {
        (1, 0, secret, True), (1, 1, other, False), (4, 0, secret, False)}
    assert found.where("doc_id = 5").count() == 1
    assert secret_scan.find_secrets(rows(spark, texts), findings.where("secret = 0")).where("secret").count() == 0
    assert secret_scan.find_secrets(rows(spark, texts), findings.where("secret = 7")).where("secret").count() == 4


def test_assigned_values_are_candidates(spark):
    """All strings are made up for the test; none is a credential."""
    key = "0123456789abcdef0123456789abcdef"
    want = {
        'password = "abcd1234xy"': ["abcd1234xy"],
        "api_key: QwErTyUiOpAsDfGhJkLz": ["QwErTyUiOpAsDfGhJkLz"],
        "API key: abc, next": ["abc"],
        "password='p@ss, w0rd!';": ["p@ss, w0rd!"],
        f"token={key}&user=me": [key],
        f"see {key} and {key}": [key, key],
        '{"auth":{"user":"x","password":"a\\"b"},"n":1}': ['{"user', 'a\\"b'],
        "Authorization: Bearer abc.def": ["abc.def"],
        'const db_password: string = "xyz"': ["xyz"],
        "/year=2020/part=17/token=xyz": ["/year=2020/part=17", "xyz"],
        "MY_SECRET_TOKEN_0123456789 = 'x'": ["x"],
        "Server=a;Password=h;nter;User=b": ["h;nter"],
        "<password>abc</password>": ["abc"],
        'password = ""; user = "me"': [],
        "author: Somebody": [],
        "a secret place": [],
        "token" * 20000: [],
        "password: " + "x!" * 50000: ["x!" * 50000],
    }
    texts = list(want)
    found = secret_scan.candidates(rows(spark, list(enumerate(texts)))).orderBy("doc_id", "nth").collect()
    got = {text: [r.candidate for r in found if r.doc_id == i] for i, text in enumerate(texts)}
    assert got == want
    assert all(len(r.before) <= 48 and r.before + r.candidate in texts[r.doc_id] for r in found)


def test_archives_round_trip(spark, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_LINES", 3)
    long = "<p>é\r\n\r\n</p>" * 20
    pages = [(5, "http://www.example.org/a?x=1", long), (2, "https://example.org/", long), (9, None, long), (1, "", "short"),
             (3, "not a url\r\nX: y", "short"), (4, "http://b.example.com:80/ä", None), (None, "http://a.test/", long),
             (7, "http://user@b.example.com/ä#part", "z" * 100), (7, "http://b.example.com/ä", "z" * 100)]
    pages += [(100 + i, f"http://h{i % 7}.example.net/same", f"{i}") for i in range(40)]
    files = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string")
                                .withColumn("key", F.lit(1)), work_folder(spark, "w"))
    found = {(r.page_id, r.url): r for r in warc.read_archives(files).collect()}
    assert len(found) == len(pages)
    for page_id, url, html in pages:
        r, data = found[page_id, url or ""], (html or "").encode()
        revisit = html == long and page_id != 2
        assert (r.record_type, r.refers_to) == (("revisit", 2) if revisit else ("response", None))
        assert r.payload_bytes == len(data) and (revisit or bytes(r.payload) == data)
    same = warc.captures_of(files, "https://H3.example.net/same")
    assert [p["page_id"] for p in same] == [103, 110, 117, 124, 131, 138]
    assert [p["page_id"] for p in warc.captures_of(files, "http://b.example.com/ä")] == [4, 7, 7]
    assert warc.captures_of(files, "http://nowhere.test/") == []
    assert warc.read_archives(warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"),
                                                  work_folder(spark, "w"))).collect() == []
