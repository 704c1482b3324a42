"""Corpus operators on small made-up rows, against brute force, round trips and the tokenizer libraries."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from paylens.llm import archive, boilerplate, bpe, decontaminate, jaccard, language_model, quality, repeats, secrets, token_store

RANDOM = random.Random(7)
WORDS = ["the", "of", "Pay", "gap", "équité", "x1", "team,", "bonus.", "women", "men", "and", "role"]


def prose(n: int) -> str:
    return " ".join(f"{RANDOM.choice(WORDS)}{RANDOM.randrange(40)}" for _ in range(n))


BASE = prose(120)
#: Made-up texts: copies, a near copy, shared passages, repeats inside a text, odd white space, blanks and nulls.
TEXTS = [
    BASE, BASE, BASE.replace("the", "a", 2), prose(60) + BASE[:400], BASE[200:600] + prose(50), "ab " * 200, "", None, " \n\t ",
    "one two", "One  two", prose(4000), "line\nline\nline\n  a\n b  c   ", "a b \x1c c\x85d it's 12's", "z" * 3000, prose(30).upper(),
]  # the long ones stand for very long documents
COLUMNS = "doc_id long, text string, source string, start int, n long, row string, key string, ids string, spans string"


@pytest.fixture(scope="module")
def docs(spark):
    """Ids with a null, a repeated row, and further columns that are named like the operators' own."""
    rows = [(i, text, None if i % 5 == 0 else f"s{i % 3}", 1, 2, "r", "k", "i", "s") for i, text in enumerate(TEXTS)]
    rows += [rows[3], (None, "no id " * 30, "s1", 1, 2, "r", "k", "i", "s")]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


def texts_of(docs) -> list[tuple]:
    return [(r.doc_id, r.text or "") for r in docs.collect()]


def test_bpe_matches_the_library_and_decodes(docs):
    vocabulary = bpe.read_vocabulary()
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.parse_ranks(vocabulary), special_tokens={})
    rows = bpe.decode_ids(bpe.encode_texts(docs, vocabulary), vocabulary).collect()
    want = sorted((str(i), library.encode_ordinary(text), text.encode()) for i, text in texts_of(docs))
    assert sorted((str(r.doc_id), r.ids, bytes(r.decoded)) for r in rows) == want


def test_token_store_round_trip_and_lookup(spark, docs, tmp_path):
    path = str(tmp_path / "tokens")
    token_store.write_tokens(docs, path)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ordered = sorted(texts_of(docs), key=lambda x: (x[0] is not None, x[0] or 0, x[1]))
    ids = [library.encode(text, add_special_tokens=False).ids + [2] for _, text in ordered]
    rows = token_store.read_tokens(spark, path).orderBy("start").collect()
    assert [r.doc_id for r in rows] == [i for i, _ in ordered]
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == ids
    whole = np.concatenate(ids)
    assert sorted(r.position for r in token_store.find_token(spark, path, 2).collect()) == np.flatnonzero(whole == 2).tolist()


def test_words_are_encoded_once_and_many_at_a_time():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = token_store.WordEncoder(file.read(), most=2000)
    library, sent = encoder.tokenizer, []

    class Counting:
        def encode_batch_fast(self, strings, **settings):
            sent.extend(strings)
            return library.encode_batch_fast(strings, **settings)

    encoder.tokenizer = Counting()
    texts = [" ".join(["So", *(f"w{i}x." for i in range(start, start + 900))]) for start in (0, 300, 0, 5000)]
    ids = lambda strings: [np.array(x.ids, "<u4").tobytes() for x in library.encode_batch_fast(strings, add_special_tokens=False)]
    assert list(encoder.encode(pa.array(texts))) == ids(texts)
    assert len(sent) < 30 and sum(map(len, sent)) < 0.8 * sum(map(len, texts))
    parts = ["a", "b ", " ", "  ", "\n", "'s", ".", "\xa0", "\u3000", "\x1c", "\x85", "é", "7", "<|endoftext|>", "\t", "\0"]  # made-up odd white space
    odd = ["".join(RANDOM.choices(parts[: 4 + i % 13], k=i % 12)) for i in range(600)]
    assert [x for text in odd for x in encoder.encode(pa.array([text]))] == list(encoder.encode(pa.array(odd))) == ids(odd)


def test_wavelet_matrix_answers_like_the_sequence():
    ids = np.random.default_rng(1).integers(0, 300, 5000).astype(np.uint32)
    matrix = token_store.WaveletMatrix.build(ids)
    assert matrix.decode().tolist() == ids.tolist()
    for token in (0, 7, 299, 5000):
        assert matrix.positions(token).tolist() == np.flatnonzero(ids == token).tolist() and matrix.count(token) == (ids == token).sum()
    assert [matrix.access(i) for i in (0, 511, 512, 4999)] == [ids[i] for i in (0, 511, 512, 4999)]


def test_quality_measures_and_ablation(docs):
    rated = quality.ledger(quality.measure(docs)).cache()
    found = {r.doc_id: r for r in rated.collect()}
    assert found[12].n_dup_lines == 2 and found[5].n_repeat_words == 200 and found[7].n_words == 0
    assert found[11].failed_rules == 0 and found[15].failed_rules & 32
    report = {r["rule"]: r for r in quality.ablation(rated, quality.STANDARD).collect()}
    alone = sum(r.failed_rules == 1 for r in found.values())
    assert report["few_words"]["n_failed_alone"] == alone


def test_repeats_against_all_windows(docs):
    rows = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    seen, order = set(), sorted(set(texts_of(docs)), key=lambda x: (x[0] is not None, x[0] or 0))
    for doc_id, text in order:
        data = text.encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - repeats.LENGTH + 1):
            window = data[at : at + repeats.LENGTH]
            if window in seen:
                gone[at : at + repeats.LENGTH] = True
            seen.add(window)
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        assert (rows[doc_id].n_removed, bytes(rows[doc_id].kept)) == (gone.sum(), kept), doc_id


def shingle_set(text: str) -> set:
    words = text.encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_against_all_pairs(docs):
    rows = {r.doc_id: r for r in jaccard.group_similar(docs).collect()}
    sets = {i: shingle_set(text) for i, text in texts_of(docs) if i is not None}
    least = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    least[a] = min(least[a], least[b])
    assert {i: (rows[i].n_shingles, rows[i].component_id) for i in sets} == {i: (len(x), least[i]) for i, x in sets.items()}


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    other, third = prose(80), prose(80)
    rows = [
        (None, other, "a"), (1, BASE, "b"), (1, BASE, "b"), (1, BASE + " end", "c"), (2, BASE, "d"), (None, BASE, "e"),
        (3, third, "f"), (3, prose(80), "g"), (None, third, "h"), (4, "", "i"), (4, "", "i"), (5, None, "j"), (None, " ", "k"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    found = sorted(r.source for r in kept.collect())
    assert "".join(found).replace("c", "b") == "abfgiijk"


def test_passages_against_all_windows(spark, docs):
    items = [(1, BASE[100:500]), (2, "one two"), (3, None), (None, prose(20)), (4, BASE[100:500]), (5, "never seen words")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    words = lambda text: re.findall(decontaminate.WORD, re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    windows = {}
    for item, text in items:
        found = words(text)
        for at in range(max(1, len(found) - 12)) if found else ():
            windows.setdefault(tuple(found[at : at + 13]), set()).add(str(item))
    rows = {r.doc_id: r for r in decontaminate.find_passages(docs, benchmark).collect()}
    for doc_id, text in texts_of(docs):
        found, hit, names = words(text), set(), set()
        for size in {len(x) for x in windows}:
            for at in range(len(found) - size + 1):
                if tuple(found[at : at + size]) in windows:
                    hit |= set(range(at, at + size))
                    names |= windows[tuple(found[at : at + size])]
        assert (rows[doc_id].n_words, rows[doc_id].n_hit, rows[doc_id]["items"]) == (len(found), len(hit), sorted(names)), doc_id


def test_secrets_ownership_and_redaction(spark):
    # credentials made up for this test
    live, copied = "ghp_" + "a1B2" * 10, "ghp_" + "Zz09" * 10
    rows = [(i, f"é key {copied} end", f"owner{i}") for i in range(4)] + [
        (10, f"é password: hunter22x, token=abc {live}", "owner1"), (11, None, None), (12, "AKIA" + "Q7" * 8 + " " + "0f" * 20, "owner2"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = secrets.find_secrets(docs)
    spans = {r.doc_id: r.s for r in found.select("doc_id", secrets.span_list(F.col("spans")).alias("s")).collect()}
    assert spans[0] == "" and spans[11] == "" and spans[10] == "assign:2:21,issued:33:77" and spans[12] == "access:0:20,hex:21:61"
    clean = {r.doc_id: r.text for r in secrets.redact(docs, found).collect()}
    assert clean[10] == "é [SECRET], token=abc [SECRET]" and clean[12] == "[SECRET] [SECRET]" and clean[0] == rows[0][1] and clean[11] is None


def test_archive_round_trip(spark, tmp_path):
    big = "<p>é</p>" * 30
    pages = [(3, "u3", big), (1, "u\n1", big), (2, None, "small"), (4, "u4", "small"), (5, "u5", None), (None, "u6", big)]
    archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "warc"))
    rows = archive.read_archive(spark, str(tmp_path / "warc")).collect()
    assert sorted((str(r.record_id), r.record_type, str(r.refers_to)) for r in rows) == [
        ("1", "response", "None"), ("2", "response", "None"), ("3", "revisit", "1"), ("4", "response", "None"), ("5", "response", "None"), ("None", "revisit", "1"),
    ]
    for r in rows:
        assert r.payload_digest == hashlib.sha256(r.payload).hexdigest() and r.payload_bytes == len(r.payload)


def test_archived_records_are_whole(spark, tmp_path):
    # the second payload is made up to be no valid UTF-8
    pages = {"1": "<p>é</p>\r\n\r\n".encode() * 20, "2": b"\xff\xfe page", "3": b""}
    rows = [(int(i), "http://é", html) for i, html in pages.items()] + [(4, None, pages["1"])]
    archive.write_archive(spark.createDataFrame(rows, "page_id long, url string, html binary"), str(tmp_path / "warc"))
    records = archive.read_archive(spark, str(tmp_path / "warc"))
    rebuilt = archive.warc_text(records).select(F.col("record").cast("binary")).collect()
    found = dict(bytes(r.record).split(b"\r\n\r\n", 1) for r in rebuilt)
    assert {re.search(b"urn:page:(.)", head)[1].decode(): block for head, block in found.items()} == pages | {"4": b""}
    with pytest.raises(Exception, match="does not match its header"):
        archive.rebuild_records(records.withColumn("header", F.regexp_replace("header", "Length: ", "Length: 1"))).count()


def test_main_text_leaves_boilerplate_out():
    page = """<html><head><title>t</title></head><body><nav><a href=x>Menu</a></nav><div class="cookie-notice">We use cookies</div>
    <article><h1>A &amp; B</h1><p>First <b>par</b>agraph<br>goes on for long enough to be counted as content of the page.<p>Short.
    <form>Sign up</form><div id="comments"><p>A reader wrote this.</p></div></article><aside>More</aside><footer>&copy;</footer><script>var a="<p>"</script>"""
    assert boilerplate.main_text(page) == "A & B First paragraph goes on for long enough to be counted as content of the page. Short."
    assert boilerplate.main_text("") == "" and boilerplate.main_text("<nav>a") == ""


def test_main_text_keeps_articles_in_elements_named_like_boilerplate():
    text = "The article goes on for long enough to be counted as content of the page, whatever its parts are called."
    for page in (
        f'<div class="content no-sidebar"><article><p>{text}</p></article></div>',
        f'<article class="post comments-open"><p>{text}</p></article>',
        f'<article class="related"><p>{text}</p></article>',
        f'<div class="menu"><p>Home</p><article><p>{text}</p></article></div>',
        f'<main><div class="share"><article><p>{text}</p></article></div></main>',
        f'<form id="search"><main><p>{text}</p></main></form>',
        f'<article><p>{text}</p><div class="comments"><article><p>{text}</p></article></div></article>',
        f'<main><p>{text}</p></main><aside><article><p>{text}</p></article></aside>',
        f'<body><div class="post no-sidebar"><p>{text * 3}</p></div></body>',
    ):
        assert boilerplate.main_text(page) in (text, text * 3), page


def test_main_text_of_pages_with_loose_markup():
    text = "The article goes on for long enough to be counted as content of the page, whatever stands beside it in the page."
    assert boilerplate.main_text(f"<html><head><title>t</title><meta charset=utf-8><body><article><p>{text}</p></article>") == text
    for name in ("comment-list", "comments-section", "reader-comments", "ad-slot"):
        assert boilerplate.main_text(f'<article><p>{text}</p><div class="{name}"><p>{text}</p></div></article>') == text, name
    sources = '<ul><li><a href="/a">First source</a></li><li><a href="/b">Second source</a></li></ul>'
    assert boilerplate.main_text(f"<article><p>{text}</p>{sources}</article>") == f"{text} First source Second source"


def test_main_text_in_other_languages():
    # sentences made up for this test
    for text in (
        "Il divario retributivo di genere misura quanto guadagnano in meno le donne rispetto agli uomini. " * 3,
        "Разрыв в оплате труда показывает, насколько меньше зарабатывают женщины по сравнению с мужчинами. " * 3,
        "性别薪酬差距衡量女性的收入比男性低多少。公司每年都要公布这些数字，并说明原因。" * 3,
    ):
        page = f'<div><a href="/">Home</a> <a href="/x">X</a></div><div><p>{text}</p></div><div><a href="/y">{text[:90]}</a></div>'
        assert boilerplate.main_text(page) == text.strip()


def test_pipeline_runs_with_any_columns(spark, tmp_path):
    odd = "doc_id long, text string, source string, n_words int, row string, document string, component string, spans string, words string"
    good, other = prose(80), prose(90)
    passage = " ".join(f"exam{i}" for i in range(20))
    rows = [(i, text, "s", 1, "r", "d", "c", "p", "w") for i, text in enumerate([good, good, None, "", "too short", other, passage + " " + prose(30)])]
    docs = spark.createDataFrame([*rows, rows[5]], odd)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("q1", passage)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()) == [0, 5]
    kept = {name: stage(spark, docs, str(tmp_path)) for name, stage in corpus_pipeline.STAGES[:-1]}
    assert all(df.columns == docs.columns for df in kept.values())
    assert {name: df.count() for name, df in kept.items()} == {"quality rules": 5, "near duplicates": 6, "benchmark decontamination": 7, "secrets": 8}
    assert [stage(spark, docs.where("false"), str(tmp_path)).count() for _, stage in corpus_pipeline.STAGES] == [0] * 5


def test_special_tokens_in_texts_are_stored_as_the_library_reads_them(spark, tmp_path):
    texts = ["a<|endoftext|>b", "word<|endoftext|>", "x  <|endoftext|> y."]
    token_store.write_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), str(tmp_path / "t"))
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = token_store.read_tokens(spark, str(tmp_path / "t")).orderBy("start").collect()
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == [library.encode(x, add_special_tokens=False).ids + [2] for x in texts]


def test_scores_by_both_ways_and_held_out_gain(docs, monkeypatch):
    learned = F.col("doc_id") != 1
    sent = {r.doc_id: r for r in language_model.score_texts(docs, learned).collect()}
    monkeypatch.setattr(language_model, "SENT_WORDS", 0)
    joined = {r.doc_id: r for r in language_model.score_texts(docs, learned).collect()}
    for i, r in sent.items():
        assert (r.n_tokens, r.n_known) == (joined[i].n_tokens, joined[i].n_known) and r.score == pytest.approx(joined[i].score)
    assert sent[1].score > sent[1].base_score  # a held-out copy of a text that was learned


def test_bigrams_seen_once_count_in_both_ways(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "pay gap report"), (2, "report gap pay"), (3, "pay gap report")], "doc_id long, text string")
    for most in (language_model.SENT_SHARDS, 0):
        monkeypatch.setattr(language_model, "SENT_SHARDS", most)
        found = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") == 1).collect()}
        assert found[3].score > found[3].base_score and found[2].score < found[2].base_score


def test_a_large_model_is_asked_in_blocks(docs, monkeypatch):
    learned = F.col("doc_id") % 3 > 0
    monkeypatch.setattr(language_model, "BITS_PER_ENTRY", 4_000)  # several shards for a few thousand bigrams
    sent = language_model.score_texts(docs, learned).collect()
    for name, value in {"SENT_SHARDS": 0, "PART_SHARDS": 3, "BLOCK_CHARS": 5_000}.items():
        monkeypatch.setattr(language_model, name, value, raising=False)
    asked = language_model.score_texts(docs, learned)
    assert "Generate" not in asked._jdf.queryExecution().toString()  # no row for every token
    rounded = lambda rows: sorted(((*r[:3], round(r.base_score, 6), round(r.score, 6)) for r in rows), key=str)
    assert rounded(asked.collect()) == rounded(sent)


def test_filter_grows_with_the_bigrams(spark):
    frequent = spark.range(1_000_000).select(F.xxhash64("id").alias("key"), F.lit(2**29).alias("n"))
    rare = spark.range(-1_000, 0).select(F.xxhash64("id").alias("key"), (F.col("id") % 3 + 3).alias("n"))
    stored = language_model.StoredFilter(frequent.union(rare))
    keys, n = (np.array(x) for x in zip(*rare.collect(), strict=True))
    found = stored.gather().counts(keys)
    least = 2 ** np.floor(np.log2(n))
    assert (found >= least).all() and (found == least).mean() > 0.95
    asked = {r.pair: r.pairs for r in stored.look_up(rare.select(F.col("key").alias("pair"))).collect()}
    assert [asked[key] for key in keys] == found.tolist()


def test_empty_tables(spark, docs, tmp_path):
    none, vocabulary = docs.where("false"), bpe.read_vocabulary()
    token_store.write_tokens(none, str(tmp_path / "none"))
    results = [
        bpe.encode_texts(none, vocabulary), quality.measure(none), repeats.remove_repeats(none), jaccard.group_similar(none),
        secrets.find_secrets(none), decontaminate.find_passages(none, none.withColumnRenamed("doc_id", "item_id")),
        language_model.score_texts(none, F.lit(True)), token_store.read_tokens(spark, str(tmp_path / "none")),
    ]
    assert [df.count() for df in results] == [0] * len(results)
