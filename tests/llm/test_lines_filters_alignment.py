"""Removal of common lines, filter interactions and token alignment, against plain versions on made-up rows."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter
from itertools import permutations

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paylens.llm import alignment, bpe, filter_audit, line_runs, queries

LINES = ["Share this page", " share THIS page\t", "é  é", "", "only here", "\x0b\x0cTop\r", "top"]
#: Made-up texts: shared lines, copies, capitals, symbols, blanks, nulls, odd white space, a special token written out.
TEXTS = [
    "\n".join(LINES[(i * k) % len(LINES)] for k in range(1, 5)) + f"\nline {i}" for i in range(24)
] + [
    "", None, " \n\t ", "a  b   c ", " lead", "word " * 60, "WORD $5 " * 30, "x<|endoftext|>y <s> <0x41> 12's", "a▁b c", "日本語 text \U0001f600 é",
    "\n".join(f"a{i} B{i}" for i in range(3000)), "word " * 60, "word " * 60, "z" * 2000,
]  # the long ones stand for very long documents
COLUMNS = "doc_id long, text string, source string, id int, part string, row int, line string, pair string, n_docs int"


@pytest.fixture(scope="module")
def docs(spark):
    """A repeated row, a null id and source, and further columns named like the operators' own."""
    rows = [(i, text, None if i % 7 == 0 else f"s{i % 2}", 1, "p", 2, "l", "q", 3) for i, text in enumerate(TEXTS)]
    rows += [rows[3], (None, TEXTS[-2], "s1", 1, "p", 2, "l", "q", 3)]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


def plain_key(line: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\r\x0b\x0c"))


@pytest.mark.parametrize("widest", [0, line_runs.WIDEST])
def test_common_lines_go_from_every_document(docs, widest, monkeypatch):
    monkeypatch.setattr(line_runs, "WIDEST", widest)
    rows = [(r.doc_id, r.text or "") for r in docs.collect()]
    held = Counter(key for _, text in rows for key in {plain_key(line) for line in text.split("\n")})
    want = []
    for doc_id, text in rows:
        lines = text.split("\n")
        kept = [line for line in lines if not plain_key(line) or held[plain_key(line)] < 10]
        want.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    found = line_runs.drop_common_lines(docs, min_docs=10)
    assert Counter(map(tuple, found.collect())) == Counter(want)
    assert any(dropped for _, _, dropped, _ in want)


def test_runs_count_over_batches_and_stay_few(spark):
    runs = line_runs.LineRuns(spark, min_docs=3)
    for batch in range(7):
        runs.add(spark.createDataFrame([(b"all",), (b"b%d" % batch,), (b"half",)][: 2 + batch % 2], "line binary"))
    assert {bytes(r.line): r.n_docs for r in runs.common().collect()} == {b"all": 3, b"half": 3}
    assert all(len(level) < line_runs.RUNS_PER_LEVEL for level in runs.levels) and sum(map(len, runs.levels)) == 3


def test_filter_report_equals_filters_applied_in_turn(spark, docs):
    labels = spark.createDataFrame([(i, i % 2, int(i % 3 == 0)) for i in range(0, 36, 2)] + [(2, None, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    marks = {i: ({r.quality for r in labels.collect() if r.doc_id == i}, {r.toxic for r in labels.collect() if r.doc_id == i}) for i in range(40)}
    rows = [(r.doc_id, r.text or "", r.source or "") for r in docs.collect()]
    ids: dict[str, list] = {}
    for doc_id, text, _ in rows:
        ids.setdefault(text, []).append(float("inf") if doc_id is None else doc_id)

    def failed(doc_id, text: str) -> set:
        words = re.findall("[^\x20\x09-\x0d]+", text)
        conditions = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": min(ids[text]) < (float("inf") if doc_id is None else doc_id),
        }
        return {name for name, fails in conditions.items() if fails}

    docs_of: dict[str, list] = {}
    for doc_id, text, part in rows:
        quality, toxic = marks.get(doc_id, (set(), set()))
        docs_of.setdefault(part, []).append((failed(doc_id, text), 1 in quality, 1 in toxic))
    want, totals = {}, Counter()
    for part, members in docs_of.items():
        for order in permutations("ABCDE"):
            left, gone = members, []
            for step, name in enumerate(order, 1):
                here, left = [x for x in left if name in x[0]], [x for x in left if name not in x[0]]
                redundant, alone = sum(name in x[0] for x in gone), sum(x[0] == {name} for x in members)
                want[part, "".join(order), step] = [len(left), len(here), redundant, alone, sum(x[1] for x in here), sum(x[2] for x in here)]
                totals[part, name] += len(here)
                gone = gone + here
    found = filter_audit.audit_filters(filter_audit.count_failures(docs, labels)).collect()
    assert {tuple(r[:3]): list(r[3:9]) for r in found} == want
    assert all(r.shapley == totals[r.part, r.filter_order[r.step - 1]] for r in found) and len(found) == 120 * 5 * len(docs_of)


def test_fair_shares_of_known_games():
    assert filter_audit.fair_shares([0, 6], 1) == [6]
    assert filter_audit.fair_shares([0, 0, 0, 1, 0, 1, 0, 1], 3) == [filter_audit.Fraction(x, 6) for x in (4, 1, 1)]  # player 0 with 1 or 2


@pytest.mark.parametrize("most_sent", [0, 5, alignment.SENT_PAIRS])
def test_alignment_equals_two_pointers(docs, most_sent):
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    bytes_a = {i: token for token, i in bpe.parse_ranks(bpe.read_vocabulary()).items()}
    bytes_b = alignment.piece_tokens([second.id_to_piece(i) for i in range(second.get_piece_size())])
    counts, texts = Counter(), []
    for row in docs.collect():
        text = row.text or ""
        sides = [[(i, bytes_a[i]) for i in first.encode(" " + text, add_special_tokens=False).ids], [(i, bytes_b[i]) for i in second.encode(text)]]
        if not text or any(b"".join(token for _, token in side) != b" " + text.encode() for side in sides):
            sides = [[], []]
        a, b = sides
        at_a = at_b = i = j = 0
        links, groups, group = [], [], ([], [])
        while i < len(a):
            links.append((a[i][0], b[j][0]))
            end_a, end_b = at_a + len(a[i][1]), at_b + len(b[j][1])
            if end_a <= end_b:
                group[0].append(a[i][0])
                at_a, i = end_a, i + 1
            if end_b <= end_a:
                group[1].append(b[j][0])
                at_b, j = end_b, j + 1
            if end_a == end_b:
                groups.append("|".join(",".join(map(str, ids)) for ids in group))
                group = ([], [])
        counts.update(links)
        texts.append((row.doc_id, len(a), len(b), len(groups), ";".join(groups), links))
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    want = [(*text, len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links)) for *text, links in texts]
    assert Counter(map(tuple, alignment.rate_links(alignment.align_texts(docs), most_sent).collect())) == Counter(want)
    assert [text[3] for text in texts if text[0] == TEXTS.index("a▁b c")] == [0]


def test_long_white_space_is_encoded():
    encoder = alignment.RankEncoder(bpe.parse_ranks(bpe.read_vocabulary()))
    long, short = encoder.encode(["\n" * encoder.LONG + "x", "\n" * 1000 + "x"])
    assert long[-8:] == short[-8:] and len(long) > len(short)


def test_empty_tables_and_digests(spark, docs, tmp_path):
    none = docs.where("false")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    results = [line_runs.drop_common_lines(none), alignment.rate_links(alignment.align_texts(none)), filter_audit.audit_filters(filter_audit.count_failures(none, labels))]
    assert [df.count() for df in results] == [0, 0, 0]
    docs.select("doc_id", "text", "source").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in queries.common_line_removal(spark, str(tmp_path)).collect()}
    assert found[31].kept_sha256 == hashlib.sha256(TEXTS[31].encode()).hexdigest()
    found = {r.doc_id: r for r in queries.token_alignment(spark, str(tmp_path)).where(F.col("doc_id") < 27).collect()}
    assert found[24].groups_sha256 == "" and len(found[1].groups_sha256) == 64
