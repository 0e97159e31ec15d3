"""Token groups and their digest against a plain walk over the same tokens."""

import os
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from trendlake.llm import queries, token_alignment

# Made-up texts: several scripts, special tokens' names, odd white space, nothing at all, a very long word, a repeated row.
TEXTS = [(1, "The quick brown fox's jump, 12345 times."), (2, None), (3, ""), (4, " "), (5, "<|endoftext|> is plain <s> text </s>"),
         (6, "Zażółć gęślą jaźń — ✨🎬 漢字かな"), (7, "a\t\tb \r\n\n  c d e"), (8, "▁ is lost by one of them"), (9, "x" * 70_000),
         (10, "word " * 4000), (1, "The quick brown fox's jump, 12345 times."), (None, "no key"), (11, "\x00\x01é é ﬁ")]


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def _ends(tokens, pieces):
    at, ends = 0, []
    for token in tokens:
        at += len(pieces[token])
        ends.append(at)
    return ends


def _plain(rows, files):
    """The rows of ``summary``, one text at a time: groups end wherever tokens of both end."""
    (encode_a, bytes_a), (encode_b, bytes_b) = token_alignment.byte_level(files[0]), token_alignment.sentence_pieces(files[1])
    groups = []
    for _, text in rows:
        whole = f" {text}".encode() if text else b""
        a, b = (encode_a([f" {text}"])[0], encode_b([text])[0]) if text else ([], [])
        if b"".join(bytes_a[t] for t in a) != whole or b"".join(bytes_b[t] for t in b) != whole:
            a, b = [], []
        ends_a, ends_b = _ends(a, bytes_a), _ends(b, bytes_b)
        cuts, found, begin = sorted(set(ends_a) & set(ends_b)), [], 0
        for cut in cuts:
            found.append(([t for t, end in zip(a, ends_a) if begin < end <= cut], [t for t, end in zip(b, ends_b) if begin < end <= cut])
                         if len(cuts) < 100 else None)
            begin = cut
        if len(cuts) >= 100:
            parts = defaultdict(lambda: ([], []))
            for side, (tokens, ends) in enumerate(((a, ends_a), (b, ends_b))):
                at = 0
                for token, end in zip(tokens, ends):
                    while cuts[at] < end:
                        at += 1
                    parts[at][side].append(token)
            found = [parts[i] for i in range(len(cuts))]
        groups.append(found)
    counts = Counter((a[-1], b[-1]) for found in groups for a, b in found)
    highest = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    out = []
    for (key, _), found in zip(rows, groups):
        links = [(a[-1], b[-1]) for a, b in found]
        spelled = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in found)
        out.append((key, sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), len(links),
                    sum(counts[link] == highest[link[1]] for link in links), sum(counts[link] for link in links),
                    sha256(spelled.encode()).hexdigest() if spelled else ""))
    return sorted(out, key=repr)


def test_groups_equal_the_plain_walk(spark, files):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string").repartition(2)
    got = token_alignment.summary(docs, *files)
    rows = sorted([tuple(r) for r in got.collect()], key=repr)
    assert rows == _plain(TEXTS, files)
    assert {r[0]: r[1] for r in rows}[8] == 0


def test_table_job(spark, files, small_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted([tuple(r) for r in queries.align_tokenizers(spark, small_dir).collect()], key=repr) == _plain(rows, files)


def test_tokens_in_groups(spark, files):
    docs = spark.createDataFrame([(1, "The quick fox"), (2, None)], "doc_id long, text string")
    whole, none = token_alignment.aligned(docs, *files).orderBy("doc_id").collect()
    assert [len(whole.first), len(whole.second)] == [len(whole.first_ends), len(whole.second_ends)]
    assert sum(whole.first_ends) == sum(whole.second_ends) > 0 and whole.first_ends[-1] and whole.second_ends[-1]
    assert none.first == none.second == []


def test_no_documents(spark, files):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.summary(docs, *files).collect() == []


def test_both_libraries_give_the_same_tokens(files):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(files[0])
    tokenizer.encode_special_tokens = True
    texts = [f" {text}" for _, text in TEXTS if text]
    assert token_alignment.byte_level(files[0])[0](texts) == [
        found.ids for found in tokenizer.encode_batch(texts, add_special_tokens=False)]
