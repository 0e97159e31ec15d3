"""Corpus operators against brute force, exact round trips and held-out rows, on small made-up tables."""

import datetime as dt
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from trendlake.llm import (components, decontamination, language, mixing, near_dedup, passages, pseudonyms, sharding,
                           toxicity, url_filter, vector_dedup)

DOCS = "doc_id long, text string, source string"


def made_up_text(rng, words, vocabulary=800):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def edited(rng, text, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
    return " ".join(words)


def least_reachable(nodes, links):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


@pytest.fixture(scope="module")
def copies():
    """Random texts, exact copies, and a group of near copies too different for one pivot to link all."""
    rng = random.Random(3)
    texts = [made_up_text(rng, rng.randrange(1, 200)) for _ in range(60)]
    base = made_up_text(rng, 150)
    texts += [edited(rng, base, rng.randrange(0, 7)) for _ in range(80)] + texts[:10]
    texts += ["", None, " \t\n", "One", "one", "Two words", "two WORDS "]
    return list(enumerate(texts))


@pytest.mark.parametrize("words, percent", [(3, 85), (5, 80)])
def test_near_duplicates_equal_brute_force(spark, copies, words, percent):
    sets = {}
    for i, text in copies:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(found[k:k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()
    links = [(a, b) for a, b in itertools.combinations(sets, 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    want = least_reachable(sets, links)
    got = near_dedup.near_duplicates(spark.createDataFrame([(i, t, "s") for i, t in copies], DOCS), words, percent).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got} == {
        (i, len(sets[i]), want[i], want[i] == i) for i in sets}


def test_components_equal_union_find(spark):
    rng = random.Random(5)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(250)] + [(k, k + 1) for k in range(1000, 1080)] + [(7, 7)]
    got = components.connected_components(spark.createDataFrame([*links, (None, 3)], "a long, b long")).collect()
    want = least_reachable({n for link in links for n in link} | {3}, links)
    assert {r.node: r.component for r in got if r.node in want} == want


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((40, 16))
    rows = np.concatenate([base, base[:20] + 0.1 * rng.standard_normal((20, 16)), base[:5]]).tolist()
    rows += [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    got = vector_dedup.near_duplicate_vectors(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")).collect()
    unit = [np.array(r) / np.linalg.norm(r) for r in rows[:65]]
    links = [(a, b) for a, b in itertools.combinations(range(65), 2) if unit[a] @ unit[b] >= 0.9]
    want = least_reachable(range(len(rows)), links)
    assert {(r.vec_id, r.n_links, r.component_id, r.kept) for r in got} == {
        (i, sum(i in link for link in links), want[i], want[i] == i) for i in range(len(rows))}


def test_mix_reaches_targets(spark):
    rng = random.Random(2)
    rows = [(i, made_up_text(rng, rng.randrange(1, 60)), rng.choice(["a", "b", "b", "b", "c", None])) for i in range(800)]
    docs = spark.createDataFrame([*rows, (900, None, "a"), (901, "", "tiny"), (902, "x", "tiny")], DOCS)
    mixed = mixing.mixed(docs, mixing.cycling_weights(docs)).select("*", "mix.*").collect()
    assert len(mixed) == 803
    total, by_source = sum(r.size for r in mixed), {}
    for r in mixed:
        assert 0 <= r.copies <= 3
        by_source.setdefault(r.source, []).append(r)
    assert sum(held[0].target for held in by_source.values()) == pytest.approx(total)
    assert by_source["tiny"][0].target == 3
    for held in by_source.values():
        assert held[0].source_size == sum(r.size for r in held)
        assert held[0].target <= 3 * held[0].source_size
        assert abs(sum(r.size * r.copies for r in held) - held[0].target) <= 2 * max(r.size for r in held)
    again = mixing.mixed(docs, mixing.cycling_weights(docs)).select("doc_id", "mix.copies")
    assert dict(again.collect()) == {r.doc_id: r.copies for r in mixed}
    assert mixing.repeated(mixing.mixed(docs, mixing.cycling_weights(docs))).count() == sum(r.copies for r in mixed)


def test_differencing_beats_greedy_bound():
    rng = random.Random(4)
    sizes = {k: rng.randrange(1, 10**6) for k in range(500)}
    found = sharding.differencing(sizes, 8)
    totals = [sum(sizes[k] for k in sizes if found[k] == s) for s in range(8)]
    assert found.keys() == sizes.keys() and max(totals) - min(totals) < 1000
    assert sharding.differencing({}, 8) == {} and len(set(sharding.differencing({1: 4, 2: 4}, 8).values())) == 2


def test_shards_keep_equal_texts_together(spark, copies):
    rows = sharding.sharded(spark.createDataFrame([(i, t, "s") for i, t in copies], DOCS).withColumn("shard", F.lit("clash"))).collect()
    assert len({(r.text, r.shard) for r in rows}) == len({r.text for r in rows})
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert all(r.size == len((r.text or "").encode()) + 1 for r in rows)


def test_benchmark_search_finds_edited_items(spark):
    rng = random.Random(6)
    items = [made_up_text(rng, rng.randrange(5, 60), 3000) for _ in range(60)]
    docs = [(i, f"{made_up_text(rng, 40, 3000)} {edited(rng, t, len(t.split()) // 5)} {made_up_text(rng, 40, 3000)}", "s")
            for i, t in enumerate(items)]
    docs += [(100, made_up_text(rng, 400, 3000), "s"), (101, None, "s"), (102, "", "s"), (103, items[0].upper(), "s")]
    table = spark.createDataFrame([*enumerate(items), (70, ""), (71, None)], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.contaminated(spark.createDataFrame(docs, DOCS), table).collect()}
    want = {(i, i) for i in range(60)} | {(103, 0)}
    assert got <= want and len(got) >= 0.97 * len(want)


def test_edit_distance_inside_equals_definition():
    rng = random.Random(8)

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    for _ in range(50):
        item, text = ([rng.randrange(4) for _ in range(rng.randrange(1, n))] for n in (7, 12))
        want = min(distance(item, text[a:b]) for a in range(len(text) + 1) for b in range(a, len(text) + 1))
        assert decontamination.edit_distance_inside(np.array(item), np.array(text))[0] == want


def test_repeated_passages_go_once(spark):
    rng = random.Random(9)
    passage = made_up_text(rng, 60)
    texts = [f"{made_up_text(rng, 50)} {passage} {made_up_text(rng, 50)}\nlast line é" for _ in range(4)]
    texts += [made_up_text(rng, 120), None, "", "short", "short"]
    got = {r.doc_id: r for r in passages.without_repeats(spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], DOCS)).collect()}
    middle = " ".join(passage.split()[20:40])
    for i, text in enumerate(texts):
        raw, at, kept = (text or "").encode(), 0, b""
        for span in got[i].removed:
            kept, at = kept + raw[at:span.begin], span.end
        assert got[i].text == (None if text is None else (kept + raw[at:]).decode())
        assert bool(got[i].removed) == (i in (1, 2, 3))
        assert (middle in (got[i].text or "")) == (i == 0)


def test_passages_repeated_inside_one_document_go(spark):
    rng = random.Random(10)
    line = made_up_text(rng, 30)
    parts = [made_up_text(rng, 40) for _ in range(3)]
    texts = ["\n".join([parts[0], line, parts[1], line, parts[2], line]), "again " * 80]
    got = {r.doc_id: r.text for r in passages.without_repeats(spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], DOCS)).collect()}
    assert got[0].split() == " ".join([parts[0], line, parts[1], parts[2]]).split()
    assert 25 <= len(got[1].split()) < 80


def test_short_lines_repeated_in_other_surroundings_go(spark):
    rng = random.Random(13)
    around = [(made_up_text(rng, 30), made_up_text(rng, 30)) for _ in range(3)]
    texts = [f"{a}\nAll rights reserved by nobody\n{b}\nSee you soon" for a, b in around]
    got = {r.doc_id: r.text for r in passages.without_repeats(spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], DOCS)).collect()}
    assert got[0] == texts[0]
    assert [got[i] for i in (1, 2)] == [f"{a}\n\n{b}\nSee you soon" for a, b in around[1:]]


def test_pseudonyms_keep_format_and_links(spark):
    # Numbers, dates and addresses made up for the test.
    rows = [(0, "card 4111 1111 1111 1111 and 4111111111111111.", "s"), (1, "again 4111111111111111, born 1985-02-28", "s"),
            (2, "28.02.1985, 2021-02-30, 10.20.30.40, +1 (017) 555-7713, Ann.Lee@mail.example", "s"), (3, None, "s"), (4, "no 12", "s")]
    got = {r.doc_id: r for r in pseudonyms.pseudonymised(spark.createDataFrame(rows, DOCS), "k").collect()}
    one, two = re.findall(r"\d[\d ]{14,}\d", got[0].text)
    assert one.replace(" ", "") == two == re.search(r"\d{16}", got[1].text)[0] != "4111111111111111"
    digits = [int(c) for c in reversed(two)]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    date = dt.date.fromisoformat(got[1].text[-10:])
    assert got[2].text.startswith(date.strftime("%d.%m.%Y")) and "2021-02-30" in got[2].text
    assert re.search(r", \d+\.\d+\.\d+\.\d+, \+1 \(\d{3}\) \d{3}-\d{4}, user-\w+@mail.invalid$", got[2].text)
    assert got[3].text is None and got[4].text == "no 12" and got[4].replaced == []


def test_pseudonyms_of_one_phone_number_in_every_notation(spark):
    # A phone number, a time stamp, a book number and a card number with a wrong check digit, made up for the test.
    notations = ["+442071838750", "+44 20 7183 8750", "+44 (0)20 7183-8750", "+44.20.71.83.87.50"]
    others = ["1718000000000", "9783161484100", "4111 1111 1111 1112"]
    rows = [(i, f"call {x} now", "s") for i, x in enumerate([*notations, *others])]
    found = pseudonyms.pseudonymised(spark.createDataFrame(rows, DOCS), "k").orderBy("doc_id").collect()
    assert [r.replaced for r in found] == [["phone"]] * 4 + [[]] * 3
    got = [r.text for r in found]
    assert got[4:] == [text for _, text, _ in rows[4:]]
    digits = {re.sub(r"\D", "", text.replace("(0)", "")) for text in got[:4]}
    assert len(digits) == 1 and digits != {"442071838750"} and all(text.startswith("call +44") for text in got[:4])


def test_pseudonyms_in_endless_words(spark):
    # Made-up texts that look like the beginning of a mail address or a number without ever ending.
    endless = ["a@" + "b." * 100_000, "x" * 1_000_000, "a." * 100_000, "1 " * 100_000, "+1" * 100_000, "a@" * 100_000, "f" * 1_000_000,
               "a@" + "b" * 1_000_000, "1.2.3." * 50_000]
    rows = [(i, text + " Ann@mail.example", "s") for i, text in enumerate(endless)]
    got = pseudonyms.pseudonymised(spark.createDataFrame(rows, DOCS), "k").orderBy("doc_id").collect()
    assert all(re.search(r" user-\w+@mail.invalid$", r.text) and not r.text.count("Ann@") for r in got)


def test_permutation_is_one_to_one(spark):
    both = pseudonyms.permuted(F.floor(F.col("id") / 40), F.col("id") % 40, F.lit(25), F.lit(40), "k", "t")
    got = spark.range(1000).select((both["a"] * 40 + both["b"]).alias("x")).collect()
    assert sorted(r.x for r in got) == list(range(1000))


def test_language_held_out_accuracy(spark):
    rng = random.Random(10)
    syllables = {"aa": ["ka", "lo", "mi"], "bb": ["ür", "sch", "eg"], "cc": ["ño", "que", "ll"]}
    word = lambda lang: "".join(rng.choice(syllables[lang]) for _ in range(3))
    rows = [(i, " ".join(word(lang) for _ in range(20)), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 60)]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "123 !", None), (902, "", "bb")], "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id % 5 <> 0"))
    got = {r.doc_id: r for r in language.identified(docs, model).collect()}
    assert sum(got[i].lang_pred == lang for i, _, lang in rows if i % 5 == 0) >= 35
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in (900, 901, 902))
    assert language.train(docs.limit(0)) is None
    assert {r.lang_pred for r in language.identified(docs, None).collect()} == {"und"}


def test_toxicity_held_out(spark):
    rng = random.Random(11)
    # Insults of a language made up for the test.
    rows = [(i, made_up_text(rng, 60) + (rng.choice([" idiot scum", " zorgblat", " zorgbla quent"]) if i % 4 == 0 else ""), i % 4 == 0)
            for i in range(600)]
    docs = spark.createDataFrame([(i, t, "s") for i, t, _ in rows] + [(900, None, "s"), (901, "", "s")], DOCS)
    labels = spark.createDataFrame([(i, int(x)) for i, _, x in rows], "doc_id long, toxic int")
    model = toxicity.train(docs.where("doc_id % 3 <> 1"), labels.where("doc_id % 3 <> 1"))
    got = {r.doc_id: r.toxicity for r in toxicity.scored(docs, model).collect()}
    right = [(got[i] >= toxicity.TOXIC) == x for i, _, x in rows if i % 3 == 1]
    assert sum(right) >= 0.97 * len(right) and got[900] == got[901] < 0.5
    assert toxicity.without_toxic(docs, model).columns == docs.columns


def test_votes_overrule_wrong_labels():
    """Made-up votes: twelve voters of different accuracy, two of them copies of one; a tenth of the labels is wrong."""
    rng = np.random.default_rng(4)
    toxic = rng.random(4000) < 0.3
    votes = np.stack([np.where(toxic, rng.random(4000) < hit, rng.random(4000) < false)
                      for hit, false in zip(np.linspace(0.4, 0.9, 10), np.linspace(0.02, 0.2, 10))], axis=1)
    votes = np.concatenate([votes, votes[:, :1], votes[:, :1]], axis=1).astype(float)
    given = np.where(rng.random(4000) < 0.1, ~toxic, toxic).astype(int)
    given[2000:] = -1
    marked = np.concatenate([votes, np.ones((4000, 1))], axis=1)
    found = toxicity.label_model(votes, given, marked.T @ marked, 0.3) > 0.5
    wrong = (given >= 0) & (given != toxic)
    assert wrong.sum() > 150 and (found[wrong] == toxic[wrong]).mean() > 0.9
    assert (found[2000:] == toxic[2000:]).mean() > 0.95


def test_toxicity_by_long_words(spark):
    rng = random.Random(12)
    # An insult made up for the test: every six letters of it stand in the harmless words too, only the whole does not.
    rows = [(i, made_up_text(rng, 60) + (" zorgblatun " if i % 4 == 0 else " zorgblat rgblatun ") + made_up_text(rng, 9), i % 4 == 0)
            for i in range(600)]
    docs = spark.createDataFrame([(i, t, "s") for i, t, _ in rows], DOCS)
    labels = spark.createDataFrame([(i, int(x)) for i, _, x in rows], "doc_id long, toxic int")
    model = toxicity.train(docs.where("doc_id % 3 <> 1"), labels.where("doc_id % 3 <> 1"))
    got = {r.doc_id: r.toxicity for r in toxicity.scored(docs, model).collect()}
    right = [(got[i] >= toxicity.TOXIC) == x for i, _, x in rows if i % 3 == 1]
    assert sum(right) >= 0.97 * len(right)


def test_urls_follow_rules_and_models(spark):
    urls = ["http://A.example.NET/en/1?q", "https://b.example.net/de/1", "http://example.com/de/2#x", "http://x.org/fr/3", "nothing", None,
            "http://notexample.com/de/2", "http://x.net", "http://y.example.com/en/4"]
    rows = {r.page_id: r for r in url_filter.judged(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()}
    assert [rows[i].rule for i in range(9)] == ["example.net/en/", "net/", "example.com/de/", "org/fr/", None, None, None, None, None]
    assert (rows[0].host, rows[0].path, rows[0].verdict) == ("a.example.net", "/en/1", "allow")
    assert (rows[4].host, rows[5].path) == ("", "") and {r.verdict for r in rows.values()} <= {"allow", "block"}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS + ", lang string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    results = [near_dedup.near_duplicates(docs), mixing.mixed(docs, mixing.cycling_weights(docs)), sharding.sharded(docs),
               decontamination.contaminated(docs, items), passages.without_repeats(docs), pseudonyms.pseudonymised(docs, "k"),
               toxicity.scored(docs, toxicity.train(docs, labels)), language.identified(docs, None),
               vector_dedup.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")),
               url_filter.judged(spark.createDataFrame([], "page_id long, url string"))]
    assert [r.count() for r in results] == [0] * len(results)
