"""The URL filter's language models read whole URLs and equal a plain version. All URLs are made up for the test."""

from collections import Counter
from math import log

import pytest

from trendlake.llm import url_filter

GOOD = [f"http://site{n}.org/fr/{n}?ref=newsletter" for n in range(12)]
BAD = [f"http://site{n}.net/{n}?sid=xxqzk{n}" for n in range(12)]
OPEN = ["http://other.com/page?ref=newsletter", "http://other.com/page?sid=xxqzk1", "no scheme?ref=newsletter", "xxqzk", None]


@pytest.fixture(scope="module")
def pages(spark):
    rows = url_filter.judged(spark.createDataFrame(list(enumerate(GOOD + BAD + OPEN)), "page_id long, url string"))
    return {r.page_id: r for r in rows.collect()}


def _runs(text):
    framed = url_filter.START * url_filter.ORDER + text + url_filter.END
    return [framed[i:i + url_filter.ORDER + 1] for i in range(len(text) + 1)]


def _chance(runs, run):
    """The last character's probability, each longer context mixed with the shorter one's opinion."""
    chance = 1 / url_filter.ALPHABET
    for order in range(len(run)):
        tail = run[len(run) - order - 1:]
        seen = sum(n for r, n in runs.items() if r.endswith(tail))
        context = sum(n for r, n in runs.items() if r[:-1].endswith(tail[:-1]))
        chance = (seen + url_filter.PRIOR * chance) / (context + url_filter.PRIOR)
    return chance


def test_query_string_changes_the_verdict(pages):
    friendly, spam = pages[24], pages[25]
    assert (friendly.host, friendly.path) == (spam.host, spam.path) == ("other.com", "/page")
    assert friendly.rule is None and spam.rule is None
    assert (friendly.verdict, spam.verdict) == ("allow", "block")


def test_scores_equal_a_plain_version(pages):
    texts = [(u or "").removeprefix("http://") for u in GOOD + BAD + OPEN]
    good, bad = (Counter(r for t in part for r in _runs(t)) for part in (texts[:12], texts[12:24]))
    for number in (0, 12, 24, 25, 26, 27, 28):
        gains = [log(_chance(good, r)) - log(_chance(bad, r)) for r in _runs(texts[number])]
        assert pages[number].score == pytest.approx(sum(gains) / len(gains))
