"""Quality rules against plain counts, and distances against their definition. All texts are made up."""

import math
import random
import re
from collections import Counter

import pytest

from marquee.llm.quality_rules import LEAST_WORDS, judge_quality

DOCS = "doc_id long, text string, lang string, texts string, usual string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def _prose(seed, count=120, letters="aeiounstrl"):
    source, rare = random.Random(seed), random.Random(99)
    common = ["the", "of", "and", "to", "in", "is"]
    rare = ["".join(rare.choices(letters, k=5)) for _ in range(300)]
    return " ".join(source.choice(common if source.random() < 0.4 else rare) for _ in range(count))


def _counts(text):
    words = WORDS.findall(text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if WORDS.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


@pytest.fixture(scope="module")
def judged(spark):
    texts = [_prose(i) for i in range(40)]
    texts += [None, "", "a b", "é\n\né\n é", "x y z w v " * 3 + _prose(50, 40), _prose(51) * 2, "$$$ ### | " * 5,
              "the " * 9 + "\nthe", " ".join(f"{i}|{i * 7}" for i in range(90)), _prose(52).replace(" ", "$$$ ### "),
              _prose(53, letters="qxzjkw").replace("the", "qqq").replace("of", "xx").replace("and", "zz")
              .replace("to", "jj").replace("in", "kk").replace("is", "ww")]
    rows = [(i, text, "aa", "x", "y") for i, text in enumerate(texts)] + [(0, texts[0], "aa", "x", "y")] * 2
    rows += [(None, texts[1], None, "x", "y"), (70, "1234 " * 3 + _prose(60), "bb", "x", "y")]
    found = judge_quality(spark.createDataFrame(rows, DOCS).repartition(3)).collect()
    return rows, found


def test_counts_equal_plain_ones(judged):
    rows, found = judged
    assert Counter(tuple(r[:6]) for r in found) == Counter((i, *_counts(text)) for i, text, *_ in rows)
    for r in found:
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)


def test_prose_is_kept_and_tables_and_noise_are_dropped(judged):
    rows, found = judged
    kept = {r.doc_id: r.kept for r in found}
    last = max(i for i, _, lang, *_ in rows if lang == "aa")
    assert [i for i in range(40) if not kept[i]] == []
    assert not kept[last - 2] and not kept[last - 1] and not kept[last]
    assert kept[None] and kept[70]


def test_word_distance_follows_its_definition(judged):
    rows, found = judged
    words = {i: re.findall("[a-zé]+", text.lower()) for i, text, lang, *_ in rows if text and lang == "aa"}
    copies = Counter(i for i, *_ in rows)
    totals = Counter()
    for i, own in words.items():
        totals.update({w: n * copies[i] for w, n in Counter(own).items()})
    common = sorted(totals, key=lambda w: (-totals[w], w))[:100]

    def histogram(counts):
        every = sum(counts.values())
        shares = [counts[w] / every for w in common]
        return [*shares, 1 - sum(shares)]

    usual = histogram(totals)
    for r in found:
        if r.doc_id in words and r.n_words >= LEAST_WORDS:
            own = histogram(Counter(words[r.doc_id])) if words[r.doc_id] else None
            want = own and math.sqrt(sum(x / 2 * math.log2(2 * x / (p + q)) for p, q in zip(own, usual) for x in (p, q) if x > 1e-12))
            assert r.word_distance == (want and pytest.approx(want, abs=1e-5))
        elif r.n_words < LEAST_WORDS:
            assert r.word_distance is None and r.character_distance is None


def test_empty_table(spark):
    assert judge_quality(spark.createDataFrame([], DOCS)).collect() == []
