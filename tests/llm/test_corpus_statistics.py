"""Repeated passages, phrases and spelling variants against plain Python versions, on small rows made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lavoura.llm import blocks, collocations, passages, variants

SCHEMA = "doc_id long, text string, lang string, block int, place long, n long, words string"


@pytest.fixture(scope="module", autouse=True)
def small_blocks():
    """Let even a few texts fill several blocks."""
    before, blocks.BLOCK_BYTES = blocks.BLOCK_BYTES, 4000
    yield
    blocks.BLOCK_BYTES = before


@pytest.fixture(scope="module")
def rows():
    """Invented rows with columns that clash with computed ones: nulls, copies, shared passages, a very long text."""
    rng = random.Random(3)
    words = ["".join(rng.choice("aeiounrst") for _ in range(rng.randint(1, 9))) for _ in range(90)] + ["É", "straße", "ÿ"]
    prose = lambda n: "".join(rng.choice(words) + rng.choice([" "] * 9 + [", ", "\n", "\t"]) for _ in range(n))
    passage, long = prose(31), prose(9000)
    texts = [None, "", " \n\t", "one", "same " * 60, passage, passage, *(prose(40) + passage + prose(30) for _ in range(9)),
             long, prose(50) + long[5000:9000], *(prose(60) for _ in range(25))]
    found = [(i, text, rng.choice(["en", "de", None])) for i, text in enumerate(texts)]
    return found + [found[7], (None, texts[8], "en"), (None, None, None), (12, prose(45), "en")]


def documents(spark, rows):
    return spark.createDataFrame([(*row, -1, -1, -1, "clash") for row in rows], SCHEMA)


def test_passages_that_stand_earlier_go(spark, rows):
    seen, expected = set(), []
    for doc_id, text, _ in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, row[1] or "")):
        words = (text or "").split()
        gone = [False] * len(words)
        for at in range(len(words) - 19):
            window = tuple(words[at:at + 20])
            if window in seen:
                gone[at:at + 20] = [True] * 20
            seen.add(window)
        expected.append((doc_id, len(words), sum(gone), " ".join(word for word, out in zip(words, gone) if not out)))
    found = passages.without_repeated_passages(documents(spark, rows))
    assert Counter(map(tuple, found.collect())) == Counter(expected)
    assert sum(row[2] for row in expected) > 1000
    assert passages.without_repeated_passages(documents(spark, rows).limit(0)).count() == 0


def test_anchors_of_equal_windows_always_meet():
    distances = {(a - b) % passages.PERIOD for a in passages.COVER for b in passages.COVER}
    assert distances == set(range(passages.PERIOD))


@pytest.mark.parametrize("least, best", [(2, 5000), (12, 7)])
def test_phrases_have_exact_counts_and_scores(spark, rows, least, best):
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lower = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    expected = []
    for lang, number in counts.items():
        phrases = {phrase: a for phrase, a in number.items() if len(phrase) > 1 and a >= least}
        inside = {phrase[i:j] for phrase, a in phrases.items() for i in range(len(phrase)) for j in range(i + 1, len(phrase) + 1)
                  if j - i < len(phrase) and a >= number[phrase[i:j]]}
        scored = []
        for phrase in phrases.keys() - inside:
            a = phrases[phrase]
            score, cut = min((1000 * a * total[lang] // (number[phrase[:k]] * number[phrase[k:]]), k) for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), number[phrase[:cut]], number[phrase[cut:]]))
        expected += [(lang, rank, phrase.decode(), -a, l, r, total[lang], -score)
                     for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:best], 1)]
    found = collocations.collocations(documents(spark, rows), least, best)
    assert expected and sorted(map(tuple, found.collect())) == sorted(expected)
    assert collocations.collocations(documents(spark, rows).limit(0)).count() == 0


def test_words_are_runs_of_latin_letters(spark):
    texts = ["Largely LARGELY largely", "größere Größere grÖßere", "señorita1señorita", "short short", None, "", "onlyonce"]
    docs = spark.createDataFrame([(None, text, None, 0, 0, 0, "") for text in texts], SCHEMA)
    # Only A-Z are lower-cased, so the capital with an umlaut stays.
    assert {tuple(row) for row in variants.word_counts(docs).collect()} == {("largely", 3), ("größere", 2), ("señorita", 2)}
    assert variants.word_counts(docs.limit(0)).count() == 0


def test_variants_have_exact_neighbours(spark):
    rng = random.Random(8)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 7))) for _ in range(700)} | {"a" * 3000, "a" * 3001, "zzz", "azz"}
    number = {word: rng.choice([1, 2, 2, 30, 400, 9000]) for word in words}
    near = defaultdict(set)
    for word in words:
        changed = {word[:i] + letter + word[i + 1:] for i in range(len(word)) for letter in ("", "a", "b", "é", "z")}
        for other in (changed & words) - {word}:
            near[word].add(other)
            near[other].add(word)
    form = {}
    for word in words:
        best = min(near[word], key=lambda other: (-number[other], other), default=None)
        if best and number[best] >= 10 * number[word]:
            form[word] = best
    root = lambda word: root(form[word]) if word in form else word
    expected = {(word, form.get(word), root(word), n, len(near[word]), number.get(form.get(word))) for word, n in number.items()}
    given = spark.createDataFrame([*number.items(), ("", 5), (None, 5)], "word string, n long").withColumn("place", F.lit(1))
    assert {tuple(row) for row in variants.spelling_variants(given.repartition(7)).collect()} == expected
    assert any(row[1] != row[2] for row in expected if row[1])
    assert variants.spelling_variants(given.limit(0)).count() == 0
