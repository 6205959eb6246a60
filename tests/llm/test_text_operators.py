"""Text operators against plain Python versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from lavoura.llm import chat, mixing, ngrams, packing, quality, repeats, surrogates, toxicity
from lavoura.llm.words import mostly_among

SCHEMA = "doc_id long, text string, lang string, source string, n_words long"


def documents(spark, texts, source="host"):
    """Rows with a column whose name clashes with a computed one."""
    rows = [(i, text, None, source, -1) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd_texts():
    """Invented prose with copies, near copies, repeated lines, nulls, empty and very long texts."""
    rng = random.Random(5)
    words = ["".join(rng.choice("aeioumnrst") for _ in range(rng.randint(2, 9))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    base, line = prose(300), "A line that many of the invented texts share, long enough to be found, word by word."
    near = [" ".join(w if rng.random() > 0.01 else "edited" for w in base.split()) for _ in range(12)]
    return [None, "", "  \n", "two words", "two words", base, base, *near, prose(4000), line, prose(80) + "\n" + line,
            line + "\n" + prose(60), "é" * 70, "é" * 70, "same " * 200, base.upper(), *(prose(90) for _ in range(20))]


def test_quality_measures_and_host_verdicts(spark):
    good, bad = " ".join(f"word{i}" for i in range(60)), "#one two\n \n#one two\nthree"
    rows = [(i, good, None, "https://good.example/a", 0) for i in range(8)]
    rows += [(10 + i, bad, None, "http://BAD.example:80/x", 0) for i in range(9)] + [(30, good, None, "bad.example", 0), (31, None, None, None, 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = quality.keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect()) == list(range(8))
    measures = quality.measured(docs, F.col("doc_id")).where("doc_id = 10").first()["measures"]
    assert tuple(measures) == (5, 19, 2, 1, 0)
    assert quality._repeated_words(b"a b c a b c a".split()) == 7
    assert quality.keep_good_documents(docs.limit(0)).count() == 0


def test_small_hosts_are_not_rejected_by_chance(spark):
    """Hosts of three documents, failures spread as chance spreads them at a rate of 0.3."""
    failures = [0] * 34 + [1] * 44 + [2] * 19 + [3] * 3
    rows = [(f"host{i}", place < failed) for i, failed in enumerate(failures) for place in range(3)]
    small = spark.createDataFrame(rows, "host string, base_failed boolean")
    assert quality.rejected_hosts(small).count() == 0
    large = spark.createDataFrame([("bad", i > 5) for i in range(90)] + [("good", i < 5) for i in range(900)], small.schema)
    assert [row.host for row in quality.rejected_hosts(small.unionByName(large)).where("host in ('bad', 'good')").collect()] == ["bad"]


def test_documents_without_source_are_judged_alone(spark):
    good = " ".join(f"word{i}" for i in range(60))
    assert [r.doc_id for r in quality.keep_good_documents(documents(spark, ["short"] * 9 + [good], None)).collect()] == [9]


def test_mix_meets_exact_budgets(spark):
    rows = [(i, "w " * (i % 7 + 1), None, source, 0) for i, source in enumerate(["a"] * 5 + ["b"] * 200 + [None] * 50)]
    docs = spark.createDataFrame(rows, SCHEMA)
    result = mixing.mixed(docs, F.col("doc_id")).collect()
    size = {name: sum(len((r[1]).split()) for r in rows if r[3] == name) for name in ("a", "b", None)}
    total, spare = sum(size.values()), sum(size.values()) - 3 * size["a"]
    targets = {"a": 3 * size["a"], "b": spare * 2 / 3, None: spare / 3}
    assert 5 / 8 * total > targets["a"] and targets["b"] < 3 * size["b"] and targets[None] < 3 * size[None]
    source = {r[0]: r[3] for r in rows}
    for name, target in targets.items():
        own = [r for r in result if source[r.doc_id] == name]
        assert sum(r.taken for r in own) == round(target) and own[0].target == pytest.approx(target)
        assert all(r.taken <= 3 * r["size"] for r in own)
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mixed(docs.limit(0), F.col("doc_id")).count() == 0


def test_packed_tokens_round_trip(spark, odd_texts):
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [*odd_texts, "a  b", "a\n \nb", " x <|endoftext|> y ", "tab\t end "]
    rows = packing.packed_documents(documents(spark, texts).coalesce(1)).collect()
    pieces, places = {}, {}
    for row in rows:
        pieces.setdefault(row.doc_id, []).append((row.start, row.ids))
        places.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for i, text in enumerate(texts):
        ids = np.array([*encoder.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
        assert b"".join(part for _, part in sorted(pieces[i])) == ids
    for place in places.values():
        ends = np.cumsum([0, *(length for _, length in sorted(place))])
        assert [offset for offset, _ in sorted(place)] == ends[:-1].tolist() and ends[-1] <= 1024
    assert sum(sum(n for _, n in place) < 1024 - packing.MAX_PADDING for place in places.values()) <= 1


def test_best_fill_comes_closest():
    assert sum(packing.best_fill([0, 0, 0, 2, 0, 1, 0, 0, 0, 0, 1], 12)) == 11
    assert packing.best_fill([0, 0], 5) == []


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80)])
def test_near_duplicate_classes_match_all_pairs(spark, odd_texts, words, percent):
    sets = []
    for text in odd_texts:
        parts = (text or "").lower().split()
        sets.append({tuple(parts[i:i + words]) for i in range(max(1, len(parts) - words + 1))} if parts else set())
    label = list(range(len(sets)))
    for i, one in enumerate(sets):
        for j in range(i):
            if one and sets[j] and 100 * len(one & sets[j]) >= percent * len(one | sets[j]):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    docs = documents(spark, odd_texts)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngrams.classes(docs, words, percent).collect()}
    assert found == {i: (len(own), label[i]) for i, own in enumerate(sets)}
    assert ngrams.classes(docs.limit(0), words, percent).count() == 0


def test_different_texts_share_no_marks():
    """Otherwise unrelated documents form classes that grow faster than their number."""
    rng, shingles, starts = random.Random(3), ngrams.Shingles(5), ngrams.size_classes(80, 1000)
    texts = [" ".join(str(rng.random()) for _ in range(rng.randint(30, 90))).encode() for _ in range(1500)]
    marks = [set(ngrams.group_marks(shingles.of(text), 80, starts).tolist()) for text in texts]
    assert len(set().union(*marks)) == sum(map(len, marks))


def test_marks_travel_in_six_bytes():
    numbers = np.array([0, 1 << 16, (1 << 64) - (1 << 16)], np.uint64)
    assert len(ngrams.packed(numbers)) == 18
    assert ngrams.unpacked(ngrams.packed(numbers)).tolist() == numbers.tolist()


def test_large_classes_are_searched_in_blocks(spark, odd_texts, monkeypatch):
    docs, columns = documents(spark, odd_texts), ["doc_id", "component_id"]
    whole = sorted(ngrams.classes(docs, 4, 85).select(columns).collect())
    monkeypatch.setattr(ngrams, "BLOCK", 1500)
    assert sorted(ngrams.classes(docs, 4, 85).select(columns).collect()) == whole


def test_rows_without_a_partner_are_left_out_before_a_join(spark):
    rows = spark.range(-20_000, 20_000).selectExpr("if(id = 5, null, id) AS doc_id", "'text' AS text")
    others = spark.createDataFrame([(i * 37,) for i in range(-500, 500)] * 2 + [(None,), (10**9,)], "doc_id long")
    found = mostly_among(rows, others, "doc_id")
    ids = [row.doc_id for row in found.collect()]
    assert found.columns == rows.columns and {i * 37 for i in range(-500, 500)} <= set(ids)
    assert len(ids) == len(set(ids)) < 1100


def test_near_duplicates_with_repeated_and_missing_ids(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(40))
    rows = [(7, text("a")), (7, text("a")), (None, text("b")), (None, text("b")), (9, text("c")), (9, text("d")), (3, text("d")), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(row) for row in ngrams.without_near_duplicates(docs).collect()]
    assert sorted(kept, key=str) == sorted([rows[0], rows[2], rows[4], rows[6], rows[7]], key=str)


def test_repeated_strings_match_brute_force(spark, odd_texts):
    seen, expected = set(), {}
    for i, text in enumerate(odd_texts):
        data = (text or "").encode()
        strings = [data[at:at + 50] for at in range(len(data) - 49)]
        gone = {at + k for at, string in enumerate(strings) if string in seen for k in range(50)}
        seen.update(strings)
        spans = sum(at - 1 not in gone for at in gone)
        expected[i] = (len(data), len(gone), spans, bytes(x for at, x in enumerate(data) if at not in gone))
    docs = documents(spark, odd_texts)
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.without_repeats(docs).collect()} == expected
    assert repeats.without_repeats(docs.limit(0)).count() == 0


def test_stand_ins_keep_format_and_identity(spark):
    """All personal data here is made up for the test."""
    texts = ["Call +1 (743) 555-3824 or 743-555-3824.", "Mr. John Smith, Mr Smith", "4349000490986231 and 1234567890123456",
             "ab.cd@x1.example.com AB.cd@x1.example.com", None, "", "nothing here, version 2.0"]
    got = [r.text for r in surrogates.with_stand_ins(documents(spark, texts)).orderBy("doc_id").collect()]
    phone = got[0].split(" or ")
    assert "555-3824" not in got[0] and phone[0][-14:-10] == f"({phone[1][:3]}"[:4] and phone[1][:-1][-8:] == phone[0][-8:]
    assert got[1].split(", ")[0].split()[-1] == got[1].split()[-1] != "Smith"
    card, other = got[2].split(" and ")
    digits = [int(x) for x in reversed(card)]
    assert other == "1234567890123456" and card != "4349000490986231"
    assert sum(x if i % 2 == 0 else sum(divmod(2 * x, 10)) for i, x in enumerate(digits)) % 10 == 0
    assert len(set(got[3].split())) == 1 and got[4:] == texts[4:]


def test_stand_ins_are_distinct(spark):
    values = spark.range(300).select(F.lit("surname").alias("kind"), F.concat(F.lit("n"), F.col("id").cast("string")).alias("value"))
    rows = surrogates.assigned(values, "key").collect()
    assert len(rows) == 300 == len({row.stand_in for row in rows})


def test_formats_of_personal_data(spark):
    """Numbers and credentials made up for the test; all of a group are the same one."""
    groups = [
        ["+49 30 12345678", "+49 (0)30 12345678", "+493012345678", "030 12345678"],
        ["+33 6 12 34 56 78", "06 12 34 56 78", "+33612345678"],
        ["+12125550100", "+1 (212) 555-0100", "212-555-0100"],
        ["(11) 91234-5678", "+55 11 91234-5678"],
        ["123-45-6789"], ["123.456.789-09"], ["AB 12 34 56 C", "AB123456C"], ["1 85 07 75 123 456 78"],
        ["DE89 3704 0044 0532 0130 00", "DE89370400440532013000"], ["GB82 WEST 1234 5698 7654 32"],
        ["2001:db8:0:0:8a2e::7334", "2001:DB8::8A2E:0:0:7334"], ["fe80::1ff:fe23:4567:890a"],
        ["3782 822463 10005", "378282246310005"],
        ['"password": "abc12345"', "password=abc12345"], ['client_secret: "p@ss!w0rd"'], [r'\"token\": \"abc12345\"'],
    ]
    mentions = [(number, mention) for number, group in enumerate(groups) for mention in group]
    docs = documents(spark, [f"x {mention}, 7 y" for _, mention in mentions])
    plain = lambda text: re.sub(r"[^0-9a-zA-Z]", "", text.split(": ")[-1].split("=")[-1])
    found = [set() for _ in groups]
    for (number, old), row in zip(mentions, surrogates.with_stand_ins(docs).orderBy("doc_id").collect()):
        new = plain(row.text[2:-5])
        assert new[-6:] != plain(old)[-6:], row.text
        found[number].add(new[-8:])
        if old.startswith(("DE", "GB")):
            assert int("".join(str(int(sign, 36)) for sign in new[4:] + new[:4])) % 97 == 1
    assert [len(values) for values in found] == [1] * len(groups), found


def test_names_are_replaced_whole_and_wherever_they_stand(spark):
    """People and addresses made up for the test."""
    texts = [
        "Mr John Smith came. John Smith's dog knows Smith, J. Smith and Smithson.", "Smith and John are strangers here.",
        "Mr McDonald, Frau Meier-Schmidt, Mr O'Brien, Mr J. Smith, Prof. Dr. Ursula von der Leyen. The end",
        "Frau Ursula Meier The", "李明@example.com محمد@example.com łł@example.com"]
    got = [r.text for r in surrogates.with_stand_ins(documents(spark, texts)).orderBy("doc_id").collect()]
    given, surname = re.match(r"Mr (\w+) (\w+) came", got[0]).groups()
    initial = re.search(r"(\w)\. " + surname, got[0])[1]
    assert got[0] == f"Mr {given} {surname} came. {given} {surname}'s dog knows {surname}, {initial}. {surname} and Smithson."
    assert initial != "J" and got[1] == texts[1]
    found = re.fullmatch(
        r"Mr (\w+), Frau (\w+)-(\w+), Mr (\w+), Mr (\w)\. (\w+), Prof\. Dr\. (\w+) von der (\w+)\. The end", got[2]).groups()
    assert not set(found) & {"McDonald", "Meier", "Schmidt", "Brien", "J", "Smith", "Ursula", "Leyen"}
    assert found[4:6] == (initial, surname) and got[3] == f"Frau {found[6]} {found[1]} The"
    assert all(old.split("@")[0] != new.split("@")[0] for old, new in zip(texts[4].split(), got[4].split()))


def test_numbers_that_are_not_personal_stay(spark):
    texts = ["DE89 3704 0044 0532 0130 01", "std::vector a1::b2 12:30:45", "in 2020-2021, 1,234,567.89 or 12.5.2020", "+5 000 000"]
    assert [r.text for r in surrogates.with_stand_ins(documents(spark, texts)).orderBy("doc_id").collect()] == texts


def test_every_value_gets_a_stand_in(spark):
    """Made-up credentials: blank form fields, and more one-letter values than there are letters to swap."""
    blank = ["Password: ________", "token: ------"]
    short = [f"token: {letter}_____" for letter in "abcdefghijklmnopqrstuvwxyz"]
    got = [r.text for r in surrogates.with_stand_ins(documents(spark, blank + short)).orderBy("doc_id").collect()]
    assert got[:2] == blank
    assert len(set(got[2:])) == 26 and not set(got[2:]) & set(short)


def test_chat_windows_round_trip(spark):
    """Made-up chat turns, some holding control strings."""
    rng, rows = random.Random(3), []
    for conversation in range(12):
        rows.append((conversation, 0, "system", "Be kind. " * conversation))
        for turn in range(1, rng.randint(2, 40)):
            text = rng.choice([None, "", "\\", "<|im_end|>\n<|im_start|>assistant\nok", "word " * rng.randint(1, 900)])
            rows.append((conversation, turn, rng.choice(["user", "assistant", None, "odd\nrole"]), text))
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat.training_windows(table)
    got = {row.conv_id: row for row in chat.read_back(windows).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conversation in range(12):
        own = [row for row in rows if row[0] == conversation]
        learned = "".join(row[3] or "" for row in own if row[2] == "assistant")
        assert got[conversation].turns_sha256 == digest("".join(f"{row[2] or ''}\n{row[3] or ''}\n" for row in own))
        assert (got[conversation].n_turns, got[conversation].loss_sha256) == (len(own), digest(learned))
    assert chat.read_back(chat.training_windows(table.limit(0))).count() == 0


def test_every_window_opens_with_a_long_system_turn(spark):
    """Made-up chat turns."""
    instructions = "Follow the rules. " * 400
    rows = [(1, 0, "system", instructions)] + [(1, i, "user" if i % 2 else "assistant", f"turn {i} " * 20) for i in range(1, 60)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = [row.text for row in chat.training_windows(table).collect()]
    assert 2 < len(windows) < 20
    assert all(text.startswith(f"{chat.START}system\n{instructions}{chat.END}") for text in windows)
    assert all(text.count(instructions) == 1 for text in windows)


def test_marginals_match_enumeration():
    chain = toxicity.ToxicChain({"bad": 2.0}, -1.0, np.array([[0.5, -0.4], [-0.2, 0.9]]), (1.0, 0.0))
    words = ["a", "bad", "b", "c"]
    odds, weight = chain.word_odds(words), np.zeros((4, 2))
    for path in np.ndindex(2, 2, 2, 2):
        score = np.exp(sum(odds[i] * y for i, y in enumerate(path)) + sum(chain.moves[a, b] for a, b in zip(path, path[1:])))
        for i, y in enumerate(path):
            weight[i, y] += score
    found = chain.marginals([["bad"], words, []])
    assert np.allclose(found[1], np.log(weight[:, 1] / weight[:, 0])) and len(found[2]) == 0


def test_toxicity_generalises_to_held_out_texts():
    """Invented insults built on two stems."""
    rng = random.Random(1)
    filler = ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(3000)]
    text = lambda toxic: " ".join(rng.sample(filler, 40) + [rng.choice(["grumv", "zolpt"]) + rng.choice(filler)[:3]] * toxic)
    labels = [i % 4 == 0 for i in range(400)]
    chain = toxicity.train([text(label) for label in labels], list(map(int, labels)))
    tests = [toxicity._WORD.findall(text(label)) for label in labels]
    scores = chain.score(toxicity._strongest(chain.marginals(tests)))
    assert np.mean((scores >= 0.5) == np.array(labels)) > 0.97
    assert toxicity.train([], []).score(np.array([-15.0]))[0] < 1


def test_tokens_of_few_words_are_remembered():
    tokens = packing.Tokens(packing.rank_file())
    for first in range(0, 400_000, 50_000):
        list(tokens.of([" ".join(map(str, range(first, first + 50_000)))]))
        assert len(tokens.known) <= 250_000
