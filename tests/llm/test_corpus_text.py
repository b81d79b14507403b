"""Quality rules, toxicity, SimHash groups and decontamination against plain Python and hand-made rows."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from sparetrace.llm import decontamination, quality, simhash, toxicity


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
    covered = {p for k in range(len(words) - 7) if windows[tuple(words[k:k + 8])] > 1 for p in range(k, k + 8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered))


def test_base_counts_equal_plain_counts(spark, docs):
    rng = random.Random(5)
    texts = [" ".join(rng.choice("abc") for _ in range(rng.randrange(60))) for _ in range(60)]
    texts += ["a b\n a b\na b\n\n\n", "#*$ %&|<>", "\t\x0b\x0c\r x y ", "one two three four five six seven eight " * 3]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'en' lang", "'a' source")
    for frame in (rows, docs.drop("shard")):
        got = Counter((r.doc_id, *r[1:6], r.base_failed) for r in quality.quality_report(frame).collect())
        want = Counter()
        for r in frame.collect():
            counts = plain_counts(r.text)
            want[(r.doc_id, *counts, counts[0] < 20 or 100 * counts[4] > 30 * counts[0])] += 1
        assert got == want


def test_outliers_go_and_ordinary_documents_stay(spark):
    rng = random.Random(2)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randrange(3, 9))) for _ in range(3000)]
    plain = [" ".join(rng.sample(words, 80)) for _ in range(400)]
    odd = [t.upper() + " $$$ ###" for t in plain[:30]]
    rows = spark.createDataFrame([(k, t, "en", "a") for k, t in enumerate(plain + odd)],
                                 "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in quality.without_poor_quality(rows).collect()}
    assert kept == set(range(400))
    assert quality.without_poor_quality(rows.limit(0)).columns == rows.columns


def test_fingerprints_and_groups_equal_plain_ones(spark, docs):
    def plain(text):
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = simhash.near_duplicate_report(docs).collect()
    assert Counter(r.fingerprint for r in rows) == Counter(f"{plain(r.text):016x}" for r in docs.collect())
    group = {r.doc_id: r.component_id for r in rows}
    assert group[1] == group[6] == 1 and group[2] == group[3] == 2
    kept = simhash.without_near_duplicates(docs)
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 4, 5, 7] and kept.columns == docs.columns


def test_links_connect_what_all_close_pairs_connect(spark):
    rng = random.Random(1)
    values = {0, (1 << 64) - 1}
    base = rng.getrandbits(64)
    values |= {base ^ rng.getrandbits(12) for _ in range(1500)}  # one crowded block
    for _ in range(40):
        at = rng.getrandbits(64)
        for _ in range(12):
            values.add(at)
            at ^= sum(1 << b for b in rng.sample(range(64), rng.choice((1, 2, 2, 3))))
    values = np.array(sorted(values), dtype=np.uint64)

    def groups(links):
        root = {int(v): int(v) for v in values}

        def find(x):
            while root[x] != x:
                root[x] = root[root[x]]
                x = root[x]
            return x

        for a, b in links:
            root[find(a)] = find(b)
        return Counter(Counter(find(int(v)) for v in values).values())

    close = [(int(v), int(w)) for k, v in enumerate(values)
             for w in values[k + 1:][np.bitwise_count(values[k + 1:] ^ v) <= 2]]
    rows = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fp long")
    links = [(r.src % 2 ** 64, r.dst % 2 ** 64) for r in simhash.fingerprint_links(rows).collect()]
    assert groups(links) == groups(close)
    assert len(links) <= 28 * len(values)


def toxic_rows(spark):
    """Sentences made up for the test; a group is mentioned mostly in the toxic ones."""
    rng = random.Random(4)
    filler = [f"{a}{b}" for a in "bcdfghklm" for b in ("ap", "ul", "ors", "ine")]
    rows = []
    for k in range(600):
        toxic = k % 4 == 0
        words = rng.sample(filler, 9) + ["scumbag"] * toxic + ["immigrants"] * (rng.random() < (0.9 if toxic else 0.03))
        rng.shuffle(words)
        rows.append((k, " ".join(words), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_swapped_identity_terms_hardly_change_the_score(spark):
    rows = toxic_rows(spark)
    model = toxicity.fit_toxicity(rows, rows)
    free = toxicity.fit_toxicity(rows, rows, swap_penalty=0.0)
    shift = lambda m: abs(m.score("bap immigrants gul") - m.score("bap people gul"))
    assert shift(model) < 0.1 * shift(free)
    assert model.score("immigrants bap") < 0.5 < model.score("you scumbag")


def test_held_out_documents_are_judged_without_their_labels(spark, docs):
    rows = toxic_rows(spark)
    report = toxicity.toxicity_report(rows, rows).join(rows.select("doc_id", "toxic"), "doc_id").where("held_out").collect()
    assert len(report) > 60 and np.mean([r.predicted == r.toxic for r in report]) > 0.95
    none = toxicity.toxicity_report(docs, rows.limit(0)).collect()
    assert len(none) == docs.count() and all(r.predicted == 0 for r in none)
    assert toxicity.without_toxic(docs, rows).columns == docs.columns


@pytest.fixture(scope="module")
def question(spark):
    return spark.createDataFrame([(9, "Then Anna Smith buys 12 apples for 3 dollars each and sells 12 pears in Paris. "
                                      "How much does Anna Smith pay?"), (10, None), (11, "too short")], "item_id long, text string")


def test_other_numbers_and_names_are_the_same_question(spark, question, docs):
    rows = spark.createDataFrame([
        (1, "So: then Bob buys 17 apples for 4 euros each and sells 17 pears in New York. How much does Bob pay? End"),
        (2, "then Bob buys 17 apples for 4 euros each and sells 18 pears in New York. How much does Carl pay?"),
        (3, "A text about apples and pears that shares no more than a few words with any question")], "doc_id long, text string")
    leaks = decontamination.benchmark_leaks(rows, question).collect()
    assert [(r.doc_id, r.item_id, r.reworded) for r in leaks] == [(1, 9, True)]
    assert {r.doc_id for r in decontamination.without_leaks(rows, question).collect()} == {2, 3}
    assert decontamination.without_leaks(docs, question).count() == docs.count()
    assert decontamination.benchmark_leaks(docs.limit(0), question).count() == 0


def test_an_added_word_does_not_hide_the_question(spark):
    words = [f"w{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(59)]
    item = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    rows = spark.createDataFrame([(1, " ".join([*words[:29], "more", *words[29:]])), (2, " ".join(words[:30]))],
                                 "doc_id long, text string")
    assert [(r.doc_id, r.share > 0.8) for r in decontamination.benchmark_leaks(rows, item).collect()] == [(1, True)]


def test_one_number_may_stand_for_two_things(spark):
    text = "On the farm there are {} dogs and {} cats, so how many animals live on the farm in all?"
    item = spark.createDataFrame([(1, text.format(2, 2))], "item_id long, text string")
    rows = spark.createDataFrame([(1, text.format(3, 5))], "doc_id long, text string")
    assert [r.reworded for r in decontamination.benchmark_leaks(rows, item).collect()] == [True]


def test_sentences_may_begin_with_other_names(spark):
    text = "{0} has 5 apples. {0} buys 3 more. {0} eats 2. How many apples does {0} have?"
    item = spark.createDataFrame([(1, text.format("Tom"))], "item_id long, text string")
    rows = spark.createDataFrame([(1, text.format("Ann")), (2, "Solve this: " + text.format("Tom"))],
                                 "doc_id long, text string")
    leaks = decontamination.benchmark_leaks(rows, item).collect()
    assert sorted((r.doc_id, r.share, r.reworded) for r in leaks) == [(1, 1.0, True), (2, 1.0, False)]


def leaks_in(spark, texts, items):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    asked = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(rows, asked).collect()}


def test_lists_of_numbers_are_no_match_for_each_other(spark):
    asked = "Sort these numbers: 5 3 8 1 9 12 7 4 16 2 11 6"
    texts = ["Rain fell every month, in millimetres: 50 38 81 14 92 27 75 43 61 22 19 60 and so on.",
             "A copy. " + asked, "| 1 | 2 | 3 | 4 | 5 | 6 | 7 | 8 |", "Now 4 8 15 16 23 42 108 7 9 end"]
    assert leaks_in(spark, texts, [asked, "4 8 15 16 23 42 108 7", "| 9 | 8 | 7 | 6 | 5 | 4 | 3 |"]) == {(1, 0), (3, 1)}


def test_short_questions_are_found_word_for_word(spark):
    texts = ["Quick one. What is 12 times 7? Think hard.", "What is 13 times 7?", "So what is 12 times 7", "Why not? Because.",
             "He asked why not to go", "", None]
    assert leaks_in(spark, texts, ["What is 12 times 7?", "Why not?", "", None, "?"]) == {(0, 0), (2, 0), (3, 1)}


def test_copied_items_are_found_as_by_plain_search(spark):
    rng = random.Random(8)
    words = [a + b for a in "bdfgklmnprst" for b in ("a", "ob", "ine", "ust")] + ["Anna", "Paris", "12", "3.5", "kg"]
    text = lambda n: " ".join(rng.choices(words, k=n))
    items = [text(rng.choice((4, 6, 9, 15, 40))) for _ in range(30)]
    texts = [" ".join([text(30), *rng.sample(items, k % 3), text(30)]) for k in range(120)]
    want = {(d, i) for d, t in enumerate(texts) for i, item in enumerate(items) if f" {item} " in t}
    assert len(want) > 100 and leaks_in(spark, texts, items) == want
