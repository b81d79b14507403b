"""Token alignment, exact nearest rows and conversation repair against plain brute force."""

import heapq
import os
import random
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pytest

from sparetrace.llm import alignment, nearest, turn_repair


def plain_alignment(a, b, own, text):
    """Groups and links of one text from whole-text encodings, byte by byte."""
    data = (" " + (text or "")).encode()
    a_ids, b_ids = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
    sides = [[own.a_bytes[k] for k in a_ids], [own.b_bytes[k] for k in b_ids]]
    if not text or any(b"".join(side) != data for side in sides):
        return "", [], 0, 0
    owners = [np.repeat(np.arange(len(side)), list(map(len, side))).tolist() for side in sides]
    links = [(a_ids[i], b_ids[j]) for i, j in sorted(set(zip(*owners)))]
    cuts = sorted(set.intersection(*(set(accumulate(map(len, side))) for side in sides)))
    groups = []
    for start, end in zip([0, *cuts], cuts):
        groups.append("|".join(",".join(str(ids[k]) for k in sorted(set(owner[start:end])))
                               for ids, owner in zip((a_ids, b_ids), owners)))
    return ";".join(groups), links, len(a_ids), len(b_ids)


def test_alignment_equals_whole_text_encodings(spark, tokenizers):
    paths = [os.path.join(tokenizers, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    own, rng = alignment.Aligner(*paths), random.Random(4)
    bits = ["a", "The", " ", "  ", "\n", "\r\n", ".", ",", "'s", "é", "日本", "😀", "　", "\xa0", "\x00", "²", "42", ");\r",
            "<s>", "<|endoftext|>", "word", "ing", " to", "▁", "नि"]
    texts = [None, "", " ", "twice the same", "twice the same", "x" * 5000, "no blank " * 900]
    texts += ["".join(rng.choices(bits, weights=[9] * 23 + [1, 9], k=rng.randint(1, 12))) for _ in range(800)]
    expected = [plain_alignment(own.a, own.b, own, t) for t in texts]
    count = Counter(pair for _, links, _, _ in expected for pair in set(links))
    most = defaultdict(int)
    for (a, _), n in count.items():
        most[a] = max(most[a], n)
    rows = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, row int")
    got = {r.doc_id: tuple(r)[1:] for r in alignment.alignment_report(rows, *paths).collect()}
    assert len(got) == len(texts)
    for k, (groups, links, n_a, n_b) in enumerate(expected):
        digest = sha256(groups.encode()).hexdigest() if groups else ""
        assert got[k] == (n_a, n_b, len(groups.split(";")) if groups else 0, len(links),
                          sum(count[p] == most[p[0]] for p in links), sum(count[p] for p in links), digest), texts[k]
    assert alignment.alignment_report(rows.limit(0), *paths).count() == 0


@pytest.mark.parametrize("magnitude", [1.0, 3e5])
def test_nearest_rows_equal_a_full_comparison(spark, monkeypatch, magnitude):
    monkeypatch.setattr(nearest, "QUERIES_AT_ONCE", 40)
    monkeypatch.setattr(nearest, "CELL_ROWS", 16)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    vectors = ((centres[rng.integers(6, size=900)] + rng.normal(scale=0.2, size=(900, 8))) * magnitude).tolist()
    vectors[300:600] = [vectors[300]] * 300  # one vector makes up a third of the rows
    odd = [None, [1.0, None] + [0.0] * 6, [float("nan")] * 8, [float("inf")] * 8, [], [2.0 * magnitude], [1e30] * 8]
    rows = [(k, v, "x") for k, v in enumerate(vectors + odd)] + [(3, vectors[3], "again"), (None, vectors[0], "no id")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string").repartition(3)
    whole = {k: [int(np.floor(256 * x)) for x in v] + [0] * (8 - len(v)) for k, v, _ in rows
             if k is not None and v is not None and None not in v and np.isfinite(v).all() and max(v, default=0) < 1e30}
    ids, matrix = list(whole), np.array(list(whole.values()), dtype=object)
    expected = set()
    for q in (k for k in ids if k % 7 == 0):
        best = sorted((-int(s), k) for s, k in zip(matrix @ np.array(whole[q], dtype=object), ids) if k != q)[:5]
        expected |= {(q, rank, k, -s) for rank, (s, k) in enumerate(best, 1)}
    got = nearest.nearest_rows(table, table.where("vec_id % 7 = 0"), k=5).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
    few = table.where("vec_id < 3")
    assert nearest.nearest_rows(few, few, k=5).count() == 6
    assert nearest.nearest_rows(table.limit(0), table.limit(0), k=5).count() == 0


def plain_repair(turns, faults):
    """The cheapest repair by plain uniform-cost search over whole audits."""
    heap = [(0, "", 0, turn_repair.START)]
    while True:
        cost, audit, at, place = heapq.heappop(heap)
        if at == len(turns) and place in turn_repair.COMPLETE:
            return cost, audit
        options = [(2, "I", 0, r) for r in turn_repair.NEXT[place] if r != "s"]
        if at < len(turns):
            late = int(faults[at] == "t")
            options.append((3, "D", 1, None))
            if faults[at] not in "bd":
                options += [(late + (0 if r == turns[at] else 2), "K" if r == turns[at] else "R", 1, r)
                            for r in turn_repair.NEXT[place] if r == turns[at] or r != "s"]
        for more, letter, used, role in options:
            then = turn_repair.NEXT[place][role] if role else place
            heapq.heappush(heap, (cost + more, audit + letter, at + used, then))


def test_search_finds_the_cheapest_and_smallest_audit():
    rng = random.Random(6)
    for _ in range(1500):
        n = rng.randint(0, 6)
        turns, faults = "".join(rng.choices("suax", [2, 5, 5, 1], k=n)), "".join(rng.choices("-bdt", [6, 1, 1, 2], k=n))
        assert turn_repair.cheapest_edits(turns, faults) == plain_repair(turns, faults), (turns, faults)


def test_sections_give_the_same_repair_as_whole_conversations(spark):
    rng = random.Random(7)
    # Turns made up for the test, with missing, repeated and empty ones.
    rows = [(conv, rng.choice([None, *range(30)]), rng.choice(["user", "assistant", "assistant", "system", None]),
             rng.choice(["Yes.", "No!", "and then", "", " \n", None, f"Line {rng.randint(0, 99)}."]), "x")
            for conv in range(40) for _ in range(rng.randint(1, 25))]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost string").repartition(3)
    ids = spark.range(45).withColumnRenamed("id", "conv_id")
    whole = {r.conv_id: r for r in turn_repair.repair_report(turns, ids).collect()}
    assert whole == {r.conv_id: r for r in turn_repair.repair_report(turns, ids, section=4).collect()}
    assert tuple(whole[44])[1:] == (0, 0, 0, 0, 0, 0, "", sha256(b"").hexdigest())
    for conv in range(40):
        own = sorted(((t is not None, t or 0, r or " ", " " if x is None else x) for c, t, r, x, _ in rows if c == conv))
        seen, faults = set(), ""
        for _, _, role, text in own:
            faults += "b" if not text.strip() else "d" if (role, text) in seen else "-" if text[-1] in ".!?" else "t"
            seen.add((role, text))
        cost, audit = plain_repair("".join(r[2][0] for r in own), faults) if len(own) < 9 else whole[conv][6:8]
        left = list(turn_repair.repaired_turns([r[2:] for r in own], audit))
        roles = "".join(role[0] for role, _ in left)
        assert roles.removeprefix("s") == "ua" * (len(roles) // 2) and roles != "s"
        numbers = {t for c, t, *_ in rows if c == conv and t is not None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[2][0] + b[2][0] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))
        assert tuple(whole[conv])[1:] == (gaps, *map(faults.count, "bdt"), illegal, cost, audit,
                                          sha256("\n".join(map(":".join, left)).encode()).hexdigest())
    assert turn_repair.repair_report(turns.limit(0)).count() == 0
