"""Shards, token counts, packing, record files, archive audits and page texts: exact laws and round trips."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparetrace.llm import fixity, packing, records, sharding, token_counts, wrappers


def test_shards_are_contiguous_balanced_and_gapless(spark, docs):
    rows = docs.select("doc_id", "shard", (F.octet_length("text") + 8).alias("size")).unionByName(
        spark.range(5000).selectExpr("id % 700 doc_id", "0L shard", "int(id % 97) size"))
    out = sharding.balanced_shards(rows, "size", ["doc_id"], 7).collect()
    assert len(out) == rows.count() and {r.shard for r in out} == set(range(7))
    slots, sizes, ends = defaultdict(list), defaultdict(int), []
    for r in out:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size or 0
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= max(r.size or 0 for r in out)
    for k in range(7):
        own = [-1 if r.doc_id is None else r.doc_id for r in out if r.shard == k]
        ends += [min(own), max(own)]
    assert ends == sorted(ends)
    assert sharding.balanced_shards(rows.limit(0), "size", ["doc_id"], 7).count() == 0


def test_every_prefix_count_equals_the_tokenizer(spark, docs, tokenizers):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    model, own = SentencePieceProcessor(model_file=path), token_counts.counter(path)
    for text in ("", " ", "a ", " \n x  y", "Don't <s>stop</s> 日本語 😀", "▁a ▁▁b", "tab\t\tend  "):
        exact = [len(model.encode(text[:k])) for k in range(len(text) + 1)]
        assert [own.count_at(text, k) for k in range(len(text) + 1)] == exact
        for limit in range(6):
            assert own.longest_within(*own.boundaries(text)[:2], limit) == max(k for k, n in enumerate(exact) if n <= limit)
    got = sorted((r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.with_token_counts(docs, path).collect())
    texts = [r.text or "" for r in docs.collect()]
    assert got == sorted((len(t.encode()), n := len(model.encode(t)), n > 4096) for t in texts)


def test_stored_counts_answer_any_limit_for_long_words(spark, tokenizers):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    model, rng = SentencePieceProcessor(model_file=path), random.Random(3)
    texts = ["".join(rng.choice(letters) for _ in range(100_000)) for letters in ("日本語中文的一是不了😀", "abcdeinrst\nAB+/09")]
    texts += ["", " two  words", "internationalisation"]
    rows = token_counts.with_token_counts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path)
    for limit in (0, 3, 700):
        for r in rows.withColumn("fits", token_counts.fitting_chars(rows.steps, limit)).collect():
            text = texts[r.doc_id]
            assert r.n_tokens == len(model.encode(text)) and len(r.steps) == len(text)
            assert r.fits == max(k for k in range(min(len(text), 4000) + 1) if len(model.encode(text[:k])) <= limit)


@pytest.fixture(scope="module")
def expected_ids(docs, tokenizers):
    """Ids of each document without an end, straight from the library."""
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(tokenizers, "word_bpe_49k.json"))
    return [(r.doc_id, library.encode(r.text or "", add_special_tokens=False).ids) for r in docs.collect()]


def test_packed_pieces_hold_every_id_once(docs, tokenizers, expected_ids):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    rows = packing.packed_sequences(docs, path, end_id=2, length=64, open_windows=2).collect()
    windows, texts = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length and zlib.crc32(r.ids) == r.ids_crc32
        windows[r.sequence_id].append((r.offset, r.length))
        texts[(r.doc_id, r.doc_tokens)].append((r.start, ids))
    for pieces in windows.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 64
    assert sum(r.length for r in rows) == sum(len(ids) + 1 for _, ids in expected_ids)
    for doc, ids in expected_ids:
        if doc != 6:  # the repeated row's pieces can't be told apart
            assert sum((p for _, p in sorted(texts[(doc, len(ids) + 1)])), []) == ids + [2]


def test_record_files_give_back_all_ids_in_order(spark, docs, tokenizers, expected_ids, tmp_path):
    data, index = str(tmp_path / "data"), str(tmp_path / "index")
    records.write_records(docs, data, os.path.join(tokenizers, "word_bpe_49k.json"), end_id=1)
    records.build_index(spark, data, index)
    rows = records.read_index(spark, index).orderBy("start").collect()
    order = [-1 if r.doc_id is None else r.doc_id for r in rows]
    assert order == sorted(order)
    assert [r.start for r in rows] == np.cumsum([0, *[r.n_tokens for r in rows]])[:-1].tolist()
    key = lambda r: (r[0] is not None, r[0] or 0, r[1])
    shuffled = [(r.doc_id, r.ids) for r in records.shuffled_records(spark, data, index, seed=3).collect()]
    assert sorted(shuffled, key=key) == sorted(((d, ids + [1]) for d, ids in expected_ids), key=key)


def test_files_follow_each_other_by_number(spark, tmp_path):
    rows = [(f"/x/part-{n}-a.txt", 0, 9, n, 5, 0, 0) for n in (99998, 99999, 100000)]
    spark.createDataFrame(rows, records.INDEX).write.parquet(f"{tmp_path}/index")
    starts = {r.doc_id: r.start for r in records.read_index(spark, f"{tmp_path}/index").collect()}
    assert starts == {99998: 0, 99999: 5, 100000: 10}


def test_broken_records_are_noticed():
    good = records.frame(b"payload") + b"\n"
    assert [p for _, p in records.frames(good * 2)] == [b"payload"] * 2
    for k in range(len(good)):
        broken = good[:k] + bytes([good[k] ^ 1]) + good[k + 1:]  # one flipped bit, made up for the test
        with pytest.raises(Exception):
            list(records.frames(broken))


def test_audit_finds_exactly_the_damaged_records(spark):
    rows = [("a", k * 100, bytes([k % 251]) * 90) for k in range(300)] + [("b", 0, b"x"), (None, 5, None)]
    original = spark.createDataFrame(rows, "archive string, offset long, record binary")
    bad = [r for r in rows if r[1] != 4200] + [("c", 0, b"new")]
    bad = [(a, o, b"damaged" if o == 12_300 else r) for a, o, r in bad]  # made-up damage
    replica = spark.createDataFrame(bad, original.schema)
    found = fixity.audit_replicas(original, replica, leaf_bytes=1000, fan_out=4).collect()
    assert {(r.archive, r.offset, r.state) for r in found} == {
        ("a", 4200, "missing"), ("a", 12_300, "changed"), ("c", 0, "extra")}
    assert fixity.audit_replicas(original, original).count() == 0
    assert fixity.audit_replicas(original, replica.limit(0), leaf_bytes=1000, fan_out=4).count() == len(rows)


def test_template_and_page_furniture_are_no_content(spark):
    page = ("<html><body><header>Site</header><nav>Menu</nav><div>Always the same line</div><div class='post'>"
            "<p>Text {0} &amp; more<p>Second   {0}<br>third</div><div class=comments>Reader {0}</div><footer>F</footer>")
    rows = [(k, "http://h.example/x", page.format(k)) for k in range(12)]
    rows += [(20, None, None), (21, "http://h.example/y", ""), (22, "x", "<div>" * 3000 + "deep"), (None, "u", "plain < text")]
    texts = {r.page_id: r for r in wrappers.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert texts[3].text == "Text 3 & more\nSecond 3\nthird" and texts[3].n_chars == len(texts[3].text)
    assert (texts[20].text, texts[21].text, texts[22].text, texts[None].text) == ("", "", "deep", "plain < text")


def test_copies_of_one_article_are_no_template(spark):
    page = "<body><div class=motto>Always the same line</div><article><h1>Title {0}</h1><p>Story {0} of the day</article>"
    rows = [(k, f"http://h.example/{k}", page.format(0 if k < 190 else k)) for k in range(200)]
    texts = {r.page_id: r.text for r in wrappers.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert texts == {k: "Title {0}\nStory {0} of the day".format(0 if k < 190 else k) for k in range(200)}


def main_text(spark, *pages):
    """Main text of pages that each stand alone on their host."""
    rows = [(k, f"http://h{k}.example/", html) for k, html in enumerate(pages)]
    out = wrappers.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(out, key=lambda r: r.page_id)]


def test_wrappers_named_like_furniture_keep_the_text(spark):
    story = "<h2 class=section-header>Head</h2><p>A story of some length</p><p>and its end</p>"
    menu = "<nav><ul><li>Home</li><li>News of all the world and more</li></ul></nav>"
    want = "Head\nA story of some length\nand its end"
    assert main_text(
        spark, f"<body>{menu}<div class='content has-sidebar'>{story}</div>", f"<form>{menu}<div>{story}</div></form>",
        f"<div class=sidebar>{menu}<article>{story}</article></div><footer>Imprint</footer>",
        f"<article>{story}<div class=comments><p>{'A long comment ' * 30}</p></div></article>",
        f"<article><p>Brief</article><div class=ad>{'Buy this ' * 9}</div><div class=sidebar><p>About us</div>",
        f"{menu}<article></article><div class=ad>Buy</div>") == [want] * 4 + ["Brief", ""]


def test_main_text_is_where_most_text_is(spark):
    story = "<p>The story is told here at length</p><p>and ends here</p>"
    cards = "".join(f"<article><h3>Card {k}</h3></article>" for k in range(4))
    want = "The story is told here at length\nand ends here"
    assert main_text(spark, f"<body><div class=story>{story}</div><div>{cards}</div>",
                     f"<body><p>By us</p><h1>Head</h1><article>{story}</article><p>Imprint</p>") == [want, "Head\n" + want]
