"""Corpus jobs on small rows made up for the tests, against plain versions of the same rules.

The tables hold nulls, empty and long texts, repeated rows and extra columns whose names the jobs use themselves.
"""

from __future__ import annotations

import base64
import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pagerake.llm import decontamination, embeddings, language, lines, main_text, mixture, quality, simhash, substrings, warc
from pagerake.llm.graph import components

from . import brute

WORDS = ["the", "Of", "tion", "éa", "and", "ßu", "re", "x9", "inge", "hath", "ou", "st"]


def prose(seed: int, count: int) -> str:
    """Invented words."""
    rng = random.Random(seed)
    return "".join(rng.choice(WORDS) + rng.choice(WORDS) + rng.choice([" ", " ", ". ", "\n", ",  "]) for _ in range(count))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None, str | None]]:
    passage, rows = prose(1, 70), []
    for i in range(60):
        rows.append((i, prose(100 + i, 5 + 7 * (i % 13)), f"s{i % 4}" if i % 9 else None))
    rows += [(60, None, "s0"), (61, "", "s1"), (62, "  \n", "s1"), (63, "Word", None), (64, "!!! ???", "s2"), (65, "ab " * 900, "s2"),
             (66, rows[3][1], "s3"), (67, rows[3][1] + "x", "s3"), (68, prose(7, 40) + passage + prose(8, 30), "s0"),
             (69, passage + prose(9, 2000), "s0"), (5, rows[5][1], rows[5][2]), (None, rows[3][1], "s1"), (70, "", "s2")]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    frame = spark.createDataFrame(texts, "doc_id bigint, text string, source string")
    return frame.withColumns({"key": F.lit("k"), "fingerprint": F.lit(1), "size": F.lit(2), "start": F.lit(3), "_found": F.lit(4), "shard": F.lit(5)})


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def rows_of(frame, *columns: str) -> list[tuple]:
    return sorted((tuple(row) for row in frame.select(*columns).collect()), key=lambda row: [(x is None, str(x)) for x in row])


def in_order(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(x is None, str(x)) for x in row])


@pytest.mark.parametrize("pass_words", [10**6, 40])
def test_contamination_matches_plain_search(spark, docs, texts, nothing, pass_words):
    items = [(1, texts[68][1][30:400]), (2, "Word"), (3, None), (4, "..."), (10, texts[7][1]), (None, texts[8][1]), (2, prose(9, 20))]
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    found = decontamination.with_contamination(docs.drop("_found"), bench, pass_words=pass_words)
    got = rows_of(found, "doc_id", "_found.n_words", "_found.n_hit", "_found.items", "_found.contaminated")
    want = []
    for doc_id, text, _source in texts:
        words, hit, names, bad = brute.contamination(text, items)
        want.append((doc_id, words, hit, [name for name in names if name != "None"], bad))
    assert got == in_order(want)
    assert decontamination.with_contamination(nothing.drop("_found"), bench).count() == 0
    assert decontamination.with_contamination(docs.drop("_found"), bench.where("false")).where("_found.n_hit > 0").count() == 0


def test_near_duplicate_groups_match_plain_comparison(spark, docs, texts, nothing):
    got = rows_of(simhash.near_duplicate_groups(docs), "doc_id", "fingerprint", "component_id")
    prints = [brute.simhash(text) for _id, text, _source in texts]
    roots = brute.groups(len(texts), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 2)
    lowest = {root: min((texts[i][0] for i in range(len(texts)) if roots[i] == root and texts[i][0] is not None), default=None) for root in roots}
    signed = [value - (1 << 64) if value >> 63 else value for value in prints]
    assert got == in_order([(row[0], value, lowest[root]) for row, value, root in zip(texts, signed, roots, strict=True)])
    kept = simhash.one_per_group(docs)
    assert kept.columns == docs.columns
    named = [row["doc_id"] for row in kept.collect() if row["doc_id"] is not None]
    assert sorted(named) == sorted({root for root in lowest.values() if root is not None})
    assert simhash.near_duplicate_groups(nothing).count() == 0


def test_shared_keys_replace_only_near_copies(spark):
    one, two, three = prose(1, 50), prose(2, 50), prose(3, 50)
    rows = [(3, one), (5, one), (5, two), (5, three), (5, three), (6, two)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert rows_of(simhash.one_per_group(frame), "doc_id", "text") == in_order([(3, one), (5, two), (5, three)])


def test_bk_forest_finds_all_near_values():
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(10)]
    values = sorted({centre ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for centre in centres for _ in range(60)})
    shard = np.sort(np.array([rng.randrange(3) for _ in values]))
    got = {pair for a, b in simhash.BKForest(shard, np.array(values, np.uint64)).near(2, most=50) for pair in zip(a.tolist(), b.tolist(), strict=True)}
    assert got == {(i, j) for i in range(len(values)) for j in range(i + 1, len(values))
                   if shard[i] == shard[j] and (values[i] ^ values[j]).bit_count() <= 2}


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 140)] + [(1, i) for i in range(2, 30)] + [(50, 50), (60, 61), (61, 60)]
    got = {row["node"]: row["root"] for row in components(spark.createDataFrame(chain, "a bigint, b bigint")).collect()}
    assert got == {**{i: 100 for i in range(100, 141)}, **{i: 1 for i in range(1, 30)}, 60: 60, 61: 60}


@pytest.mark.parametrize(("width", "most_tiles"), [(200, 20_000), (40, 20_000), (40, 1)])
def test_repeated_strings_match_plain_search(docs, texts, width, most_tiles):
    cut = substrings.with_repeats(docs, width, most_tiles=most_tiles).select("doc_id", substrings.removal(width)("text", "_repeats").alias("cut"))
    got = [(row["doc_id"], sum(s["stop"] - s["start"] for s in row["cut"]["spans"]), len(row["cut"]["spans"]), bytes(row["cut"]["kept"])) for row in cut.collect()]
    want = [(row[0], *cut) for row, cut in zip(texts, brute.cut_repeats([text for _id, text, _source in texts], width), strict=True)]
    assert in_order(got) == in_order(want)


def test_long_tiles_are_sorted_in_few_rounds(monkeypatch):
    rng, rounds, places = random.Random(5), [], substrings._next_places
    monkeypatch.setattr(substrings, "_next_places", lambda *args: rounds.append(1) or places(*args))
    shared = rng.randbytes(203)
    tiles = [rng.randbytes(61) + shared + rng.randbytes(70), rng.randbytes(8) + shared, rng.randbytes(336), shared[:199]]
    offsets = np.cumsum([0, *map(len, tiles)])
    string, start = substrings.repeated_starts(np.frombuffer(b"".join(tiles), np.uint8), offsets, np.ones(4, np.int64), 200)
    assert sorted(zip(string.tolist(), start.tolist(), strict=True)) == [(tile, first + i) for tile, first in ((0, 61), (1, 8)) for i in range(4)]
    assert len(rounds) <= 10


def test_whole_copies_are_found_in_sorted_suffixes(spark, monkeypatch):
    frame = spark.createDataFrame([(1, prose(3, 60)), (2, prose(3, 60))], "doc_id bigint, text string")
    assert substrings.with_repeats(frame).where("_repeats is not null").count() == 2
    monkeypatch.setattr(substrings, "_sort_tiles", lambda width: lambda batches: (batch for batch in batches if False))
    assert substrings.with_repeats(frame).where("_repeats is not null").count() == 0


def test_tiles_without_a_repeat_give_no_ranges():
    tiles = pa.RecordBatch.from_pydict({"key": [1, 1], "digest": [1, 2], "copies": [1, 1], "text": [b"abcdefgh", b"ijklmnop"]})
    assert [batch.num_rows for batch in substrings._sort_tiles(4)(iter([tiles]))] == [0]


def test_cut_texts_keep_rows_and_columns(docs, nothing):
    cut = substrings.without_repeats(docs)
    assert cut.columns == docs.columns
    assert cut.count() == docs.count()
    assert cut.where("doc_id = 60").first()["text"] is None
    assert substrings.without_repeats(nothing).count() == 0
    # every Python step of a plan holds a process of its own in each running task
    assert substrings.without_repeats(docs)._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1


def test_sorted_suffixes_of_a_collection():
    rng = random.Random(4)
    strings = [[rng.randrange(3) for _ in range(rng.randrange(1, 25))] for _ in range(40)]
    ends = np.cumsum([len(s) for s in strings])
    string, length = substrings.sorted_suffixes(np.array([x for s in strings for x in s]), ends, np.array([len(s) for s in strings]))
    suffixes = [strings[i][len(strings[i]) - size:] for i, size in zip(string, length, strict=True)]
    assert suffixes == sorted(suffixes)
    assert len(set(zip(string.tolist(), length.tolist(), strict=True))) == sum(len(s) + 1 for s in strings)


def test_mixture_meets_targets(docs, texts, nothing):
    rows = mixture.with_mixture(docs.where("doc_id is null or doc_id not in (65, 69)")).select("doc_id", "source", "_mix.*").collect()
    by_source: dict = {}
    for row in rows:
        entry = by_source.setdefault(row["source"], [0, 0, row["target"], row["source_size"]])
        entry[0] += row["size"]
        entry[1] += row["size"] * len(row["shards"])
        assert len(row["shards"]) <= 2
    for size, taken, target, source_size in by_source.values():
        assert size == source_size
        assert abs(taken - target) <= max(5, 0.02 * target)
    assert sum(target for *_rest, target, _size in by_source.values()) == pytest.approx(1.5 * sum(row["size"] for row in rows))
    assert mixture.with_mixture(nothing).count() == 0
    again = [rows_of(mixture.mixed(docs, shard_words=500), "doc_id", "shard", "place") for _ in range(2)]
    assert again[0] == again[1]
    assert len({row[1] for row in again[0]}) > 1


def test_bundled_shards_keep_their_size(spark):
    frame = spark.createDataFrame([(i, "ab"[i % 2], "word " * 10) for i in range(4000)], "doc_id bigint, source string, text string")
    found = mixture.with_mixture(frame, shard_words=3000, most_bundles=4)
    sizes = [row["count"] for row in found.select(F.explode("_mix.shards").alias("shard")).groupBy("shard").count().collect()]
    assert len(sizes) == 20 and sum(sizes) == 6000
    assert 200 <= min(sizes) and max(sizes) <= 400


def test_targets_reshare_what_full_sources_cannot_take():
    assert mixture.targets([100, 100, 100], [5, 2, 1]) == pytest.approx([200, 500 / 3, 250 / 3])
    assert mixture.targets([0, 10], [5, 2]) == pytest.approx([0, 15])
    assert mixture.targets([], []) == []


def test_splitting_tree_keeps_quotas():
    quotas = np.array([17, 0, 230, 5])
    shards = mixture.split_quotas(quotas, 7, np.random.default_rng(1))
    assert (sum(shards) == quotas).all()
    assert max(s.sum() for s in shards) - min(s.sum() for s in shards) <= 3


def test_quality_classifier_on_held_out_rows(spark):
    # made-up texts: label 0 repeats itself or shouts
    rows = [(i, prose(i, 40) if i % 3 else (prose(i, 1).strip() + " ") * 30 if i % 2 else prose(i, 40).upper().replace(" ", "!! "), int(bool(i % 3)))
            for i in range(400)]
    frame = spark.createDataFrame([*rows, (400, None, None), (401, "", 1)], "doc_id bigint, text string, label int")
    scored = quality.with_quality(frame, frame.where("doc_id % 5 != 0")).where("doc_id % 5 = 0 and label is not null").collect()
    assert sum((row["_quality"] >= 0.5) == bool(row["label"]) for row in scored) >= 0.95 * len(scored)
    assert all(0 <= row["_quality"] <= 1 for row in quality.with_quality(frame, frame.where("false")).collect())


def test_language_by_words_then_characters(spark):
    # two made-up languages with their own syllables
    def say(syllables, seed):
        rng = random.Random(seed)
        return " ".join("".join(rng.choice(syllables) for _ in range(rng.randrange(1, 5))) for _ in range(30))

    one, two = ["ka", "to", "mi", "ra"], ["sch", "ö", "ung", "pf"]
    rows = [(i, say(one if i % 2 else two, i), "aa" if i % 2 else "bb") for i in range(120)]
    frame = spark.createDataFrame([*rows, (200, None, None), (201, "12 !", "aa"), (202, "ÖUNG", "bb")], "doc_id bigint, text string, lang string")
    found = language.with_language(frame, language.fit(frame.where("doc_id < 60"))).collect()
    assert [row["_language"]["lang"] for row in found] == [row[2] for row in rows] + ["und", "und", "bb"]
    assert all(0 <= row["_language"]["score"] <= 1 for row in found)
    none = language.with_language(frame, language.fit(frame.where("false")))
    assert {row["_language"]["lang"] for row in none.collect()} == {"und"}


def test_repeated_lines_keep_the_first(spark, nothing):
    long, other = "One line with quite some words", "another LINE with  enough words here"
    rows = [(2, f"{long}\nshort\n{other.lower()}\nshort"), (1, f"head\n{long.upper()}"), (10, f"{other}\n{other}\nend"), (3, None), (4, ""), (None, long)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("start", F.lit(1))
    got = {row["doc_id"]: row for row in lines.without_repeated_lines(frame).collect()}
    assert {key: row["text"] for key, row in got.items()} == {
        1: f"head\n{long.upper()}", 2: f"short\n{other.lower()}\n", 10: "end", 3: None, 4: "", None: ""}
    again = len(f"{long}\nshort\n{other}\n")
    assert [(s["start"], s["stop"]) for s in got[2]["_removed"]] == [(0, len(long)), (again, again + len("short"))]
    assert lines.without_repeated_lines(nothing).count() == 0


def test_repeated_lines_of_any_length_go(spark):
    rows = [(1, "All rights reserved.\n版权所有，保留一切权利。\n\none"), (2, "two\n\n版权所有，保留一切权利。\nall rights  reserved.\n\nthree"), (3, "One\n \nfour")]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert rows_of(lines.without_repeated_lines(frame), "doc_id", "text") == [(1, rows[0][1]), (2, "two\n\n\nthree"), (3, " \nfour")]
    assert rows_of(lines.without_repeated_lines(frame, least_words=3), "doc_id", "text") == [
        (1, rows[0][1]), (2, "two\n\n版权所有，保留一切权利。\n\nthree"), rows[2]]


def test_vectors_match_plain_comparison(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 12))
    vectors = [(base[i % 40] + 0.08 * rng.normal(size=12) * (i % 5)).tolist() for i in range(400)]
    rows = [(i, v, 1) for i, v in enumerate(vectors)]
    rows += [(400, vectors[7], 1), (401, [3 * x for x in vectors[7]], 1), (402, None, 1), (403, [0.0] * 12, 1), (404, [float("nan")] * 12, 1),
             (405, [None] * 12, 1), (7, vectors[7], 1), (406, [], 1)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, interval int")
    unit = [np.array(v) / np.linalg.norm(v) if v and None not in v and np.isfinite(v).all() and any(v) else np.zeros(12) for _id, v, _x in rows]
    near = np.array(unit) @ np.array(unit).T >= 0.95
    np.fill_diagonal(near, False)
    roots = brute.groups(len(rows), lambda i, j: near[i, j])
    lowest = {root: min(rows[i][0] for i in range(len(rows)) if roots[i] == root) for root in roots}
    want = in_order([(rows[i][0], int(near[i].sum()), lowest[roots[i]]) for i in range(len(rows))])
    for interval in (8192, 60):
        assert rows_of(embeddings.near_duplicate_vectors(frame, interval=interval), "vec_id", "n_links", "component_id") == want
    assert embeddings.near_duplicate_vectors(frame.where("false")).count() == 0


def test_archives_round_trip(spark, tmp_path):
    # made-up payloads with line ends and record heads inside
    tricky = ["a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc", "\r\n", "", None, "x\ry\n", "é" * 700, "0\r\n\r\n", "same", "same", "\r\r\n\r"]
    rows = [(i, f"http://h/é {i}" if i else None, html) for i, html in enumerate(tricky)] + [(8, "http://h/8", "same"), (None, "u", "same")]
    frame = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    path = str(tmp_path / "archives")
    warc.write_archives(frame, path, segment=300, chunk=64)
    back = [(warc.page_of(row["id"]), row["kind"], row["digest"], warc.page_of(row["refers_to"]), row["payload"]) for row in warc.read_archives(spark, path).collect()]
    first = {"same": 8, "": 3}
    want = []
    for page, _url, html in rows:
        body = (html or "").encode()
        top = first.get(html or "", page)
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        again = page != top
        want.append((None if page is None else str(page), "revisit" if again else "response", digest, str(top) if again else None, None if again else body))
    assert in_order([(*row[:4], None if row[4] is None else bytes(row[4])) for row in back]) == in_order(want)


def test_broken_chunk_frames_are_reported():
    assert warc.unchunked(b"3\r\nabc\r\n0\r\n\r\n") == b"abc"
    assert warc.unchunked(b"5\r\nabc\r\n0\r\n\r\n") is None
    assert warc.unchunked(b"zz\r\n") is None


PAGE = """<html><head><title>No</title><style>p{}</style></head><body><header class="site"><h1>Site name</h1></header>
<div class="cookie-notice">We use cookies to give you the best experience on our site and for many more reasons, so read on.</div>
<div class="post"><header><h1>Title</h1></header><p>First   para &amp; more.<p>Second<br>line<ul><li>one<li>two</ul>
<aside>Related: another story</aside><form><label>Mail</label><input></form><script>var t="</p>"</script><p>Last.</div>
<section id="comments"><article class="comment"><p>I think that this is great and I want to say so in many words, at least fifteen.</p></article></section>
<footer>Foot</footer></body></html>"""


def test_main_text_leaves_boilerplate_out(spark):
    article = "Title\nFirst para & more.\nSecond line\none\ntwo\nLast."
    assert main_text.main_text(PAGE) == article
    frame = spark.createDataFrame([(1, PAGE), (2, None), (3, ""), (4, "<article>A &lt; B"), (1, PAGE)], "page_id bigint, html string")
    assert rows_of(main_text.with_main_text(frame), "page_id", "_text") == in_order([(1, article), (1, article), (2, ""), (3, ""), (4, "A < B")])


@pytest.mark.parametrize("lines", [
    ["Who is there?", "Me.", "Come in, it is open."],
    ["雨の夜", "「誰かいますか。」", "彼は静かに戸を開けて、暗い部屋の中をしばらく見つめていた。", "返事はなかった。"],
    ["ฝนตกตลอดทั้งคืน"]])
def test_main_text_without_article_marks(lines):
    # made-up pages of short lines; only the menu and the foot are marked or linked
    body = "".join(f"<p>{line}</p>" for line in lines)
    links = '<div><a href="/">Home</a> <a href="/all">All the stories</a></div>'
    assert main_text.main_text(f"<html><body>{body}</body></html>") == "\n".join(lines)
    assert main_text.main_text(f"<body><nav>Menu</nav>{links}<div>{body}</div>{links}<footer>Foot</footer></body>") == "\n".join(lines)
    assert main_text.main_text(f"<body>{links}<ul>{body.replace('p>', 'li>')}</ul><footer>Foot</footer></body>") == "\n".join(lines)
    assert main_text.main_text(f"<body><nav>Menu</nav>{links}<footer>Foot</footer></body>") == ""


def test_minimum_cut_smooths_labels():
    assert main_text.minimum_cut([9, -1, 9, -9], {(0, 1): 2, (1, 2): 2, (2, 3): 2}) == [True, True, True, False]
    assert main_text.minimum_cut([], {}) == []
