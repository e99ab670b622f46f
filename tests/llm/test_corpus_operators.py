"""Corpus operators against plain-Python versions, on small rows made up for the tests.

The rows hold nulls, empty and blank texts, repeated rows, ties and odd white space.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from minutely.llm import (
    components,
    html_text,
    language,
    licenses,
    mixing,
    near_duplicates,
    nearest,
    packing,
    quality,
    resharding,
    token_counts,
)

DOCS = "doc_id long, text string, lang string, source string, size int"
BASE = " ".join(f"word{i}" for i in range(60)) + "."
TEXTS = [
    None, "", "  \n\t ", "one", "a b  c\x0bd e f", BASE, BASE, BASE.replace("word30", "other"), BASE.replace("word3", "x"),
    BASE.upper(), "x " * 3000 + "end.", "Menu | Home | About | Contact | Help\n" * 3 + "Text.", BASE + "\n" + BASE,
    "é è ê 　 日本語 I'm you're  \r\n 12,5 %%% ", BASE + "\nReleased under the MIT License.",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, None, f"s{i % 2}" if i % 5 else None, 7) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_near_duplicates_match_all_pairs(docs):
    sets = []
    for text in TEXTS:
        w = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(TEXTS)))
    for _ in TEXTS:
        for i, x in enumerate(sets):
            for j, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    group[i] = group[j] = min(group[i], group[j])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_similar_sets_are_all_pairs_of_a_group(spark):
    rows = [(i, f"{BASE} end{i % 12}", None, None, i) for i in range(14)] + [(14, "Not like them at all.", None, None, 14)]
    found = near_duplicates.similar_sets(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted(map(tuple, found)) == [(a, b) for a in range(12) for b in range(a + 1, 12)]


def test_a_large_group_of_near_copies_needs_few_comparisons(spark, monkeypatch):
    """Most pairs of the copies are near the threshold, on both sides of it."""
    chance, texts = random.Random(3), []
    for _ in range(400):
        w = [f"w{i}" for i in range(300)]
        for _ in range(chance.randint(1, 6)):
            w[chance.randrange(300)] = f"x{chance.randrange(10**6)}"
        texts.append(w)
    sets = [{tuple(w[i : i + 5]) for i in range(296)} for w in texts]
    group = list(range(400))
    for i, x in enumerate(sets):
        for j in range(i):
            if group[i] != group[j] and 100 * len(x & sets[j]) >= 80 * len(x | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    compared, exact = [], near_duplicates._similar
    monkeypatch.setattr(near_duplicates, "_similar", lambda pairs, *args: compared.append(pairs.count()) or exact(pairs, *args))
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    found = near_duplicates.near_duplicates(docs).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == dict(enumerate(group))
    assert sum(compared) < 4 * len(texts)


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_quality_measures(docs):
    for row in quality.measure(docs).select("row.text", "*").collect():
        text = row["text"] or ""
        w = words_of(text)
        grams = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
        counts = Counter(grams)
        repeated = {i + k for i, g in enumerate(grams) if counts[g] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if words_of(line)]
        assert (row["n_words"], row["word_chars"]) == (len(w), sum(map(len, w)))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_repeat_words"] == len(repeated)
        assert row["base_failed"] == (len(w) < 50 or 100 * len(repeated) > 50 * len(w))


def test_cleaning_removes_menus_and_keeps_prose(docs):
    kept = {r["doc_id"]: r for r in quality.clean(docs).collect()}
    assert {5, 6, 7, 8, 9} <= set(kept) and not {0, 1, 2, 3, 10, 11} & set(kept)
    assert kept[5]["text"] == BASE and kept[5]["size"] == 7


def test_resharding_is_even_and_gapless(docs):
    rows = resharding.reshard(docs, F.lit(0), 2, 3, blocks=64).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(TEXTS)))
    assert all(r["size"] == len((TEXTS[r["doc_id"]] or "").encode()) + 1 for r in rows)
    for shard in {r["shard"] for r in rows}:
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_resharding_keeps_other_columns_and_makes_equal_shards(spark):
    rows = [(i, "x" * (i * 37 % 200), i, -i) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block int, first_slot long")
    placed = resharding.reshard(docs, F.col("doc_id").cast("int") % 3 % 2, 2, 4).collect()
    assert sorted((r["doc_id"], r["text"], r["block"], r["first_slot"]) for r in placed) == rows
    held = Counter()
    for r in placed:
        held[r["shard"]] += r["size"]
    assert len(held) == 4 and max(held.values()) - min(held.values()) < 0.01 * sum(held.values())
    assert resharding.reshard(docs.limit(0), F.lit(0), 2, 4).count() == 0


def test_resharding_cuts_large_shards_into_more_blocks_and_spreads_rows_without_id(spark, monkeypatch):
    monkeypatch.setattr(resharding, "BLOCKS_PER_SHARD", 2)
    monkeypatch.setattr(resharding, "ROWS_PER_BLOCK", 10)
    rows = [(None, f"text {i:04d}") for i in range(2000)]
    placed = resharding.reshard(spark.createDataFrame(rows, "doc_id long, text string"), F.lit(0), 1, 4).collect()
    assert sorted(r["text"] for r in placed) == [text for _, text in rows]
    held = Counter(r["shard"] for r in placed)
    assert len(held) == 4 and max(held.values()) - min(held.values()) <= 20


def test_flow_moves_the_fewest_bytes():
    flow = resharding.min_cost_flow([10, 2, 3], [5, 5, 5], [[0, 1, 1], [1, 0, 1], [1, 1, 0]])
    assert [sum(row) for row in flow] == [10, 2, 3] and [sum(column) for column in zip(*flow, strict=True)] == [5, 5, 5]
    assert sum(flow[i][j] for i in range(3) for j in range(3) if i != j) == 5


def test_packing_keeps_every_token_once(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    pieces = packing.pack(docs, window=128, packet=32).collect()
    for i, text in enumerate(TEXTS):
        own = sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["start"])
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert b"".join(bytes(p["ids"]) for p in own) == ids.tobytes()
        assert all(zlib.crc32(p["ids"]) == zlib.crc32(ids[p["start"] : p["start"] + p["length"]].tobytes()) for p in own)
    filled = Counter()
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == filled[p["sequence_id"]]
        filled[p["sequence_id"]] += p["length"]
    assert sum(n != 128 for n in filled.values()) <= 1 and max(filled.values()) <= 128


def test_token_counts_match_a_unigram_tokenizer(docs):
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    pieces = token_counts.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.PIECES_FILE))
    low = min(pieces.values())
    vocabulary = [("<unk>", low), *((f"<0x{i:02X}>", low) for i in range(256)), *pieces.items()]
    tokenizer = Tokenizer(models.Unigram(vocabulary, 0, True))
    split = pre_tokenizers.Split(Regex(r"[\x20\x09-\x0D]+"), "removed")
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([split, pre_tokenizers.Metaspace(prepend_scheme="always", split=False)])
    for row in token_counts.count_tokens(docs).collect():
        text = TEXTS[row["doc_id"]] or ""
        assert (row["n_words"], row["n_tokens"]) == (len(words_of(text)), len(tokenizer.encode(text).ids))


def test_license_notices_are_found_in_place(docs):
    rows = licenses.scan_licenses(docs).collect()
    assert [(r["doc_id"], r["license"], r["first_word"], r["last_word"]) for r in rows] == [(14, "MIT (line)", 60, 64)]


def test_a_license_notice_is_placed_whole_wherever_it_begins(spark):
    line = "This work is licensed under the GNU General Public License, version 3."
    for name, notice in {"MIT": licenses.NOTICES["MIT"], "GPL-3.0 (line)": line}.items():
        n = len(words_of(notice))
        rows = [(i, " ".join([f"w{j}" for j in range(i)] + [notice, notice, "end of text"])) for i in range(40)]
        got = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), {name: notice}).collect()
        expected = [(i, i + k * n, i + k * n + n - 1, 1.0) for i in range(40) for k in (0, 1)]
        assert sorted((r["doc_id"], r["first_word"], r["last_word"], r["containment"]) for r in got) == expected


def test_short_license_notices_equal_a_scan_of_every_position(spark):
    """Texts made of the notices' own words, so that many come near a notice and some are one."""
    wordings = {
        "one": ("GPL-2.0",),
        "two": ("MIT License", "GPL v2"),
        "lines": ("under the MIT License", "licensed under the MIT License", "under the GPL v2", "the the the MIT the the"),
    }
    vocabulary = sorted({w for texts in wordings.values() for t in texts for w in t.split()})
    chance = random.Random(5)
    texts = [" ".join(chance.choices(vocabulary, k=chance.randrange(60))) for _ in range(400)]
    texts += [t for same in wordings.values() for t in same] + ["", None]
    expected = set()
    for n, text in enumerate(texts):
        said = (text or "").lower().split()
        places = {
            (i, i + len(w) - 1, name)
            for name, same in wordings.items()
            for w in (t.lower().split() for t in same)
            for i in range(len(said) - len(w) + 1)
            if said[i : i + len(w)] == w
        }
        kept = []
        for first, last, name in sorted(places, key=lambda p: (p[0], -p[1])):
            if not kept or first > kept[-1][1]:
                kept.append((first, last, name))
            elif last - first > kept[-1][1] - kept[-1][0]:
                kept[-1] = (first, last, name)
        expected |= {(n, name, first, last) for first, last, name in kept}
    got = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), wordings).collect()
    assert {tuple(r)[:4] for r in got} == expected and len(got) == len(expected) > 400


def test_license_notices_in_other_words_and_places(spark):
    header = licenses.NOTICES["AGPL"]
    texts = {
        "This code is licensed under the MIT license": {"MIT (line)"},
        "Available under the Mozilla Public License 2.0!": {"MPL-2.0 (line)"},
        "It is distributed under the GNU General Public License, version 2, by us.": {"GPL-2.0 (line)"},
        "You may use it under the GNU Lesser General Public License.": {"LGPL (line)"},
        "// SPDX-License-Identifier: ISC": {"ISC (SPDX)"},
        " * " + header.replace(" of the ", "\n * of the "): {"AGPL"},
        "The general public has no license, and MIT is a university.": set(),
        " ".join(licenses.NOTICES["ISC (full text)"].split()).upper(): {"ISC", "ISC (full text)"},
    }
    got = {i: set() for i in range(len(texts))}
    for row in licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        got[row["doc_id"]].add(row["license"])
    assert list(got.values()) == list(texts.values())


def test_nearest_equals_brute_force_on_few_vectors(spark):
    chance = np.random.default_rng(1)
    vectors = [v.tolist() for v in chance.normal(size=(60, 8))] + [[1.0] * 8] * 30 + [None, [0.0] * 8, [float("nan")] * 8]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    got = nearest.nearest(table, F.col("vec_id") % 20 == 0, k=5).collect()
    valid = list(range(90))
    for q in range(0, 90, 20):
        score = {i: float(np.dot(vectors[q], vectors[i])) for i in valid if i != q}
        expected = sorted(score, key=lambda i: (-round(score[i], 9), i))[:5]
        assert [r["vec_id"] for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == q] == expected


def test_languages(spark):
    known = {"aa": "bada gaba daga bada", "bb": "kilo miko loki kimo"}
    rows = [(i, text, lang, None, 0) for i, (lang, text) in enumerate(known.items())]
    model = language.fit(spark.createDataFrame(rows, DOCS))
    asked = spark.createDataFrame([(0, "gada baga"), (1, "LOKI milo"), (2, None), (3, "12 !"), (4, "")], "doc_id long, text string")
    got = {r["doc_id"]: r for r in language.identify(asked, model).collect()}
    assert [got[i]["lang_pred"] for i in range(5)] == ["aa", "bb", "und", "und", "und"]
    assert all(0 <= r["score"] <= 1 for r in got.values())


def test_mixing_drops_the_unwanted_domain(spark):
    rows = [(i, f"calm words here {i} and there." if i % 4 else f"nasty slur {i} and there.", None, None, i) for i in range(400)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, "good" if i % 4 else "bad") for i in range(300)], "doc_id long, domain string")
    got = {r["doc_id"]: r["copies"] for r in mixing.mix(docs, labels, {"good": 1.0}).collect()}
    assert all(got[i] == (1 if i % 4 else 0) for i in range(400))


def test_main_text_of_a_page():
    page = """<html><head><title>T</title><script>var x = "</p>";</script></head><body><nav><a href=/>Home</a></nav>
    <div class="cookie-notice">We use cookies, yes.</div><article><h1>Head</h1><p>First, a long&nbsp;line &amp; more.<p>Second
    one, too.<form><input>Send</form></article><section id="comments"><p>Nice, thanks!</p></section><footer>(c)</footer>"""
    assert html_text.main_text(page) == "Head\nFirst, a long line & more.\nSecond one, too."
    assert html_text.main_text("") == "" and html_text.main_text("<p>") == ""


@pytest.mark.parametrize(
    "html, text",
    [
        ('<p>Text <a class="share">Share</a> more text.</p><p>End.</p>', "Text more text.\nEnd."),
        ('<a id="related"></a><h2>Head</h2><p>Text.</p>', "Head\nText."),
        ('<p>One <span class="share">Share <span>now</span> or</span> two.<p>Three.', "One two.\nThree."),
        ('<p>One <span class="share">Share<p>Two.', "One\nTwo."),
        ('<p>One <a class="share">Share<a href="x">link</a> two.</p>', "One link two."),
        ('<p>One.</p><a class="promo"><div>Buy</div></a><p>Two.</p>', "One.\nTwo."),
    ],
)
def test_text_goes_on_after_furniture_inside_a_line(html, text):
    assert html_text.main_text(f"<body><article>{html}</article>") == text


@pytest.mark.parametrize(
    "page",
    [
        '<div class="content-sidebar-wrap"><main>{}</main><div class="sidebar"><p>Aside.</p></div></div>',
        '<div class="page has-sidebar"><article>{}</article></div>',
        '<div class="ad-layout"><article>{}</article></div><div id="comments"><article><p>Nice, very nice.</p></article></div>',
        '<div class="social-page"><div class="menu-page">{}</div><div class="menu"><p>Home</p></div></div><p>(c)</p>',
        '<div class="post comments-open">{}</div><div class="comments"><p>' + "Long, long. " * 90 + "</p></div>",
        '<article><div class="entry-social">{}</div></article><div class="sidebar"><p>' + "Long, long. " * 90 + "</p></div>",
        '<article>{}<section id="comments"><p>Nice.</p></section></article><div class="related"><article>More</article></div>',
    ],
)
def test_a_name_of_furniture_does_not_drop_the_article(page):
    article = '<h2 id="related-work">Work</h2><p>One, two, three.</p><p>Four, five.</p>'
    assert html_text.main_text(f"<body>{page.format(article)}</body>") == "Work\nOne, two, three.\nFour, five."


def test_sections_of_an_article_are_kept_whatever_their_id():
    page = '<article><p>One, two.</p><section id="search-algorithms"><h3>Search</h3><p>Three, four.</p></section></article>'
    assert html_text.main_text(page) == "One, two.\nSearch\nThree, four."


@pytest.mark.parametrize("tag", ["article", "main", 'div role="main"'])
def test_all_of_a_marked_article_is_kept(tag):
    """Sections of any length, and a title, an introduction and headings in containers of their own."""
    long = "Words, and more words, in a long paragraph. " * 9
    parts = ["<div><h1>Title</h1></div>", "<div><p>In short.</p></div>", *[f"<section><p>{i} {long}</p></section>" for i in range(3)]]
    parts += ["<h3>Last</h3>", "<section><h2>End</h2><p>That is all.</p></section>", '<div class="share"><p>Share, now.</p></div>']
    page = f"<body><div><p>Not, this.</p></div><{tag}>{''.join(parts)}</{tag.split()[0]}><div><p>Nor, that.</p></div></body>"
    lines = html_text.main_text(page).split("\n")
    assert lines == ["Title", "In short.", *[f"{i} {long.strip()}" for i in range(3)], "Last", "End", "That is all."]


def test_furniture_alone_is_no_article():
    assert html_text.main_text('<div class="cookie-notice"><p>We use cookies, yes.</p></div><div class="menu">Home</div>') == ""


def test_mixing_reaches_the_target_shares(spark):
    """Half of the words are poor text, so its rate is far below a quarter."""
    rows = [(i, f"{'calm kind' if i % 2 else 'dull grey'} words here {i} and there.", None, None, i) for i in range(4000)]
    labels = spark.createDataFrame([(i, "good" if i % 2 else "poor") for i in range(1000)], "doc_id long, domain string")
    mixed = mixing.mix(spark.createDataFrame(rows, DOCS), labels, {"good": 0.9, "poor": 0.1}).select("doc_id", "n_words", "copies")
    used = [0, 0]
    for doc_id, n_words, copies in mixed.collect():
        used[doc_id % 2] += n_words * copies
    assert abs(used[0] / sum(used) - 0.1) < 0.015


@pytest.mark.parametrize(
    "links", [[], [(3, 3)], [(2, 1), (1, 2), (3, 1)], [(i, i + 1) for i in range(40)], [(9, 5), (9, 2), (7, 5), (4, 8)]]
)
def test_components_reach_the_smallest_vertex(spark, links):
    group = {x: x for a, b in links if a != b for x in (a, b)}
    for _ in group:
        for a, b in links:
            if a != b:
                group[a] = group[b] = min(group[a], group[b])
    found = components.components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == sorted(group.items())
