"""Text operators on small made-up rows, against brute force, with odd rows among them."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablekit.llm import (
    exact_duplicates,
    fuzzy_passages,
    language_crf,
    license_templates,
    mixing,
    near_duplicates,
    packing,
    quality_rules,
    site_style,
    url_lists,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, name string, row long, size long, seed long"


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 8))) for _ in range(n)]


def edited(words: list[str], every: int) -> list[str]:
    return [f"new{i}" if i % every == every - 1 else w for i, w in enumerate(words)]


BASE, OTHER, LONG = prose(1, 200), prose(2, 120), prose(3, 30_000)
TEXTS = [
    " ".join(BASE),
    " ".join(BASE).upper(),
    " ".join(edited(BASE, 70)),
    " ".join(prose(4, 40) + OTHER + prose(5, 40)),
    "\n".join([" ".join(OTHER), "closing words of another text"]),
    " ".join(LONG),
    " ".join(LONG),
    None,
    "",
    " \t\n ",
    "Ä ä İ",
    "one two",
    "One Two",
    "go " * 300,
]


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up documents: copies, near copies, a shared passage, a very long text, empty ones."""
    rows = [(i, t, "en" if i % 2 else None, [None, "a", "b"][i % 3], None, "x", 0, 7, 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def folded(text: str | None) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_exact_duplicates(documents, nothing):
    groups: dict[str, list[int]] = {}
    for i, t in enumerate(TEXTS):
        groups.setdefault(folded(t), []).append(i)
    want = {(i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {tuple(r) for r in exact_duplicates.exact_duplicates(documents, block_bytes=64).collect()} == want
    assert exact_duplicates.exact_duplicates(nothing).count() == 0


def test_exact_duplicates_keep_one_of_repeated_rows(documents):
    twice = documents.where("doc_id = 3")
    got = exact_duplicates.exact_duplicates(twice.union(twice)).collect()
    assert sorted(r["kept"] for r in got) == [False, True] and {r["group_size"] for r in got} == {2}


def test_quality_statistics(documents, nothing):
    for r in quality_rules.quality_rules(documents).collect():
        text, w = TEXTS[r["doc_id"]] or "", words(TEXTS[r["doc_id"]])
        runs = Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
        covered = {k for i in range(len(w) - 4) if runs[tuple(w[i : i + 5])] > 1 for k in range(i, i + 5)}
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(w), sum(map(len, w)), len(covered))
        assert r["base_failed"] == (len(w) < 10 or 5 * len(covered) > len(w))
    assert quality_rules.quality_rules(nothing).count() == 0


def test_lines_that_a_host_repeats_are_removed(spark):
    menu = "home news contact about imprint and much more"
    rows = [(i, "\n".join([menu, " ".join(prose(100 + i, 30))]), "a") for i in range(30)]
    rows += [(100, f"{menu}\n{menu.upper()}\nfour words of text", "a"), (101, menu + "\nlonger text of its own on host b so it stays", "b")]
    rows += [(200 + i, " ".join(prose(9, 30)), "a") for i in range(60)]  # copies are no boilerplate
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r["doc_id"]: r for r in quality_rules.quality_rules(docs).collect()}
    assert got[0]["removed_lines"] == [0] and got[0]["kept"]
    assert got[100]["removed_lines"] == [0, 1] and not got[100]["kept"] and not got[100]["base_failed"]
    assert got[101]["removed_lines"] == [] and all(got[200 + i]["kept"] for i in range(60))
    left = docs.where("doc_id = 100").select(quality_rules.without_lines(F.col("text"), F.array(F.lit(0), F.lit(1)))).first()[0]
    assert left == "four words of text"


def test_near_duplicates_equal_brute_force_in_blocks_of_any_size(spark, documents, nothing):
    def shingles(text):
        w = words(folded(text))
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    drift = [" ".join(edited(BASE, k)) for k in (23, 29, 31, 37, 41, 43, 47, 53, 59, 61)]
    texts = TEXTS + drift
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets, label = [shingles(t) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((label[i], label[j]))
                label = [a if x == b else x for x in label]
    want = {(i, len(s), label[i], label[i] == i) for i, s in enumerate(sets)}
    for block in (near_duplicates.BLOCK_SHINGLES, 500):
        assert {tuple(r) for r in near_duplicates.near_duplicates(docs, block).collect()} == want
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_documents_with_common_boilerplate_never_meet_all_at_once(spark, monkeypatch):
    common, largest, compare = prose(700, 70), [], near_duplicates._compare

    def watched(members):
        groups = members.groupBy("family", "block").agg(F.sum("n_shingles").alias("n"))
        largest.append(groups.agg(F.max("n")).first()[0] or 0)
        return compare(members)

    monkeypatch.setattr(near_duplicates, "_compare", watched)
    monkeypatch.setattr(near_duplicates, "PART_DOCUMENTS", 25)
    texts = [" ".join(common + prose(701 + i, 70)) for i in range(60)]
    texts += [" ".join(edited(t.split(), 60)) for t in texts[:9]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(docs, 1000).collect()}
    assert got == {i: i % 60 for i in range(69)}
    assert len(largest) == 3 and max(largest) < 5000


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(1)
    a = np.unique(rng.integers(0, 2**63, 4000).astype(np.uint64))
    for common in (500, 2000, 3500):
        b = np.concatenate([a[:common], rng.integers(0, 2**63, 4000 - common).astype(np.uint64)])
        signatures = np.stack([np.frombuffer(near_duplicates.packed(near_duplicates.minima(x)), np.uint8) for x in (a, b)])
        assert near_duplicates.estimated(signatures[0], signatures[1:])[0] == pytest.approx(common / (8000 - common), abs=0.15)


def test_passages_are_found_with_edits(documents, nothing):
    got = {(r["doc_id"], r["other_id"]): r for r in fuzzy_passages.shared_passages(documents).collect()}
    passage = got[(4, 3)]
    assert (passage["start_word"], passage["end_word"], passage["other_start"], passage["identity"]) == (0, 120, 40, 1.0)
    assert got[(1, 0)]["end_word"] == 200 and 0.95 < got[(0, 2)]["identity"] < 1
    assert {i for pair in got for i in pair} == {0, 1, 2, 3, 4, 5, 6}
    assert fuzzy_passages.shared_passages(nothing).count() == 0


def test_passage_is_found_when_its_halves_have_other_partners(spark):
    """The first and last documents share one half each, the two between them the whole."""
    passage = prose(60, 64)
    parts = [passage[:34], passage[30:], passage, passage, passage[30:], passage[:34]]
    rows = [(i, " ".join(prose(61 + i, 30) + part + prose(71 + i, 30))) for i, part in enumerate(parts)]
    got = fuzzy_passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["other_id"], r["start_word"], r["end_word"], r["other_start"], r["identity"]) for r in got} == {
        (2, 3, 30, 94, 30, 1.0),
        (3, 2, 30, 94, 30, 1.0),
    }


def test_short_passages_are_found_with_edits_near_both_ends(spark):
    rows, want = [], set()
    for n in range(50, 81, 3):
        passage = prose(200 + n, n)
        other = [f"new{i}" if i in (5, n - 6) else word for i, word in enumerate(passage)]
        rows += [(2 * n, " ".join(prose(300 + n, 40) + passage + prose(400 + n, 40))), (2 * n + 1, " ".join(prose(500 + n, 60) + other + prose(600 + n, 9)))]
        want |= {(2 * n, 2 * n + 1, 40, 40 + n, 60, 60 + n), (2 * n + 1, 2 * n, 60, 60 + n, 40, 40 + n)}
    got = fuzzy_passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["other_id"], r["start_word"], r["end_word"], r["other_start"], r["other_end"]) for r in got} == want


def test_edited_passage_is_found_when_its_beginning_has_other_partners(spark):
    passage = prose(90, 80)
    edited_once = passage[:44] + ["new"] + passage[45:]
    parts = [passage[:44], passage, edited_once, passage[:44]]
    rows = [(i, " ".join(prose(91 + i, 30) + part + prose(96 + i, 30))) for i, part in enumerate(parts)]
    got = fuzzy_passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["other_id"]) for r in got} == {(1, 2), (2, 1)}


def test_edited_passage_is_found_when_others_quote_both_halves(spark):
    passage = prose(700, 90)
    twice = [f"new{i}" if i in (30, 60) else word for i, word in enumerate(passage)]
    parts = [passage[:45], passage[45:], passage, twice, passage[:45], passage[45:]]
    rows = [(i, " ".join(prose(710 + i, 30) + part + prose(720 + i, 30))) for i, part in enumerate(parts)]
    got = fuzzy_passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["other_id"], r["start_word"], r["end_word"]) for r in got} == {(2, 3, 30, 120), (3, 2, 30, 120)}


def test_most_edited_passages_are_found_among_widely_quoted_phrases(spark):
    """Each passage is in two documents, one in twenty words replaced; its parts, too short to
    be passages, are each in six others with smaller and larger ids."""
    rng = random.Random(8)
    rows, want = [], set()
    for n in range(40):
        passage = prose(1000 + n, rng.randrange(60, 120))
        other = [f"new{i}" if rng.random() < 0.05 else word for i, word in enumerate(passage)]
        quotes = [passage[at : at + 40] for at in range(0, len(passage), 25)] * 6
        ids = [1000 * i + n for i in range(len(quotes) + 2)]
        middle = len(quotes) // 2
        parts = quotes[:middle] + [passage, other] + quotes[middle:]
        rows += [(i, " ".join(prose(50_000 + i, 20) + part + prose(90_000 + i, 20))) for i, part in zip(ids, parts)]
        want |= {(ids[middle], ids[middle + 1])}
    got = fuzzy_passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = {(r["doc_id"], r["other_id"]) for r in got if r["doc_id"] < r["other_id"]}
    assert found <= want and len(found) >= 0.9 * len(want)


def test_bit_parallel_distance():
    rng = random.Random(4)
    for _ in range(60):
        a, b = ([rng.randrange(4) for _ in range(rng.randrange(80))] for _ in range(2))
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            corner, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                corner, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, corner + (x != y))
        assert fuzzy_passages.distance(np.array(a, int), np.array(b, int)) == row[-1]


def test_packing_is_gapless_and_round_trips(documents, nothing):
    encode = packing.encoder(open(os.path.join(os.environ["TOKENIZER_DIR"], packing.RANK_FILE), "rb").read())
    got = packing.pack_documents(documents, capacity=128).toPandas()
    for doc_id, text in enumerate(TEXTS):
        ids = np.array(encode(text or "") + [packing.END_OF_TEXT], "<u4")
        own = got[got.doc_id == doc_id].sort_values("piece")
        assert list(own.start) == [0, *np.cumsum(own.length)[:-1]] and own.length.sum() == len(ids)
        assert (own.length[1:] == 128).all()
        assert [zlib.crc32(ids[s : s + n].tobytes()) for s, n in zip(own.start, own.length)] == list(own.ids_crc32)
    placed = got.sort_values(["sequence_id", "offset"])
    assert (placed.groupby("sequence_id").length.cumsum() - placed.length == placed.offset).all()
    assert placed.groupby("sequence_id").length.sum().max() <= 128
    assert packing.pack_documents(nothing).count() == 0


def test_encoder_agrees_with_the_json_tokenizer():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    other = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    encode = packing.encoder(open(os.path.join(folder, packing.RANK_FILE), "rb").read())
    for text in [" ".join(BASE), "It's  we'll\n\n  x  ", "Ünï 12 ½ ३४    …?! \t", "日本語 text 🎉🎉 ", "a\r\n b\x0b", "a <|endoftext|>b <|endoftext|", "<|endoftext|>" * 3]:
        assert encode(text) == other.encode(text, add_special_tokens=False).ids


def test_plan_is_close_to_the_bound():
    rng = random.Random(2)
    for top in (100, 40):
        counts = Counter(rng.randrange(1, top + 1) for _ in range(3000))
        bound = -(-sum(s * n for s, n in counts.items()) // 100)
        assert bound <= packing.Plan(dict(counts), 100).sequences <= bound + (3 if top == 40 else 40)
    assert packing.Plan({6: 2, 4: 2, 5: 1}, 10).sequences == 3


def test_mix_follows_its_targets(spark, nothing):
    rows = [(i, " ".join(prose(i, 100 + i % 50)), None if i % 10 == 0 else "a" if i % 3 else "b") for i in range(300)]
    docs = spark.createDataFrame(rows + [(900, None, "b"), (901, "", "c")], "doc_id long, text string, source string")
    weights = mixing.cycled_weights(docs, (5, 2, 1))
    for shard_words in (mixing.SHARD_WORDS, 5000):
        got = mixing.mix_sources(docs, weights, shard_words=shard_words).join(docs.select("doc_id", "source"), "doc_id").toPandas()
        assert (got.taken <= 2 * got["size"]).all() and len(got) == 302
        size, taken = got["size"].sum(), got.fillna({"source": "-"}).groupby("source").agg({"taken": "sum", "target": "first", "source_size": "first"})
        assert taken.target.sum() == pytest.approx(1.5 * size) and (taken.target <= 2 * taken.source_size + 1e-6).all()
        shards = np.maximum(np.ceil(taken.source_size / shard_words), 1)  # each ends in a block that is not full
        assert (abs(taken.taken - taken.target) <= (1 + shards) * mixing.BLOCK_WORDS).all()
    assert mixing.mix_sources(nothing, mixing.cycled_weights(nothing, (1,))).count() == 0


def test_apportionment_gives_seats_to_the_highest_quotients(spark):
    votes = {"a": 53, "b": 24, "c": 23, "d": 23, "e": 0}
    for seats in (0, 1, 7, 10, 101):
        won = Counter()
        for _ in range(seats):
            won[max(sorted(votes), key=lambda p: votes[p] / (2 * won[p] + 1))] += 1
        parties = spark.createDataFrame(list(votes.items()), "party string, votes long")
        got = mixing.apportion(parties, "votes", F.lit(seats), [], ["party"]).collect()
        assert {r["party"]: r["quota"] for r in got} == {p: won[p] for p in votes}


def test_first_words(spark):
    df = spark.createDataFrame([(" a  b\nc ", 2), (" ".join(LONG), 25_000), ("a", 5)], "text string, n int")
    got = [r[0] for r in df.select(mixing.first_words(F.col("text"), F.col("n"))).collect()]
    assert got == [" a  b", " ".join(LONG[:25_000]), ""]


def test_license_templates(spark, nothing):
    texts = {
        "Released under the MIT License.": ("mit", "mit", 1, 1),
        "See: CC BY-NC 4.0; cc by nc": ("cc-by-nc", "cc-by-nc", 2, 1),
        "This work is licensed under the GNU General Public License, version 3.": ("", "gpl-3", 0, None),
        "under the terms of the GNU General Public License as published by the Free Software Foundation, version 2": ("", "gpl-2", 0, None),
        "under the GNU Public License version 3": ("", "", 0, None),
        "a mitigated license": ("", "", 0, None),
        "": ("", "", 0, None),
    }
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None])], "doc_id long, text string")
    got = license_templates.scan_licenses(docs).orderBy("doc_id").collect()
    assert [(r["base_labels"], r["labels"], r["n_base"], r["first_word"]) for r in got[:-1]] == list(texts.values())
    assert got[-1]["n_words"] == 0 and license_templates.scan_licenses(nothing).count() == 0


def test_whole_license_texts_are_compared_to_their_end():
    def labels(text):
        found = license_templates.words_of(text)
        return {label for label, t in license_templates.TEMPLATES if license_templates.compile_template(t).found_in(found)}

    def plain(template, name="the authors"):
        return re.sub(r"\[\[[^\[\]]*\]\]", "", re.sub(r"\{\{20\}\}", name, template).replace("{{1}}", "*"))

    mit, bsd = plain(license_templates.MIT), plain(plain(license_templates.BSD))
    assert (labels(mit), labels(bsd), labels(plain(license_templates.ISC))) == ({"mit"}, {"bsd"}, {"isc"})
    further = "The Software shall be used for Good, not Evil. "
    assert labels(mit.replace("THE SOFTWARE IS", further + "THE SOFTWARE IS")) == set()
    assert labels(bsd.replace("THIS SOFTWARE IS", "3. Redistributions must name their source. THIS SOFTWARE IS")) == set()
    assert labels(mit[:500]) == set()


def test_template_markup():
    automaton = license_templates.compile_template("a [[b [[c]]]] d {{2}} e")
    accepted = ["a d e", "a b d e", "a b c d x e", "x a b d x y e"]
    refused = ["a c d e", "a d x y z e", "a b c e", "a d"]
    assert all(automaton.found_in(license_templates.words_of(t)) for t in accepted)
    assert not any(automaton.found_in(license_templates.words_of(t)) for t in refused)
    with pytest.raises(ValueError):
        license_templates.compile_template("a [[ b")


def test_language_of_unseen_and_mixed_texts(spark, nothing):
    sounds = {"xx": ["ka", "ro", "mi", "ta"], "yy": ["sch", "ung", "ei", "ver"]}  # two made-up languages
    rng = random.Random(6)
    text = lambda lang, n: " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(n))
    rows = [(i, text(lang, 60), lang) for i, lang in enumerate(["xx", "yy"] * 20)]
    rows += [(100, text("xx", 70) + " " + text("yy", 30), "yy"), (101, None, "xx"), (102, "12 ?! ½ ² Ⅷ", "xx"), (103, text("yy", 300), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r["doc_id"]: r for r in language_crf.identify_languages(docs, F.col("doc_id") < 30).collect()}
    assert all(got[i]["lang_pred"] == rows[i][2] for i in range(40))
    assert got[100]["lang_pred"] == "xx" and got[100]["score"] == pytest.approx(0.7, abs=0.05)
    assert got[101]["lang_pred"] == got[102]["lang_pred"] == "und" and got[103]["lang_pred"] == "yy"
    assert language_crf.identify_languages(nothing, F.lit(True)).count() == 0


def test_main_text_of_pages(spark):
    page = (
        "<!DOCTYPE html><html><head><title>t</title><style>p{{}}</style><script>var a='</p>';</script></head><body>"
        "<nav><a href=/>home</a></nav><div class='ad box'>buy</div><article><h1>Title {0}</h1><p>first &amp; <b>bold</b>\n text {0}"
        "<p>second&nbsp;one<br>line {0}<div class=note>same note on all pages</div><form><input>send</form>"
        "<section id=comments><p>nice</section></article><footer>&copy; x</footer></body></html>"
    )
    rows = [(i, f"https://site.example/{i}", page.format(i)) for i in range(20)]
    rows += [(50, "https://b.example", "<p>loose text<div>and more</div><foot"), (51, None, None), (52, "x", "<article>cut &am")]
    got = {r["page_id"]: r for r in site_style.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3]["text"] == "Title 3\nfirst & bold text 3\nsecond one line 3"
    assert got[50]["text"] == "loose text\nand more" and got[51]["text"] == "" and got[52]["text"] == "cut &am"
    assert all(r["n_chars"] == len(r["text"]) for r in got.values())


def test_names_that_only_contain_a_side_word_keep_their_text():
    def text(html):
        page = site_style.read_page(html)
        return [page.blocks[i][0] for i in site_style.main_blocks(page)]

    assert text('<article class="post category-social"><section id="related-work">a<div class="ad_1">x</div></section></article>') == ["a"]
    assert text('<div class="content no-sidebar"><p>a</p></div><div class="sidebar"><p>x</p></div>') == ["a"]
    assert text('<div class="sidebar"><article class="sponsored">long text<div class="share">x</div></article></div><p>x</p>') == ["long text"]
    assert text('<main><h1>t</h1><article class="post sponsored">a</article></main><div class="nav">x</div>') == ["t", "a"]
    assert text('<div class="post"><p>long text</p></div><div class="sidebar"><article>x</article></div>') == ["long text"]
    assert text('<p>a</p><ol class="comment-list"><li><article class="comment-body">a longer comment</article></li></ol>') == ["a"]


def test_any_page_gives_a_text():
    def text(html):
        page = site_style.read_page(html)
        return [page.blocks[i][0] for i in site_style.main_blocks(page)]

    assert text("<p>a</p><![foo]>b<![ if IE]>c<!x>d<![endif]-->") == ["a", "bcd"]
    assert text("<p>a</p>b <i <b <") == ["a", "b"]
    rng = random.Random(8)
    bits = ["<", ">", "<!", "<![", "]]>", "<!--", "-->", "</", "<?", "&", "&#", ";", "div", "p", "b", " ", "=", "'", '"', "<p>", "</p>", "<td>", "\0", "é"]
    for _ in range(3000):
        text("".join(rng.choice(bits) for _ in range(30)))


def test_reading_a_page_takes_time_in_proportion_to_its_length():
    parts = ["<div>x", "<b>x", "<p><b>", "<b></i>", "<!-- x > ", "<a <a ", "<li class=a>", "<table><td>x", "<![x"]
    started = time.monotonic()
    for part in parts:
        page = site_style.read_page(part * 20_000)
        site_style._nodes(page, site_style.main_blocks(page))
    assert time.monotonic() - started < 60


def test_repeated_branches_are_removed_from_deep_pages(spark):
    page = "<div>" * 30 + "<p class=a>text {0}</p><div class=x>same<div>again</div></div><p>more {0}</p><div class=x>same</div><p>end {0}"
    rows = [(i, "https://site.example/", page.format(i), "x", 1) for i in range(15)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, row int")
    got = {r["page_id"]: r["text"] for r in site_style.extract_main_text(pages).collect()}
    assert got == {i: f"text {i}\nmore {i}\nend {i}" for i in range(15)}
    assert site_style.extract_main_text(pages.limit(0)).count() == 0


def test_copies_of_a_page_are_no_layout(spark):
    page = "<html><body><div class=top>{0}</div><article><h1>Title {1}</h1><p>text {1}</p><div class=note>same note</div></article></body></html>"
    rows = [(i, "https://few.example/a", page.format("x", 0)) for i in range(12)]
    rows += [(100 + i, "https://many.example/a", page.format("x", max(0, i - 280))) for i in range(300)]
    got = {r["page_id"]: r["text"] for r in site_style.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {got[i] for i in range(12)} == {"Title 0\ntext 0\nsame note"}
    assert all(got[100 + i] == "Title {0}\ntext {0}".format(max(0, i - 280)) for i in range(300))


def test_urls_are_judged_as_of_their_fetch(spark):
    at = lambda day: F.to_timestamp(F.lit(day))
    entries = spark.createDataFrame(
        [("bad.example", "spam", True, "2024-01-10"), ("bad.example", "spam", False, "2024-06-01"), ("bad.example", "spam", True, "2024-09-01"),
         ("ok.example/a/b", "adult", True, "2024-01-01"), (None, "spam", True, "2024-01-01")],
        "key string, category string, listed boolean, day string",
    ).select("key", "category", "listed", F.to_timestamp("day").alias("dated"))
    captures = spark.createDataFrame(
        [(1, "http://www.BAD.example:80/x", "2024-01-09"), (2, "http://www.bad.example/x", "2024-01-10"), (3, "http://bad.example", "2024-06-01"),
         (4, "http://bad.example", "2025-02-01"), (5, "https://ok.example/a/b/c?q", "2024-05-05"), (6, "https://ok.example/a/bc", "2024-05-05"),
         (7, None, "2024-05-05"), (8, "http://bad.example", None)],
        "page_id long, url string, day string",
    ).select("page_id", "url", F.to_timestamp("day").alias("fetched_at"))
    got = {r["page_id"]: r["categories"] for r in url_lists.filter_urls(captures, entries).collect()}
    assert got == {1: [], 2: ["spam"], 3: [], 4: ["spam"], 5: ["adult"], 6: [], 7: [], 8: []}
    assert url_lists.filter_urls(captures.limit(0), entries).count() == 0


def test_pipeline_on_odd_rows(spark, documents, nothing):
    import corpus_pipeline

    for start in (documents, nothing):
        docs = start
        for name, stage in corpus_pipeline.STAGES:
            before, docs = docs, corpus_pipeline.stored(stage(spark, docs, ""), "test")
            if name != "packing":
                assert docs.columns == before.columns
        assert docs.isEmpty() == (start is nothing)
