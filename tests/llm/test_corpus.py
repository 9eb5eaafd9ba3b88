"""Corpus operators against plain versions on small texts (all rows are made up for the tests)."""

from __future__ import annotations

import base64
import hashlib
import random
import re
import tempfile
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from basketflow.llm import chat_format, near_duplicates, personal_data, sharding, warc
from basketflow.llm.components import connected_components
from basketflow.llm.decontamination import find_leaks
from basketflow.llm.main_text import main_text
from basketflow.llm.mixing import mix_sources, word_count
from basketflow.llm.quality_rules import judge_quality
from basketflow.llm.storage import Workspace
from basketflow.llm.toxicity import score_toxicity, train_toxicity

WORDS = [f"w{i}" for i in range(300)]


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    """Near copies of one text, unrelated ones, and odd rows."""
    rng = random.Random(5)
    base = [rng.choice(WORDS) for _ in range(120)]
    rows: list[tuple[int, str | None]] = []
    for i in range(80):
        words = list(base) if i < 50 else [rng.choice(WORDS) for _ in range(rng.randint(1, 90))]
        for _ in range(rng.randint(0, 6)):
            words[rng.randrange(len(words))] = rng.choice(WORDS)
        rows.append((i, " ".join(words)))
    return [*rows, (90, None), (91, ""), (92, "A b"), (93, "a\tB "), (94, " \n"), (95, rows[0][1])]


def _documents(spark, rows):
    """With columns whose names the operators use themselves."""
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    return frame.withColumns({"source": F.lit("s"), "key": F.lit(1), "shard": F.lit("x"), "copies": F.lit(None).cast("int")})


def _shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = (text or "").lower().split()
    return {tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)} if words else set()


@pytest.mark.parametrize(("width", "num"), [(4, 85), (5, 80)])
def test_near_duplicate_groups_match_all_pairs(spark, texts, width, num):
    sets = {i: _shingles(t, width) for i, t in texts}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= num * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    docs = _documents(spark, texts)
    found = near_duplicates.near_duplicate_groups(docs, shingle_words=width, similarity=(num, 100))
    assert {r[0]: (r[1], r[2]) for r in found.collect()} == {i: (len(s), group[i]) for i, s in sets.items()}
    kept = near_duplicates.drop_near_duplicates(docs, found)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))


def test_large_families_are_compared_block_by_block(spark, texts, monkeypatch):
    docs = _documents(spark, texts)
    whole = near_duplicates.near_duplicate_groups(docs).collect()
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 2000)
    assert sorted(near_duplicates.near_duplicate_groups(docs).collect()) == sorted(whole)


def test_components_of_edges_that_change_with_each_evaluation(spark):
    def stars(batches):
        """Joins each ten nodes by a star, with another centre each time."""
        rng = np.random.default_rng()
        for batch in batches:
            nodes = batch["id"].to_numpy()
            yield pa.RecordBatch.from_pydict({"a": nodes, "b": nodes // 10 * 10 + rng.integers(0, 10, 40)[nodes // 10]})

    edges = spark.range(0, 400, numPartitions=4).mapInArrow(stars, "a long, b long")
    found = connected_components(edges, Workspace(spark), "stars").collect()
    assert sorted(found) == [(i, i // 10 * 10) for i in range(400)]


def test_quality_measures_match_a_plain_count(spark, texts):
    rows = [*texts, (200, "a b c d e x a b c d e\n# $1\n# $1"), (201, "no " * 30)]
    for r in judge_quality(_documents(spark, rows)).collect():
        text = r.document.text or ""
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
        runs = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        again = {i + k for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if x.split()]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(again))
        assert r.base_failed == (len(words) < 10 or 100 * len(again) > 20 * len(words))


def test_stop_words_are_asked_of_their_languages_only(spark):
    polish = [f"źdźbło{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60)]
    finnish = [f"talossa{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60)]
    capitals = " ".join(f"THE {w}" for w in finnish).upper()
    rows = [(1, " ".join(polish), None), (2, " ".join(finnish), "fi"), (3, capitals, "en"), (4, " ".join(finnish), "en"), (5, " ".join(finnish), None)]
    judged = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string"), lang_col="lang")
    assert {r.document.doc_id: r.kept for r in judged.collect()} == {1: True, 2: True, 3: True, 4: False, 5: False}


def test_shards_hold_every_record_once_and_grow_in_place(spark, texts):
    docs = _documents(spark, texts)
    places = []
    for _ in range(2):
        path = tempfile.mkdtemp(prefix="shards-") + "/out"
        sharding.write_shards(docs, path, shards=4, bucket_bytes=3000)
        places.append(sorted((r.record.doc_id, r.shard, r.slot) for r in sharding.read_shards(spark, path).collect()))
    assert places[0] == places[1]
    assert [p[0] for p in places[0]] == sorted(i for i, _ in texts)
    for shard in range(4):
        slots = sorted(s for _, n, s in places[0] if n == shard)
        assert slots == list(range(len(slots)))
    key = F.col("id")
    grown = spark.range(2000).select(sharding.shard_of(key, 4).alias("a"), sharding.shard_of(key, 5).alias("b"))
    assert grown.where("a <> b and b <> 4").count() == 0
    assert 300 < grown.where("b = 4").count() < 500


def test_mix_reaches_its_targets(spark):
    rng = random.Random(1)
    rows = [(i, (None, "a", "b", "c")[i % 4], rng.randint(0, 400)) for i in range(2000)]
    frame = spark.createDataFrame(rows, "doc_id long, source string, size long")
    taken, target, sizes = Counter(), {}, Counter()
    for r in mix_sources(frame).collect():
        taken[r.record.source] += r.record.size * r.copies
        sizes[r.record.source] += r.record.size
        target[r.record.source] = r.target
        assert 0 <= r.copies <= 3
    total = sum(sizes.values())
    for source, weight in (("a", 1), ("b", 2), ("c", 3), (None, 1)):
        assert target[source] == pytest.approx(total * weight / 7)
        assert taken[source] == pytest.approx(target[source], rel=0.01)
    assert spark.createDataFrame([(" a  b\n",), (None,), ("",)], "t string").select(word_count(F.col("t"))).collect() == [(2,), (0,), (0,)]


def test_leaks_match_exact_containment(spark, texts):
    long = "start " * 400 + (texts[60][1] or "").upper().replace(" ", ", ") + " end" * 400
    docs = _documents(spark, [*texts, (300, long)])
    items = [(i, t) for i, t in texts if i % 3 == 0] + [(None, "w1 w2 w3 w4 w5 w6")]
    got = {(r.doc_id, r.item_id) for r in find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    plain = {i: re.sub(r"[^\w\s]", "", t or "").lower().split() for i, t in [*texts, (300, long)]}

    def runs(i: int, width: int) -> set[tuple[str, ...]]:
        return {tuple(plain[i][k : k + width]) for k in range(len(plain[i]) - width + 1)}

    wanted = {i: min(5, len(plain[i])) for i, _ in texts if i % 3 == 0 and plain[i]}
    assert got == {(d, i) for d in plain for i, n in wanted.items() if len(runs(i, n) & runs(d, n)) >= 0.8 * len(runs(i, n))}
    assert (300, 60) in got


def test_short_items_are_found_as_a_whole(spark):
    texts = ["We know that 12 + 7 = 19, of course.", "12 or 7", "他问：什么是重力？没有人回答。", "什么是光？", "Who was Ada?", None]
    items = ["12 + 7 = ?", "什么是重力？", "who was Ada", "?!", "重力"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_leaks(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert sorted(found.collect()) == [(0, 0, 1.0), (2, 1, 1.0), (2, 4, 1.0), (4, 2, 1.0)]


def test_leaks_are_found_across_white_space_of_any_kind(spark):
    words = [f"w{i}" for i in range(12)]
    spaces = ["\u00a0", "\u2009", "\u3000", "\x85", "\u2028"]
    spaced = "".join(w + spaces[i % 5] for i, w in enumerate(words))
    docs = spark.createDataFrame([(1, "so " + spaced + " it is"), (2, " ".join(words))], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(words)), (2, spaced)], "item_id long, text string")
    assert sorted(find_leaks(docs, items).collect()) == [(d, i, 1.0) for d in (1, 2) for i in (1, 2)]


@pytest.mark.parametrize("range_bytes", [700, 1 << 20])
def test_archives_return_every_payload(spark, range_bytes):
    trap = "x\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\nabcde\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    pages = [(1, "http://a/\r\nX: y", "same"), (2, None, None), (3, "u", trap), (4, "u", "same"), (5, "u", "é" * 900), (6, "u", "")]
    pages += [(10 + i, "u", trap * i) for i in range(2, 12)]
    pages += [(30, "data:," + "x" * 150_000, "long"), (31, "data:," + "y" * (warc.HEADER_BYTES - 300), "longer")]
    path = tempfile.mkdtemp(prefix="warc-") + "/out"
    warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    got = {int(r.record_id.split(":")[-1]): r for r in warc.read_warc(spark, path, range_bytes=range_bytes).collect()}
    assert set(got) == {p[0] for p in pages}
    for number, _, html in pages:
        payload, r = (html or "").encode(), got[number]
        assert r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert r.payload == (None if number in (4, 6) else payload)
    assert (got[4].refers_to, got[6].refers_to) == ("urn:page:1", "urn:page:2")


def test_archives_hold_repeated_pages_as_often_as_given(spark):
    pages = [(1, "u", "same"), *[(2, "u", "same")] * 3, (2, "u", "other")]
    path = tempfile.mkdtemp(prefix="warc-") + "/out"
    warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    got = Counter((r.record_id, r.record_type) for r in warc.read_warc(spark, path).collect())
    assert got == {("urn:page:1", "response"): 1, ("urn:page:2", "revisit"): 3, ("urn:page:2", "response"): 1}


def test_toxicity_is_learned_from_document_labels(spark):
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(600):
        lines = [" ".join(rng.choices(WORDS, k=8)) + "." for _ in range(rng.randint(1, 12))]
        if i % 5 == 0:
            lines.insert(rng.randint(0, len(lines)), "you are a " + rng.choice(["dolt", "oaf"]) + ".")
        rows.append((i, "\n".join(lines)))
        labels.append((i, int(i % 5 == 0)))
    docs = _documents(spark, [*rows, (900, None), (901, "")])
    known = spark.createDataFrame([r for r in labels if r[0] < 400], "doc_id long, toxic int")
    scored = {r.document.doc_id: r for r in score_toxicity(docs, train_toxicity(docs, known)).collect()}
    wrong = [i for i, toxic in labels if i >= 400 and (scored[i].score >= 0.3) != bool(toxic)]
    assert len(wrong) <= 4
    assert scored[900].score == scored[901].score == 0
    assert all("dolt" in s or "oaf" in s for s in scored[500].offending)


def test_personal_data_spans(spark):
    text = "Mail é.jo@ex.org, +1 (279) 555-0216 or 10.0.0.7; card 4845168114407329, not 999.1.1.1. "
    token = "token = \"24be64439e3e49cf46b2d7c90f3602a3d0b907ff\" "
    docs = _documents(spark, [(1, text), (2, None), (3, ""), *[(10 + i, token + "+1 (279) 555-0216") for i in range(30)]])
    got = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    assert [(s.kind, text[s.start : s.end]) for s in got[1].fixed] == [
        ("email", ".jo@ex.org"), ("phone", "+1 (279) 555-0216"), ("ip", "10.0.0.7"), ("card", "4845168114407329"),
    ]
    assert got[2].spans == got[3].spans == []
    assert [s.kind for s in got[12].spans] == ["secret", "phone"]


def test_main_text_of_odd_pages():
    page = """<body><header><h1>Site</h1></header><div class="cookie-notice">We use cookies</div><div><h1>Title</h1>
    <div><p>One &amp; a <b>half</b>.<p>Two<br>lines<ul><li>x<li>y</ul></div></div><!-- no -->
    <div class="comments"><p>nice</p></div><script>var a = "</p>"</script><footer>f</footer>"""
    assert main_text(page) == "Title\n\nOne & a half.\n\nTwo lines\n\nx\n\ny"
    assert [main_text(p) for p in (None, "", "<!-- x", "a < b", "<article><h1>H")] == ["", "", "", "a < b", "H"]


@pytest.mark.parametrize("wrapper", [
    'div style="overflow:hidden"', 'div title="A hidden valley"', 'div class="content has-sidebar"',
    'div class="elementor-widget elementor-widget-theme-post-content"', 'article class="post comments-open"',
])
def test_main_text_stays_in_wrappers_that_only_sound_like_other_parts(wrapper):
    story = "".join(f"<p>{'The river rose again. ' * 5}{i}</p>" for i in range(3))
    other = "<p>Nice, thank you all for this. Where was it, and when did it begin?</p>" * 20
    page = f"""<body><{wrapper}>{story}<div class="sidebar"><p>Aside</p></div></{wrapper.split()[0]}>
    <div class="comments-area">{other}</div><div hidden>{other}</div><div style="color:red; display: none">{other}</div>"""
    assert main_text(page) == "\n\n".join(f"{'The river rose again. ' * 5}{i}" for i in range(3))


@pytest.mark.parametrize("around", ["body", "main"])
def test_main_text_beside_teasers_that_are_marked_as_articles(around):
    story = [f"{'The river rose again. ' * 5}{i}" for i in range(4)]
    teaser = '<article><h3><a href="/x">Another story</a></h3><p>What it says in short.</p></article>'
    page = f"<{around}><div><h1>Flood</h1>{''.join(f'<p>{x}</p>' for x in story)}</div><div>{teaser * 4}</div></{around}>"
    assert main_text(page) == "\n\n".join(["Flood", *story])
    short = "<body><div>Our town</div><article><h1>Flood</h1>The river rose.<br>It fell <b>again</b>.</article></body>"
    assert main_text(short) == "Flood\n\nThe river rose. It fell again."


@pytest.mark.parametrize("around", ["{}", "<div>{}</div>"])
def test_main_text_keeps_its_own_lists_of_links(around):
    links = "<ul><li><a href='/1'>{0} one</a><li><a href='/2'>{0} two</a></ul>"
    story = [f"<p>{'The river rose again. ' * 5}{i}</p>" for i in range(3)]
    inner = story[0] + links.format("Town") + story[1] + story[2] + links.format("Source")
    text = main_text(f"<body>{links.format('Menu')}{around.format(inner)}</body>")
    assert [x for x in text.split("\n\n") if len(x) < 30] == ["Town one", "Town two", "Source one", "Source two"]


def test_main_text_in_many_blocks_of_one_name():
    blocks = [f"Part {i} of the story, told in a block of its own." for i in range(6)]
    page = "".join(f'<div class="builder-widget"><p>{x}</p></div>' for x in blocks)
    assert main_text(f'<body>{page}<div class="newsletter"><p>Sign up</p></div>') == "\n\n".join(blocks)


def test_role_repair_is_cheapest_and_joins_across_stretches(spark):
    assert chat_format.repair(["user", "assistant"]) == [("user", "turn"), ("assistant", "turn")]
    assert chat_format.repair(["user", "user", "assistant"])[1] == ("user", "merge")
    assert chat_format.repair(["assistant"])[0][0] in ("assistant", "user")
    rng = random.Random(3)
    rows = [(c, t, rng.choice(["user", "assistant", "system", "bot", None]), f"m{c}-{t} <|im_end|>") for c in range(6) for t in range(40)]
    frame = spark.createDataFrame([*rows, (None, None, None, None)], "conv_id long, turn long, role string, text string")
    results = []
    for size in (300, 1 << 20):
        text: dict[int | None, str] = {}
        for r in chat_format.format_chats(frame, stretch_bytes=size).orderBy("position").collect():
            text[r.conv_id] = text.get(r.conv_id, "") + r.rendered
        results.append(text)
    for text in results:
        for c in range(6):
            roles = re.findall(r"<\|im_start\|>(\w+)\n", text[c])
            assert text[c].count("<|im_end|>\n") == len(roles)
            assert all(b in chat_format.FOLLOWS[a] for a, b in zip(["", *roles], roles))
            assert all(f"m{c}-{t} " in text[c] for t in range(40))


def test_empty_tables(spark):
    docs, none = _documents(spark, []), spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates.near_duplicate_groups(docs).count() == 0
    assert mix_sources(docs.withColumn("size", F.lit(1))).count() == 0
    assert find_leaks(docs, none).count() == 0
    assert personal_data.find_personal_data(docs).count() == 0
    assert judge_quality(docs).count() == 0
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert score_toxicity(docs, train_toxicity(docs, labels)).count() == 0
    path = tempfile.mkdtemp(prefix="none-")
    sharding.write_shards(docs, path + "/shards")
    warc.write_warc(spark.createDataFrame([], "page_id long, url string, html string"), path + "/warc")
    assert warc.read_warc(spark, path + "/warc").count() == 0
    assert chat_format.format_chats(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
