"""The corpus operators against plain Python on small made-up rows, odd ones included."""

import random
import re
from base64 import b32encode
from collections import defaultdict
from hashlib import sha1

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import (decontamination, extraction, line_dedup, mixing, near_dedup, neighbours, quality, secrets,
                          substring_dedup, suffixes, warc)

WORDS = [f"w{i}" for i in range(400)]


def _texts(seed: int) -> list[tuple]:
    """Made-up documents: random words, near and exact copies, a shared passage, nulls, a repeated row."""
    rng = random.Random(seed)
    base = [" ".join(rng.choices(WORDS, k=rng.choice([1, 3, 40, 90]))) for _ in range(20)]
    near = []
    for text in base[:10]:
        words = text.split()
        words[rng.randrange(len(words))] = "edited"
        near.append(" ".join(words))
    shared = " ".join(rng.choices(WORDS, k=60))
    texts = [*base, *near, base[3], shared, "before " + shared + " after", "", " \n\t", None, "one", "one"]
    rows = [(i, text) for i, text in enumerate(texts)]
    return [*rows, rows[2], (None, base[5]), (7, "a repeated id")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_texts(1), "doc_id long, text string").cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def test_near_duplicates_equal_all_pairs(docs, no_docs):
    rows = _texts(1)
    sets = []
    for _, text in rows:
        words = (text or "").lower().split()
        sets.append({*zip(words, words[1:])} if len(words) > 1 else {*words})
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    smallest = defaultdict(lambda: 10 ** 9)
    for g, (i, _) in zip(group, rows):
        smallest[g] = min(smallest[g], 10 ** 9 if i is None else i)
    want = sorted((str(i), len(s), smallest[g]) for g, (i, _), s in zip(group, rows, sets))
    got = sorted((str(r.id), r.n_shingles, r.component_id) for r in
                 near_dedup.near_duplicates(docs, shingle_words=2).collect())
    assert got == want
    assert near_dedup.near_duplicates(no_docs).count() == 0


def test_repeated_strings_equal_counting_every_window(docs, no_docs):
    length, rows = 40, _texts(1)
    counts = defaultdict(int)
    texts = [(text or "").encode() for _, text in rows]
    for text in texts:
        for at in range(len(text) - length + 1):
            counts[text[at:at + length]] += 1
    want = []
    for (i, _), text in zip(rows, texts):
        covered = set()
        for at in range(len(text) - length + 1):
            if counts[text[at:at + length]] > 1:
                covered.update(range(at, at + length))
        want.append((str(i), bytes(b for at, b in enumerate(text) if at not in covered)))
    got = [(str(r.id), bytes(r.kept)) for r in substring_dedup.remove_repeated_strings(docs, length=length).collect()]
    assert sorted(got) == sorted(want)
    assert substring_dedup.remove_repeated_strings(no_docs).count() == 0


def test_passage_in_many_surroundings_is_spread(spark, monkeypatch):
    rng = random.Random(8)
    passage = " ".join(rng.choices(WORDS, k=60))
    rows = [(i, f"{rng.getrandbits(900):x} {passage} {rng.getrandbits(900):x}") for i in range(8000)]
    build = substring_dedup._repeated_windows

    def bounded(length):
        def run(batches):
            sizes = defaultdict(int)

            def seen():
                for batch in batches:
                    for anchor, data in zip(batch["anchor"], batch["data"]):
                        sizes[anchor] += len(data)
                        assert sizes[anchor] <= 1 << 20, "one anchor outgrows a shard"
                    yield batch
            yield from build(length)(seen())
        return run

    monkeypatch.setattr(substring_dedup, "_repeated_windows", bounded)
    df = spark.createDataFrame(rows, "doc_id long, text string")
    texts = dict(rows)
    for r in substring_dedup.remove_repeated_strings(df).collect():
        (span,) = r.spans
        start = texts[r.id].index(passage)
        # Neighbouring random digits may agree too.
        assert start - 8 <= span.start < start and start + len(passage) < span.end <= start + len(passage) + 8


def test_counted_windows_equal_suffix_arrays(spark):
    rng = random.Random(4)
    passage = "".join(rng.choices("abcd", k=60))
    rows = [(i % 3, i, (passage[:rng.randrange(20, 60)] + "".join(rng.choices("ab", k=30))).encode()) for i in range(90)]
    df = spark.createDataFrame(rows, "anchor long, content long, data binary")
    whole = df.coalesce(1).where("anchor = 1").sortWithinPartitions("anchor", "content").mapInPandas(
        substring_dedup._repeated_windows(20), "anchor long, content long, from long, count long")
    got = substring_dedup._counted_windows(df.where("anchor = 1"), 20)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, whole.collect())) != []


def test_suffix_array_equals_sorting():
    rng = random.Random(3)
    for symbols in ("ab", "abcdefgh", "a"):
        for size in (1, 2, 7, 60, 300):
            text = "".join(rng.choices(symbols, k=size))
            data = np.append(np.frombuffer(text.encode(), np.uint8).astype(np.int64), 0)
            order = suffixes.suffix_array(data, suffixes.RangeHashes(data), 10 ** 6)
            assert order.tolist() == sorted(range(size + 1), key=lambda at: text[at:])


def test_benchmark_hits_equal_trying_every_place(spark, docs, no_docs):
    words = _texts(1)[31][1].split()
    items = [(1, " ".join(words[5:30])), (2, "ONE"), (3, None), (4, ""), (5, "before " + words[0]), (1, "absent words")]
    items = spark.createDataFrame(items, "item_id long, text string")
    windows = defaultdict(set)
    for item, text in [(r.item_id, (r.text or "").lower().split()) for r in items.collect()]:
        for at in range(max(1, len(text) - 9)):
            if text:
                windows[tuple(text[at:at + 10])].add(str(item))
    want = []
    for i, text in _texts(1):
        text, hit, found = (text or "").lower().split(), set(), set()
        for window, owners in windows.items():
            for at in range(len(text) - len(window) + 1):
                if tuple(text[at:at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    found |= owners
        want.append((str(i), len(text), len(hit), sorted(found)))
    got = [(str(r.id), r.n_words, sum(s.end - s.start for s in r.spans), r["items"])
           for r in decontamination.benchmark_hits(docs, items).collect()]
    assert sorted(got) == sorted(want)
    assert decontamination.benchmark_hits(no_docs, items).count() == 0
    assert decontamination.benchmark_hits(docs, items.limit(0)).where(F.size("spans") > 0).count() == 0


def test_repeated_lines_keep_their_first_place(spark, no_docs):
    rows = [(1, "a\nb\nc\nd", 0), (2, "x\na\nb\nc\nd\ny", 0), (3, "a\nb", 0), (4, None, 0), (5, "", 0),
            (6, "r\nr\nr\nr\nr", 0), (6, "r\nr\nr\nr\nr", 0), (7, "\n\n\n\n", 0), (8, "\n\n\n\n", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, start int")
    got = [(r.doc_id, r.text) for r in line_dedup.remove_repeated_lines(df).collect()]
    assert sorted(got, key=str) == sorted([(1, "a\nb\nc\nd"), (2, "x\ny"), (3, "a\nb"), (4, None), (5, ""), (6, "r"),
                                           (6, "r"), (7, "\n\n\n\n"), (8, "\n\n\n\n")], key=str)
    assert line_dedup.remove_repeated_lines(no_docs).count() == 0


def test_mix_meets_targets_and_repeats(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(["w"] * rng.randrange(0, 60)), rng.choice(["a", "b", "b", "b", None])) for i in range(300)]
    df = spark.createDataFrame([*rows, rows[0], (None, None, "c")], "doc_id long, text string, source string")
    run = lambda: mixing.words_taken(mixing.mix_sources(df, block_words=64)).collect()
    first = run()
    assert len(first) == 302 and sorted(map(str, first)) == sorted(map(str, run()))
    assert all(r.taken <= 2 * r["size"] for r in first)
    total = sum(r["size"] for r in first)
    taken, target = defaultdict(int), {}
    for r in first:
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(1.5 * total)
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert mixing.mix_sources(df.limit(0)).count() == 0


def test_secrets_equal_regular_expressions(spark):
    # Made-up credentials, none of them real.
    texts = ['é password = "abc123def"', "API_KEY:short token: abcdefgh", "secret=token: abcdefgh", None, "",
             "AKIA" + "Q7" * 9 + " AKIASHORT", "0123456789abcdef01234567 deadbeef", "x" * 50_000 + " passwd=abcdef",
             "ghp_" + "a1" * 20]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in secrets.find_secrets(df).collect()}
    for i, text in enumerate(texts):
        want = [(m.start(), n, rule.kind, m.end()) for n, rule in enumerate(secrets.BASE_RULES + secrets.MORE_RULES)
                for m in re.finditer(rule.pattern, text or "") if len(m[rule.group]) >= rule.least]
        assert got[i] == [(kind, start, end) for start, _, kind, end in sorted(want)]


def test_exact_search_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(600, 8)).tolist()
    vectors[100:300] = [vectors[0]] * 200
    rows = [*enumerate(vectors), (700, None), (701, [0.0] * 8), (702, [float("nan")] * 8), (703, [None] * 8), (None, vectors[1])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in neighbours.nearest(df, F.col("vec_id") % 20 == 0, k=5, factor=1.0).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    data = np.array(vectors)
    for query in range(0, 600, 20):
        scores = (data * data[query]).sum(axis=1)
        assert got[query] == [i for _, i in sorted((-s, i) for i, s in enumerate(scores) if i != query)[:5]]
    assert set(got) == set(range(0, 600, 20))


def test_archives_give_pages_back(spark):
    rows = [(1, "http://a/1", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://a/3\n x", None), (4, "u", ""), (5, "u", "other")]
    index = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"))
    got = {r.page_id: r for r in warc.read_records(index).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None)}
    for i, _, html in rows:
        data = (html or "").encode()
        assert got[i].payload_bytes == len(data) and got[i].payload_digest == b32encode(sha1(data).digest()).decode()
        assert got[i].payload is None or bytes(got[i].payload) == data


def test_shared_payload_spreads_over_archives(spark):
    rows = [*((i, "u", "<p>Not found</p>") for i in range(200)), (199, "v", "<p>Not found</p>"), (None, "w", "<p>Not found</p>")]
    plain = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in plain}
    try:
        for name, value in plain.items():
            spark.conf.set(name, value)
        index = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert index.select("file").distinct().count() > 1
    kinds = [(r.record_type, r.refers_to) for r in warc.read_records(index).collect()]
    assert len(kinds) == 202 and kinds.count(("response", None)) == 2 and kinds.count(("revisit", 199)) == 200


def test_main_text_leaves_out_the_rest():
    page = ('<html><body><header>Site</header><nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies</div>'
            '<div class="post-12"><h1>Title &amp; more</h1><p>First  part<br>goes on.<p>Second <b>bold</b> part.</p>'
            '<div class="comments"><p>I disagree with all of this, at length.</p></div></div>'
            '<aside>Related</aside><form><input value="x">Search</form><script>var t="</p>";</script><footer>End</footer>')
    assert extraction.main_text(page) == "Title & more\nFirst part goes on.\nSecond bold part."
    assert extraction.main_text("") == "" and extraction.main_text("<p>unclosed <a href=") == "unclosed"


def test_hidden_is_read_from_attribute_names_only():
    page = '<body style="overflow-x:hidden"><article data-hidden=1 title="a hidden id"><p>Shown.</p><p hidden>Not shown.</p></article>'
    assert extraction.main_text(page) == "Shown."


def test_self_closed_drawing_ends_at_once():
    page = '<article><p>One <svg class="i" href="#a>b"/> two.</p><svg><text>Label</text></svg><p>Three.</p><svg /><p>Four.</p></article>'
    assert extraction.main_text(page) == "One two.\nThree.\nFour."


def test_layout_names_do_not_hide_the_article():
    side = '<div class="sidebar"><p>About us.</p></div>'
    text = "<p>The first part of the text.</p><p>And here is the second part.</p>"
    want = "The first part of the text.\nAnd here is the second part."
    for page in (f'<div class="site has-sidebar"><article>{text}</article>{side}</div>',
                 f'<div id="header-fixed"><div class="no-comments"><div class="post">{text}</div>{side}</div></div>',
                 f'<div class="post">{text.replace("<p>", '<div class="elementor-widget"><p>').replace("</p>", "</p></div>")}</div>{side}',
                 f'<div class="post">{text}</div><div class="comments"><article class="comment">{"<p>I see.</p>" * 30}</article></div>'):
        assert extraction.main_text(page) == want, page


def test_title_and_lead_stay_with_a_long_body():
    parts = '<h1>Title</h1><div class="lead"><p>Lead.</p></div><div class="inner"><div class="body"><p>' + "Long text. " * 20 + "</p></div></div>"
    for page in (f"<body><article>{parts}</article></body>", f'<body><div class="post">{parts}</div></body>'):
        assert extraction.main_text(page).split("\n") == ["Title", "Lead.", ("Long text. " * 20).strip()]
    page = extraction.Page(f"<article>{parts}</article>")
    assert page.path(page.best_container()[0]) == ("article",)


def test_grades_are_learnt_and_ordered(spark):
    rng = random.Random(9)
    rows = []
    for i in range(1500):  # made-up ratings: "vile" texts are worst, shouted ones poor
        words, grade = rng.choices(WORDS, k=40), rng.choice([0, 1, 2, 2, 2])
        words[rng.randrange(40)] = "vile" if grade == 0 else "w1"
        text = " ".join(words)
        rows.append((i, text.upper() if grade == 1 else text, grade))
    df = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = quality.train_grades(df.where("doc_id < 1000"), "text", "grade", 3)
    assert (np.diff(model.thresholds) > 0).all()
    held = df.where("doc_id >= 1000").select("grade", quality.grade_chances(model).alias("p")).collect()
    assert np.mean([(r.p[1] >= 0.5) == (r.grade == 2) for r in held]) > 0.98
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert odd.select(quality.grade_chances(model).alias("p")).where("p[1] >= 0.5").count() == 2
    empty = quality.train_grades(df.limit(0), "text", "grade", 3)
    assert odd.select(quality.grade_chances(empty).alias("p")).count() == 2
