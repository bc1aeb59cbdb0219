"""The training-text operators on small invented rows, against brute force, round trips and held-out labels."""

import base64
import gzip
import hashlib
import math
import random
import re
import zipfile
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cadenza.llm import archives, decontamination, mixing, near_duplicates, page_text, quality_rules, repeated_text, secret_scan, sharding, toxicity
from cadenza.sources.tables import stored

random.seed(5)
WORDS = ["".join(random.choices("abcdefgh", k=random.randint(2, 7))) for _ in range(400)]


def text(n):
    return " ".join(random.choices(WORDS, k=n))


def edited(t, every=40):
    return " ".join(w if i % every else "changed" for i, w in enumerate(t.split(), 1))


BASE = text(120)
# Invented documents: copies, near copies, a shared passage, repeats inside a text, odd and empty ones, repeated rows.
DOCS = [
    (1, BASE, "a"),
    (2, BASE, "b"),
    (3, edited(BASE), "a"),
    (4, text(60) + " " + BASE[:300] + " " + text(60), None),
    (5, (text(15) + "\n") * 4, "a"),
    (6, None, "a"),
    (7, "", "b"),
    (8, "é" * 150 + " 語 " + "é" * 150, "b"),
    (9, text(30), "a"),
    (9, text(30), "a"),
    (10, text(3000), "a"),
    (10, None, "a"),
    (None, text(50), "b"),
    (11, "x", "a"),
]
DOCS.append(DOCS[8])
SCHEMA = "doc_id bigint, text string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(DOCS, SCHEMA).withColumns({"lang": F.lit("en"), "shard": F.lit("old"), "score": F.lit("old")}).repartition(3)


def test_removed_bytes_match_brute_force(docs):
    single = docs.where("doc_id IS NOT NULL AND doc_id NOT IN (9, 10)")
    seen, want = set(), {}
    for doc_id, t, _ in sorted((d for d in DOCS if d[0] not in (None, 9, 10)), key=lambda d: d[0]):
        data = (t or "").encode()
        cut = np.zeros(len(data), dtype=bool)
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                cut[i : i + 100] = True
            seen.add(data[i : i + 100])
        want[doc_id] = bytes(b for b, c in zip(data, cut) if not c)
    got = {r["doc_id"]: bytes(r["kept"]) for r in repeated_text.strip_repeats(single).collect()}
    assert got == want
    assert repeated_text.strip_repeats(docs).count() == len(DOCS)


def test_links_match_brute_force(docs):
    def grams(t):
        w = (t or "").split()
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = [grams(t) for _, t, _ in DOCS]
    links = []
    for i, a in enumerate(sets):
        same = [b for j, b in enumerate(sets) if j != i and (a == b if not a or not b else 5 * len(a & b) >= 4 * len(a | b))]
        links.append((DOCS[i][0], len(same)))
    rows = near_duplicates.similar_documents(docs).collect()
    assert sorted(((r["doc_id"], r["n_links"]) for r in rows), key=str) == sorted(links, key=str)
    assert {r["class_id"] for r in rows if r["doc_id"] in (1, 2, 3)} == {1}
    kept = near_duplicates.keep_one_of_each(docs).select("doc_id").collect()
    assert {1, 4, 5} <= {r["doc_id"] for r in kept} and not {2, 3} & {r["doc_id"] for r in kept}


@pytest.mark.parametrize("part_texts", [1_500, 40])
def test_groups_of_near_copies_stay_whole(spark, monkeypatch, part_texts):
    monkeypatch.setattr(near_duplicates, "PART_TEXTS", part_texts)
    # Invented near copies: some pairs are too different to be linked, but others connect them.
    rng = random.Random(3)
    base, rows = [f"w{i}" for i in range(200)], []
    for i in range(300):
        words = list(base)
        for k in rng.sample(range(200), 3):
            words[k] = f"new{i}x{k}"
        rows.append((i, " ".join(words)))
    grams = [{tuple(w[i : i + 5]) for i in range(196)} for w in (t.split() for _, t in rows)]
    reached, fresh = {0}, [0]
    while fresh:
        a = grams[fresh.pop()]
        more = [j for j in range(300) if j not in reached and 5 * len(a & grams[j]) >= 4 * len(a | grams[j])]
        reached.update(more)
        fresh += more
    assert len(reached) > 250
    found = near_duplicates.similar_documents(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r["doc_id"] for r in found if r["class_id"] == 0} == reached
    links = [sum(5 * len(a & b) >= 4 * len(a | b) for b in grams) - 1 for a in grams]
    assert {r["doc_id"]: r["n_links"] for r in found} == dict(enumerate(links))


def test_different_texts_stay_whatever_their_ids(spark):
    a, b, c, d = (text(50) for _ in range(4))
    rows = [(None, a, "a"), (None, b, "a"), (None, b, "b"), (7, c, "a"), (7, d, "a"), (7, d, "a"), (8, edited(c), "a"), (None, d, "a")]
    kept = near_duplicates.keep_one_of_each(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r["doc_id"]), r["text"]) for r in kept) == sorted([("None", a), ("None", b), ("7", c), ("7", d)])


def test_shared_counts_of_tiles_are_exact():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 60, size=40).astype(np.uint64)) for _ in range(25)]
    want = [[len(np.intersect1d(a, b)) if i != j else None for j, b in enumerate(sets)] for i, a in enumerate(sets)]
    got = near_duplicates.shared_counts(sets)
    assert all(w is None or w == got[i][j] for i, row in enumerate(want) for j, w in enumerate(row))


def test_bands_reach_the_recall():
    bands, rows = near_duplicates.bands_for(0.8, 0.999)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.999


def test_shards_are_even_and_gapless(spark, docs):
    placed = sharding.shard_by_bytes(docs, 4).collect()
    assert len(placed) == len(DOCS)
    for k in range(4):
        slots = sorted(r["slot"] for r in placed if r["shard"] == k)
        assert slots == list(range(len(slots)))
    copies = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "same text").otherwise(F.col("id").cast("string")).alias("text"))
    sizes = sharding.shard_by_bytes(copies, 8).groupBy("shard").agg(F.sum(sharding.text_bytes("text")).alias("n")).collect()
    assert len(sizes) == 8 and max(r["n"] for r in sizes) - min(r["n"] for r in sizes) <= 20
    assert sharding.shard_by_bytes(docs.limit(0), 4).count() == 0


@pytest.mark.parametrize(
    "weights",
    [
        {"a": 1, "b": 1},
        {"a": 0.7, "b": 0.2, "c": 0.1},
        {"a": 97, "b": 2, "c": 1, "d": 33},
        {"a": 0.5} | {f"s{i}": 0.5 / 19 for i in range(19)},
        {"a": 0.5} | {f"s{i}": 0.5 / 1500 for i in range(1500)},
    ],
)
def test_schedule_stays_within_one_block(weights):
    total = sum(Fraction(w) for w in weights.values())
    slots = mixing.fair_slots(weights, {k: math.ceil(3000 * Fraction(w) / total) for k, w in weights.items()})
    assert sorted(s for x in slots.values() for s in x if s < 3000) == list(range(3000))
    for name, placed in slots.items():
        share, before = Fraction(weights[name]) / total, np.searchsorted(placed, np.arange(3001))
        for t in range(0, 3001, 1 if len(weights) < 100 or name == "a" else 500):
            assert abs(int(before[t]) - share * t) < 1


def test_schedule_in_stretches_is_the_same(docs, monkeypatch):
    weights, blocks = {"a": 5, "b": 2, "c": 0, None: 1, "d": 0}, {"c": 7, "a": 40, None: 9, "b": 0, "d": 3}
    whole = np.concatenate([np.stack(part) for part in mixing.fair_schedule(weights, blocks)], axis=1)
    parts = [np.stack(part) for part in mixing.fair_schedule(weights, blocks, 8)]
    assert [part.shape[1] for part in parts] == [8] * 7 + [3] and (np.concatenate(parts, axis=1) == whole).all()
    assert (np.diff(whole[2]) > 0).all() and set(whole[0][-10:]) == {0, 4}
    rows = lambda: sorted(map(str, mixing.mix_sources(docs, block_bytes=500).collect()))
    at_once = rows()
    monkeypatch.setattr(mixing, "STRETCH_BLOCKS", 5)
    assert rows() == at_once and len(at_once) == len(DOCS)


def test_weights_hold_among_very_many_sources(spark):
    rows = [(i, "x" * 9, "big" if i < 300 else f"s{i}") for i in range(1500)]
    weights = {s: 1 if s == "big" else 1 / 1200 for _, _, s in rows}
    mixed = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA), weights, block_bytes=10).collect()
    assert len(mixed) == 1500
    for r in mixed:
        if r["source"] == "big":
            assert 2 * r["mix_block"] - 1 <= r["mix_slot"] <= 2 * r["mix_block"] + 2


def test_mixing_places_every_row_once(docs):
    mixed = mixing.mix_sources(docs, block_bytes=500).collect()
    assert len(mixed) == len(DOCS)
    owners = {}
    for r in mixed:
        assert owners.setdefault(r["mix_slot"], r["source"]) == r["source"]


def test_shards_are_read_in_mixed_order(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_RUN", 10)
    docs = spark.createDataFrame([(i, text(2000), "abc"[i % 7 % 3]) for i in range(600)], SCHEMA)
    mixed = stored(corpus_pipeline.mix(spark, docs, ""), "mixed")
    place = {r["doc_id"]: (r["mix_slot"], r["mix_order"]) for r in mixed.collect()}
    placed = corpus_pipeline.shard(spark, mixed, "")
    assert placed.columns == [*docs.columns, "shard", "slot"]
    shards = {}
    for r in sorted(placed.collect(), key=lambda r: r["slot"]):
        shards.setdefault(r["shard"], []).append((r["slot"], place[r["doc_id"]]))
    assert len(shards) == 16 and sum(map(len, shards.values())) == 600
    for rows in shards.values():
        assert [slot for slot, _ in rows] == list(range(len(rows)))
        assert [at for _, at in rows] == sorted(at for _, at in rows)


def test_whole_pipeline_keeps_clean_documents(spark, small_dir):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    out = corpus_pipeline.run(spark, small_dir)
    assert out.columns == [*documents.columns, "shard", "slot"]
    kept = {r["doc_id"]: r["text"] for r in out.collect()}
    given = {r["doc_id"]: r["text"] for r in documents.collect()}
    assert len(kept) > len(given) / 2 and kept.items() <= given.items()


def test_toxicity_stage_leaves_other_columns_alone(spark, small_dir):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet").withColumns({"score": F.lit("own"), "worst_score": F.col("doc_id")})
    kept = corpus_pipeline.drop_toxic(spark, documents, small_dir)
    assert kept.columns == documents.columns and 0 < kept.count() < documents.count()
    assert kept.where("score = 'own' AND worst_score = doc_id").count() == kept.count()


def test_binomial_tail_is_exact(spark):
    cases = [(n, k) for n in (1, 20, 700) for k in (0, 1, 5, 12) if k <= n]
    rows = spark.createDataFrame(cases, "n int, k int").withColumn("p", quality_rules.binomial_tail(F.col("k"), F.col("n"), 0.02)).collect()
    for r in rows:
        exact = sum(math.comb(r["n"], i) * 0.02**i * 0.98 ** (r["n"] - i) for i in range(r["k"] + 1))
        assert r["p"] == (1.0 if r["k"] >= r["n"] * 0.02 else pytest.approx(exact, rel=1e-9))


def test_rules_keep_good_documents_and_reject_junk(spark):
    # Invented labels: every fifth document is full of symbols and labelled bad.
    rows = [(i, text(30) if i % 5 else "$$$ ### ".join(text(30).split()), "en") for i in range(2500)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    labels = docs.select("doc_id", (F.col("doc_id") % 5 > 0).cast("int").alias("quality"))
    judged = quality_rules.apply_quality_rules(docs, labels)
    assert judged.where("kept").count() == 2000 and judged.where("kept AND doc_id % 5 = 0").count() == 0
    assert quality_rules.apply_quality_rules(docs, labels.limit(0)).where("NOT kept").count() == 0


def test_all_rules_together_keep_to_the_risk(spark):
    # Invented texts, all good.  One in a hundred has many symbols, others many capitals or repeated lines.
    def odd(i):
        t = text(40)
        return {0: t.replace(" ", " # "), 1: t.upper(), 2: "\n".join([t[:40]] * 2 + [t])}.get(i % 100, t)

    docs = spark.createDataFrame([(i, odd(i), "en") for i in range(6000)], "doc_id bigint, text string, lang string")
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    judged = quality_rules.apply_quality_rules(docs, labels, risk=0.02)
    assert judged.where("size(failed_rules) > 0").count() <= 0.02 * 6000


def test_measures_match_brute_force(spark, docs):
    def measures(t):
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        lines = [x for x in (t or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        seen = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(8)}
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(repeated)

    rng = random.Random(9)
    extra = [(100 + k, "".join(rng.choices([*WORDS[:12], " ", " ", "\n", "\x0b", "#", "é|", "\n\n"], k=60)) * rng.randint(1, 2), "a") for k in range(80)]
    rows = DOCS + extra
    frame = spark.createDataFrame(rows, SCHEMA)
    found = quality_rules.with_measures(frame).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert sorted(map(str, (tuple(r) for r in found))) == sorted(str((i, *measures(t))) for i, t, _ in rows)


def test_contaminated_documents_are_found_and_dropped(spark, docs):
    passage = " ".join(BASE.split()[20:45])
    benchmark = spark.createDataFrame([(1, passage.upper()), (2, text(40)), (3, None), (4, "")], "item_id bigint, text string")
    hits = {r["doc_id"]: r for r in decontamination.benchmark_hits(docs, benchmark).where("n_hit > 0").collect()}
    assert {1, 2} <= set(hits) and hits[1]["n_hit"] == 25 and hits[1]["item_ids"] == [1]
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert not {1, 2} & {r["doc_id"] for r in kept.select("doc_id").collect()}
    assert kept.columns == docs.columns
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == len(DOCS)


def test_copied_examples_are_told_from_owned_secrets(spark):
    # All credentials below are made up for this test.
    sample, own = "Bearer abcdEFGH12345678sample", "Bearer zyxwVUTS87654321mine99"
    rows = [(1, f"é {sample}", "a"), (2, sample, "b"), (3, f"é {own} x", "c"), (4, 'token = "abc123"; api_key: short', "a"), (5, None, None)]
    found = {r["doc_id"]: r for r in secret_scan.scan_secrets(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert not found[1]["added"] and not found[2]["added"]
    assert [(s["kind"], s["start"], s["end"]) for s in found[3]["added"]] == [("bearer", 2, 2 + len(own))]
    assert [(s["kind"], s["start"], s["end"]) for s in found[4]["base"]] == [("assign", 0, 15)]
    assert not found[5]["base"]


def test_owners_and_repositories_decide_together(spark):
    # All credentials below are made up for this test.
    own, sample = "Bearer zyxwVUTS87654321mine99", "Bearer abcdEFGH12345678sample"
    rows = [(1, own, "a"), (2, own, "b"), *((k, f"Guide {k}: {sample}", "a") for k in range(10, 21))]
    found = {r["doc_id"]: r["added"] for r in secret_scan.scan_secrets(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[1] and found[2], "a copy of the text at another source makes no example"
    assert not any(found[k] for k in range(10, 21)), "one source repeats it in eleven texts"


def base_spans(t):
    """Matches of the fixed kinds in one text, letter by letter as their patterns say."""
    patterns = [
        ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        ("access", r"()(AKIA[A-Z0-9]+)", 2, 20),
        ("hex", r"()([0-9a-f]+)", 2, 24),
    ]
    spans = [(m.start(), rank, name, m.end()) for rank, (name, p, g, least) in enumerate(patterns) for m in re.finditer(p, t or "") if len(m[g]) >= least]
    return [(name, start, end) for start, _, name, end in sorted(spans)]


def test_base_secrets_match_single_patterns(spark):
    # Random text from pieces of the patterns; no credential in it is real.
    rng = random.Random(6)
    pieces = ["password", "Token", "api_key", "SECRET", '"', "'", " ", " = ", ":", "=", "AKIA", "ABCD1234", "0123456789abcdef", "ff", "é", "\n", "x.y-z"]
    rows = [(k, "".join(rng.choices(pieces, k=rng.randint(0, 40))), "a") for k in range(400)] + [(400, None, None)]
    found = secret_scan.scan_secrets(spark.createDataFrame(rows, SCHEMA)).collect()
    want = {i: base_spans(t) for i, t, _ in rows}
    assert sum(map(len, want.values())) > 150
    for r in found:
        assert sorted(((s["kind"], s["start"], s["end"]) for s in r["base"]), key=str) == sorted(want[r["doc_id"]], key=str)


def benchmark_truth(t, items):
    """(words, words inside windows, items found) of one text, window by window."""
    def words(x):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), x or ""))

    w, hit, found = words(t), set(), set()
    for i, item in items:
        v = words(item)
        for k in range(max(1, len(v) - 12)) if v else ():
            window = v[k : k + 13]
            for at in range(len(w) - len(window) + 1):
                if w[at : at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add(i)
    return len(w), len(hit), sorted(found)


@pytest.mark.parametrize("max_windows", [1, 2_000_000])
def test_benchmark_words_match_brute_force(spark, max_windows):
    rng = random.Random(7)
    items = [(k, " ".join(rng.choices(WORDS[:40], k=n))) for k, n in enumerate([30, 13, 14, 5, 1, 0, 40])] + [(7, None), (8, "É é 9 ÀB")]
    rows = [(1, None, "a"), (2, "", "a"), (3, items[0][1].upper(), "a"), (3, items[0][1].upper(), "a"), (None, items[3][1], "a"), (None, items[8][1], "a")]
    for k in range(60):
        parts = [" ".join(rng.choices(WORDS[:40], k=rng.randint(0, 30))) for _ in range(3)]
        parts.insert(rng.randrange(4), " ".join((items[rng.randrange(7)][1] or "").split()[rng.randrange(3) :]))
        rows.append((100 + k, ", ".join(parts), "a"))
    docs, benchmark = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id bigint, text string")
    hits = decontamination.benchmark_hits(docs, benchmark, max_windows=max_windows)
    got = [(str(r["doc_id"]), r["n_words"], r["n_hit"], sorted(r["item_ids"])) for r in hits.collect() for _ in range(r["n_rows"])]
    want = [(str(i), *benchmark_truth(t, items)) for i, t, _ in rows]
    assert sorted(got) == sorted(want) and sum(n > 0 for _, _, n, _ in want) > 30


def test_toxic_documents_and_sentences_are_found(spark):
    # Invented labels: documents with an invented bad word in one sentence are toxic.
    rows = []
    for i in range(900):
        parts = [text(8) for _ in range(6)]
        if i % 4 == 0:
            parts[i % 6] += " zonkwad"
        rows.append((i, ". ".join(parts), "a"))
    docs = spark.createDataFrame([*rows, (1000, None, "a"), (1001, "", None)], SCHEMA)
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic")).where("doc_id < 900")
    model = toxicity.train(docs, labels.where("doc_id % 3 = 0"))
    scored = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, model).collect()}
    fresh = [i for i in range(900) if i % 3]
    assert sum((scored[i]["score"] >= 0.7) == (i % 4 == 0) for i in fresh) >= 0.98 * len(fresh)
    assert all(scored[i]["worst_sentence"] == i % 6 for i in fresh if i % 4 == 0)
    assert 0 <= scored[1000]["score"] == scored[1001]["score"] < 0.7


def test_article_text_without_its_surroundings():
    page = """<html><head><title>T</title><script>var a="<p>no</p>"</script></head><body><nav><a href=/>menu</a></nav>
    <div class="cookie-notice">We use cookies</div><div id=x><h1>Head &amp; line</h1><p>First  <b>bold</b>
    part, long enough to count as text.<p>Second part is here as well, and has <a href=/>a link</a> in it.<div class=ads>Buy</div>
    <ul><li>one item of a list<li>two items of a list</ul></div><div class="comments"><p>Reader says</p></div><footer>foot</footer>"""
    assert page_text.page_text(page) == (
        "Head & line\nFirst bold part, long enough to count as text.\nSecond part is here as well, and has a link in it.\none item of a list\ntwo items of a list"
    )
    assert page_text.page_text(None) == page_text.page_text("<html></html>") == ""


@pytest.mark.parametrize("name", ["content-sidebar-wrap", "has-sidebar", "search-results", "page-with-nav", "has-comments"])
@pytest.mark.parametrize("tag", ["main", "article", "section"])
def test_layout_wrappers_keep_their_article(name, tag):
    story = "A long enough line of the story, with all that belongs to it."
    page = f"<body><div class={name}><{tag}><p>{story}</p><p>{story}</p></{tag}><div class=sidebar>Side</div></div></body>"
    assert page_text.page_text(page) == f"{story}\n{story}"


STORY = "A long enough line of the story, with all that belongs to it."
LINKS = "".join(f"<li><a href=/{k}>Another story {k}</a></li>" for k in range(5))


@pytest.mark.parametrize("name", ["id=header", "class=siteHeader", "id=pageFooter", 'class="top header"'])
@pytest.mark.parametrize("tag", ["main", "div", "body"])
def test_headers_and_footers_are_left_out(name, tag):
    page = f"<body><{tag}><div {name}>The Daily Site, since 1990</div>{f'<p>{STORY}</p>' * 20}</{tag}></body>"
    assert page_text.page_text(page) == "\n".join([STORY] * 20)


@pytest.mark.parametrize("tag", ["main", "article", "div"])
def test_lists_of_links_are_left_out_by_density(tag):
    page = f"<body><{tag}><p>{STORY}</p><p>{STORY}</p><div class=x1><b>More</b><ul>{LINKS}</ul></div><ul><li>an item</li></ul></{tag}></body>"
    assert page_text.page_text(page) == f"{STORY}\n{STORY}\nan item"


def test_an_article_keeps_its_own_header():
    page = f"<main><div class=post-header>Headline</div><p>{STORY}</p></main>"
    assert page_text.page_text(page) == f"Headline\n{STORY}"
    page = f"<article><div class=header>Headline</div><p>{STORY} <a href=/>One link</a></p></article>"
    assert page_text.page_text(page) == f"Headline\n{STORY} One link"


def test_long_comments_are_not_the_article():
    said = "<li class=comment><article><p>A reader says very much about this story.</p></article></li>"
    page = f"<body><main><article><p>The story itself is short.</p></article><ol class=comments>{said * 5}</ol></main></body>"
    assert page_text.page_text(page) == "The story itself is short."


@pytest.mark.parametrize(
    "page",
    [
        "<div><p class=notice>Cookies<p>{0}<p>{0}</div>",
        "<div><div><p class=notice>Cookies</div><p>{0}<p>{0}</div>",
        "<div><div><nav>Menu</div><p>{0}<p>{0}</div>",
        "<ul><li class=promo><p>Buy<li>{0}<li>{0}</ul>",
        "<table><tr><td class=menu><p>Menu<td>{0}<tr><td>{0}</table>",
        "<head><title>Title</title><p>{0}<p>{0}",
        "<div><nav><a href=/>Menu</span></a> more</nav><p>{0}<p>{0}</div>",
    ],
)
def test_unclosed_unwanted_elements_end_with_their_surroundings(page):
    story = "A long enough line of the story, with all that belongs to it."
    assert page_text.page_text(page.format(story)) == f"{story}\n{story}"


def test_archives_round_trip(spark, tmp_path):
    rows = [(1, "http://a/", "<p>é</p>"), (2, "http://b/", "<p>é</p>"), (3, None, None), (4, "http://c/", "x" * 5000)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    packages = archives.write_packages(pages, str(tmp_path / "w"), package_bytes=300)
    got = {r["page_id"]: r for r in archives.read_packages(packages).collect()}
    assert len(got) == 4
    for page_id, url, html in rows:
        r, payload = got[page_id], (html or "").encode()
        assert r["url"] == url and r["payload_bytes"] == len(payload)
        assert r["payload_digest"] == archives._digest(payload)
        if page_id != 2:
            assert r["record_type"] == "response" and bytes(r["payload"]) == payload
    assert (got[2]["record_type"], got[2]["refers_to"]) == ("revisit", 1)
    assert base64.b32decode(got[3]["payload_digest"]) == hashlib.sha1(b"").digest()


def test_packages_of_other_tools_are_read(spark, tmp_path):
    def record(kind, number, block, *more, content="application/http;msgtype=response"):
        head = [f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{number}>", f"Content-Type: {content}", f"Content-Length: {len(block)}", *more]
        return "\r\n".join(["WARC/1.0", *head]).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"

    # Invented records: no HTTP length, a body in chunks, a request, a revisit, and one in a file without compression.
    body = b"<p>Invented page</p>"
    chunks = b"5\r\n<p>In\r\nF;x=1\r\nvented page</p>\r\n0\r\n\r\n"
    sha1 = base64.b32encode(hashlib.sha1(chunks).digest()).decode()
    first = [
        record("warcinfo", 1, b"software: invented\r\n", content="application/warc-fields"),
        record("request", 2, b"GET / HTTP/1.1\r\nHost: a\r\n\r\n", content="application/http;msgtype=request"),
        record("response", 3, b"HTTP/1.1 200 OK\r\ncontent-type: text/html\r\n\r\n" + body, "WARC-Target-URI: http://a/"),
        record("response", 4, b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + chunks, f"WARC-Payload-Digest: sha1:{sha1}"),
        record("revisit", 5, b"HTTP/1.1 200 OK\r\n\r\n", "WARC-Refers-To: <urn:uuid:3>"),
    ]
    files = {"one.warc.gz": [gzip.compress(r) for r in first], "two.warc": [record("resource", 6, body, content="text/html")]}
    lines = []
    for name, records in files.items():
        at = 0
        for r in records:
            lines.append(f'a)/ 20200101000000 {{"url": "http://a/", "filename": "{name}", "offset": "{at}", "length": "{len(r)}"}}')
            at += len(r)
    with zipfile.ZipFile(tmp_path / "other.wacz", "w") as package:
        for name, records in files.items():
            package.writestr(f"archive/{name}", b"".join(records))
        package.writestr("indexes/index.cdx.gz", gzip.compress("\n".join(["!meta {}", *reversed(lines)]).encode()))
    packages = spark.createDataFrame([(str(tmp_path / "other.wacz"),)], "path string")
    got = {r["record_id"]: r for r in archives.read_packages(packages).collect()}
    assert [got[f"urn:uuid:{n}"]["record_type"] for n in range(1, 7)] == ["warcinfo", "request", "response", "response", "revisit", "resource"]
    for n in (3, 4, 6):
        r = got[f"urn:uuid:{n}"]
        assert (bytes(r["payload"]), r["payload_bytes"], r["payload_digest"]) == (body, len(body), archives._digest(body))
    assert (got["urn:uuid:5"]["refers_to_id"], got["urn:uuid:5"]["payload"], got["urn:uuid:5"]["payload_bytes"]) == ("urn:uuid:3", None, None)
    damaged = first[2].replace(b"Content-Length", b"WARC-Payload-Digest: sha1:" + b"A" * 32 + b"\r\nContent-Length")
    with pytest.raises(ValueError, match="damaged"):
        archives.parse_record(damaged)


def test_index_lines_are_sorted_by_reversed_host(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://b.example/x y?Q", "b"), (2, "https://www.A.example:8080", "a"), (3, "http://[", "c")], "page_id bigint, url string, html string")
    package = archives.write_packages(pages.coalesce(1), str(tmp_path / "w")).first()["path"]
    with zipfile.ZipFile(package) as p:
        lines = p.read(archives.INDEX).decode().split("\n")
    assert [line.split(" ")[0] for line in lines] == ["example,a:8080)/", "example,b)/xy?q", "http://["]
    assert {line.split(" ")[1] for line in lines} == {"19700101000000"}


def test_only_candidates_pass_before_texts_are_shuffled(spark):
    rows = spark.range(20_000).withColumnRenamed("id", "doc_id").withColumn("class", F.md5(F.col("doc_id").cast("string")))
    wanted = rows.where("doc_id % 50 = 0")
    keep, at = near_duplicates._present(wanted, ["class", "doc_id"], wanted.count())
    passed = {r["doc_id"] for r in rows.select("*", at).mapInArrow(keep, rows.schema).collect()}
    assert passed >= set(range(0, 20_000, 50)) and len(passed) < 3_000
