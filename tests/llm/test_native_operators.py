"""The operators made of DataFrame expressions, against plain Python on small made-up rows."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from chunkwise.llm import curriculum, merkle, rule_votes, url_templates

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, key int, words int"

# Invented texts: odd white space, repeated lines and windows, one long text, copies, nulls.
TEXTS = [
    None, "", " \n\t", "one", "a b c d e f g h", "a b c d e f g h i a b c d e f g h x",
    "line one\nline one\n\nline one\nother", "x " * 40, "Ünï çødé 𝒳 words\u00a0joined\u2028here " * 9,
    "### $$$ %%% &&& *** " * 8, "This is a plain sentence of words. " * 2 + "It ends here, and it is long enough to stay.",
    "w%d " * 3 % (1, 2, 3) + " ".join(f"word{i}" for i in range(5000)), "one", "one\rtwo\x0bthree\x0cfour",
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i * 7, t, None, [None, "b", "a", "é"][i % 4], None, "clash", 3, 4) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_mix_meets_targets(documents, empty):
    rows = curriculum.plan_mix(documents).collect()
    assert len(rows) == len(TEXTS) and curriculum.plan_mix(empty).count() == 0
    sizes = {i * 7: len(WORD.findall(t or "")) for i, t in enumerate(TEXTS)}
    assert {r.doc_id: r["size"] for r in rows} == sizes
    by_source = {}
    for r in rows:
        by_source.setdefault(r.source, []).append(r)
    weights = dict(zip(["a", "b", "é", None], [5, 2, 1, 5], strict=True))
    own = {s: sum(r["size"] for r in rs) for s, rs in by_source.items()}
    target, open_ = {}, set(own)
    while open_:  # deal by weight, close the sources that reach twice their size, deal again
        left = 1.5 * sum(own.values()) - sum(target.values())
        share = {s: left * weights[s] / sum(weights[x] for x in open_) for s in open_}
        full = {s for s in open_ if share[s] >= 2 * own[s]}
        target |= {s: 2.0 * own[s] for s in full} if full else share
        open_ -= full or open_
    for s, rs in by_source.items():
        assert rs[0].source_size == own[s] and rs[0].target == pytest.approx(target[s])
        assert sum(r.taken for r in rs) == int(target[s] + 1e-6)
        assert all(r.taken <= 2 * r["size"] for r in rs)
        assert all(0 <= p <= 1 for r in rs for p in r.positions)
    again = curriculum.plan_mix(documents.repartition(5)).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))


def test_positions_invert_the_schedule(spark):
    for turn, schedule in enumerate(curriculum.SCHEDULES):
        for share in (0.0, 0.1, 0.5, 0.77, 1.0):
            at = spark.range(1).select(curriculum._position(
                F.lit(share), F.lit(turn), curriculum.SCHEDULES)).first()[0]
            area = 0.0
            for (t0, w0), (t1, w1) in zip(schedule, schedule[1:], strict=False):
                x = min(max(at - t0, 0), t1 - t0)
                area += x * w0 + x * x * (w1 - w0) / (t1 - t0) / 2
            assert area == pytest.approx(share * curriculum._area(schedule), abs=1e-9)


def test_training_order_keeps_columns(documents):
    mixed = curriculum.training_order(documents)
    plan = curriculum.plan_mix(documents)
    assert mixed.columns == documents.columns
    assert mixed.count() == plan.select(F.sum(F.size("positions"))).first()[0]


def test_urls(spark, empty):
    urls = [None, "", "no-scheme.org/es/", "http://A.Example.ORG/es/x", "http://example.org/en/12?q=/es/", "x://org",
            "x://org/", "http://notorg/", "http://z.com/fr/1#a", "http://com/de/2", "http://n.net/de/3",
            "http://n.net/fr/4", "a://b://c/d"] + [f"http://h{i % 3}.com/{'de' if i % 2 else 'fr'}/{i}" for i in range(60)]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: r for r in url_templates.judge_urls(pages).collect()}
    assert len(got) == len(urls)
    assert url_templates.judge_urls(pages.limit(0)).count() == 0
    rules = {r: v for v, r in url_templates.RULES}
    for i, u in enumerate(urls):
        rest = (u or "").partition("://")[2]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host):])[0]
        host = host.lower()
        fit = [r for r in rules for h, _, p in [r.partition("/")]
               if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
        rule = max(fit, key=len, default=None)
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == rules[rule] if rule else got[i].verdict in ("allow", "block")
    assert (got[10].verdict, got[11].verdict) == ("block", "allow")  # learned from other hosts


def test_deep_branches_get_their_own_verdict(spark):
    start = "site.net/a/b/c/d/"
    rules = (("block", start + "bad/1"), ("allow", start + "good/1"))
    urls = [f"http://{start}{kind}/{n}" for kind in ("bad", "good") for n in [*range(100, 130), 2]]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in url_templates.judge_urls(pages, rules).collect()}
    assert len(got) == len(urls)
    assert [(got[i].rule, got[i].verdict) for i in (30, 61)] == [(None, "block"), (None, "allow")]


def brute_counts(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)} if len(words) < 999 else ()
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated))


def test_rule_votes(documents, empty):
    rows = rule_votes.judge_quality(documents).collect()
    assert rule_votes.judge_quality(empty).count() == 0
    for r in rows:
        counts = brute_counts(TEXTS[r.doc_id // 7])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts, r.doc_id
        assert r.base_failed == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
    kept = {r.doc_id // 7 for r in rows if r.kept}
    assert 10 in kept and 9 not in kept


def test_votes_find_the_reliable_rules():
    import random
    draw, counts = random.Random(5), {}
    for _ in range(20_000):
        good = draw.random() < 0.7
        votes = tuple((1 if good else -1) * (1 if draw.random() < a else -1) for a in (0.95, 0.8, 0.65, 0.9))
        counts[votes] = counts.get(votes, 0) + 1
    prior, rates = rule_votes.fit_votes(sorted(counts.items()))
    assert prior == pytest.approx(0.7, abs=0.03)
    for kind in (0, 1):  # of passing good documents, of catching bad ones
        assert [r[kind] for r in rates] == pytest.approx([0.95, 0.8, 0.65, 0.9], abs=0.03)


def test_votes_reject_what_most_rules_pass(spark):
    # Made-up texts: 90 of plain words, and two kinds of bad ones that break few rules each.
    plain = [" ".join(f"{a}{b}" for a in ("some", "plain", "word", "then") for b in "abcdefghijkl"[i % 5:]) for i in range(90)]
    symbols = [" ".join(w + "&&&" for w in t.split()) for t in plain[:8]]
    shouts = [" ".join(w.upper() + "!!" for w in t.split()) for t in plain[:5]]
    menus = [t.replace(" ", " | ") for t in plain[:4]]
    rows = spark.createDataFrame(list(enumerate(plain + symbols + shouts + menus)), "doc_id long, text string")
    kept = {r.doc_id for r in rule_votes.judge_quality(rows).filter("kept").collect()}
    assert kept == set(range(90))
    whole = spark.createDataFrame([("\u4eca\u5929\uff0c\u5929\u6c14\u5f88\u597d\u3002" * 50_000,)], "text string")
    assert whole.select(F.regexp_count("text", F.lit(rule_votes.PLAIN_WORD))).first()[0] == 1


def test_fingerprints(documents, empty):
    rows = {r.doc_id // 7: r for r in merkle.compare_with_edits(documents).collect()}
    assert merkle.compare_with_edits(empty).count() == 0 and len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        text, after = text or "", TEXTS[i - 1] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert rows[i].n_chars == len(text)
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (rows[i].fingerprint == rows[i].edited_fingerprint) == (text == edited)
        assert 0 <= rows[i].near_edited <= 1 and 0 <= rows[i].near_next <= 1
    for i, a in enumerate(TEXTS):
        for j, b in enumerate(TEXTS):
            assert (rows[i].fingerprint == rows[j].fingerprint) == ((a or "") == (b or ""))


def test_edits_are_located(spark):
    lines = [f"paragraph {i} says {i * i}\n" for i in range(80)]
    changed = lines[:60] + ["something new\n"] + lines[61:]
    row = spark.createDataFrame([("".join(lines), "".join(changed))], "a string, b string").select(
        merkle.fingerprint(F.col("a")).alias("a"), merkle.fingerprint(F.col("b")).alias("b"))
    near, where, all_ = row.select(merkle.likeness(F.col("a"), F.col("b")), merkle.edited_sections(F.col("a"), F.col("b")),
                                   F.size(F.split("a", ";"))).first()
    assert 0.95 < near < 1 and len(where) in (1, 2) and where[0] > all_ / 2


def test_neighbours_across_cells(spark, monkeypatch):
    monkeypatch.setattr(merkle, "CELL_ROWS", 10)
    ids = sorted({i * i * i - 5000 for i in range(400)} | {2**62, -2**62})
    rows = spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, text string")
    got = {r.doc_id: r.next.text for r in merkle.with_next(rows, ["text"]).collect()}
    assert got == {i: str(ids[k - 1]) for k, i in enumerate(ids)}
