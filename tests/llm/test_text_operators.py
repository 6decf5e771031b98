"""Text operators against brute force, exact round trips and held-out accuracy, on rows made up here."""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from scrubdeck.llm import (bpe, html_blocks, language_id, main_text, mixing, personal_data, quality_classifier,
                           quality_rules, similarity_join, spot_signatures, url_filter)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_words string"  # the last clashes with a result
ENGLISH = "the house of a man and his dog was on the hill where they lived for many years with their friends".split()
GERMAN = "das haus von dem mann und seinem hund stand auf einem berg wo sie viele jahre mit ihren freunden lebten".split()


def sentence(rng, words, n):
    return " ".join(rng.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls in every column, an empty and a very long text, ties and repeated rows."""
    rng = random.Random(1)
    long = sentence(rng, ENGLISH, 30_000)
    rows = [(None, "a b c", None, None, None), (1, None, "en", "s", "x"), (2, "", "en", None, None), (3, long, "en", "s", None),
            (4, long + " end", None, "s", None), (5, "one two", "en", "s", None), (5, "one two", "en", "s", None), (6, " \n\t ", "de", "t", None),
            (7, "!!! ###", "de", "t", None), (8, "the cat sat on the mat today", "en", "t", None)]
    return spark.createDataFrame(rows, SCHEMA)


OPERATORS = {
    "rules": quality_rules.apply_rules,
    "near duplicates": similarity_join.near_duplicates,
    "fingerprints": spot_signatures.compare_edits,
    "personal data": lambda d: personal_data.find(d, personal_data.fit_on(d)),
    "quality": lambda d: quality_classifier.score(d, quality_classifier.fit_on(d, d)),
    "languages": lambda d: language_id.identify(d, language_id.fit(d)),
    "mix": lambda d: mixing.copies(d, mixing.plan_mix(d, mixing.source_targets)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_and_empty_tables_keep_every_row(odd, name):
    assert OPERATORS[name](odd).count() == odd.count()
    assert OPERATORS[name](odd.limit(0)).count() == 0


def links_by_brute_force(texts):
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i:i + 5]) for i in range(max(len(w) - 4, min(len(w), 1)))})
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    label[i] = min(label[i], label[j])
    return [(len(s), c) for s, c in zip(sets, label)]


def test_near_duplicates_equal_brute_force(spark):
    rng, texts = random.Random(2), [None, "", "One two", "one TWO", "three"]
    for size in (20, 60, 60):
        base = [f"w{rng.randrange(10**6)}" for _ in range(size)]
        for edits in (0, 0, 0, 1, 1, 2, 2, 3, 3, 4, 5, 6):
            words = list(base)
            for _ in range(edits):
                words[rng.randrange(size)] = f"x{rng.randrange(10**6)}"
            texts.append("  ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity_join.near_duplicates(docs).collect()}
    assert [found[i] for i in range(len(texts))] == links_by_brute_force(texts)


def test_one_of_each_keeps_null_keys_and_one_row_a_key(odd):
    kept = [r.doc_id for r in similarity_join.one_of_each(odd).collect()]
    assert sorted(kept, key=lambda k: k or 0) == [None, 1, 2, 3, 5, 6, 7, 8]  # 4 is nearly 3; 5 is there twice


def test_repeated_words_equal_a_plain_count():
    rng = random.Random(3)
    for n in (5, 9, 30, 200):
        words = [rng.choice("abc") for _ in range(n)] + ["z"] * (n % 7)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
        text = " ".join(words) + "\n\n|#|\n|#|"
        assert quality_rules.measure(" ".join(words))[4] == len(inside)
        assert quality_rules.measure(text)[2:4] == (6, 1)


def test_a_source_full_of_junk_sets_no_threshold(spark):
    rng, rows = random.Random(16), []
    for i in range(900):  # the junk is made up: most documents of source "c" are stuffed with signs
        junk = i % 3 == 2 and i % 10 < 6
        rows.append((i, " ".join(w + "#$%" * junk for w in sentence(rng, ENGLISH, 60).split()), "en", "abc"[i % 3], junk))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, junk boolean")
    kept = {r.doc_id for r in quality_rules.apply_rules(docs).where("kept").collect()}
    assert kept == {r[0] for r in rows if not r[4]}


def test_base_patterns_equal_plain_searches():
    email, ip = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", r"[0-9]+(?:\.[0-9]+){3}"
    rng = random.Random(4)
    for _ in range(2000):
        text = "".join(rng.choice("ab1@.+- ()25") for _ in range(60))
        found = personal_data.base_spans(text)
        assert [s[1:] for s in found if s[0] == "email"] == [m.span() for m in re.finditer(email, text)]
        assert [s[1:] for s in found if s[0] == "ip"] == [
            m.span() for m in re.finditer(ip, text) if all(int(p) <= 255 for p in m[0].split("."))]


def test_trees_find_other_spellings_and_leave_dates():
    rng = random.Random(5)  # the addresses and numbers are made up
    texts = [f"{sentence(rng, ENGLISH, 9)} {x} {sentence(rng, ENGLISH, 9)}" for i in range(150) for x in (
        f"jo.{i}@mail{i % 9}.example.com", f"+1 ({i + 100}) 555-{i + 1000}", f"10.{i}.7.{i % 99}", "4111 1111 1111 1111", f"version {i}.2.{i % 7}")]
    model = personal_data.fit(texts)
    (base, added), (_, none) = model.spans(["please call (202) 555-0199 now", "it was on 2024-01-15 that we left"])
    assert not base and added == [("phone", 12, 26)] and not none


def test_addresses_are_proposed_wherever_the_pattern_matches():
    for address in ("jane(at)example.com", "jane [at] example.com", "jo at site.org"):  # made up
        assert ("email", 6, 6 + len(address)) in personal_data.candidates(f"write {address} today")
    rng = random.Random(14)
    parts = ["a", "b.", "%", "@", " ", "(", "]", " at ", "(At)", "[ at ]", " dot ", "(dot)", ".", "x" * 40, "\n", "é-"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=14))
        assert [s[1:] for s in personal_data.candidates(text)] == [m.span() for m in personal_data._ADDRESS.finditer(text)]


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="needs the folder of tokenizer files")
def test_encoding_equals_the_library():
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng, library = random.Random(6), Tokenizer.from_file(path)
    texts = ["", "It's 12 o'clock: ΣΑΣ ﬁ é é 日本 😀 \x1c\x85 \x00", "a<|endoftext|>b", "a" * 3000]
    texts += ["".join(rng.choice("aaeinrstth' .É1") for _ in range(80)) for _ in range(500)]
    coded = bpe.encoder(path).encode([None, *texts])
    assert coded[0] == b""
    for text, ids in zip(texts, coded[1:]):
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want
        assert bpe.encoder(path).decode(ids) == library.decode(want, skip_special_tokens=False)


def test_mix_meets_targets_and_reruns_agree(spark):
    rng = random.Random(7)
    rows = [(i, sentence(rng, ENGLISH, rng.randint(1, 60)), rng.choice(["a", "a", "a", "b", None])) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    taken = mixing.mix(docs)
    sums = {r.source: r.n for r in taken.groupBy("source").agg(F.sum(F.size(F.split("text", " "))).alias("n")).collect()}
    for r in mixing.plan_mix(docs, mixing.source_targets).collect():
        assert abs(sums[r[mixing.OF + "source"]] - r.target) <= 60 and r.target <= 2 * r.total + 1
    assert taken.exceptAll(mixing.mix(docs)).count() == 0


def test_excess_of_a_capped_source_is_shared():
    assert mixing.capped_targets({"a": 10, "b": 100}, {"a": 1, "b": 1}, 165) == {"a": 20.0, "b": 145.0}


def test_languages_on_held_out_texts(spark):
    rng = random.Random(8)
    rows = [(i, sentence(rng, w, 12), k) for i in range(200) for w, k in ((ENGLISH, "en"), (GERMAN, "de"))]
    models = language_id.fit(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    got = models.predict(["his friends lived on the hill", "seine freunde lebten auf dem berg", "123 !?", None])
    assert [g[0] for g in got] == ["en", "de", "und", "und"]
    # over a context seen in training, the probabilities of all letters add up to one
    ends = np.array([ord(c) for c in "abcdefghijklmnopqrstuvwxyz "], np.uint64)
    start = sum(ord(c) << 16 * (3 - k) for k, c in enumerate("the"))
    assert np.exp(models._log(4, ends + np.uint64(start))).sum(0)[models.languages.index("en")] == pytest.approx(1, abs=0.02)


def test_every_run_of_a_language_counts(spark):
    drawn = np.random.default_rng(15).integers(0x4E00, 0x9FA5, 1_300_000).astype("<u2").tobytes().decode("utf-16-le")
    texts = [drawn[i:i + 10_000] for i in range(0, len(drawn), 10_000)]
    models = language_id.fit(spark.createDataFrame([(t, "zh") for t in texts], "text string, lang string"))
    assert models.entropies(texts).max() < 1.5


def test_rejection_limits_come_from_whole_texts(spark):
    rng = random.Random(17)
    rows = [(sentence(rng, ENGLISH, 12), "en") for _ in range(900)] + [
        ("1 " * 1500 + sentence(rng, GERMAN, 12), "de") for _ in range(150)]
    models = language_id.fit(spark.createDataFrame(rows, "text string, lang string"))
    assert np.isfinite(models.limits).all()
    good = models.predict([sentence(rng, GERMAN, 12) for _ in range(50)])
    assert sum(g[0] == "de" and not g[2] for g in good) >= 45
    assert all(g[2] for g in models.predict(["zqxj vkqz xxqj qzzk", "qqq zzz xxx jjj"]))  # made up, of no language


def test_quality_from_positives_and_unlabelled():
    rng = random.Random(9)
    good = [sentence(rng, ENGLISH, 80) for _ in range(500)]
    bad = [" ".join(w + "***" for w in sentence(rng, ENGLISH, 60).split()) for _ in range(150)]
    seen = lambda texts: np.array([quality_classifier.features(t) for t in texts])
    model = quality_classifier.fit(seen(good[:200]), seen(good[200:400] + bad[:50]))
    assert 0.7 <= model.prior <= 0.9
    assert (model.score(good[400:]) >= 0.3).mean() > 0.97 and (model.score(bad[50:]) < 0.3).mean() > 0.97


def test_url_rules_and_exact_membership(spark):
    urls = ["http://A.example.org/en/17?x=/es/", "https://example.org/es/1#a", "x://b.com/de/1", "no address", None, "http://cheap-pills.net", "http://fr.com/fr"]
    got = {r.page_id: r for r in url_filter.judge(spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")).collect()}
    assert [got[i].rule for i in range(7)] == ["example.org/en/1", "example.org/es/", "com/de/", None, None, None, None]
    assert [got[i].verdict for i in range(7)] == ["block", "block", "block", "allow", "allow", "block", "allow"]
    assert (got[0].host, got[0].path, got[3].host) == ("a.example.org", "/en/17", "")
    keys = spark.range(3000).select(F.concat(F.lit("k"), "id").alias("key"))
    levels = url_filter.build_cascade(keys, F.crc32(F.col("key").cast("binary")) % 5 == 0)
    wrong = keys.where(url_filter.contains(levels, F.col("key")) != (F.crc32(F.col("key").cast("binary")) % 5 == 0))
    assert len(levels) > 1 and wrong.count() == 0


def test_near_fingerprints_equal_brute_force(spark):
    rng, rows = random.Random(10), []
    for g in range(12):
        base = [rng.choice(ENGLISH) if rng.random() < 0.3 else f"w{rng.randrange(999)}" for _ in range(80)]
        for k in range(4):
            words = list(base)
            words[-1 - 7 * k:] = [f"e{rng.randrange(999)}" for _ in range(1 + 7 * k)]
            rows.append((g * 4 + k, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    sets = {r.doc_id: set(r.s) for r in docs.select("doc_id", spot_signatures.spots(F.col("text")).alias("s")).collect()}
    sets = {min(d for d in sets if sets[d] == s): s for s in sets.values()}  # equal fingerprints count once
    want = {(a, b) for a in sets for b in sets if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    assert {(r.a, r.b) for r in spot_signatures.near_pairs(docs).collect()} == want


def test_icons_hide_no_text_behind_them():
    page = ("<p>a</p><svg class='i' viewBox=\"0 > 1\"/><p>b</p><svg-icon name=x></svg-icon><p>c</p><object-list></object-list>"
            "<p>d</p><svg><path d=''/>hidden</svg><p>e</p><svg />f<script src=x/>hidden</script><style>hidden</style >g")
    assert "".join(b.text for b in html_blocks.blocks(page)) == "abcdefg"


def test_fingerprints_cover_texts_without_common_words(spark):
    opening = " ".join(f"w{i}" for i in range(20))
    rows = [(k, opening + "".join(f" {k}x{i}" for i in range(60))) for k in "ab"]
    docs = spark.createDataFrame(rows, "doc_id string, text string").select(spot_signatures.spots(F.col("text")).alias("s"))
    a, b = (set(r.s) for r in docs.collect())
    assert len(a & b) < 0.6 * len(a | b)


def test_pages_with_long_heads_supply_text(spark, monkeypatch):
    story = "It is a long story that fills more than forty characters."
    page = f"<head><script>{'x = 1; ' * 5000}</script></head><body><p>{story}</p></body>"
    monkeypatch.setattr(main_text, "fit", lambda passages: passages)
    assert main_text.fit_on(spark.createDataFrame([(page,), (page,), (None,)], "html string")) == [story]


def test_article_text_of_unseen_layouts(spark):
    rng = random.Random(11)
    passages = [sentence(rng, ENGLISH + GERMAN, 60) for _ in range(60)]
    model = main_text.fit(passages, 500)
    rows, labels = main_text.training_pages(passages, 150, seed=12)
    right = np.concatenate([(p > 0) == y for p, y in zip(model.predict(rows), labels)])
    assert right.mean() > 0.93
    page = "<nav><a href=x>Menu</a></nav><article><h1>A &amp; B</h1><p>one <b>t</b>wo<br>three\n four<p>five</article><script>x</script>"
    assert [b.text for b in html_blocks.blocks(page)] == ["Menu", "A & B", "one two three four", "five"]
    pages = spark.createDataFrame([(1, None, None), (2, "u", "<p>")], "page_id bigint, url string, html string")
    assert [r.text for r in main_text.extract(pages, model).collect()] == ["", ""]


def test_only_whole_names_and_listed_hosts_are_blocked(spark):
    hosts = {"alphabets.org2": 0, "replicate.com": 0, "spamhaus.net": 0, "loansome-dove.net": 0, "cheap-pills.net": 1, "poker.x.io": 1,
             "listed.io": 1, "un.listed.io": 0}
    pages = spark.createDataFrame([(i, f"http://{h}/a") for i, h in enumerate(hosts)], "page_id bigint, url string")
    listed = spark.createDataFrame([("listed.io",), ("elsewhere.io",), ("listed.io",), (None,)], "host string")
    got = {r.host: r.verdict for r in url_filter.judge(pages, {"none.example/": "block"}, blocked=listed).collect()}
    assert got == {h: "block" if bad else "allow" for h, bad in hosts.items()}


def test_marks_stay_with_their_letters():
    assert len(language_id._codes("हिन्दी भाषा")) == len(" हिन्दी भाषा")
    assert len(language_id._codes("\u0301 1\u0301")) == 1


def test_taken_stretches_equal_plain_comparison():
    rng = random.Random(9)
    spans = [("ip", s, s + rng.randint(1, 12)) for s in (rng.randrange(3000) for _ in range(60))]
    taken, plain = personal_data._Stretches(spans), [s[1:] for s in spans]
    for start in (rng.randrange(3000) for _ in range(2000)):
        end = start + rng.randint(1, 9)
        free = all(end <= s or start >= e for s, e in plain)
        assert taken.take(start, end) == free
        plain += [(start, end)] * free
