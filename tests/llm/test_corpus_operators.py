"""Corpus operators against brute-force versions, the tokenizers library and
held-out rows.  All texts, pages and vectors are made up for the tests."""

import collections
import json
import os
import random
import time
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import cut_repeats, drop_near_duplicates, drop_toxic
from cumulus.llm import bpe
from cumulus.llm.bpe import Tokenizer, WordPieceMerges, _slices
from cumulus.llm.components import connected_components
from cumulus.llm.embeddings import link_vectors
from cumulus.llm.html_text import extract_text, main_text
from cumulus.llm.language import fit_language_model, identify_language
from cumulus.llm.mixing import mix_sources, mixed_documents, split_quotas
from cumulus.llm.repeats import remove_repeats
from cumulus.llm.simhash import VantageTree, fingerprint, near_duplicates
from cumulus.llm.toxicity import _follow_regularised_leader, fit_toxicity_model
from cumulus.llm.url_rules import judge_urls

DOCS = "doc_id long, text string, source string, score string, fingerprint string, mix string, size int"


def words(rng, count, letters="abcdeé"):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(1, 7))) for _ in range(count))


def odd_documents(spark, texts):
    """Rows with the given texts, and columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, None if i % 5 == 0 else f"s{i % 3}", "x", "y", "z", 1) for i, t in enumerate(texts)], DOCS)


def test_components_follow_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, n) for n in range(200, 400)] + [(3, 3), (5, 7), (7, 5)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert got == {n: 100 for n in range(100, 141)} | {n: 5 for n in (5, 7, *range(200, 400))}
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def test_fingerprint_groups_equal_all_pairs(spark):
    rng = random.Random(4)
    bases = [rng.getrandbits(64) for _ in range(40)]
    points = {b ^ sum(1 << rng.randrange(64) for _ in range(rng.randint(0, 5))) for b in bases for _ in range(30)}
    rows = [(i, int(np.uint64(p & (2**64 - 1)).astype(np.int64))) for i, p in enumerate(sorted(points))]
    rows += [(5000, rows[3][1]), (5001, rows[3][1])]
    root = {i: i for i, _ in rows}

    def find(i):
        return i if root[i] == i else find(root[i])
    for i, a in rows:
        for j, b in rows:
            if i < j and bin((a ^ b) & (2**64 - 1)).count("1") <= 3:
                root[max(find(i), find(j))] = min(find(i), find(j))
    df = spark.createDataFrame(rows, "doc_id long, f long")
    for size in (100, 8):  # with small shards, dense ones are cut into blocks
        groups = {r.fingerprint: r.component_id for r in near_duplicates(df, "doc_id", "f", shard_size=size).collect()}
        assert {i: groups[f] for i, f in rows} == {i: find(i) for i, _ in rows}


def test_repeated_rows_and_null_ids_pass_duplicates_and_repeats_once(spark):
    rng = random.Random(8)
    texts = [words(rng, 200) for _ in range(6)]
    rows = [(1, texts[0])] * 3 + [(None, texts[1])] * 2 + [(None, texts[2]), (4, texts[3]), (3, texts[3]), (None, texts[3]), (5, texts[4]), (5, texts[5])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    expected = collections.Counter([(1, texts[0]), (None, texts[1]), (None, texts[2]), (3, texts[3]), (5, texts[4]), (5, texts[5])])
    kept = drop_near_duplicates(spark, docs, "")
    assert collections.Counter(map(tuple, kept.collect())) == expected
    assert collections.Counter(map(tuple, cut_repeats(spark, kept, "").collect())) == expected


def test_vantage_shards_hold_every_close_pair():
    rng = np.random.default_rng(1)
    points = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    close = points ^ np.uint64(0b10101)
    tree = VantageTree(points, len(points), 200, 3)
    shards = collections.defaultdict(set)
    for side in (points, close):
        for shard, at in tree.route(side):
            for i in at.tolist():
                shards[(side is points, i)].add(shard)
    assert tree.shards > 5 and all(shards[(True, i)] & shards[(False, i)] for i in range(len(points)))


def test_fingerprints_of_odd_texts(spark):
    got = [r.f for r in odd_documents(spark, [None, "", " \n", "One two", "one TWO", "é" * 5, "a b c d " * 5000])
           .select("doc_id", fingerprint(F.col("text")).alias("f")).orderBy("doc_id").collect()]
    lone = odd_documents(spark, []).sparkSession.sql("SELECT xxhash64('one two') h").first().h
    assert got[:5] == [0, 0, 0, lone, lone] and len(got) == 7


def test_a_passage_of_55_words_in_two_documents_goes(spark):
    rng = random.Random(12)
    passage = " ".join("".join(rng.choice("abcdefghi") for _ in range(rng.randint(2, 8))) for _ in range(55))
    docs = odd_documents(spark, [f"{words(rng, 80)}{i} {passage} {i}{words(rng, 30)}" for i in range(2)] + [words(rng, 300)])
    got = {r.doc_id: r.text for r in cut_repeats(spark, docs, "").collect()}
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert got == {0: kept[0].replace(f" {passage} ", ""), 1: kept[1].replace(f" {passage} ", ""), 2: kept[2]}


def test_vantage_copies_grow_slowly():
    rng = np.random.default_rng(2)
    copies = []
    for n in (20_000, 100_000):
        points = rng.integers(0, 2**63, n, dtype=np.uint64)
        tree = VantageTree(points[:8_000], n, 2_000, 3)
        copies.append(sum(len(at) for _, at in tree.route(points)) / n)
    assert copies[1] < 1.6 * copies[0] < 8


def test_repeats_equal_a_scan_of_all_strings(spark):
    rng = random.Random(3)
    passages = [words(rng, 80), words(rng, 150), "a" * 900, "ab" * 400]
    texts = [None, "", "x" * 399, "x" * 401]
    for _ in range(60):
        text = words(rng, rng.randint(0, 200))
        for _ in range(rng.randint(0, 3)):
            start = rng.randint(0, 60)
            text += rng.choice(passages)[start:start + rng.randint(300, 900)] + words(rng, rng.randint(0, 40))
        texts.append(text)
    texts += texts[10:14]
    data = [(t or "").encode() for t in texts]
    seen = collections.Counter(d[i:i + 400] for d in data for i in range(len(d) - 399))
    got = {r.doc_id: r for r in remove_repeats(odd_documents(spark, texts)).collect()}
    for n, d in enumerate(data):
        gone = bytearray(len(d))
        for i in range(len(d) - 399):
            if seen[d[i:i + 400]] > 1:
                gone[i:i + 400] = b"\1" * 400
        assert bytes(got[n].text) == bytes(b for b, g in zip(d, gone) if not g)
        assert sum(s.end - s.start for s in got[n].removed_spans) == sum(gone)
    assert remove_repeats(odd_documents(spark, [])).count() == 0


def test_encoding_equals_the_tokenizers_library(spark):
    from tokenizers import Tokenizer as Library

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng, library = random.Random(1), Library.from_file(path)
    pieces = ["<|endoftext|>", "<|EndOfText|>", "'s", "'LL", " ", "\n", "\x1c", "\x85", "\xa0", "ΟΔΟΣ", "İ", "ß", "é", "中文", "한국어", "😀",
              "½", "٣", "a", "the", "Hello", "world", "!!", "_", "</w>", "​", "　", "12345"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 25))) for _ in range(1500)]
    texts += ["".join(rng.choice("etaoinshr") for _ in range(rng.randint(1, 40))) for _ in range(1500)] + ["tion " * 30000]
    tokenizer = Tokenizer(path)
    df = odd_documents(spark, [*texts, None]).select("doc_id", tokenizer.encode(F.col("text")).alias("ids"))
    got = {r.doc_id: r for r in df.select("doc_id", "ids", tokenizer.decode(F.col("ids")).alias("text")).collect()}
    both = {r.doc_id: r.both for r in odd_documents(spark, [*texts, None]).select("doc_id", tokenizer.round_trip(F.col("text")).alias("both")).collect()}
    for n, expected in enumerate(library.encode_batch([*texts, ""], add_special_tokens=False)):
        assert got[n].ids == expected.ids and got[n].text == library.decode(expected.ids, skip_special_tokens=False)
        assert np.frombuffer(both[n].ids, "<u4").tolist() == expected.ids and both[n].text == got[n].text


def test_encoding_many_words_at_once_takes_little_memory():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        merges = WordPieceMerges(json.load(f))
    texts = pd.Series([" ".join(f"w{(t * 997 + n * 31) % 60000}" for n in range(15000)) for t in range(24)])
    tracemalloc.start()
    try:
        for part in _slices(texts):
            merges.encode(part)
        assert tracemalloc.get_traced_memory()[1] < 25e6
    finally:
        tracemalloc.stop()


def test_frequent_words_stay_encoded_among_many_rare_ones(monkeypatch):
    monkeypatch.setattr(bpe, "CHUNKS_CACHED", 200)
    monkeypatch.setattr(bpe, "WORDS_CACHED", 200, raising=False)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        merges = WordPieceMerges(json.load(f))
    cut, cut_word = collections.Counter(), merges._longest_match
    monkeypatch.setattr(merges, "_longest_match", lambda word: cut.update([word]) or cut_word(word))
    letters = str.maketrans("0123456789", "abcdefghij")
    for n in range(30):
        merges.encode(["frequent words " + " ".join(f"x{n * 100 + i:05}".translate(letters) for i in range(100))])
    assert cut["frequent"] == cut["words"] == 1 and len(merges.encoded) + len(merges.encoded.older) < 700


def test_training_holds_the_features_once():
    rng = np.random.default_rng(0)
    rows = [rng.permutation(1 << 16)[:3000].astype(np.int32) for _ in range(1000)]
    tracemalloc.start()
    try:
        weights = _follow_regularised_leader([n % 2 for n in range(1000)], rows, 1 << 16, 3, 1.0, 1.0, 6.0, 0.1, 1)
        held = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(weights) == (1 << 16) + 1 and held < 18e6


def test_stages_hand_few_texts_at_once_to_python(spark):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"), F.lit("some text").alias("text"))
    before = spark.conf.get(setting)

    @F.pandas_udf("long")
    def sizes(texts: pd.Series) -> pd.Series:
        return pd.Series([len(texts)] * len(texts))

    try:
        spark.conf.set(setting, 10_000)
        corpus_pipeline.encode_tokens(spark, docs, "")
        assert docs.coalesce(1).select(F.max(sizes("text"))).first()[0] == corpus_pipeline.TEXTS_PER_BATCH
        spark.conf.set(setting, 10)
        corpus_pipeline.encode_tokens(spark, docs, "")
        assert spark.conf.get(setting) == "10"
    finally:
        spark.conf.set(setting, before)


def test_vector_links_equal_all_cosines(spark):
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((30, 32))
    rows = [(i, (centres[rng.integers(30)] + rng.standard_normal(32) * rng.choice([0.1, 0.2])).tolist(), int(rng.integers(2))) for i in range(400)]
    rows += [(400 + i, rows[5][1], rows[5][2]) for i in range(20)]
    odd = [(900, None, 1), (901, [0.0] * 32, 1), (902, [float("nan")] * 32, 1), (903, [1.0] * 32, None), (904, [], 1), (905, [None] * 32, 1)]
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows])
    links = ((unit @ unit.T >= 0.93) & (labels[:, None] == labels)).sum(axis=1) - 1
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    for block in (4096, 16):
        got = {r.id: r for r in link_vectors(df, block=block).collect()}
        found = np.array([got[r[0]].n_links for r in rows])
        assert (found <= links).all() and found.sum() >= 0.98 * links.sum() and len(got) == len(rows) + len(odd)
        assert all((got[i].n_links, got[i].component_id) == (0, i) for i, _, _ in odd)


def test_main_text_leaves_page_furniture_out(spark):
    page = """<html><head><title>T</title><script>var t="</p>";</script></head><body><nav><a href="/">Home</a></nav><!-- ad -->
        <div class="ad">Buy &amp; save</div><article><h1>Big  news</h1><p><b>First &eacute;<br>line <i>here</i><p>Second&nbsp;one.</p>
        <form><input><button>Go</button></form><div id="comments"><p>Nice!</p></div></article><aside>More</aside><footer>&copy; us</footer></bod"""
    assert main_text(page) == "Big news\n\nFirst é line here\n\nSecond one."
    plain = "<div class='menu'><a href='a'>One</a></div><div><h2>Head</h2><div><p>" + "Long text. " * 20 + "</p><p>" + "More text. " * 9 + "</p></div></div>"
    assert main_text(plain).startswith("Head\n\nLong text.") and "One" not in main_text(plain)
    got = spark.createDataFrame([(None,), ("",), ("<p>",), ("no tags",)], "h string").select(extract_text(F.col("h")).alias("t")).collect()
    assert [r.t for r in got] == ["", "", "", "no tags"]


def test_main_text_keeps_every_section_of_a_split_article():
    def section(name, count, size=400):
        return [f"{name}{i} " + "word " * (size // 5 - 1) + "end" for i in range(count)]
    parts = [section("a", 4), section("b", 6), section("c", 1, 150), ["Thanks for reading."]]
    blocks = "".join("<section>" + "".join(f"<p>{p}</p>" for p in part) + "</section>" for part in parts)
    links = "<div><ul>" + "".join(f"<li><a href='{i}'>Another story, number {i}.</a></li>" for i in range(9)) + "</ul></div>"
    text = "\n\n".join(p for part in parts for p in part)
    assert main_text(f"<body>{links}{blocks}{links}</body>") == text
    assert main_text(f"<body>{links}<h1>Title</h1>{blocks}{links}</body>") == "Title\n\n" + text
    assert main_text(f"<body>{links}<div><div>{blocks}</div>{links}</div></body>") == text


@pytest.mark.parametrize("wrapper", ["div class='layout has-sidebar'", "div class='no-sidebar'", "div id='menu-open'", "div class='social-science'",
                                     "div class='social'", "form id='page'", "aside"])
def test_main_text_stays_whole_inside_any_wrapper(wrapper):
    text = "\n\n".join(f"Paragraph {i} " + "has words " * 20 + "to read." for i in range(5))
    inner = "".join(f"<p>{p}</p>" for p in text.split("\n\n"))
    around = "<div class='sidebar'>Of no use here.</div><div class='related-posts'><a href='1'>Another story.</a></div>"
    end = wrapper.split()[0]
    assert main_text(f"<body><{wrapper}><article>{inner}{around}</article>{around}</{end}></body>") == text
    if wrapper != "aside":
        assert main_text(f"<body>{around}<{wrapper}>{inner}</{end}></body>") == text
    part = f"<div class='ad-free'><p>{text[:150]}</p></div>"
    assert main_text(f"<body><article>{inner}{part}</article></body>") == text + "\n\n" + text[:150].strip()


@pytest.mark.parametrize("name", ["header", "site-footer", "cookie-banner", "alert alert-info", "newsletter-signup", "comment-list", "comments-area"])
def test_main_text_leaves_out_parts_with_compound_names(name):
    text = [f"Paragraph {i} " + "has words " * 20 + "to read." for i in range(3)]
    prose = "".join(f"<p>{p}</p>" for p in text)
    part = f"<div class='{name}'><p>Not part of the article.</p></div>"
    assert main_text(f"<body>{part}<article>{prose}</article>{part}</body>") == "\n\n".join(text)
    assert main_text(f"<body>{part}<div>{prose}</div>{part}</body>") == "\n\n".join(text)


def test_main_text_leaves_out_comments_however_long():
    comments = "<article class='comment'><p>" + "I have a lot to say. " * 90 + "</p></article>"
    for around in ("{}", "<div class='comments-area'>{}</div>", "<ol class='comment-list'><li>{}</li></ol>"):
        assert main_text("<body><article><p>Short news.</p></article>" + around.format(comments * 3) + "</body>") == "Short news."


def test_main_text_keeps_short_blocks():
    prose = "<div><p>" + "Mix well and wait. " * 20 + "</p></div>"
    short = "<ul><li>200 g flour</li><li>2 eggs</li></ul><table><tr><td>Time</td><td>1 h</td></tr></table>"
    got = main_text(f"<body><div><h2>Cake</h2></div>{prose}{short}<div>Enjoy</div><div class='post-header'>By A</div></body>")
    assert got.split("\n\n") == ["Cake", ("Mix well and wait. " * 20).strip(), "200 g flour", "2 eggs", "Time", "1 h", "Enjoy", "By A"]


def test_density_chooses_among_articles():
    teaser = "<article><h3><a href='1'>Another long story about something else entirely</a></h3><p><a href='1'>" + "Read all about it here. " * 20 + "</a></p></article>"
    story = "<article><h1>News</h1><p>" + "It happened today. " * 12 + "</p></article>"
    assert main_text(f"<body>{teaser}{story}{teaser}</body>") == "News\n\n" + ("It happened today. " * 12).strip()


def test_unclosed_tags_take_linear_time():
    start = time.process_time()
    assert main_text("<body>" + "<div>word " * 10_000).count("word") == 10_000
    assert time.process_time() - start < 1


def test_url_rules_take_the_longest_fit(spark):
    urls = ["http://A.example.org/es/1", "https://x.org/", "http://x.org", "http://example.org/en/12?q", "http://b.com/de/", "http://b.com/DE/", "http://notorg/",
            "https://cheap-pills.net/a", "https://pillsbury.net/a", "no scheme", "", None, "https://x.org/"]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("rule", F.lit(1))
    got = {r.id: (r.rule, r.verdict) for r in judge_urls(df, allow=["org/"], block=["example.org/es/", "example.org/en/1", "com/de/"]).collect()}
    none = (None, "allow")
    assert [got[i] for i in range(len(urls))] == [("example.org/es/", "block"), ("org/", "allow"), none, ("example.org/en/1", "block"), ("com/de/", "block"),
                                                 none, none, (None, "block"), none, none, none, none, ("org/", "allow")]


def test_mix_meets_targets_and_repeats_itself(spark):
    rng = random.Random(9)
    docs = odd_documents(spark, [None, "", *[words(rng, rng.randint(1, 300)) for _ in range(120)]])
    rows = mix_sources(docs).select("doc_id", "source", "mix.*").collect()
    totals = collections.defaultdict(lambda: [0, 0, 0])
    for r in rows:
        taken = sum(d.words for d in r.draws)
        assert taken <= 2 * r.size
        totals[r.source] = [totals[r.source][0] + r.size, r.target, totals[r.source][2] + taken]
    assert len(rows) == 122 and all(abs(taken - target) <= 5 for _, target, taken in totals.values())
    assert abs(sum(t[1] for t in totals.values()) - 1.5 * sum(t[0] for t in totals.values())) < 1
    assert sorted(map(str, rows)) == sorted(map(str, mix_sources(docs).select("doc_id", "source", "mix.*").collect()))
    mixed = mixed_documents(docs)
    assert mixed.columns == [c for c in docs.columns if c != "mix"]
    assert sum(len(r.text.split()) for r in mixed.collect()) == sum(t[2] for t in totals.values())
    assert mix_sources(odd_documents(spark, [])).count() == 0


def test_mix_cuts_one_document_of_a_source_at_most(spark):
    rng = random.Random(12)
    texts = [words(rng, rng.randint(50, 150)) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, f"s{i % 3}") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    for max_miss, most in ((0.0, 1), (0.01, 0)):
        rows = mix_sources(docs, blocks=4, max_miss=max_miss).select("source", "mix.*").collect()
        cut, taken = collections.Counter(), collections.Counter()
        for r in rows:
            cut[r.source] += sum(d.words < r.size for d in r.draws)
            taken[r.source] += sum(d.words for d in r.draws)
        assert max(cut.values()) == most
        assert all(abs(taken[r.source] - r.target) <= max_miss * r.target + 1 for r in rows)
    whole = collections.Counter(r.text for r in mixed_documents(docs, blocks=4, max_miss=0.01).collect())
    assert set(whole) <= set(texts)


def test_shard_quotas_are_exact(spark):
    quotas = spark.createDataFrame([("a", 700), ("b", 90), ("c", 1), ("d", 233)], "source string, blocks long")
    got = split_quotas(quotas, 4, 1).toPandas()
    assert got.groupby("source")["blocks"].sum().to_dict() == {"a": 700, "b": 90, "c": 1, "d": 233}
    assert set(got.groupby("shard")["blocks"].sum()) == {64} and (got["blocks"] >= 0).all() and got["blocks"].nunique() > 5


def test_language_of_unseen_words_comes_from_their_parts(spark):
    rng = random.Random(2)
    speech = {"aa": ["ka", "mo", "ti"], "bb": ["schu", "rei", "ngt"]}
    rows = [(lang, " ".join("".join(rng.choices(parts, k=rng.randint(1, 5))) for _ in range(30))) for lang, parts in speech.items() for _ in range(60)]
    model = fit_language_model(spark.createDataFrame([*rows, (None, "x"), ("aa", None)], "lang string, text string"))
    tests = ["katimokatimokatimo mokati", "Schureingtreingtreingtschu", "", None, "123 !?"]
    got = [r.l for r in odd_documents(spark, tests).select("doc_id", identify_language(model, F.col("text")).alias("l")).orderBy("doc_id").collect()]
    assert [r.lang for r in got] == ["aa", "bb", "und", "und", "und"] and all(0 <= r.score <= 1 for r in got)
    empty = fit_language_model(spark.createDataFrame([], "lang string, text string"))
    assert odd_documents(spark, ["a b"]).select(identify_language(empty, F.col("text")).alias("l")).first().l.lang == "und"


def test_a_language_with_one_short_text_takes_no_other_documents(spark):
    rng = random.Random(6)
    speech = {"aa": ["ka", "mo", "ti"], "bb": ["schu", "rei", "ngt"]}

    def text(lang):
        return " ".join("".join(rng.choices(speech[lang], k=rng.randint(1, 5))) for _ in range(30))
    rows = [(lang, text(lang)) for lang in speech for _ in range(60)] + [("cc", "zuzu wuwu"), ("dd", "123")]
    model = fit_language_model(spark.createDataFrame(rows, "lang string, text string"))
    tests = [text(lang) for lang in ("aa", "bb") for _ in range(20)] + ["zuzu wuwu"]
    got = [r.l.lang for r in odd_documents(spark, tests).select("doc_id", identify_language(model, F.col("text")).alias("l")).orderBy("doc_id").collect()]
    assert got == ["aa"] * 20 + ["bb"] * 20 + ["cc"]


def test_without_labels_no_document_counts_as_toxic(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(9)], "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert drop_toxic(spark, docs, str(tmp_path)).count() == 9


def test_toxicity_is_learned_from_words(spark):
    rng = random.Random(5)
    rows = [(words(rng, 60) + (" blockhead " + words(rng, 60) if i % 6 == 0 else ""), int(i % 6 == 0)) for i in range(500)]
    labelled = spark.createDataFrame([*rows, (None, 1), ("x", None)], "text string, toxic int")
    model = fit_toxicity_model(labelled)
    tests = [words(rng, 5000) + " Blockhead! " + words(rng, 900), words(rng, 5000), "", None]
    got = [r.s for r in odd_documents(spark, tests).select("doc_id", model.score(F.col("text")).alias("s")).orderBy("doc_id").collect()]
    assert got[0] >= 0.3 and max(got[1:]) < 0.3
    assert odd_documents(spark, ["a"]).select(fit_toxicity_model(labelled.limit(0)).score(F.col("text")).alias("s")).first().s == pytest.approx(0.5)


def test_a_page_without_id_keeps_its_rule(spark):
    df = spark.createDataFrame([(None, "http://b.com/de/"), (None, "http://b.com/fr/"), (1, "http://b.com/de/"), (1, "http://b.com/de/")], "page_id long, url string")
    got = sorted((r.path, r.rule, r.verdict) for r in judge_urls(df, allow=["com/fr/"], block=["com/de/"]).collect())
    assert got == [("/de/", "com/de/", "block")] * 3 + [("/fr/", "com/fr/", "allow")]
    assert judge_urls(df.where("false"), block=["com/de/"]).count() == 0


def test_hundreds_of_languages_fit(spark):
    # Made-up languages, each with words of its own.
    names = [f"l{i:03d}" for i in range(400)]
    word = {n: "".join(chr(97 + int(d)) * 2 for d in f"{i:03d}") for i, n in enumerate(names)}
    model = fit_language_model(spark.createDataFrame([(n, f"{word[n]} {word[n]}") for n in names], "lang string, text string"))
    tests = spark.createDataFrame([(n, word[n]) for n in names[::40]], "lang string, text string")
    assert all(r.lang == r.l.lang for r in tests.select("lang", identify_language(model, F.col("text")).alias("l")).collect())


def test_no_vectors_and_float_vectors(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0], 1), (2, [1.0, 0.1], 1), (3, [0.0, 1.0], 1), (4, [1.0, 0.0], 2)], "vec_id long, embedding array<float>, label int")
    assert sorted(tuple(r) for r in link_vectors(df).collect()) == [(1, 1, 1), (2, 1, 1), (3, 0, 3), (4, 0, 4)]
    assert link_vectors(df.where("false")).count() == 0
