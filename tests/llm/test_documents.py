"""Corpus operators on small made-up rows, against plain Python versions of the same rules."""

import functools
import hashlib
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from birdlens.llm import exact_dedup, language, mixing, near_dedup, packing, page_text, personal_data, token_files, tokenize, toxicity
from birdlens.llm.shingles import shingle_sets

WORDS = "river stone cloud amber violet north winter lantern meadow copper silent harbour maple orbit".split()


def prose(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(f"{WORDS[a]}{b}" for a, b in zip(rng.integers(0, len(WORDS), n), rng.integers(0, 50, n)))


# made up for the test: copies, near copies, personal data, nulls, empty and long texts
TEXTS = [prose(1, 120), prose(1, 120).upper(), prose(1, 119) + " end", prose(2, 80), None, "", "  \n", "one", "ONE",
         "Élan élan", "write to a@b.co or +1 (255) 555-8013, card 4111 1111 1111 1111, host 10.0.0.256 10.0.0.25",
         prose(3, 4000), "don't  stop\n\nnow then 你好, <|endoftext|> x.y", "a" * 5000]
ROWS = [(i, t, ["s1", "s2", None][i % 3], "clash") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "s1", None)]
SCHEMA = "doc_id long, text string, source string, `norm` string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_groups(docs, no_docs):
    rows = exact_dedup.duplicate_groups(docs, keep="largest").collect()
    assert len(rows) == len(ROWS)
    for r in rows:
        same = [i for i, t, *_ in ROWS if hashlib.sha256(lower(t).encode()).hexdigest() == r["text_sha256"]]
        assert r["doc_id"] in same and r["keep_id"] == max(same) and r["group_size"] == len(same)
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(lower(r["text"]) for r in kept.collect()) == sorted({lower(t) for t in TEXTS})
    assert exact_dedup.duplicate_groups(no_docs).count() == 0


def brute_components(width, percent):
    sets = {}
    for i, t, *_ in ROWS:
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(t))
        sets[i] = {tuple(w[j:j + width]) for j in range(max(1, len(w) - width + 1))} if w else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]):
                    label[a] = min(label[a], label[b])
    return {i: (len(sets[i]), label[i]) for i in sets}


@pytest.mark.parametrize("width, percent", [(3, 85), (5, 80)])
def test_near_groups(docs, no_docs, width, percent):
    want = brute_components(width, percent)
    got = near_dedup.near_duplicates(docs, width=width, percent=percent).collect()
    assert len(got) == len(ROWS)
    assert all((r["n_shingles"], r["component_id"]) == want[r["doc_id"]] for r in got)
    assert near_dedup.near_duplicates(no_docs).count() == 0


def test_frequent_lists_find_large_groups(spark):
    # more copies than a value may have before its list counts as frequent, and than a block holds
    base = prose(9, 100).split()
    rows = [(i, " ".join([*base[:50], f"edit{i}", *base[51:]])) for i in range(650)] + [(700, prose(10, 100))]
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=3, percent=85)
    assert {r["component_id"]: r["count"] for r in got.groupBy("component_id").count().collect()} == {0: 650, 700: 1}


def test_frequent_passage_links_documents_with_rare_values_of_their_own(spark):
    passage = prose(20, 200)
    shared = set(next(shingle_sets(pa.array([passage]), 5)).tolist())
    # half of the smallest hashes come from the document's own fifth
    own = next(t for t in (f"{passage} {prose(seed, 49)}" for seed in range(1000, 9000))
               if len(shared.intersection(next(shingle_sets(pa.array([t]), 5))[:16].tolist())) <= 8)
    rows = [(0, passage), (1, own), *((i, f"{passage} {prose(i, 110)}") for i in range(100, 500))]
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=5, percent=80)
    assert {r["doc_id"]: r["component_id"] for r in got.collect()} == {i: i for i, _ in rows} | {1: 0}


def test_unlike_texts_around_a_shared_passage_stay_apart(spark, monkeypatch):
    passage = prose(30, 60)
    rows = [(i, f"{prose(5000 + i, 60)} {passage} {prose(9000 + i, 60)}") for i in range(2000)]
    rows += [(2000, rows[5][1] + " end"), (2001, passage), (2002, passage + " end")]
    compared = []
    monkeypatch.setattr(near_dedup, "_frequent_links", lambda frequent, *a, f=near_dedup._frequent_links:
                        compared.append(frequent.count()) or f(frequent, *a))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("dropped_id", F.lit(1))
    got = near_dedup.near_duplicates(docs, width=3, percent=85)
    assert {r["doc_id"]: r["component_id"] for r in got.collect()} == {i: i for i, _ in rows} | {2000: 5, 2002: 2001}
    assert max(compared) < 100                       # the passage's own list is not gone through
    assert near_dedup.drop_near_duplicates(docs, width=3, percent=85).count() == 2001


def test_mix_meets_targets(spark, docs, no_docs):
    rows = [(i, "w " * (1 + i * 7 % 90), ["a", "b", "c", None][min(3, i % 7)]) for i in range(900)]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert got and sorted(got) == sorted(mixing.mix_sources(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect())
    by_source = {}
    for r in got:
        assert r["taken"] <= 3 * r["size"]
        by_source.setdefault((r["source_size"], r["target"]), []).append(r["taken"])
    assert all(abs(sum(taken) - target) <= 90 for (_, target), taken in by_source.items())
    assert sum(t for _, t in by_source) == pytest.approx(sum(s for s, _ in by_source))
    assert mixing.mix_sources(docs).count() == len(ROWS)
    assert mixing.mix_sources(no_docs).count() == 0


def test_mix_takes_rows_without_an_id_or_with_a_shared_one(spark):
    rows = [(None if i % 2 else 7, "w " * (1 + i % 5), "ab"[i % 3 == 0]) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    words = lambda found: sorted((r["doc_id"] or 0, r["n"]) for r in found.groupBy("doc_id").agg(F.sum("n").alias("n")).collect())
    want = words(mixing.mix_sources(docs).withColumnRenamed("taken", "n"))
    assert len(want) == 2 and words(mixing.take_mix(docs).withColumn("n", mixing.count_words(F.col("text")))) == want


def test_personal_data(docs, no_docs):
    spans = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]]
             for r in personal_data.find_personal_data(docs).collect()}
    text = TEXTS[10]
    assert [(kind, text[a:b]) for kind, a, b in spans[10]] == [
        ("email", "a@b.co"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (255) 555-8013")]
    assert not any(found for i, found in spans.items() if i != 10)
    assert personal_data.find_personal_data(no_docs).count() == 0


def test_context_and_checksums_decide(spark):
    # made-up numbers in the format of real ones
    rows = [(1, "IBAN GB82 WEST 1234 5698 7654 32."), (2, "IBAN GB83 WEST 1234 5698 7654 32."),
            (3, "ssn 123-45-6789"), (4, "part 123-45-6789")]
    got = {r["doc_id"]: [s["kind"] for s in r["spans"]]
           for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: ["iban"], 2: [], 3: ["national_id"], 4: []}


def test_account_number_ends_before_the_next_word(spark):
    # made-up account numbers with valid check digits
    numbers = ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "FR14 2004 1010 0505 0001 3M02 606"]
    rows = [(i, f"Pay {number} {after}") for i, (number, after) in enumerate(zip(numbers, ("EUR 20", "BIC", "2024")))]
    got = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: [rows[r["doc_id"]][1][s["start"]:s["end"]] for s in r["spans"] if s["kind"] == "iban"]
            for r in got} == {i: [number] for i, number in enumerate(numbers)}


@functools.cache
def whole_tokenizer(file):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file))


def ids_of(file, text, end):
    tokenizer = whole_tokenizer(file)
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, end], "<u4")


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_those_of_the_tokenizer(monkeypatch, file):
    monkeypatch.setattr(tokenize, "KEEP_WORDS", 60)          # the worker has to forget words now and then
    bits = ["word", "Word", " ", "  ", "\n", "\n\n", "\t", ".", ",", "...", "3.5", "don't", "Été", "÷", "ɐ", "你好", "<|endoftext|>",
            "<|ENDOFTEXT|>", "a.b", "!", "x,", "\u3000", "'s", "-", "🙂", "\r", "\x85"]
    rng = np.random.default_rng(4)
    texts = [None, "", *("".join(rng.choice(bits, rng.integers(0, 25))) for _ in range(3000))]
    encoder = tokenize.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], file))
    for some in (texts[:1], texts[:900], texts[900:], []):
        ids, borders = encoder.encode(pa.array(some, pa.string()), 1)
        assert [ids[a:b].tolist() for a, b in zip(borders, borders[1:])] == [ids_of(file, t, 1).tolist() for t in some]


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_punctuation_after_a_word_is_a_piece_of_its_own(file):
    encoder = tokenize.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], file))
    text = "(été!) cité: word... word?! SEVGİ SEVGİ! it's dogs' x×, end;"   # made up
    for _ in range(2):
        assert encoder.encode(pa.array([text]), 2)[0].tolist() == ids_of(file, text, 2).tolist()
    known = {p.strip().lower() for p in encoder.known}
    assert {"cité", "word", "end", "?!", "...", ":", ";"} <= known and not {"cité:", "word?!", "end;"} & known


def test_a_full_worker_keeps_the_words_used_most(monkeypatch):
    monkeypatch.setattr(tokenize, "KEEP_WORDS", 4)
    encoder = tokenize.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in ("the a b c d", "the a b c d", "the", "the", "the a b c d", "the new"):
        assert encoder.encode(pa.array([text]), 2)[0].tolist() == ids_of("byte_bpe_50k.json", text, 2).tolist()
    assert "the" in encoder.known and len(encoder.known) <= 4


def test_a_worker_keeps_only_words_that_come_again():
    encoder = tokenize.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text, kept in (("one two", set()), ("three two", {" two"}), ("four two", {" two"})):
        ids, _ = encoder.encode(pa.array([text]), 2)
        assert ids.tolist() == ids_of("byte_bpe_50k.json", text, 2).tolist()
        assert set(encoder.known) == kept and len(encoder.ends) == len(kept) + 1


def test_token_files_round_trip(spark, docs, no_docs, tmp_dir):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(docs, f"{tmp_dir}/ids", vocabulary, end_id=1)
    rows = sorted(token_files.read_token_files(spark, f"{tmp_dir}/ids").collect())
    assert rows == sorted((i, ids_of("word_bpe_49k.json", t, 1).tolist()) for i, t, *_ in ROWS)
    start = 0
    for r in sorted(token_files.token_index(spark, f"{tmp_dir}/ids").collect()):
        assert r["start"] == start
        start += r["n_tokens"]
    token_files.write_token_files(no_docs, f"{tmp_dir}/none", vocabulary, end_id=1)
    assert token_files.token_index(spark, f"{tmp_dir}/none").count() == 0


def test_packing(docs, no_docs):
    rows = packing.pack_documents(docs, length=64).collect()
    assert sum(r["length"] for r in rows) == sum(len(ids_of("byte_bpe_50k.json", t, 2)) for _, t, *_ in ROWS)
    for r in rows:
        ids = ids_of("byte_bpe_50k.json", TEXTS[r["doc_id"]], 2)[r["start"]:r["start"] + r["length"]]
        assert zlib.crc32(ids.tobytes()) == r["ids_crc32"]
    ends = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 64
    assert packing.pack_documents(no_docs).count() == 0


def test_best_two_fit_replaces_the_smallest():
    # greedy: 6 + 2 leaves a gap of 2; without the 2 there is room for 4 = 3 + 1
    sequence, offset = packing.best_two_fit(np.array([6, 3, 1, 4]), 10)
    assert sequence.max() == 1 and len({*zip(sequence.tolist(), offset.tolist())}) == 4


def test_page_text():
    page = ("<html><head><title>t</title><script>x('</p>')</script></head><body><nav><a href=/>Home</a></nav>"
            "<div class='cookie-notice'>We use cookies, and more cookies.</div><article><h1>Head</h1>"
            "<p>First&nbsp;part,\n of <b>it</b> &amp; more.<p>Second<br>part.</article>"
            "<div id=comments><p>Nice article, thanks, all, of, you!</div><footer>&copy; me</footer>")
    assert page_text.main_text(page) == "Head\nFirst part, of it & more.\nSecond part."
    assert page_text.main_text(None) == page_text.main_text("<p></p>") == ""


@pytest.mark.parametrize("page", [
    "<div class='content-sidebar-wrap'><main>{}</main><div class=sidebar><p>Other, news</div></div>",
    "<div class='has-sidebar'><article>{}</article></div><div class=share-bar>Share it</div>",
    "<div id='page-menu-left'><div>{}</div></div><div class=menu><a href=/>Home</a></div>",
    "<main><article>{}</article><div id=comments><article class=comment-body><p>Nice, all, of, it</article></div></main>",
    "<div>{}</div><div id=comments><p>Nice, all, of, it, thanks, a, lot, really, good, work, and, more</div>"])
def test_page_text_within_elements_named_like_side_elements(page):
    text = "The river rose in the night, and by morning the lower meadow was under water."
    assert page_text.main_text(page.format(f"<p>{text}</p>")) == text


@pytest.mark.parametrize("page", [
    "<form id=site><div><label>Find</label><input name=q></div>{}</form>",
    "<form id=search><label>Find</label><input name=q><p>Search this site</p></form>{}",
    "<div><form><p>Your name, please</p><input></form></div><div>{}</div>"])
def test_page_text_leaves_out_forms_but_not_an_article_within_one(page):
    article = "<article><h1>Flood</h1><p>The river rose, slowly, over two days.</p></article>"
    assert page_text.main_text(page.format(article)) == "Flood\nThe river rose, slowly, over two days."
    assert page_text.main_text("<form><label>User</label><input><button>Go</button></form>") == ""


def test_page_text_keeps_short_parts_of_a_split_article():
    long = "The river rose in the night, and by morning, as feared, the lower meadow was under water. " * 5
    page = (f"<div><div><h1>Flood</h1></div><div>Intro <i>text</i><div><p>{long}</p><p>{long}</p><p>{long}</p></div>"
            "<section>Short.</section><ul><li>One<li>Two</ul><table><tr><td>7</table><blockquote>Said</blockquote>"
            "<pre>x = 1</pre><h4>Later</h4>Closing words<div><a href=/>Home</a> <a href=/b>Blog</a></div></div>"
            "<div><p>The end.</div></div>")
    assert page_text.main_text(page).split("\n") == [
        "Flood", "Intro text", *[long.strip()] * 3, "Short.", "One", "Two", "7", "Said", "x = 1", "Later",
        "Closing words", "The end."]


def test_languages_and_toxicity_learn(spark):
    endings = {"en": "ing", "de": "ung", "fr": "eux", "es": "ado"}
    rows = [(i, " ".join(w + end for w in prose(i, 30).split()).replace("1", "x"), lang)
            for i, (lang, end) in enumerate(list(endings.items()) * 60)] + [
                (900, None, None), (901, "12 ?!", "en"), (902, "★★★★★", None), (903, "😀 😀 😀 😀", None), (904, "—" * 40, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(docs.filter("doc_id % 4 != 2 or doc_id > 200"))
    found = {r["doc_id"]: r["lang_pred"] for r in language.predict(docs, model).collect()}
    assert {found.pop(i) for i in range(900, 905)} == {"und"}
    assert np.mean([found[i] == lang for i, _, lang in rows[:-5]]) > 0.95
    # "grumblefoo" stands for an insult
    texts = [(i, prose(i, 40) + (" grumblefoo grumblebar" if i % 10 == 0 else "")) for i in range(600)] + [(900, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    known = docs.filter("doc_id % 10 = 0 and doc_id < 400").select("doc_id")
    model = toxicity.fit(docs.filter("doc_id < 400"), known, prior=0.1)
    scores = {r["doc_id"]: r["score"] for r in toxicity.predict(docs, model).collect()}
    assert np.mean([(scores[i] >= 0.5) == (i % 10 == 0) for i in range(400, 600)]) > 0.95
    assert scores[900] < 0.5


def test_documents_without_any_language_label_stay(spark):
    rows = [(1, "plain words", None), (2, "你好", None), (3, "12 ?!", None), (4, None, None), (5, "★★★★★", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(corpus_pipeline.identify_language(spark, docs, "").collect()) == rows[:2]
