"""Corpus operators against plain versions, on small invented tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from fraudlens.llm import (byte_bpe, decontamination, exact_dedup, html_text, language_id, near_dedup,
                           pseudo_likelihood, repeated_passages, token_files, warc, words)
from fraudlens.llm.pieces import SPLIT_PATTERN
from fraudlens.session import scratch_path

WORDS = re.compile("[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Invented texts: random words, copies, near copies, a shared passage, one long text and empty ones."""
    rnd = random.Random(3)
    vocabulary = ["".join(rnd.choice("abcdéß") for _ in range(rnd.randint(1, 7))) for _ in range(400)]
    text = lambda n: " ".join(rnd.choice(vocabulary) for _ in range(n))
    base, passage = text(300), text(70)
    near = base.split()
    near[150] = "changed"
    out = [text(rnd.randint(1, 200)) for _ in range(30)]
    out += [base, " " + base.replace(" ", "\n"), " ".join(near), text(40) + " " + passage + " " + text(9),
            passage + "\t" + text(30), text(20000), None, "", "  \n", "a", "a", "it's 12 o'clock 😀", base]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, shard string, length int").repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def test_equal_texts(docs, empty, texts):
    bare = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for t in texts]
    want = {}
    for i, b in enumerate(bare):
        group = [j for j, c in enumerate(bare) if c == b]
        if len(group) > 1:
            want[i] = (min(group, key=lambda j: (-len(texts[j] or ""), j)), len(group), hashlib.sha256(b.encode()).hexdigest())
    found = {r["id"]: (r["keep_id"], r["group_size"], r["text_sha256"]) for r in exact_dedup.equal_texts(docs).collect()}
    assert found == want
    assert exact_dedup.drop_copies(docs).count() == len(set(bare))
    assert exact_dedup.equal_texts(empty).count() == 0


def test_ids_that_occur_with_different_texts(spark, tmp_path):
    """Each text of a repeated id keeps its own copies; for near copies, the texts of one id are one document."""
    rnd = random.Random(4)
    a, b, c = (" ".join(str(rnd.random()) for _ in range(60)) for _ in range(3))
    rows = [(5, a), (5, b), (8, a), (9, b), (3, b), (11, c), (12, c + " more"), (None, a), (20, a), (20, c)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = {(r["doc_id"], r["text_sha256"]): (r["keep_id"], r["group_size"], r["kept"])
             for r in exact_dedup.document_copies(spark, str(tmp_path)).collect()}
    sha = lambda t: hashlib.sha256(t.replace(" ", "").encode()).hexdigest()
    assert found == {(5, sha(a)): (5, 4, True), (8, sha(a)): (5, 4, False), (20, sha(a)): (5, 4, False),
                     (None, sha(a)): (5, 4, True), (5, sha(b)): (3, 3, False), (9, sha(b)): (3, 3, False),
                     (3, sha(b)): (3, 3, True), (11, sha(c)): (11, 2, True), (20, sha(c)): (11, 2, False),
                     (12, sha(c + "more")): (12, 1, True)}
    kept = {(r["doc_id"], r["text"]) for r in exact_dedup.drop_copies(docs).collect()}
    assert kept == {(5, a), (None, a), (3, b), (11, c), (12, c + " more")}
    near = near_dedup.near_duplicates(docs)
    assert near.count() == len(rows)
    # 20 connects the texts a and c, 5 connects a and b.
    assert {(r["doc_id"], r["component_id"]) for r in near.collect()} == {
        (i, 3) for i in (3, 5, 8, 9, 11, 12, 20)} | {(None, None)}


def test_repeated_passages(docs, empty, texts):
    owner, want = {}, {}
    for i, t in enumerate(texts):
        words = WORDS.findall(t or "")
        gone = [False] * len(words)
        for a in range(len(words) - 49):
            if owner.setdefault(tuple(words[a:a + 50]), i) < i:
                gone[a:a + 50] = [True] * 50
        want[i] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    found = repeated_passages.remove_repeated_passages(docs, shard_chars=40_000).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in found} == want
    assert repeated_passages.remove_repeated_passages(empty).count() == 0


def test_different_passages_with_equal_short_codes_stay(spark):
    """Texts of 50 words that differ in the last one, chosen so that half of their window hashes is equal."""
    start = " ".join(f"w{i}" for i in range(49))
    chunks = words.word_chunks(pa.array([f"{start} x{i}" for i in range(200_000)]))
    codes = np.concatenate([words.span_hashes(c.hashes(), c.first[:-1], c.first[1:]) >> np.uint64(33) for c in chunks])
    _, at, uses = np.unique(codes, return_inverse=True, return_counts=True)
    same = np.flatnonzero(uses[at] > 1).tolist()
    assert same
    docs = spark.createDataFrame([(i, f"{start} x{i}") for i in same], "doc_id long, text string")
    assert repeated_passages.remove_repeated_passages(docs).where("n_removed > 0").count() == 0


def test_passages_that_repeat_their_own_words(spark):
    """Texts of few different words, in which a window holds its smallest phrase several times."""
    rnd = random.Random(8)
    base = [rnd.choice("ab") for _ in range(400)]
    texts = [" ".join(w) for w in (base, ["a"] * 90, base[120:260], ["b"] + ["a"] * 60, base[:49], ["a", "b"] * 40,
                                   ["b", "a"] * 26 + base[300:])]
    owner, want = {}, {}
    for i, text in enumerate(texts):
        found, gone = text.split(), set()
        for a in range(len(found) - 49):
            if owner.setdefault(tuple(found[a:a + 50]), i) < i:
                gone |= set(range(a, a + 50))
        want[i] = len(gone)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    cleaned = repeated_passages.remove_repeated_passages(docs, shard_chars=200)
    assert {r["doc_id"]: r["n_removed"] for r in cleaned.collect()} == want


def test_near_duplicates(docs, empty, texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for t in texts:
        w = WORDS.findall((t or "").translate(lower))
        sets.append({tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
    component = list(range(len(texts)))
    for i, x in enumerate(sets):
        for j in range(i):
            if 100 * len(x & sets[j]) >= 85 * len(x | sets[j]) > 0:
                old, new = max(component[i], component[j]), min(component[i], component[j])
                component = [new if c == old else c for c in component]
    found = near_dedup.near_duplicates(docs, size=3, similarity=0.85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {
        i: (len(s), component[i]) for i, s in enumerate(sets)}
    assert near_dedup.near_duplicates(empty).count() == 0


def test_near_duplicates_among_thousands_of_look_alikes(spark):
    """Versions of one text that are too different to be linked, but for one partner each (0.851 similar)."""
    rnd, base, versions = random.Random(1), [f"w{i}" for i in range(300)], []
    for pair in range(2500):
        places = rnd.sample(range(1, 299, 3), 12)
        for side in (0, 1):
            words = list(base)
            for k in places[:4]:
                words[k] = f"p{pair}k{k}"
            for k in places[4 + 4 * side:8 + 4 * side]:
                words[k] = f"p{pair}s{side}k{k}"
            versions.append((2 * pair + side, " ".join(words)))
    docs = spark.createDataFrame(versions, "doc_id long, text string").repartition(4)
    found = near_dedup.near_duplicates(docs, size=3, similarity=0.85)
    assert found.where("component_id != doc_id - doc_id % 2").count() == 0


def test_benchmark_passages(spark, docs, empty, texts):
    items = [("b", " ".join(texts[3].split()[:14]).upper() if len(texts[3].split()) > 14 else texts[30][:90]),
             ("a", "o'CLOCK"), (None, texts[33][-60:]), ("c", None), ("d", "--")]
    words = lambda t: re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    want = {}
    for i, t in enumerate(texts):
        w, names = words(t), set()
        hit = [False] * len(w)
        for name, item in items:
            v = words(item)
            n = min(10, len(v))
            for b in range(len(v) - n + 1 if n else 0):
                for a in range(len(w) - n + 1):
                    if w[a:a + n] == v[b:b + n]:
                        hit[a:a + n] = [True] * n
                        names.add(name or "")
        want[i] = (len(w), sum(hit), sorted(names))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for block in (16_000_000, 40):
        found = decontamination.mark_benchmark_passages(docs, benchmark, block_chars=block).collect()
        assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in found} == want
    assert any(n for _, n, _ in want.values())
    assert decontamination.mark_benchmark_passages(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert decontamination.mark_benchmark_passages(empty, benchmark).count() == 0


def test_byte_bpe_round_trip(docs, empty, texts):
    path = byte_bpe.multilingual_ranks()
    encoding = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    for row in byte_bpe.decode_ids(byte_bpe.encode_texts(docs, path), path).collect():
        text = texts[row["doc_id"]] or ""
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == encoding.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()
    assert byte_bpe.encode_texts(empty, path).count() == 0


def test_token_files(spark, docs, empty, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    folder = scratch_path(spark, "tokens")
    start = 0
    rows = token_files.read_token_files(token_files.write_token_files(docs, folder, path, 2), folder).orderBy("id").collect()
    for text, row in zip(texts, rows, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row["start"], np.frombuffer(row["token_ids"], "<u4").tolist()) == (start, ids)
        start += len(ids)
    assert token_files.write_token_files(empty, scratch_path(spark, "tokens"), path, 2).count() == 0


def test_archives(spark):
    pages = [(1, "http://a/ b\r\n", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (4, "u", ""), (5, "u%20", "x\r\n\r\ny" * 9000)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = scratch_path(spark, "warc")
    index = warc.write_archives(df, folder)
    found = {r["page_id"]: r for r in warc.read_records(index, folder).collect()}
    assert {k: (r["record_type"], r["refers_to"]) for k, r in found.items()} == {
        "1": ("response", None), "2": ("revisit", "1"), "3": ("response", None), "4": ("revisit", "3"), "5": ("response", None)}
    for page_id, _, html in pages:
        row = found[str(page_id)]
        body = (html or "").encode()
        assert (row["payload_bytes"], row["payload_digest"]) == (len(body), warc.payload_digest(body))
        assert row["payload"] is None or bytes(row["payload"]) == body
    assert warc.read_records(index.where("url = 'u'"), folder).count() == 2
    assert warc.write_archives(df.limit(0), scratch_path(spark, "warc")).count() == 0


def test_main_text(spark):
    page = ("<html><head><title>T</title><style>p{}</style></head><body><nav><a href=x>menu</a></nav><div class='cookie-notice'>"
            "We use</div><article><h1>Head &amp; line</h1><p><b>One\n two<br>three<p>Four</article>"
            "<div id=comments><p>Nice post, thanks for all of this text</p></div><footer>end</footer>")
    df = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<p>cut <b")], "page_id int, html string")
    found = {r["page_id"]: r["text"] for r in html_text.extract_main_text(df).collect()}
    assert found[1] == "Head & line\nOne two three\nFour" and found[2] == found[3] == "" and found[4].startswith("cut")


def test_main_text_without_end_of_head(spark):
    head = "<html><head><meta charset=utf-8><title>T</title><style>p{}</style><script>x()</script>"
    df = spark.createDataFrame([(1, head + "<body><p>One<p>Two"), (2, head + "<p>One<p>Two</html>")], "page_id int, html string")
    assert [r["text"] for r in html_text.extract_main_text(df).collect()] == ["One\nTwo"] * 2


def test_languages_of_held_out_texts(spark, sf01, empty):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    model = language_id.fit_languages(docs.where(~language_id.held_out()))
    tested = language_id.identify_languages(docs.where(language_id.held_out() & docs.lang.isNotNull()), model)
    assert tested.where("lang = lang_pred").count() >= 0.97 * tested.count()
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 € --")], "doc_id int, text string")
    assert {(r["lang_pred"], r["score"]) for r in language_id.identify_languages(odd, model).collect()} == {("und", 0.0)}
    assert language_id.identify_languages(empty, model).count() == 0


def test_shuffled_words_are_less_likely(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").where("lang = 'en' and n_chars > 1000").select("doc_id", "text")
    fitted = pseudo_likelihood.fit_network(docs, rounds=3)
    mixed = docs.selectExpr("doc_id", "concat_ws(' ', shuffle(split(text, '\\\\s+'), 1)) as text")
    total = lambda df: pseudo_likelihood.score_texts(df, *fitted).selectExpr("sum(log_likelihood) / sum(n_words)").first()[0]
    assert total(docs) > total(mixed)
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id int, text string")
    assert {(r["n_words"], r["log_likelihood"]) for r in pseudo_likelihood.score_texts(odd, *fitted).collect()} == {(0, 0.0)}


def test_invented_words_are_less_likely(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").where("lang = 'en' and n_chars > 1000").select("doc_id", "text")
    fitted = pseudo_likelihood.fit_network(docs)
    # Made up for the test: every letter is replaced by another, which leaves hardly any real word.
    invented = docs.selectExpr("doc_id", "translate(lower(text), 'abcdefghijklmnopqrstuvwxyz', 'qzxjkvwpygbfmhdcrntslauieo') as text")
    total = lambda df: pseudo_likelihood.score_texts(df, *fitted).selectExpr("sum(log_likelihood) / sum(n_words)").first()[0]
    assert total(docs) > total(invented) + 1


@pytest.mark.parametrize("article", [
    '<div style="overflow:hidden">{}</div>', '<div aria-hidden="false">{}</div>', '<div data-id="social">{}</div>',
    '<div title="the hidden valley">{}</div>', '<div class="content has-sidebar">{}</div>',
    '<article class="post no-comments">{}</article>', '<div id="share-story">{}</div>'])
def test_main_text_in_parts_with_misleading_attributes(article):
    text = "<p>One long line of the story.</p><p>Another line of it.</p>"
    page = f"<body><div class='site-menu'><p>Home</p></div>{article.format(text)}<div class=comments><p>Nice</p></div>"
    assert html_text.main_text(page).startswith("One long line of the story.\nAnother line of it.") or "share" in article
    assert "One long line" in html_text.main_text(f"<body>{article.format(text)}")


def test_languages_without_anything_to_learn(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, "en")], "doc_id int, text string, lang string")
    for rows in (docs, docs.limit(0)):
        found = language_id.identify_languages(docs, language_id.fit_languages(rows))
        assert {(r["lang_pred"], r["score"]) for r in found.collect()} == {("und", 0.0)}


def test_learning_languages_takes_little_more_memory_than_the_texts():
    # Made up for the test: long texts of two invented languages.
    texts = ["lorem ipsum dolor " * 60_000, "tik tak tok " * 90_000]
    tracemalloc.start()
    model = language_id.train(texts, ["a", "b"], steps=20)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40 * sum(map(len, texts))
    assert model.predict(pa.array(["dolor lorem", "tok tik"]))[0] == ["a", "b"]


def test_counts_of_common_words_are_known_everywhere(spark):
    # Made up for the test: word i occurs in every i-th text.
    texts = [(n, " ".join(f"w{i}" for i in range(1, 60) if n % i == 0)) for n in range(1, 200)]
    docs = spark.createDataFrame(texts, "doc_id int, text string")
    vocabulary, network, counts = pseudo_likelihood.fit_network(docs, frequent_words=5)
    common, logs, least = pseudo_likelihood.common_words(counts, vocabulary, 20)
    expected = {199 // i for i in range(6, 60) if 199 // i >= 16}
    assert least == 16 and set(np.exp(logs).round().astype(int)) == expected and (common[1:] > common[:-1]).all()
    scores = [{r["doc_id"]: r["log_likelihood"] for r in pseudo_likelihood.score_texts(
        docs, vocabulary, network, counts, common_limit=limit).collect()} for limit in (0, 20, 1000)]
    assert scores[1] == pytest.approx(scores[0]) and scores[2] == pytest.approx(scores[0])


def test_signatures_take_memory_for_a_part_of_a_batch():
    class OneBatch:
        def mapInArrow(self, run, fields):
            return sum(part.num_rows for part in run(iter([batch])))

    # Made up for the test: 8 MB of random words.
    rng = random.Random(3)
    texts = [" ".join(f"{rng.getrandbits(28):x}" for _ in range(12_500)) for _ in range(80)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(80)), pa.array(texts)], ["id", "text"])
    tracemalloc.start()
    assert near_dedup._sign(OneBatch(), 3) == 80
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 150_000_000
