"""Text operators against plain-Python versions, the tokenizers library and exact round trips."""

import collections
import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rackhouse.llm import bpe, language_model, packing, page_text, secret_scan, toxicity

# Made-up credentials, toxic words and odd characters for the tests.
TEXTS = [
    None, "", " ", "plain words only", "pass the sword", "password: hunter2secret and TOKEN='abc' api_key=\"Zz/9+===\"",
    "secret:token:abcdefgh", "é😀 AKIA" + "A1" * 10 + " AKIAshort AKIA123", "deadbeef" * 4 + " " + "ab" * 11,
    "ghp_" + "a1" * 20, "word " * 5000, "<|endoftext|> ends\t\n here", "x" * 3000, "plain words only",
]
FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with a clashing extra column, one row landed twice and one without an id."""
    rows = [(i, t, "n", i) for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "n", 3), (None, TEXTS[5], "n", 0)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, spans string, n bigint")


def by_id(rows):
    return {r["doc_id"]: r for r in rows}


def test_secrets_match_a_plain_search(docs):
    got = docs.transform(secret_scan.find_secrets).select("doc_id", secret_scan.spans_text(F.col("found")).alias("s"),
                                                          secret_scan.redacted(F.col("text"), F.col("found")).alias("clean")).collect()
    assert len(got) == len(TEXTS) + 2
    assign = re.compile(secret_scan.BASE_RULES[0].pattern, re.A)
    for row in got:
        text = TEXTS[row["doc_id"] if row["doc_id"] is not None else 5] or ""
        spans = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
        for number, rule in enumerate(secret_scan.RULES[1:], 1):
            spans += [(m.start(), number, m.end()) for m in re.finditer(rule.pattern, text) if len(m[0]) >= rule.min_length]
        spans.sort()
        assert row["s"] == ",".join(f"{secret_scan.RULES[k].kind}:{a}:{b}" for a, k, b in spans)
        kept, at = "", 0
        for start, _, stop in spans:
            if start >= at:
                kept += text[at:start] + "[SECRET]"
            at = max(at, stop)
        assert row["clean"] == kept + text[at:]


def test_redaction_removes_whole_private_keys(spark):
    # The keys are made up for this test.
    lines = ["MIIEowIBAAKCAQEA" + "aB3+/xYz" * 6] * 300 + ["Qk9a/w=="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    header = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\n"
    body = "\n".join(lines)
    texts = {f"a\n{begin}\n{body}\n{end}\nb": "a\n[SECRET]\nb",
             f"a\n{begin}\n{header}{body}\n{end}\nb": "a\n[SECRET]\nb",
             f"a\n{begin}\n{header}{body}\n\nThe text goes on.": "a\n[SECRET]\n\nThe text goes on.",
             f"a {begin}\n{body[:1000]}": "a [SECRET]",
             '{"key": "' + begin + "\\n" + "\\n".join(lines) + '\\n"}': '{"key": "[SECRET]\\n"}',
             f"{begin}\n{body}\n{begin}\n{body}\n{end}": "[SECRET]\n[SECRET]",
             f"A file with {begin} holds a key.": "A file with [SECRET] holds a key."}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = secret_scan.find_secrets(docs).select("doc_id", secret_scan.redacted(F.col("text"), F.col("found")).alias("clean"))
    assert [r["clean"] for r in got.orderBy("doc_id").collect()] == list(texts.values())


def test_trigram_queries_never_miss_a_match():
    assert secret_scan.trigram_query("[0-9a-f]{24,}") == []
    assert {frozenset(c) for c in secret_scan.trigram_query("AKIA[A-Z0-9]+")} == {frozenset({"aki", "kia"})}
    query = secret_scan.trigram_query(secret_scan.BASE_RULES[0].pattern)
    for word in ("password", "passwd", "secret", "token", "apikey", "api_key"):
        assert len(query) == 6 and any(all(t in word for t in clause) for clause in query)
    for clause in secret_scan.trigram_query("a(bc|de)?f+gh"):
        assert any(all(t in text for t in clause) for text in ("abcfgh", "adeffgh", "affgh"))


def test_bpe_equals_the_library_and_decodes_back(docs):
    path = f"{FOLDER}/byte_bpe_50k.json"
    library, codec, draw = Tokenizer.from_file(path), bpe.codec(path), random.Random(3)
    letters = "aeinrst' \n\t=-0é\u0085\x1c😀漢"
    odd = ["".join(draw.choice(letters[:draw.randint(1, len(letters))]) for _ in range(draw.randint(1, 4000))) for _ in range(60)]
    for text in [t or "" for t in TEXTS] + odd + ["a b " * 40_000]:
        expected = library.encode(text, add_special_tokens=False).ids
        pieces = list(codec.encode(text))
        assert np.frombuffer(b"".join(pieces), "<u4").tolist() == expected
        assert "".join(codec.decode(iter(pieces))) == library.decode(expected, skip_special_tokens=False)
    rows = bpe.encode_documents(docs, path).collect()
    assert len(rows) == len(TEXTS) + 2 and by_id(rows)[5]["decoded"] == TEXTS[5] and by_id(rows)[0]["ids"] == []


def test_packing_fills_sequences_without_gaps(docs):
    path = f"{FOLDER}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    pieces = packing.pack_documents(docs, path).collect()
    places = collections.defaultdict(list)
    for p in pieces:
        places[p["sequence_id"]].append((p["offset"], p["length"]))
    for placed in places.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= 2048
    assert len(places) == -(-sum(p["length"] for p in pieces) // 2048)
    ids = np.array([*library.encode(TEXTS[10], add_special_tokens=False).ids, 0], "<u4")
    mine = sorted((p["piece"], p["start"], p["length"], p["ids_crc32"]) for p in pieces if p["doc_id"] == 10)
    assert mine == [(i, at, len(ids[at:at + 2048]), zlib.crc32(ids[at:at + 2048].tobytes())) for i, at in enumerate(range(0, len(ids), 2048))]
    assert packing.pack_documents(docs.where("false"), path).count() == 0


def test_packed_ids_equal_the_library():
    path, draw = f"{FOLDER}/word_bpe_49k.json", random.Random(4)
    library = Tokenizer.from_file(path)
    letters = [chr(c) for c in range(33, 0x3000) if chr(c).isalpha()]
    texts = [f"{c}{end} a{c}{end}" for c in letters for end in ",."]
    texts += ["".join(draw.choice("aZé İı\u0958'’s,.-09\t\n\u00a0漢😀") for _ in range(300)) for _ in range(200)]
    for text, mine in zip(texts, packing.word_ids(texts, path)):
        assert np.frombuffer(mine, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("low, high", [(1, 2049), (300, 900)])
def test_filling_plan_needs_no_more_than_best_fit(monkeypatch, low, high):
    lengths = collections.Counter(np.random.default_rng(5).integers(low, high, 100_000).tolist())
    needed = sum(times for times, _ in packing.filling_plan(lengths))
    monkeypatch.setattr(packing, "fractional_fillings", lambda demand: [])
    assert needed <= sum(times for times, _ in packing.filling_plan(lengths))


def test_filling_plan_uses_every_piece_once_and_little_room():
    draw = np.random.default_rng(5)
    lengths = collections.Counter(np.minimum(draw.lognormal(5.5, 1.2, 40_000).astype(int) + 1, 2048).tolist())
    used, sequences = collections.Counter(), 0
    for times, filling in packing.filling_plan(lengths):
        assert sum(n * k for n, k in filling.items()) <= 2048
        sequences += times
        for n, k in filling.items():
            used[n] += times * k
    assert used == lengths
    assert sequences <= 1.002 * sum(n * k for n, k in lengths.items()) / 2048 + 1


def test_word_probabilities_match_plain_counts(docs):
    model = language_model.learn(docs.where("doc_id < 8").select("text"))
    words = lambda text: [w for w in re.split("[ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w] + [" "]
    counts = collections.Counter(w for t in [*TEXTS[:8], TEXTS[3]] for w in words(t))
    unit = sum(counts.values()) + len(counts) + 1
    rows = language_model.score_texts(docs, model).collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        found = words(TEXTS[row["doc_id"] if row["doc_id"] is not None else 5])
        assert (row["n_tokens"], row["n_known"]) == (len(found), sum(counts[w] > 0 for w in found))
        assert row["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / unit) for w in found))
        assert row["score"] <= 0
    assert language_model.score_texts(docs, language_model.learn(docs.where("false").select("text"))).count() == len(rows)


def test_scores_match_exact_pair_counts(spark, monkeypatch):
    draw = random.Random(2)
    texts = [" ".join(f"w{int(3000 * draw.random() ** 3)}" for _ in range(60)) for _ in range(100)]
    docs = spark.createDataFrame(list(enumerate(texts + [" ".join(t.split()[::-1]) for t in texts])), "doc_id bigint, text string")
    words = [[" ", *t.split(), " "] for t in texts]
    single = collections.Counter(w for t in words for w in t[1:])
    pairs = collections.Counter(p for t in words for p in zip(t, t[1:]))
    unit = sum(single.values()) + len(single) + 1

    def plain_score(text):
        total, known = 0, [" ", *text.split(), " "]
        for a, b in zip(known, known[1:]):
            low = 2 ** (pairs[a, b].bit_length() - 1) if pairs[a, b] else 0
            seen = min(math.sqrt(low * max(2 * low - 1, low)), single[a], single[b])
            weight = language_model.PRIOR * single[a] ** language_model.SPREAD
            total += math.log10((seen + weight * (single[b] + 1) / unit) / (single[a] + weight))
        return total

    for parts in (1, 128, 1000):
        monkeypatch.setattr(language_model, "FEWEST_PARTS", parts)
        model = language_model.learn(docs.where("doc_id < 100").select("text").repartition(3))
        rows = language_model.score_texts(docs, model).orderBy("doc_id").collect()
        assert all(r["n_tokens"] == r["n_known"] == 61 for r in rows)
        scores = [r["score"] for r in rows]
        assert all(seen > turned + 60 for seen, turned in zip(scores[:100], scores[100:]))
        # A probe may find a pair that never occurred, or a level too many, once in thousands of pairs.
        expected = [plain_score(t) for t in texts + [" ".join(t.split()[::-1]) for t in texts]]
        assert np.mean(np.isclose(scores, expected)) > 0.95
        assert sum(scores) == pytest.approx(sum(expected), rel=0.001)


def test_chunks_number_words_of_whole_rows(monkeypatch):
    texts = [None, b"", b"B a b", b"a " * 50, b"c", None, b"a\x0bc"] * 3
    monkeypatch.setattr(language_model, "ROWS_AT_A_TIME", 4)
    for size in (1, 20, 60, 10_000):
        monkeypatch.setattr(language_model, "CHUNK_BYTES", size)
        found, rows = [], 0
        for slices, hashes, tokens, sizes in language_model.chunks([pa.record_batch([pa.array(texts[:9])], ["t"]), pa.record_batch([pa.array(texts[9:])], ["t"])]):
            assert len(set(hashes.tolist())) == len(hashes) == tokens.max() + 1
            assert sum(s.num_rows for s in slices) == len(sizes) and sizes.sum() == len(tokens)
            found += hashes[tokens].tolist()
            rows += len(sizes)
        assert rows == len(texts)
        assert found == [xxhash.xxh3_64_intdigest(w) for t in texts for w in [*(t or b"").lower().split(), b" "]]


def test_pair_filter_recovers_levels():
    keys = np.arange(1, 20_001, dtype=np.uint64) * np.uint64(977)
    levels = np.arange(20_000) % 5 + 1
    bits = language_model.filter_of(keys, levels)
    assert (language_model.filter_levels(bits, keys) == levels).mean() > 0.999
    assert (language_model.filter_levels(bits, keys + np.uint64(1)) == 0).mean() > 0.999


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a="<p>no</p>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href=/a>Home</a><li><a href=/b>More, and more</a></ul></nav>
<div class="cookie-notice">We use cookies, many of them, and more.</div>
<article><h1>Title &amp; more</h1><p>First   paragraph, with <b>bold</b>
text.<p>Second&nbsp;one<br>here.<aside>Related, links</aside><form>Name <input></form></article>
<section id="comments"><p>Nice article, I liked it, really, very much indeed.</p></section><footer>&copy; us, them, all</footer>"""


def test_page_text_keeps_the_article_only(spark):
    assert page_text.main_text(PAGE) == "Title & more\n\nFirst paragraph, with bold text.\n\nSecond one here."
    for odd in (None, "", "<", "<p", "no tags at all", "<!-- open", "<script>x", "</p></div>", "<a" * 5000, "<div>" * 3000 + "deep"):
        assert isinstance(page_text.main_text(odd), str)
    assert page_text.main_text("<div><p>Only text.</div>") == "Only text."
    pages = spark.createDataFrame([(1, PAGE, "x"), (1, PAGE, "x"), (None, None, "x")], "page_id bigint, html string, text string")
    assert [r["text"] != "" for r in page_text.extract_text(pages).orderBy("page_id").collect()] == [False, True, True]
    assert page_text.extract_text(pages.where("false")).count() == 0


PROSE = "This sentence, like the next one, belongs to the article and is long enough to count. " * 4


@pytest.mark.parametrize("page, expected", [
    (f'<div class="overflow-hidden has-sidebar"><p>{PROSE}</p></div><div class="site-nav">Home, news</div>', [PROSE]),
    (f'<article><p>{PROSE}</p><section id="discussion"><h2 id="related-work">Related</h2><p>Short.</p></section></article>',
     [PROSE, "Related", "Short."]),
    (f'<article><p>{PROSE}<a href="/hidden-figures" title="a class=hidden id">the film</a></p></article>', [PROSE + "the film"]),
    (f"<article><p>{PROSE}</p><figure><pre>x = 1</pre><figcaption>Code</figcaption></figure></article>", [PROSE, "x = 1", "Code"]),
    (f"<body><h1>Title</h1><div><p>{PROSE}</p><p>{PROSE}</p></div><h2>More</h2><div><p>Few words.</p></div><div><a href=/>Home</a></div>",
     ["Title", PROSE, PROSE, "More", "Few words."]),
    (f'<form id="form"><header><h1>Title</h1><nav>Menu</nav></header><div class="widget"><p>{PROSE}</p></div></form>', ["Title", PROSE]),
    (f"<main><h1>Title</h1><div><div>{PROSE}</div></div><h2>More</h2><p>Short end.</p></main>", ["Title", PROSE, "More", "Short end."]),
    (f"<article><header><h1>Title</h1><p>Lead.</p></header><div><p>{PROSE}</p><p>{PROSE}</p></div><p>End.</p></article><div><a href=/>Next</a></div>",
     ["Title", "Lead.", PROSE, PROSE, "End."]),
    (f"<article><p>{PROSE}</p></article><article><p>Second, short.</p></article>", [PROSE, "Second, short."]),
    (f"<article><p>{PROSE}<math><mi>x</mi><annotation>tex</annotation></math> <label>kept</label></p><div class=social-policy>Law.</div></article>"
     "<div class=cookie-policy>Cookies.</div>", [PROSE + "x kept", "Law."]),
    (f'<article><h1>Title</h1><p>{PROSE}</p></article><div class="comments"><p>{PROSE * 3}</p></div>', ["Title", PROSE]),
])
def test_page_text_keeps_all_of_the_article(page, expected):
    assert page_text.main_text(page) == "\n\n".join(" ".join(text.split()) for text in expected)


def test_toxicity_on_held_out_texts(spark):
    draw = random.Random(1)
    plain = ["".join(draw.choice("aeioubdlmnrst") for _ in range(draw.randint(3, 9))) for _ in range(400)]
    text = lambda extra: " ".join(draw.sample(plain, 30) + extra)
    insults = ["blockhead", "numskull", "dimwit"]
    rows = [(i, text([draw.choice(insults)] if i % 2 else []), i % 2) for i in range(400)]
    model = toxicity.learn(spark.createDataFrame(rows, "id bigint, text string, toxic int"))
    asked = [text([]), text(["numskull"]), text(["n-u-m-s-k-u-l-l!"]), text(["numsxkull"]), text(["d i m w i t"]), None, ""]
    got = toxicity.score_toxicity(spark.createDataFrame(list(enumerate(asked)), "doc_id bigint, text string"), model)
    assert [r["predicted"] for r in got.orderBy("doc_id").collect()] == [0, 1, 1, 1, 1, 0, 0]
    one_class = toxicity.learn(spark.createDataFrame(rows[:0], "id bigint, text string, toxic int"))
    assert toxicity.score_toxicity(spark.createDataFrame([(1, "numskull")], "doc_id bigint, text string"), one_class).first()["predicted"] == 0


def test_toxicity_learns_from_a_bounded_draw(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "TEXTS_PER_CLASS", 50)
    rows = spark.createDataFrame([(i, int(i < 30), "x") for i in range(1000)], "id bigint, toxic int, text string")
    ids = {toxic: {r["id"] for r in toxicity.drawn(rows).where(F.col("toxic") == toxic).collect()} for toxic in (0, 1)}
    assert len(ids[0]) == 50 and ids[1] == set(range(30)) and toxicity.drawn(rows.where("false")).count() == 0


def test_toxicity_model_does_not_depend_on_the_order_of_rows(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "WORDS", 60)
    draw = random.Random(5)
    rows = [(i, " ".join(f"word{draw.randrange(40) + 20 * (i % 3 == 0)}" for _ in range(9)), int(i % 3 == 0)) for i in range(300)]
    models = [toxicity.learn(spark.createDataFrame(some, "id bigint, text string, toxic int").repartition(parts))
              for some, parts in ((rows, 1), (rows[::-1], 7))]
    assert (models[0].table == models[1].table).all() and (models[0].calibration == models[1].calibration).all()
