"""Vector, web page and token operators against brute-force versions. All pages and texts are made up."""

import os
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from courierlens.llm.html_blocks import blocks
from courierlens.llm.html_text import extract_text, train_labeller
from courierlens.llm.jobs import token_table
from courierlens.llm.mixing import mix_sources
from courierlens.llm.tables import new_folder
from courierlens.llm.token_files import (WordEncoder, id_checksums, read_token_files, token_starts,
                                         write_token_files)
from courierlens.llm.topk import top_products
from courierlens.llm.url_filter import Rule, judge_urls
from courierlens.llm.vector_dedup import near_vectors
from courierlens.sources.tables import read_table


def _vectors() -> list[list[float] | None]:
    rng = np.random.default_rng(4)
    base = rng.standard_normal((150, 32))
    near = base[:60] + rng.standard_normal((60, 32)) * 0.2
    rows = np.vstack([base, near, base[:20], 3 * base[:5], np.repeat(base[:1], 30, axis=0)]).round(4)
    return [*rows.tolist(), None, [], [0.0] * 32, [float("nan")] * 32, [1.0, None], [float("inf")] * 32]


def test_near_vectors_match_all_cosines(spark):
    rows = _vectors()
    got = {r.vec_id: r for r in near_vectors(spark.createDataFrame(
        [(i, v, i) for i, v in enumerate(rows)], "vec_id long, embedding array<double>, n_links int")).collect()}
    unit = np.array(rows[:-6])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95 - 1e-12
    least = np.arange(len(unit))
    for _ in range(len(unit)):
        least = np.where(close, least[None, :], len(unit)).min(axis=1)
    for i in range(len(rows)):
        links, head = (close[i].sum() - 1, least[i]) if i < len(unit) else (0, i)
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (links, head, head == i)


def test_top_products_match_brute_force(spark):
    rng = np.random.default_rng(8)
    rows = rng.integers(-4, 5, (700, 6))
    rows[300:400] = rows[7]
    frame = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(rows)), (1000, None), (1050, [1, None])],
                                  "vec_id long, vector array<long>")
    got = [tuple(r) for r in top_products(frame, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect()]
    want = []
    for q in range(0, 700, 50):
        best = sorted((-int(rows[q] @ rows[i]), i) for i in range(700) if i != q)[:5]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert got == want
    ragged = spark.createDataFrame([(0, [1, 2]), (1, [3, 1]), (2, [9]), (3, []), (4, [2, 2])], frame.schema)
    assert [tuple(r) for r in top_products(ragged, F.col("vec_id") % 2 == 0).orderBy("query_id", "rank").collect()] == [
        (0, 1, 4, 6), (0, 2, 1, 5), (4, 1, 1, 8), (4, 2, 0, 6)]
    few = top_products(frame.where("vec_id < 3"), F.col("vec_id") == 0)
    assert few.count() == 2
    assert top_products(frame.limit(0), F.col("vec_id") == 0).isEmpty()
    assert near_vectors(frame.limit(0), vector_col="vector").isEmpty()


def test_urls_by_rule_and_by_links(spark):
    link = '<p><a class="x" href="https://{}/page">text</a>'
    rows = [
        ("HTTP://A.Example.NET/en/x?q=1#f", None, ("a.example.net", "/en/x", "example.net/en/", "allow")),
        ("http://a.example.net", None, ("a.example.net", "", None, "allow")),
        ("http://shop.net/x", None, ("shop.net", "/x", "net/", "block")),
        ("http://notexample.net/en/", None, ("notexample.net", "/en/", "net/", "block")),
        ("http://friend.org/a", link.format("shop.net"), ("friend.org", "/a", None, "block")),
        ("http://far.org/a", link.format("FRIEND.org"), ("far.org", "/a", None, "block")),
        ("http://alone.org/?u=http://shop.net/", None, ("alone.org", "/", None, "allow")),
        ("no host", None, ("", "", None, "allow")), (None, None, ("", "", None, "allow")), ("", "", ("", "", None, "allow")),
    ]
    pages = spark.createDataFrame([(i, u, h, 1) for i, (u, h, _) in enumerate(rows)], "page_id long, url string, html string, host int")
    rules = [Rule("net", "/", "block"), Rule("example.net", "/en/", "allow")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert got == {i: want for i, (_, _, want) in enumerate(rows)}
    assert judge_urls(pages.limit(0), rules).isEmpty()


def _linked_pages(spark, n):
    """A blocked host, and a chain of ``n`` hosts that each link to the one before."""
    hosts = ["bad.net", *(f"h{i}.org" for i in range(1, n + 1))]
    return spark.createDataFrame([(i, f"http://{host}/", f'<a href="http://{hosts[i - 1]}/">text</a>' if i else None)
                                  for i, host in enumerate(hosts)], "page_id long, url string, html string")


def test_url_verdicts_ignore_unlinked_hosts(spark):
    pages = _linked_pages(spark, 3)
    more = spark.range(100, 2100).selectExpr("id", "concat('http://x', id, '.net/')", "cast(null as string)")
    few, many = ({r.host: (r.verdict, r.trust, r.distrust) for r in judge_urls(
        table, [Rule("net", "/", "block")], least_distrust=1e-3).where("page_id < 100").collect()} for table in (pages, pages.union(more)))
    assert few == many
    assert {verdict for verdict, _, _ in few.values()} == {"block"}


def test_url_distrust_reaches_far_hosts(spark):
    got = {r.page_id: r for r in judge_urls(_linked_pages(spark, 12), [Rule("net", "/", "block")]).collect()}
    for i in range(1, 13):
        assert got[i].verdict == "block"
        assert got[i].distrust == pytest.approx(0.15 * 0.85 ** i)


PAGE = """<!doctype html><head><title>T</title></head><body class=home><header><h1>My site</h1></header>
<nav><ul><li><a href="/a">Menu</a><li><a href='/b'>More</a></ul></nav>
<div class="cookie-notice"><p>We use cookies on this site.</p></div><script>var t = "</p><p>no";</script>
<article><h1>A &amp; B</h1><p>First <b>bold</b>
  text&nbsp;here, long enough to read.<p title="1 > 0">Second<br>line &lt;tag&gt; of the article.</p><!-- <p>gone</p> --></article>
<section class="comments"><p>Reader comment, first of all.</p></section><form><p>Sign up</p></form>
<aside class="sidebar"><a href="/c">Other story</a></aside><footer>&copy; site</footer>"""


@pytest.mark.parametrize("before", [
    "<head><title>How <p> works</title><meta charset=utf-8><body>", "<head><style>p {}</style>", "<svg/>", '<svg class="a"/>',
    "<svg><style/><text>no</text></svg>", "<svg a=b/><text>no</text></svg>", "<math />", "<form><input name=q>",
    "<div><form><input name=q></div>", "<div><button></div>", "<button>", "<iframe src=a>", "<select><option>", "<video src=a>",
    "<form><p>no</form>", "<object><object>no</object>no</object>", "<p><form>no</p>no</form>", "<textarea>no</div></textarea>",
    "<head><noscript><img src=a><body>", "<script src=a />",
    "<script src=a />no</script>"])
def test_no_skipped_element_hides_what_follows_it(before):
    after = "<form>no</form><button>no</button><svg>no</svg><iframe>no</iframe><script>no</script><noscript>no</noscript>"
    page = f"<html>{before}<article><p>First <svg>no</svg>part.</p><p>Second part.</p></article>{after}"
    assert [b.text for b in blocks(page)] == ["First part.", "Second part."]


def test_main_text_of_pages(spark, sf001):
    pages = read_table(spark, sf001, "pages")
    labeller = train_labeller(pages)
    odd = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "", ""), (4, "x", "<p"), (5, "x", PAGE)],
                                "page_id long, url string, html string")
    got = {r.page_id: r for r in extract_text(odd, labeller).collect()}
    assert got[1].text == "A & B\nFirst bold text here, long enough to read.\nSecond line <tag> of the article."
    assert got[1].n_chars == len(got[1].text) and got[5].text == got[1].text
    assert (got[2].text, got[2].n_chars, got[3].text) == ("", 0, "")
    article = {r.page_id: [b.text for b in blocks(r.html) if "<article>" in b.path] for r in pages.collect()}
    found = extract_text(pages, labeller).collect()
    assert sum(r.text == "\n".join(article[r.page_id]) for r in found) >= 0.99 * len(article)


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_words_encode_as_whole_texts_do(definition):
    texts = ["\u0130. K\u0130!? \u0130x.", "It's the END. A<|endoftext|>b İstanbul ΣΑΣ. ***!!. a.b.. don't.'s é. J̌, \x1cfoo\x85bar　x 12,5%", "", "\n\n  ",
             "naïve.' 'Tis, $5.00... (ok?)", "x" * 3000]
    plain = Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)
    for most in (0, 1 << 20):
        encoder = WordEncoder(definition, most)
        for _ in range(3):
            assert [np.frombuffer(b, "<u4").tolist() for b in encoder(texts)] == [x.ids for x in plain]


def test_encoder_forgets_words_beyond_its_memory(definition):
    encoder = WordEncoder(definition, 50_000)
    for at in range(0, 20_000, 200):
        words = [f"w{''.join(chr(97 + int(c)) for c in str(i))}" for i in range(at, at + 200)]
        list(encoder([" ".join(words)]))
        assert encoder.held < 50_000 + 2 * 200 * 250 and len(encoder.known) < 700


def test_token_files_round_trip(spark, sf001, definition):
    docs = read_table(spark, sf001, "documents").select("doc_id", "text").union(
        spark.createDataFrame([(10**6, None), (10**6 + 1, "")], "doc_id long, text string"))
    path = new_folder(spark, "token-test")
    write_token_files(docs, path, definition, end_id=1, files=5)
    rows = sorted(docs.collect())
    plain = [x.ids + [1] for x in Tokenizer.from_str(definition).encode_batch([r.text or "" for r in rows], add_special_tokens=False)]
    starts = sorted(token_starts(spark, path).collect())
    sums = dict(id_checksums(read_token_files(spark, path)).collect())
    at = 0
    for row, start, ids in zip(rows, starts, plain, strict=True):
        assert tuple(start) == (row.doc_id, at, len(ids))
        assert sums[row.doc_id] == zlib.crc32(np.array(ids, "<u4").tobytes())
        at += len(ids)


def test_token_table_has_each_row_once(spark, tmp_path):
    rows = [(None, "one two"), (None, "three"), (5, "four five six"), (5, "seven"), (5, "seven"), (7, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = sorted(token_table(spark, str(tmp_path)).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [None, None, 5, 5, 5, 7]
    assert [r.start for r in got] == [sum(x.n_tokens for x in got[:k]) for k in range(6)]
    assert len({(r.n_tokens, r.ids_crc32) for r in got}) == 5


def test_mixing_counts_each_row_without_an_id(spark):
    docs = spark.createDataFrame([(None, f"word{i}", "a") for i in range(60)] + [(1, f"word{i}", "b") for i in range(20)],
                                 "doc_id long, text string, source string")
    taken = Counter(r.source for r in mix_sources(docs).collect())
    assert abs(taken["a"] - 80 / 3) <= 1 and abs(taken["b"] - 160 / 3) <= 1


def test_pipeline_stages_keep_the_columns(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    extra = spark.createDataFrame([(10**6, None, None, None, 0), (10**6 + 1, "123", "en", "src1", 3)], docs.schema)
    kept = docs.union(extra)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, sf001)
        assert kept.columns == docs.columns
    assert kept.where("doc_id >= 1000000").isEmpty()
    assert not corpus_pipeline.STAGES[-1][1](spark, kept, sf001).isEmpty()
