"""Test main-text extraction on synthetic sites against handwritten cases and a brute-force n-gram reference."""

import html
import random
import re
from collections import Counter
from itertools import groupby

import pytest

from listingflow.llm.html_extraction import TemplateConfig, extract_main_text
from listingflow.llm.jobs import page_texts
from listingflow.llm.page_tokens import TAG_MARKER, PageTokenizer
from tests.helpers import get_physical_plan, read_pandas
from tests.llm.corpora import collect_sorted_tuples, sort_rows, prose


def make_sentence(seed, num_words=30):
    return " ".join(prose(seed, num_words).split())


def pages(spark, rows):
    schema = "page_id long, url string, html string, text string, host string, shard string, stream string"
    return spark.createDataFrame(
        [(*row, "a", "b", "c", "d") for row in rows], schema
    ).repartition(3)


def make_non_semantic_page(site, *paragraphs, day=1):
    """Build a page with no semantic markup to distinguish boilerplate from content."""
    header = make_sentence(f"{site} top", 12)
    footer = make_sentence(f"{site} bottom", 20)
    body = "".join(f"<p>{text}</p>" for text in paragraphs)
    return f"<div>{header}</div><div>Welcome</div><div>{body}</div><div>{footer} day{day} {header}</div>"


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p>a<b>b</b> c<br>d<p>e\n\t f</p>g", "ab c d e f g"),
        (
            "x &amp;lt; &#233;&#x1F600;&nbsp;y &bogus; 1 < 2 &lt;p&gt;",
            "x &lt; é😀 y &bogus; 1 < 2 <p>",
        ),
        (
            "<title>t</title><SCRIPT>a='</p>'</script><style>p{}</style><!-- <p>c</p> -->k<!-- open",
            "k",
        ),
        ("<p title='a > b' class=\"x\">k</p><script>never closed", "k"),
        (
            "<header><h1>Site</h1></header><nav>n</nav><p>k</p><aside>a</aside><form>f</form><footer>z",
            "k",
        ),
        (
            "<p class=ad>buy<p>k<div id='cookieNotice'>c</div><p hidden>h<p class='broad header-no'>l",
            "k l",
        ),
        (
            "<div>out</div><article><header><h1>T</h1></header>k<div class=share>s</div></article>",
            "T k",
        ),
        (
            "<article><h1>T</h1>k</article><div id=comments><article>a long reply to it</article></div>",
            "T k",
        ),
        (
            "<form><div class='sidebar-left'><main>k</main><div class=widget>w</div></div></form>",
            "k",
        ),
        (
            "<ul><li><a href=/a>One</a><li><a href=/b>Two</a></ul><p>see <a href=/c>it</a> here",
            "see it here",
        ),
        ("<table><tr><td class=menu>m<td>k<tr><td>l</table></div></b>", "k l"),
        (
            "<p>the story is told out here</p><article>tease</article>",
            "the story is told out here tease",
        ),
        (
            "<script src='a.js'/><svg><title/><style /></svg><iframe src=/x/></iframe><p>k",
            "k",
        ),
        ("<script>a = '<br/>'; b</script>k", "k"),
        ("<a href=/>Home<a href=/b>News</a><p>the story</p>", "the story"),
        ("<button>a<button>b</button><p>k<i style='visibility: hidden'>h</i>", "k"),
        ("<h2 class=widget>w<h1>T</h1><h3 class=widget>w</h4><p>k", "T k"),
        ("\ufeff<!doctype html><p>k", "k"),
        (
            "<article><h1>T</h1>k<section class=comments><h1>Replies</h1><article><h1>c</h1></section>l",
            "T k l",
        ),
        (
            "<main><h1>Blog</h1><div class=sidebar-right><article><h1>T</h1>k</article></div></main>",
            "T k",
        ),
        ("&#" + "9" * 5_000 + "; &#" + "0" * 5_000 + "65;", "� A"),
        ("<div>" * 20_000 + "k" + "</i>" * 20_000 + "<a b='" * 20_000, "k"),
    ],
    ids=lambda value: value[:20],
)
def test_tokenizer_parses_like_a_browser_and_strips_semantic_boilerplate(markup, text):
    stream, _ = PageTokenizer().tokens(markup)
    assert (
        " ".join(
            token for token in stream.split(" ") if not token.startswith(TAG_MARKER)
        )
        == text
    )


def test_removes_template_by_frequency_but_keeps_near_duplicates_and_shared_passages(
    spark, at_any_size
):
    articles = {
        k: [make_sentence(k), make_sentence(-k, 1 + k % 9)] for k in range(1, 200)
    }
    articles |= {
        k: [make_sentence("copied", 300).replace(" ", f" {k} ", 1)]
        for k in range(200, 360)
    }
    articles |= {
        k: [make_sentence(k), make_sentence("licence", 60)] for k in range(360, 380)
    }
    rows = [
        (
            k,
            f"https://Big.example:80/{k}",
            make_non_semantic_page("big", *paragraphs, day=k),
        )
        for k, paragraphs in articles.items()
    ]
    for k in (400, 401):
        articles[k] = [
            make_sentence(k),
            make_sentence("big bottom", 20) if k % 2 else "short",
        ]
        rows.append(
            (
                k,
                f"//user@small.example?{k}",
                make_non_semantic_page("small", *articles[k]),
            )
        )
    result_df = extract_main_text(pages(spark, rows))
    result_rows = result_df.collect()
    assert {row.page_id: row.text for row in result_rows} == {
        k: " ".join(paragraphs) for k, paragraphs in articles.items()
    }
    assert {row.n_template_words for row in result_rows} == {12 + 1 + 20 + 1 + 12}
    assert (
        get_physical_plan(result_df).split("Initial Plan")[0].count("_read_pages") == 1
    )


def reference_extract_texts(html_pages, window_size):
    streams = [
        (stream.split(" "), has_main_element)
        for stream, has_main_element in map(PageTokenizer().tokens, html_pages)
    ]
    page_ngrams = [
        [
            tuple(tokens[k : k + window_size])
            for k in range(len(tokens) - window_size + 1)
        ]
        for tokens, _ in streams
    ]
    page_counts = Counter(ngram for ngrams in page_ngrams for ngram in set(ngrams))
    frequent_ngrams = {
        ngram
        for ngram, count in page_counts.items()
        if count >= 2 and count > 0.4 * len(html_pages)
    }

    def get_flagged_blocks(page_index, repeated_ngrams):
        hit_positions = {
            k + offset
            for k, ngram in enumerate(page_ngrams[page_index])
            if ngram in repeated_ngrams
            for offset in range(window_size)
        }
        runs = groupby(
            enumerate(streams[page_index][0]),
            lambda pair: pair[1].startswith(TAG_MARKER),
        )
        return [
            [(word, k in hit_positions) for k, word in run]
            for is_tag, run in runs
            if not is_tag
        ]

    original_page_counts = Counter()
    for page_index, ngrams in enumerate(page_ngrams):
        hit_flags = [
            is_hit
            for block in get_flagged_blocks(page_index, frequent_ngrams)
            for _, is_hit in block
        ]
        original_page_counts.update(
            set(ngrams) if hit_flags.count(False) >= 0.1 * len(hit_flags) else ()
        )
    template_ngrams = {
        ngram
        for ngram in frequent_ngrams
        if original_page_counts[ngram] >= 2
        and original_page_counts[ngram] > page_counts[ngram] / 4
    }
    article_template_ngrams = {
        ngram
        for ngram in template_ngrams
        if page_counts[ngram] >= 3 and page_counts[ngram] > 2 / 3 * len(html_pages)
    }
    for page_index, (_, has_main_element) in enumerate(streams):
        content_words = []
        for block in get_flagged_blocks(
            page_index, article_template_ngrams if has_main_element else template_ngrams
        ):
            runs = [
                (is_hit, [word for word, _ in run])
                for is_hit, run in groupby(block, lambda pair: pair[1])
            ]
            unique_run_lengths = [len(run) for is_hit, run in runs if not is_hit]
            if (
                2 * sum(unique_run_lengths) > len(block)
                or max(unique_run_lengths, default=0) >= window_size
            ):
                content_words += [
                    word
                    for is_hit, run in runs
                    if not is_hit or len(run) < window_size
                    for word in run
                ]
        yield " ".join(content_words)


@pytest.mark.parametrize("piece_pages", [3, 1_000])
def test_extraction_matches_per_host_reference_regardless_of_sharding(
    spark, piece_pages
):
    rng, rows, expected = random.Random(4), [], []
    for host, num_pages in enumerate((1, 2, 3, 5, 20, 90)):
        html_pages = []
        for _ in range(num_pages):
            parts = [
                make_sentence(part, 2 + part)
                for part in range(10)
                if rng.random() < 0.25 + part / 16
            ]
            parts += [
                make_sentence(rng.random(), rng.randint(1, 9))
                for _ in range(rng.randint(0, 3))
            ]
            body = "".join(
                rng.choice(["<p>", " "]) + part
                for part in rng.sample(parts, len(parts))
            )
            html_pages.append(rng.choice(["<article>", "<div>"]) + body)
        rows += [
            (len(rows) + k, f"http://h{host}.example/{k}", markup)
            for k, markup in enumerate(html_pages)
        ]
        expected += reference_extract_texts(html_pages, 4)
    result_rows = extract_main_text(
        pages(spark, rows), TemplateConfig(window=4, piece_pages=piece_pages)
    ).collect()
    assert [row.text for row in sorted(result_rows)] == expected and sum(
        row.n_template_words for row in result_rows
    ) > 1_000


def test_handles_edge_case_pages(spark):
    article = make_sentence("story")
    long_text = "word " * 1_000_000 + "end"
    rows = [
        (1, "http://a.example/1", None, ""),
        (2, "http://a.example/2", "", ""),
        (3, "http://a.example/3", "<nav>only a menu</nav>", ""),
        (4, "http://a.example/4", f"<p>{long_text}", long_text),
        (5, "not a url", "a\x1fb\x00c 😀", "a b\x00c 😀"),
        (None, None, None, ""),
        *[(6, "http://b.example/", f"<p>{article}", article)] * 3,
        *(
            (k, f"http://c.example/{k}", f"<p>{article}", article)
            for k in range(10, 15)
        ),
        *(
            (
                k,
                None,
                f"<p>{article}<p>{make_sentence(k)}",
                f"{article} {make_sentence(k)}",
            )
            for k in range(20, 25)
        ),
    ]
    result_df = extract_main_text(pages(spark, [row[:3] for row in rows]))
    assert collect_sorted_tuples(result_df, "page_id", "url", "text") == sort_rows(
        (*row[:2], row[3]) for row in rows
    )
    assert extract_main_text(pages(spark, [])).collect() == []


def test_extracts_article_text_from_sample_pages(spark, data_dir):
    expected = {}
    for page in read_pandas(data_dir, "pages").itertuples():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected[page.page_id] = (page.url, text, len(text))
    assert {
        row.page_id: row[1:4] for row in page_texts(spark, data_dir).collect()
    } == expected
