import html
import random
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from forecourt.llm.pages import dom, extraction
from tests.llm.corpus import apply_column_function, generate_text

# The pages, commenters and comments below are fictional.
TITLE = "Winter tyres: when to change them"
FIRST_PARAGRAPH = "Below seven degrees, summer tyres harden and lose their grip. Most motorists notice only at the first frost."
SECOND_PARAGRAPH = "Garages fill up in November, so book early. A set lasts about four seasons, if it is stored in the dark."
MENU = '<ul><li><a href="/">Home</a><li><a href="/cars">Used cars</a><li><a href="/about">About us</a></ul>'
COMMENT = "I changed mine far too late last year, and slid straight into a hedge. Thanks for the reminder, all of you."
COOKIE_NOTICE = "We use cookies to measure our audience. By going on, you accept them."
BODY = f"<h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><h2>What it costs</h2><p>{SECOND_PARAGRAPH}</p>"
LAYOUTS = [
    f"""<header><a href="/">Motor News</a><nav>{MENU}</nav></header><div id="cookie-bar"><p>{COOKIE_NOTICE}</p></div>
    <main><article>{BODY}</article><section id="comments"><h3>2 comments</h3><p>{COMMENT}</p><p>Agreed.</p></section>
    </main><aside><h3>About</h3><p>{COOKIE_NOTICE}</p></aside><footer>&copy; Motor News</footer>""",
    f"""<div class="topMenu">{MENU}</div><div class="page"><div class="entry-content">{BODY}
    <div class="ad-slot">Insure your car from 9 euros a month.</div></div><div class="comment-list">
    <div><b>Sam</b><p>{COMMENT * 5}</p></div></div></div><div class="site-footer">Imprint and terms</div>""",
    f"""<div>{MENU}</div><div><div>{BODY}</div><div><h4>Most read</h4>{MENU}</div></div>
    <form><label>Your email</label><input><button>Join</button></form>
    <div>&copy; Motor News, all rights reserved</div>""",
    f"<table><tr><td>{MENU}<td>{BODY}</table>",
    f"<div>{MENU}</div><div>{BODY.replace('<p>', '<div class=block><div><p>').replace('</p>', '</div></div>')}</div>",
    BODY,
]


@pytest.fixture(scope="module")
def extractor(spark):
    return extraction.fit_extractor(extraction.generate_synthetic_pages(spark))


def extract_text_blocks(page):
    return [node.text for node in dom.parse(page) if node.text]


def test_extracts_exact_article_text_from_sample_pages(spark, corpus_dir, extractor):
    pages = spark.read.parquet(f"{corpus_dir}/pages.parquet")
    for page, text in pages.select(
        "html", extractor.main_text(F.col("html"))
    ).collect():
        parts = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
            for part in parts
        )
        assert text == "\n".join(filter(None, lines))


def test_extracts_article_from_handwritten_layouts(spark, extractor):
    article = "\n".join([TITLE, FIRST_PARAGRAPH, "What it costs", SECOND_PARAGRAPH])
    assert apply_column_function(spark, extractor.main_text, LAYOUTS) == [
        article
    ] * len(LAYOUTS)


def test_precision_and_recall_on_held_out_layouts(spark, extractor):
    held_out = extraction.generate_synthetic_pages(spark, 300, first_seed=10**6)
    n_matched = n_extracted = n_expected = 0
    for row in held_out.select(
        "main_text", extractor.main_text(F.col("html"))
    ).collect():
        n_matched += sum(map(len, set(row[0].split("\n")) & set(row[1].split("\n"))))
        n_expected = n_expected + len(row[0].replace("\n", ""))
        n_extracted = n_extracted + len(row[1].replace("\n", ""))
    assert n_matched / n_expected > 0.98 and n_matched / n_extracted > 0.98


def test_handles_edge_case_pages(spark, extractor):
    paragraphs = [f"{generate_text(seed, 30)}." for seed in range(5000)]
    long_page = f"<nav>{MENU}</nav><article><p>{'<p>'.join(paragraphs)}"
    pages = [None, "", "<script>let a = '<p>x</p>'", f"<nav>{MENU}</nav>", long_page]
    assert apply_column_function(spark, extractor.main_text, pages) == [
        "",
        "",
        "",
        "",
        "\n".join(paragraphs),
    ]
    assert apply_column_function(spark, extractor.main_text, []) == []


def test_extracts_text_blocks_from_malformed_html():
    assert extract_text_blocks("<title>t</title><p>a <b>b\n c<br>d<p>e") == [
        "a b c d",
        "e",
    ]
    assert extract_text_blocks("&lt;e&#233;&amp;amp;<script>x</script>f") == [
        "<eé&amp;f"
    ]
    assert extract_text_blocks(
        "a<div>b<br> <br>c</span></div>d<p hidden>e</p><![x]><i style='display: none'>f</i>"
    ) == list("abcd")
    assert extract_text_blocks("<div>" * 20_000 + "deep") == ["deep"]


def test_hidden_element_ends_at_matching_end_tag():
    assert extract_text_blocks(
        "<p>a<span hidden>x<span>y</span>z</span>b<span>c</span>"
    ) == ["abc"]


def test_end_tag_of_implicitly_closed_paragraph_splits_text():
    assert extract_text_blocks("<p>a<div>b</div>c</p>d") == list("abcd")


def test_character_references_of_any_length_are_decoded():
    assert extract_text_blocks(
        f"a&#{'0' * 5000}66;&#{'1' * 5000};&#{'0' * 5000};c"
    ) == ["aB\ufffd\ufffdc"]


@pytest.mark.parametrize("start", ["<a ", "<a href='x", "</", "<!--", "<!x", "<?"])
def test_unterminated_markup_of_any_length_is_dropped(start):
    assert (
        extract_text_blocks(f"<p>a{start}")
        == extract_text_blocks(f"<p>a{start * 100_001}")
        == ["a"]
    )


def test_parsing_continues_after_malformed_comments_and_unescaped_brackets():
    assert extract_text_blocks("a<!-->b<!--->c<!-- <p>x --!>d < e &amp") == [
        "abcd < e &"
    ]


def test_decode_tree_matches_brute_force_optimum():
    rng = random.Random(9)
    for _ in range(200):
        parents = [rng.randrange(node) if node else 0 for node in range(7)]
        log_odds = [rng.uniform(-3, 3) for _ in parents]
        consistent = [
            list(labels)
            for labels in product([False, True], repeat=7)
            if all(
                labels[node]
                == any(labels[c] for c in range(1, 7) if parents[c] == node)
                for node in set(parents)
            )
        ]
        best = max(
            consistent,
            key=lambda labels: sum(
                score for score, selected in zip(log_odds, labels) if selected
            ),
        )
        assert extraction.decode_tree(parents, log_odds) == best
