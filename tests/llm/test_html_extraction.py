"""Tests for HTML main text extraction. The pages defined in this module are synthetic."""

import html
import itertools
import random
import re

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from scoreloom.llm.html_blocks import FEATURES, flatten
from scoreloom.llm.html_extraction import BlockClassifier, Split
from scoreloom.llm.labelled_pages import generate_labelled_pages
from scoreloom.llm.queries import main_texts
from tests.helpers import get_query_plan
from tests.llm import corpus

FIRST, SECOND, CHATTER = (
    " ".join(corpus.prose(seed, n_words).split())
    for seed, n_words in enumerate([70, 45, 30])
)
BODY = f"<h1>A title</h1><p>{FIRST}<p>Short.</p><h2>Next</h2><p>{SECOND} <a href=/x>a link</a></p>"
MAIN_TEXT = f"A title\n\n{FIRST}\n\nShort.\n\nNext\n\n{SECOND} a link"
MENU = "<ul><li><a href=/>Home</a><li><a href=/a>All the news</a><li><a href=/b>About</a></ul>"

LAYOUTS = {
    "elements": f"""<header><h1>Site</h1>{MENU}</header><main><article>{BODY}<footer>Filed under things</footer>
        </article><section id=comments><article><p>{CHATTER}</p></article></section></main>
        <aside><p>{CHATTER}</p></aside><form><p>Write to us</p><select><option>One</select></form>""",
    "class_names": f"""<div class=cookieNotice>{CHATTER}</div><div id=top-nav>{MENU}</div><div class='post story'>{BODY}
        <div class="ad-slot">{CHATTER}</div></div><div class="post-comments"><p>{CHATTER * 9}</p></div>""",
    "no_hints": f"""<div>{MENU}</div><div>We ask for your consent</div><div>{BODY}</div><div>{MENU}</div>
        <div>&copy; 2020 The makers of this page</div>""",
    "table": f"<table><tr><td>{MENU}<td>{BODY}<tr><td colspan=2>&copy; The makers of this page</table>",
    "wrapped": f"<form><div class=with-sidebar><nav>{MENU}</nav><article>{BODY}</article></div></form>",
    "long_furniture": f"""<div class=ad>{CHATTER * 9}</div><div><h1>The name of this site</h1>{CHATTER * 4}</div>
        <article>{BODY}</article><div><p>{CHATTER * 9}<p>{CHATTER}</div><footer>{CHATTER * 9}</footer>""",
    "own_header": f"<article><header>{BODY.replace('</h1>', '</h1></header>')}<div hidden>{CHATTER}</div></article>",
    "nested_comments": f"<article>{BODY}<section>{f'<article><p>{CHATTER}</p></article>' * 9}</section></article>",
    "nested_body": f"<article>{BODY.replace('</h1>', '</h1><article>')}</article></article>",
    "traits": f"""<header><h1>Site</h1></header><article class="post category-social tag-ads has-comments">
        {BODY.replace("h1", "h2")}</article><footer>{CHATTER}</footer>""",
    "joined_names": f"""<main><div id=mainnav>Go to</div><div class=commentary>{BODY}</div>
        <ol class=commentlist><li><p>{CHATTER}</ol><div id=rightsidebar><p>{CHATTER}</div></main>""",
    "topic_names": f"""<nav>{MENU}</nav><article><h1>A title</h1><section id=related-work><p>{FIRST}<p>Short.</section>
        <section id=discussion><h2 id=market-share>Next</h2><p>{SECOND} <a href=/x>a link</a></section></article>""",
    "side_effects": f"""<article>{BODY.replace("<h2>", "<div id=side-effects><h2>")}</div>
        <div class=related><h3>More</h3>{MENU}</div></article>""",
    "sidebar_wrapper": f"""<div class=content-sidebar-wrap><article>{BODY.replace("h1", "h2")}</article>
        <aside>{CHATTER}</aside></div>""",
    "form_wrapper": f"<form><div>{MENU}</div><div>{BODY.replace('h1', 'h2')}</div><footer>{CHATTER}</footer></form>",
    "unclosed_inline": f"<article>{BODY.replace('<h2>', '<span class=share><i>Share</span><h2>')}</article>",
    "empty_comments": f"<article>{BODY.replace('<h2>', '<!--><h2><!--->')}</article>",
    "inline_advert": f"<article>{BODY.replace(' <a ', ' <span class=ad>Buy <b>this</b> now</span> <a ')}</article>",
}


@pytest.fixture(scope="module")
def classifier(spark):
    return BlockClassifier.fit(generate_labelled_pages(spark))


def make_pages_df(spark, *sources: str | None, **columns):
    return spark.createDataFrame(
        pa.table({"html": pa.array(sources, pa.string()), **columns})
    )


def extract_expected_article(source: str) -> str:
    parts = re.split(
        "</?p>|</?h1>", re.search("<article>(.*)</article>", source, re.DOTALL)[1]
    )
    return "\n\n".join(
        filter(
            None,
            (
                " ".join(html.unescape(re.sub("<.*?>", "", part)).split())
                for part in parts
            ),
        )
    )


def without_telling_markup(source: str) -> str:
    return re.sub(
        r"<(/?)(?:article|aside|div|footer|form|header|main|nav|section)\b[^>]*>",
        r"<\1div>",
        source,
    )


def test_extracts_full_articles_from_provided_pages(spark, given_dir):
    pages = corpus.read_table(given_dir, "pages").to_pylist()
    expected = [
        (
            page["page_id"],
            page["url"],
            text := extract_expected_article(page["html"]),
            len(text),
        )
        for page in pages
    ]
    assert sorted(map(tuple, main_texts(spark, given_dir).collect())) == sorted(
        expected
    )


def test_uses_count_features_when_semantic_markup_is_missing(
    spark, given_dir, classifier
):
    def predict(node: Split | bool, features: dict) -> bool:
        while isinstance(node, Split):
            used_features.add(node.feature)
            node = (
                node.at_most if features[node.feature] <= node.threshold else node.above
            )
        return node

    sources = corpus.read_table(given_dir, "pages")["html"].to_pylist()
    used_features = set()
    rows = classifier.extract(
        make_pages_df(spark, *map(without_telling_markup, sources), source=sources)
    ).collect()
    assert sum(
        row.text == extract_expected_article(row.source) for row in rows
    ) >= 0.95 * len(rows)
    for row in rows:
        main_blocks = [
            text
            for text, values in zip(*flatten(row.html))
            if predict(classifier.root, dict(zip(FEATURES, values)))
        ]
        assert row.text == "\n\n".join(main_blocks)
    assert {"sibling_words", "link_density"} <= used_features


@pytest.mark.parametrize("layout", LAYOUTS)
def test_generalizes_to_unseen_layouts(spark, classifier, layout):
    assert (
        classifier.extract(make_pages_df(spark, LAYOUTS[layout])).first().text
        == MAIN_TEXT
    )


def test_semantic_markup_takes_precedence_over_word_counts(spark, classifier):
    def make_paragraphs(tag: str) -> list[str]:
        return [
            " ".join([tag] * rng.choice([1, 2, 5, 12, 40, 300]))
            for _ in range(rng.randint(1, 5))
        ]

    def render_section(tag: str, texts: list[str]) -> str:
        templates = [
            "<p>{}</p>",
            "<div>{}</div>",
            "<section><h2>{}</h2></section>",
            "<ul><li>{}</ul>",
            MENU + "<p>{}</p>",
        ]
        return f"<{tag}>{''.join(rng.choice(templates).format(text) for text in texts)}</{tag}>"

    rng = random.Random(0)
    pages = [
        {
            tag: make_paragraphs(tag)
            for tag in rng.sample(["article", "aside", "footer"], 3)
        }
        for _ in range(500)
    ]
    sources = [
        "".join(itertools.starmap(render_section, page.items())) for page in pages
    ]
    actual = [
        row.text for row in classifier.extract(make_pages_df(spark, *sources)).collect()
    ]
    assert actual == ["\n\n".join(page["article"]) for page in pages]


@pytest.mark.parametrize(
    "source, blocks",
    [
        (
            "<p>a<b>b</b> \n c&nbsp;&amp;amp; &#x1F600;&#65 1 < 2",
            ["ab c &amp; 😀A 1 < 2"],
        ),
        (
            "<title>t</title><script>if (a<b) x='</p>'</script><!-- <p>no --><STYLE>p{}</STYLE>yes",
            ["yes"],
        ),
        (
            "<p title='a>b'>one<br>two<br> <br>three<hr>four",
            ["one two", "three", "four"],
        ),
        (
            "</div></p><div style='display: none'>no<p>no</div>yes<script>never closed",
            ["yes"],
        ),
        (
            "<svg><text>no</text><path/></svg>yes &#" + "9" * 5_000 + ";<a href='cut",
            ["yes \N{REPLACEMENT CHARACTER}"],
        ),
    ],
    ids=["references", "unshown", "breaks", "stray", "extreme"],
)
def test_flatten_handles_edge_case_markup(source, blocks):
    assert flatten(source)[0] == blocks


def test_features_include_word_count_and_link_density_of_adjacent_blocks():
    middle_features = dict(
        zip(FEATURES, flatten("<p><a href=x>a b</a> c d<p>e f g<p><a href=y>h")[1][1])
    )
    assert list(middle_features.values())[:6] == [3, 0, 4, 0.5, 1, 1]


@given(
    st.lists(
        st.sampled_from(
            "<|>|</|/>| |p|a|div|li|td|br|main|aside|svg|script|!--|-|=|'|x|&#|href".split(
                "|"
            )
        )
    )
)
def test_flatten_handles_arbitrary_malformed_html(parts):
    texts, features = flatten("".join(parts))
    assert len(texts) == len(features) and all(
        text == " ".join(text.split()) != "" for text in texts
    )


def test_handles_null_empty_deeply_nested_and_long_pages(spark, classifier):
    long_page = "<article>" + "<div>" * 20_000 + f"<p>{FIRST}" * 5_000
    extracted_df = classifier.extract(
        make_pages_df(
            spark, None, "", MENU, long_page, long_page, text=[1] * 5, n_chars=[2] * 5
        )
    )
    assert extracted_df.columns == [
        "html",
        "n_chars",
        "text",
    ] and "Exchange" not in get_query_plan(extracted_df)
    assert sorted(row.text for row in extracted_df.collect()) == [
        "",
        "",
        "",
        *["\n\n".join([FIRST] * 5_000)] * 2,
    ]


def test_fit_learns_from_custom_labels(spark):
    page = f"<article>{BODY}</article>{MENU}"
    labelled_df = make_pages_df(
        spark, *[page] * 9, None, main_text=["Home\n\nAll the news\n\nAbout"] * 10
    )
    assert (
        BlockClassifier.fit(labelled_df)
        .extract(make_pages_df(spark, page))
        .first()
        .text
        == "Home\n\nAll the news\n\nAbout"
    )
    assert BlockClassifier.fit(labelled_df.filter("html IS NULL")) == BlockClassifier(
        True
    )
