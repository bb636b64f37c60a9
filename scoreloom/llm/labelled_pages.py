"""Generate the small labelled dataset that the block classifier trains on by default.

The pages are synthetic: common layouts filled with a placeholder word, since the classifier only sees counts. Each
layout appears with semantic markup, without it, with a mix of both, and with misleading names and wrappers.
"""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

N_SYNTHETIC_PAGES = 1_000

# Page sections as (semantic markup, content template). In a template, {a-b} expands to between a and b words.
_LINKS_TEMPLATE = "<ul>" + "<li><a href=#>{1-3}</a></li>" * 4 + "</ul>"
_TEASERS_TEMPLATE = "<h3>{1-3}</h3><ul>" + "<li><a href=#>{4-12}</a></li>" * 3 + "</ul>"
_COMMENT_TEMPLATE = "<div><div><a href=#>{1-2}</a> {2-4}</div><p>{3-110}</p></div>"
_LEADING_BOILERPLATE = (
    ("div class=cookie-notice", "{12-70} <a href=#>{1-3}</a>"),
    ("header", "<div><a href=#>{1-3}</a></div><div>{3-9}</div>"),
    ("header", "<h1>{1-9}</h1><p>{3-9}</p>"),
    ("nav", _LINKS_TEMPLATE),
    (
        "div class=breadcrumb",
        "<a href=#>{1-1}</a> / <a href=#>{1-2}</a> / <a href=#>{1-3}</a>",
    ),
    ("div class=ad", "{2-50}"),
)
_TRAILING_BOILERPLATE = (
    ("div class=share", "<a href=#>{1-2}</a> <a href=#>{1-2}</a>"),
    ("section id=comments", "<h3>{1-2}</h3>" + _COMMENT_TEMPLATE * 2),
    ("aside", _TEASERS_TEMPLATE + "<p>{8-120}</p>"),
    ("div class=related", _TEASERS_TEMPLATE),
    ("div id=discussion", "<h3>{1-2}</h3>" + _COMMENT_TEMPLATE * 2),
    ("div class=disclaimer", "<p>{5-60}</p>"),
    ("form", "<p>{4-15}</p><label>{1-2}</label><input>"),
    ("div class=ad", "{2-50}"),
    ("footer", "<p>{4-60}</p><div><a href=#>{1-2}</a> | <a href=#>{1-2}</a></div>"),
)
# Boilerplate inserted within an article, distinguishable from it by markup.
_INLINE_BOILERPLATE = (
    "<div class=ad>{2-120}</div>",
    "<span class=ad>{1-20}</span>",
    "<aside><p>{5-60}</p></aside>",
    "<footer>{2-12}</footer>",
    "<div class=share>{1-3}</div>",
    "<span class=share>{1-2}</span>",
    "<div class=notice>{4-40}</div>",
    f"<div class=related>{_TEASERS_TEMPLATE}</div>",
    f"<section id=comments>{'<article><p>{3-90}</p></article>' * 3}</section>",
    f"<div>{_LINKS_TEMPLATE}</div>",
    _LINKS_TEMPLATE,
    _LINKS_TEMPLATE,
)
_MISLEADING_WRAPPERS = (
    "form",
    "div class=sidebar-layout",
    "div id=nav-offset",
    "div class=modal-root",
)
_MISLEADING_SECTIONS = (
    "section id=social-life",
    "div class=side-notes",
    "section id=copyright-law",
    "section",
)
# Article blocks as (markup, min words, max words).
_BODY_TEMPLATES = (
    *[("<p>{}</p>", 15, 120)] * 4,
    *[("<p>{}</p>", 1, 15)] * 2,
    ("<p>{}</p>", 120, 400),
    ("<section><h2>{}</h2></section>", 1, 12),
    ("<section><p>{}</p></section>", 1, 300),
    ("<h2>{}</h2>", 1, 8),
    ("<ul><li>{}</li></ul>", 1, 20),
    ("<blockquote>{}</blockquote>", 5, 40),
    ("<div>{}</div>", 1, 8),
    ("<div>{}</div>", 8, 300),
)


def generate_labelled_pages(spark: SparkSession) -> DataFrame:
    """Return a deterministic DataFrame of synthetic ``html`` pages and their ``main_text``."""
    pages = [_generate_page(random.Random(seed)) for seed in range(N_SYNTHETIC_PAGES)]
    return spark.createDataFrame(pa.table(list(zip(*pages)), ["html", "main_text"]))


def _generate_page(rng: random.Random) -> tuple[str, str]:
    semantic_prob = rng.choice([0, 0.6, 1])
    boilerplate_prob = rng.choice([0.25, 0.7])

    def fill_template(template: str) -> str:
        head, *rest = template.split("{")
        segments = [part.split("}") for part in rest]
        return head + "".join(
            " word" * rng.randint(*map(int, word_range.split("-"))) + tail
            for word_range, tail in segments
        )

    def wrap_in_tag(markup: str, content: str, is_semantic: bool) -> str:
        return (
            f"<{markup}>{content}</{markup.split()[0]}>"
            if is_semantic
            else f"<div>{content}</div>"
        )

    def render_boilerplate(sections: tuple) -> str:
        sampled = [
            (markup, fill_template(template))
            for markup, template in sections
            if rng.random() < boilerplate_prob
        ]
        return "".join(
            wrap_in_tag(markup, content, rng.random() < semantic_prob)
            for markup, content in sampled
        )

    def render_blocks(templates: list[tuple], word: str) -> tuple[list[str], list[str]]:
        texts, html_blocks = [], []
        for markup, min_words, max_words in templates:
            words = [word] * rng.randint(min_words, max_words)
            texts.append(" ".join(words))
            n_link_words = rng.choice([0, 0, 0, min(len(words) // 2, 6)])
            html_blocks.append(
                markup.format(
                    f"<a href=#>{' '.join(words[:n_link_words])}</a> {' '.join(words[n_link_words:])}"
                )
            )
        return texts, html_blocks

    is_semantic = rng.random() < 0.6
    heading_tag = rng.choice(["h1", "h1", "h2", "p" if is_semantic else "h1"])
    templates = [
        (f"<{heading_tag}>{{}}</{heading_tag}>", 1, 14),
        *rng.choices(_BODY_TEMPLATES, k=rng.choice([1, 1, 2, 3, 5, 9, 14])),
    ]
    if rng.random() < 0.2:
        templates[1:] = [("<p>{}</p>", 1, 12)]
    texts, article = render_blocks(templates, "text")
    if len(article) > 3 and rng.random() < 0.5:
        start = rng.randrange(1, len(article) - 1)
        section = slice(start, rng.randint(start + 2, len(article)))
        article[section] = [
            wrap_in_tag(
                rng.choice(_MISLEADING_SECTIONS), "".join(article[section]), True
            )
        ]
    for inline_template in rng.sample(_INLINE_BOILERPLATE, rng.choice([0, 0, 1, 2])):
        article.insert(
            rng.randint(min(2, len(article)), len(article)),
            fill_template(inline_template),
        )
    title = (
        article.pop(0)
        if heading_tag == "h1" and len(texts) > 3 and rng.random() < 0.2
        else ""
    )
    if rng.random() < 0.15:
        article.insert(0, fill_template(_LINKS_TEMPLATE))
    body = wrap_in_tag(
        rng.choice(["article", "article", "main"]), "".join(article), is_semantic
    )

    # Add hard negatives: boilerplate can have the same structure as the article, and be longer.
    parts = [title + body]
    for tag in rng.sample(
        ["aside", "footer", "div"], rng.choice([0, 1, 2]) * is_semantic
    ):
        _, negative_blocks = render_blocks(
            rng.choices(_BODY_TEMPLATES, k=rng.randint(1, 6)), "word"
        )
        parts.insert(
            rng.randint(0, len(parts)), wrap_in_tag(tag, "".join(negative_blocks), True)
        )
    page = (
        "".join(parts)
        if rng.random() < 0.15
        else render_boilerplate(_LEADING_BOILERPLATE)
        + "".join(parts)
        + render_boilerplate(_TRAILING_BOILERPLATE)
    )
    if heading_tag != "p" and rng.random() < 0.2:
        page = wrap_in_tag(rng.choice(_MISLEADING_WRAPPERS), page, True)
    return f"<html><body>{page}</body></html>", "\n\n".join(texts)
