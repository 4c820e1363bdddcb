"""Synthetic web pages in a range of layouts, each paired with its expected article text."""

import random
from zlib import crc32

from tests.llm.corpus import make_paragraph, make_sentences

PAGE_TEMPLATES = ("semantic", "named", "anonymous", "table", "flat")
BODY_STYLES = ("paragraphs", "wrapped", "breaks", "parts", "rich")
COMMENT_PLACEMENTS = ("none", "beside", "within")
LAYOUTS = [
    (template, style, placement)
    for template in PAGE_TEMPLATES
    for style in BODY_STYLES
    for placement in COMMENT_PLACEMENTS
]


def page(seed, template, body_style, comment_placement):
    """Return a page's HTML and main text. Only the ``semantic`` and ``named`` templates label containers by role."""
    rng = random.Random(f"{seed} {template} {body_style} {comment_placement}")

    def make_text(min_sentences, max_sentences):
        return make_paragraph(rng.random(), rng.randint(min_sentences, max_sentences))

    def make_label(num_words):
        return make_sentences(rng.random(), 1, num_words)[0].rstrip(".")

    def wrap(tag, css_class, *children):
        tag = tag if template == "semantic" else "div"
        css_class = (
            css_class
            if template in ("semantic", "named")
            else f"x{crc32(css_class.encode(), seed)}"
        )
        return f'<{tag} class="{css_class}">{"".join(children)}</{tag}>'

    def make_links(num_links, num_words):
        return (
            "<ul>"
            + "".join(
                f'<li><a href="/{i}">{make_label(num_words)}</a></li>'
                for i in range(num_links)
            )
            + "</ul>"
        )

    title = make_label(5)
    blocks = [make_text(2, 6) for _ in range(rng.randint(2, 6))]
    advert = wrap(
        "aside",
        "advert",
        f'<span>Advertisement</span><p>{make_label(7)} <a href="/buy">{make_label(2)}</a></p>',
    )
    html_blocks = [f"<p>{block}</p>" for block in blocks]
    if body_style == "wrapped":
        html_blocks = [wrap("div", "block", block) for block in html_blocks]
    elif body_style == "breaks":
        html_blocks = [wrap("div", "text", "<br><br>".join(blocks))]
    elif body_style == "parts":
        midpoint = len(html_blocks) // 2
        html_blocks = [
            wrap("section", "part", *html_blocks[:midpoint]),
            advert,
            wrap("section", "part", *html_blocks[midpoint:]),
        ]
    elif body_style == "rich":
        heading, *items = (make_label(3) for _ in range(4))
        blocks[1:1] = [heading, *items]
        html_blocks[1:1] = [
            advert,
            f"<h2>{heading}</h2><ul>",
            *[f"<li><b>{item}</b>" for item in items],
            "</ul>",
        ]

    num_replies = rng.randint(1, 12)
    replies = [
        wrap("div", "reply", f"<b>{make_label(1)}</b><p>{make_text(1, 5)}</p>")
        for _ in range(num_replies)
    ]
    thread = wrap(
        "section",
        "comments",
        rng.choice(["<h3>Comments</h3>", f"<h2>{num_replies} replies</h2>"]),
        *replies,
    )
    article = "".join(
        [f"<h1>{title}</h1>", *html_blocks, thread * (comment_placement == "within")]
    )
    main = (
        article if template == "flat" else wrap("article", "post", article)
    ) + thread * (comment_placement == "beside")
    sidebar = wrap(
        "aside",
        "sidebar",
        f"<h3>{make_label(2)}</h3><p>{make_text(1, 4)}</p>",
        make_links(5, 5),
    )
    content = (
        f"<table><tr><td>{sidebar}<td>{main}</table>"
        if template == "table"
        else wrap("main", "page", main, sidebar)
    )
    cookie_notice = wrap(
        "dialog",
        "notice",
        f"<p>This site uses cookies. {make_text(1, 2)}</p><button>OK</button>",
    )
    header = wrap("header", "masthead", f"<p>{make_label(6)}</p>", make_links(6, 1))
    footer = wrap(
        "footer", "footer", f"<p>© 2026 {make_text(1, 2)}</p>", make_links(3, 1)
    )
    return (
        f"<html><body>{cookie_notice}{header}{content}{footer}</body></html>",
        "\n".join([title, *blocks]),
    )
