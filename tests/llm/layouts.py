"""Synthetic web pages in varied layouts, each with its ground-truth main text."""

import random

from tests.llm.texts import generate_text

WRAPPERS = [
    "<article>{}</article>",
    "<main>{}</main>",
    "<div>{}</div>",
    "<div class=k0>{}</div>",
    "<td>{}</td>",
]
PARAGRAPHS = [
    "<p>{}</p>",
    "<p>{}",
    "{}<br><br>",
    "<div>{}</div>",
    "<div class=k1><p>{}</div>",
    "<section>{}</section>",
]
INLINE_BOILERPLATE = [
    "<div class=advert>Buy this today</div>",
    "<div><img src=x></div>",
    "<div class=k2><script>show('</div>')</script></div>",
    "<aside><p>Did you know?</p></aside>",
    "<div><a href=1>Share</a> | <a href=2>Print</a></div>",
]


def generate_random_page(seed: int) -> tuple[str, str]:
    """Return a page's HTML and main text. Boilerplate class names are semantic on half the pages, otherwise opaque."""
    rng = random.Random(seed)
    use_semantic_classes = rng.random() < 0.5
    paragraph_template = rng.choice(PARAGRAPHS)

    def make_text(max_words: int) -> str:
        return generate_text(rng.random(), rng.randint(1, max_words))

    def div(class_name: str, inner_html: str) -> str:
        return f"<div class={class_name if use_semantic_classes else class_name[::-1]}>{inner_html}</div>"

    headline = make_text(9)
    texts = [make_text(90) for _ in range(rng.randint(1, 8))]
    body = "".join(
        paragraph_template.format(text) + rng.choice([*INLINE_BOILERPLATE, *[""] * 15])
        for text in texts
    )
    menu = (
        "<ul>"
        + "".join(f"<li><a href=/>{make_text(2)}</a></li>" for _ in range(6))
        + "</ul>"
    )
    comments = "".join(
        div("comment", f"<b>{make_text(2)}</b><p>{make_text(120)}</p>")
        for _ in range(rng.randrange(8))
    )
    parts = [
        div("notice", f"<p>{make_text(30)}</p>"),
        div("menu", menu),
        rng.choice(WRAPPERS).format(f"<h1>{headline}</h1>{body}"),
        div("comments", comments),
        div("sidebar", f"<h3>{make_text(3)}</h3><p>{make_text(80)}</p>{menu}"),
        div("footer", make_text(25)),
    ]
    return f"<html><body>{''.join(parts)}</body></html>", " ".join([headline, *texts])
