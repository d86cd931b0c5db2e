"""A small synthetic training set of pages with known main text, for use until labelled crawl data is available.

Each page combines a sample of ``HEADER_TEMPLATES``, one of ``BODY_TEMPLATES`` and a sample of ``FOOTER_TEMPLATES``.
They cover markup with semantic tags, with descriptive class names, and with neither. ``{headline}``, ``{article}``
and ``{passage}`` expand to main text; ``{menu}``, ``{teasers}``, ``{line}`` and ``{prose}`` expand to boilerplate.
Only a block's word count matters, so the words themselves are filler.
"""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

HEADER_TEMPLATES = (
    "<header><h1>{line}</h1><nav>{menu}</nav></header>",
    "<header><h1>{line}</h1><p>{line}</p></header>",
    "<nav>{menu}</nav>",
    "<div id=header>{line}{menu}</div>",
    "<div class=cookie-notice><p>{prose}</p></div>",
    "<div class=promo>{prose}</div>",
    "<div>{menu}</div>",
    "<div><h1><a href=/>{line}</a></h1>{menu}</div>",
    "<div>{line}</div>",
    "<div><p>{line} <a href=/>{line}</a></p></div>",
)
BODY_TEMPLATES = (
    "<main><article>{headline}{article}</article></main>",
    "<article>{headline}{article}<div class=ad>{prose}</div>{article}{teasers}</article>",
    "<article><header>{headline}<p>{line}</p></header>{article}<footer>{menu}</footer></article>",
    "<article>{article}</article>",
    "<div id=content>{headline}{article}<div><a href=/>{line}</a></div>{article}</div>",
    "<main><div>{menu}</div><div>{headline}{article}</div><div>{teasers}</div><div><p>{line}</p></div></main>",
    "<article>{headline}<div><p>{passage}</p>{article}</div><div><p>{passage}</p>{article}</div></article>",
    "{headline}<div class=post-body>{article}</div>",
    "<div>{headline}{article}</div>",
    "<div>{headline}{article}{teasers}<form><p>{line}</p></form></div>",
    "<div>{article}<p>{passage}</p>{article}</div>",
    "<table><tr><td>{menu}<div>{line}</div><td>{headline}{article}<tr><td>{menu}<td>{line}</table>",
)
FOOTER_TEMPLATES = (
    "<aside><h3>{line}</h3><p>{prose}</p>{teasers}</aside>",
    "<section id=comments><h2>{line}</h2><article><p>{prose}</p></article><form><p>{line}</p></form></section>",
    "<footer><p>{prose}</p></footer>",
    "<div class=sidebar><p>{prose}</p>{menu}</div>",
    "<div id=footer>{prose}</div>",
    "<div><h3>{line}</h3>{teasers}</div>",
    "<div><div><a href=/>{line}</a><p>{prose}</p></div><div><a href=/>{line}</a><p>{prose}</p></div></div>",
    "<div><p>{line}</p></div>",
    "<div>{line}</div>",
)
WRAPPER_TEMPLATES = (
    "{}",
    "{}",
    "<div>{}</div>",
    "<main>{}</main>",
    "<div class=content>{}</div>",
)
# Pages with only article content, or with none.
PLAIN_PAGE_TEMPLATES = (
    "{article}",
    "<div>{passage}</div>",
    "<header><h1>{line}</h1></header><nav>{menu}</nav>{headline}{article}<footer>{line}</footer>",
    "<header>{line}</header><nav>{menu}</nav>{teasers}<footer><p>{prose}</p></footer>",
)


def generate_training_pages(
    spark: SparkSession, pages_per_body: int = 70, seed: int = 0
) -> DataFrame:
    """Generate (``html``, ``main_text``) rows for each of the ``BODY_TEMPLATES``, with random block lengths."""
    rng = random.Random(seed)

    def sample_templates(templates: tuple[str, ...]) -> str:
        return "".join(rng.sample(templates, rng.randint(0, 2)))

    def build_layout(body: str) -> str:
        return (
            sample_templates(HEADER_TEMPLATES)
            + rng.choice(WRAPPER_TEMPLATES).replace(
                "{}", body + sample_templates(FOOTER_TEMPLATES)
            )
            + sample_templates(FOOTER_TEMPLATES)
        )

    layouts = map(build_layout, BODY_TEMPLATES * pages_per_body)
    pages = [
        _render_page(layout, rng)
        for layout in [*layouts, *PLAIN_PAGE_TEMPLATES * (pages_per_body // 2)]
    ]
    return spark.createDataFrame(
        pa.table(list(zip(*pages)), names=["html", "main_text"])
    )


def _render_page(layout: str, rng: random.Random) -> tuple[str, str]:
    content_blocks = []

    def make_filler(min_words: int, max_words: int, word: str = "other") -> str:
        return " ".join([word] * rng.randint(min_words, max_words))

    def add_content(min_words: int, max_words: int, n_linked: int = 0) -> str:
        content_blocks.append(make_filler(min_words, max_words, "story"))
        return content_blocks[-1].replace("story", "<a href=/more>story</a>", n_linked)

    def make_link_list(min_words: int, max_words: int) -> str:
        return f"<ul>{''.join(f'<li><a href=/>{make_filler(min_words, max_words)}</a>' for _ in range(rng.randint(2, 5)))}</ul>"

    section_renderers = (
        lambda: f"<p>{add_content(20, 150)}</p>",
        lambda: f"<p>{add_content(1, 20)}</p>",
        lambda: f"<p>{add_content(6, 30, rng.randint(1, 5))}</p>",
        lambda: f"<p>{add_content(5, 60)}</p><p>{add_content(1, 6, 6)}</p><p>{add_content(5, 60)}</p>",
        lambda: f"<h2>{add_content(1, 8)}</h2><p>{add_content(10, 90)}</p>",
        lambda: f"<ul><li>{add_content(1, 12)}<li>{add_content(1, 12)}</ul>",
        lambda: f"<div>{add_content(25, 120)}</div>",
        lambda: f"<p>{add_content(5, 60)}</p><table><tr><td>{add_content(1, 4)}<td>{add_content(1, 9)}</table><p>{add_content(5, 60)}</p>",
    )
    placeholder_renderers = {
        "headline": lambda: f"<h1>{add_content(1, 14)}</h1>",
        "article": lambda: "".join(
            rng.choice(section_renderers)() for _ in range(rng.randint(1, 6))
        ),
        "passage": lambda: add_content(1, 30),
        "menu": lambda: make_link_list(1, 2),
        "teasers": lambda: make_link_list(4, 14),
        "line": lambda: make_filler(1, 12),
        "prose": lambda: make_filler(5, 70),
    }
    return re.sub(
        r"\{(\w+)\}", lambda match: placeholder_renderers[match[1]](), layout
    ), "\n\n".join(content_blocks)
