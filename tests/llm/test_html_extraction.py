"""Test main text extraction on HTML pages outside the decision tree's training set."""

import html
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    assert_columns_preserved,
    count_rows_by,
    create_test_df,
    generate_prose,
)
from variantry.llm import queries
from variantry.llm.decision_tree import fit_tree, predict
from variantry.llm.html_blocks import extract_text_blocks
from variantry.llm.html_extraction import extract_main_text, train_block_classifier
from variantry.llm.labelled_pages import generate_training_pages

ONE = generate_prose(1, 50)
TWO = generate_prose(2, 35)
OTHER = generate_prose(3, 40)
MENU = "<ul><li><a href=/a>Home</a><li><a href=/b>About us</a></ul>"
PAGES = {
    None: "",
    "": "",
    " <!-- only a comment": "",
    f"<nav>{MENU}</nav><footer>{OTHER}</footer>": "",
    "Just some text & no <> markup": "Just some text & no <> markup",
    "<article><h1>A &amp; B&#33;</h1><p>x<b>y</b>\n z<br>&lt;p&gt;&nbsp;&euro;<p>Ok.<![odd[ ]><div": (
        "A & B!\n\nxy z <p> €\n\nOk."
    ),
    f"""<head><title>T</title><script>var p = "</p><p>no"</script><style>p {{}}</style></head>
    <body class="has-sidebar"><div class="cookieBanner"><p>{OTHER}</p><button>OK</button></div>
    <header><h1>Site</h1>{MENU}</header><main><article><h1>Title</h1><p>{ONE}</p>
    <div class="ad-slot">{OTHER}</div><p hidden>{OTHER}</p><h2>Part</h2>
    <p>See <a href="/x" title="a>b">this</a> now.</p>
    <form><p>Sign up</p><input></form></article><section class="comments"><article><p>{OTHER}</p></article></section>
    </main><aside><p>{OTHER}</p></aside>""": f"Title\n\n{ONE}\n\nPart\n\nSee this now.",
    f"<form><div id=top_nav>{MENU}</div><div id=content><h1>Title</h1><p>{ONE}<p>No.</div><div id=footer>{OTHER}": (
        f"Title\n\n{ONE}\n\nNo."
    ),
    f"<div>{MENU}</div><div><h1>A title</h1><p>{ONE}</p><p>{TWO}</p></div><div>{MENU}</div><div>© 2025 Us</div>": (
        f"A title\n\n{ONE}\n\n{TWO}"
    ),
    f"<header><h1>Site</h1><p>Our motto</p></header><div class=x1><h1>A title</h1><p>{ONE}<p>Yes.<p>{TWO}</div>"
    f"<div class=x2><div><a href=/u>reader</a><p>{OTHER}</p></div></div>": f"A title\n\n{ONE}\n\nYes.\n\n{TWO}",
    "<article>"
    + "<div>" * 5000
    + f"<p>{ONE}</p></span>" * 5000: "\n\n".join([ONE] * 5000),
}


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_classifier(generate_training_pages(spark))


def test_sample_pages(spark, sample):
    expected = Counter()
    for page in sample.rows("pages"):
        article = (
            (page["html"] or "").partition("<article>")[2].partition("</article>")[0]
        )
        blocks = (
            html.unescape(re.sub("<[^>]*>", " ", block)).split()
            for block in re.split("<p>", article)
        )
        text = "\n\n".join(" ".join(words) for words in blocks if words)
        expected[page["page_id"], page["url"], text, len(text)] += 1
    assert count_rows_by(queries.html_extraction(spark, sample.folder), "*") == expected


def test_handles_edge_cases_and_boilerplate(spark, tree):
    pages = [(None, page, "replaced") for page in 2 * list(PAGES)]
    rows = extract_main_text(
        create_test_df(spark, pages, "page_id long, html string, text string"), tree
    ).collect()
    assert_columns_preserved(rows)
    assert [row.text for row in rows] == 2 * list(PAGES.values())


def test_held_out_accuracy(spark, tree):
    rows = extract_main_text(generate_training_pages(spark, seed=1), tree).collect()
    actual, expected = (
        Counter(word for row in rows for word in row[column].split())
        for column in ("text", "main_text")
    )
    assert (
        actual["story"] > 0.98 * expected["story"]
        and actual["other"] < 0.02 * expected["story"]
    )


def test_classifier_learns_from_custom_labels(spark):
    train_df = spark.createDataFrame(
        [(f"{MENU}<p>{ONE}", "Home\n\nAbout us")] * 5, "html string, main_text string"
    )
    assert (
        extract_main_text(train_df, train_block_classifier(train_df)).first().text
        == "Home\n\nAbout us"
    )
    assert train_block_classifier(train_df.limit(0)) is False


def test_link_density():
    blocks = extract_text_blocks(
        "<p>one <a href=/>two three</a> four<p><a name=top>five</a>"
    )
    assert [(block.n_words, block.link_density) for block in blocks] == [
        (4, 0.5),
        (1, 0.0),
    ]


def test_tree_fits_xor_of_two_features():
    features = np.random.default_rng(0).integers(0, 10, (2000, 3)).astype(float)
    labels = (features[:, 0] > 3) ^ (features[:, 2] > 6)
    assert (
        predict(fit_tree(features[:1000], labels[:1000], 4, 1), features[1000:])
        == labels[1000:]
    ).all()
