"""Articles whose text lies in an element with a class that names content. Pages are made up for the test."""

import time

import pytest

from tessera.llm import page_text
from tessera.llm.page_text import PageTree, train

WORDS = "A plain sentence number {} that tells of rivers, bridges and the people who cross them every day."


def page(k, box):
    paragraphs = [WORDS.format(10 * k + i) for i in range(5)]
    inner = "".join(f"<p>{p}</p>" for p in paragraphs)
    menu = "".join(f'<li><a href="/{i}">Part {i}</a></li>' for i in range(6))
    html = f"<html><body><nav class='menu'><ul>{menu}</ul></nav><article>{box.format(inner)}</article><footer>Made in {k}</footer></body></html>"
    return html, "\n\n".join(paragraphs)


@pytest.mark.parametrize(
    "box", ["{}", "<div class='entry-content'>{}</div>", "<div class='post-body'>{}</div>", "<section id='story'>{}</section>", "<div class='text'><div>{}</div></div>"]
)
def test_keeps_the_article_inside_a_content_element(spark, box):
    pages = [page(k, box) for k in range(60)]
    model = page_text.train(spark.createDataFrame([(html,) for html, _ in pages], "html string"))
    assert [model.main_text(html) for html, _ in pages] == [text for _, text in pages]


def test_deeply_nested_pages_take_time_in_proportion():
    # Made-up pages of elements that never end, and end tags of elements that never began.
    def seconds(n):
        start = time.process_time()
        tree = PageTree("<div><b>" * n + "text" + "</section></i>" * n)
        assert len(tree.nodes) == n + 1
        return time.process_time() - start

    seconds(1_000)
    assert seconds(40_000) < 16 * max(seconds(5_000), 0.02)


def test_training_pages_are_whole_and_distinct(spark):
    # Made-up pages, a third of them copies of one.
    story = "<article><p>" + "A plain tale, told in order. " * 10 + "</p></article>"
    rows = [(story,)] * 40 + [(f"<nav><a>Home {i}</a></nav>{story}",) for i in range(80)] + [(None,), ("",)]
    model = train(spark.createDataFrame(rows, "html string"), sample=20)
    assert model.main_text("<div class=menu><a>Home</a></div>" + story) == ("A plain tale, told in order. " * 10).strip()
    assert train(spark.createDataFrame([], "html string")).main_text(story) != ""
