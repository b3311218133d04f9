"""Cutting pages into blocks, and extracting the text of a whole table of pages."""

import time

import pytest

from lakeline.llm import html_text


def shapes(html):
    return [(b.text, b.place.leaf, sorted(b.place.names)) for b in html_text.leaf_blocks(html)]


@pytest.mark.parametrize("open_form, closed_form", [
    ("<ul><li>a<li>b<ul><li>c<li>d</ul><li>e</ul>", "<ul><li>a</li><li>b<ul><li>c</li><li>d</li></ul></li><li>e</li></ul>"),
    ("<ol><li><div>a<li>b</ol>", "<ol><li><div>a</div></li><li>b</li></ol>"),
    ("<dl><dt>a<dd>b<dt>c<dd>d</dl>", "<dl><dt>a</dt><dd>b</dd><dt>c</dt><dd>d</dd></dl>"),
    ("<table><thead><tr><th>a<th>b<tbody><tr><td>c<td>d<tr><td>e</table>",
     "<table><thead><tr><th>a</th><th>b</th></tr></thead><tbody><tr><td>c</td><td>d</td></tr><tr><td>e</td></tr></tbody></table>"),
    ("<table><tr><td><table><tr><td>a<td>b</table><td>c</table>",
     "<table><tr><td><table><tr><td>a</td><td>b</td></tr></table></td><td>c</td></tr></table>"),
])
def test_end_tags_may_be_left_out(open_form, closed_form):
    assert shapes(open_form) == shapes(closed_form)


@pytest.mark.parametrize("item", ["<li>word", "<td>word", "<dd><p>word", "<div>word", "<section><li>word"])
def test_time_grows_in_proportion_to_unclosed_tags(item):
    def seconds(count):
        start = time.process_time()
        assert len(html_text.describe(html_text.leaf_blocks(item * count))) == count
        return time.process_time() - start

    seconds(1000)
    # Eight times the tags would take 64 times as long if every block copied its path.
    assert seconds(40_000) < 24 * max(seconds(5_000), 0.02)


def test_extraction_from_odd_tables(spark):
    model = html_text.train_field(html_text.labelled_pages(200))
    page = "<nav><ul><li><a href=/>Home</a><li><a href=/x>About</a></ul></nav><article><h1>A title</h1><p>Some plain text here, long enough.</p></article>"
    rows = [(1, "u", page, "clash"), (1, "u", page, "clash"), (2, None, None, None), (3, "v", "", "x"), (None, "w", "<script>no text</script>", "x")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")
    found = sorted(map(str, html_text.extract_text(pages, model).collect()))
    text = "A title\n\nSome plain text here, long enough."
    assert found == sorted(f"Row(page_id={i}, url={u!r}, text={t!r})" for i, u, t in [(1, "u", text), (1, "u", text), (2, None, ""), (3, "v", ""), (None, "w", "")])
    assert html_text.extract_text(pages.limit(0), model).count() == 0
