import random
import re

import pytest

from stowage.llm.page_text import page_text, page_texts, page_texts_job
from stowage.session import read_table

CASES = {
    "paragraphs": ("<p>One <b>two</b>\n three<p>Four<br>five</p> six", "One two three\n\nFour\nfive\n\nsix"),
    "hidden": (
        "<title>T</title><style>p{}</style><script>if (a</p>b) {}</script><p hidden>x</p><div style='color:red; DISPLAY: none'>y"
        "<p>z</p></div><noscript>n</noscript><p aria-hidden=true>shown</p><!-- c > --><input type=hidden value=v>", "shown",
    ),
    "lists": (
        "<ul><li>a<li>b<ol start=3><li>c</li><li>d</ol></ul>end", "- a\n- b\n  3. c\n  4. d\n\nend",
    ),
    "table": (
        "<table><caption>Sizes</caption><tr><th>Name<th>Width<tr><td>A long name<td>7<tr><td colspan=2>all of it</table>",
        "Sizes\nName         Width\nA long name  7\nall of it",
    ),
    "text in a row": ("<table><tr>loose<td>a<td>b</table>", "loose\na  b"),
    "pre": ("a<pre>\n x  y\n   z\n</pre>b", "a\n\n x  y\n   z\n\nb"),
    "pre keeps empty lines": ("<pre>\n\n\n x\n\n</pre>b<pre>\r\ny</pre>", " x\n\n\nb\n\ny"),
    "rowspan": ("<table><tr><td rowspan=2>A<td>B<tr><td>C<tr><td>D<td>E</table>", "A  B\n   C\nD  E"),
    "rowspan ends with its section": ("<table><tbody><tr><td rowspan=9>A<td>B<tbody><tr><td>C</table>", "A  B\nC"),
    "wide cells": (f"<table><tr><td>{'w' * 90}<td>1<tr><td>x<td>2</table>", f"{'w' * 90}  1\nx{' ' * 91}2"),
    "wide colspan": ("<table><tr><td colspan=5000>all<td>b<tr><td>c<td colspan=999>d<td>e</table>", "all   b\nc  d  e"),
    "style sheets": (
        "<p class='note h'>x</p><style>/* .s{display:none} */ .h, #i {color: red; display:none} p.k{visibility:hidden}"
        "@media print {.s{display:none} p{display:none}} div .s{display:none} .l{display:none} b.l{display:inline}</style>"
        "<style media=print>.s{display:none}</style><p id=i>x</p><p class=k>x</p><div class=s>a</div><b class=l>b</b>"
        "<i class=l>x</i><i class=l style='display:inline'>c</i>", "a\nbc",
    ),
    "later rules": ("<b class='m k'>a</b><style>.m{display:none} .k{display:inline} .k{visibility:hidden} .m{visibility:visible}</style>", "a"),
    "important rules": ("<style>.h{display:none !important}</style><b class=h style='display:inline'>x</b>a", "a"),
    "entities": ("&lt;b&gt; &copy;&nbsp;A &amp;amp; &eacute;", "<b> © A &amp; é"),
    "misnested": ("<b><p>x</b>y</p></i></div>z", "xy\n\nz"),
    "inline": ("<span>a</span><span>b</span> <i> c </i>d", "ab c d"),
    "blocks": ("<div>a</div><div>b<section>c</section></div>", "a\nb\nc"),
    "details": ("<details><summary>s</summary>more</details><details open><summary>t</summary>u</details>", "s\nt\nu"),
    "unclosed": ("text <a href='x", "text"),
    "comparison": ("1 < 2 and <3", "1 < 2 and <3"),
    "drawings": ("a<svg width='1'/> b<math/> c<svg><title/><g/><path d='M0'/><text>x</text></svg> d<div/>e", "a b c d\ne"),
    "implied body": ("<head><meta charset=x><p>body text", "body text"),
    "text ends head": ("<head> <title>T</title> body <b>text</b>", "body text"),
    "empty": ("", ""),
}


@pytest.mark.parametrize("name", CASES)
def test_layout(name):
    html, text = CASES[name]
    assert page_text(html) == text


def test_deep_and_long_pages():
    assert page_text("<div>" * 50_000 + "deep" + "</div>" * 50_000) == "deep"
    for around in range(3):
        assert page_text("<div>" * around + "<table><tr><td>" * 5_000 + "deep") == "deep"
    assert page_text("<p>word " * 50_000).count("word") == 50_000
    assert page_text("<a '" * 20_000) == ""


def test_columns_of_random_tables():
    draw = random.Random(4)
    for _ in range(200):
        html, taken, column_of, n = "<table>", set(), {}, 0
        height = draw.randint(1, 6)
        for row in range(height):
            html += "<tr>"
            for _ in range(draw.randint(0, 5)):
                column = next(c for c in range(99) if (row, c) not in taken)
                wide, high = draw.choice((1, 1, 1, 2, 3)), draw.choice((1, 1, 1, 2, 3))
                word = f"c{n}" + "x" * draw.randint(0, 60)
                taken |= {(r, c) for r in range(row, row + high) for c in range(column, column + wide)}
                # A browser looks for the next free column after the cell, not for a gap before it.
                taken |= {(row, c) for c in range(column)}
                html += f"<td colspan={wide} rowspan={high}>{word}"
                column_of[word], n = column, n + 1
        starts = {}
        for line in page_text(html + "</table>").split("\n"):
            for word in re.finditer(r"\S+", line):
                starts.setdefault(column_of.pop(word[0]), set()).add(word.start())
        assert not column_of and all(len(places) == 1 for places in starts.values())
        places = [min(starts[c]) for c in sorted(starts)]
        assert places == sorted(places)


def test_one_very_long_cell_does_not_pad_all_rows():
    text = page_text(f"<table><tr><td>{'long ' * 20_000}<td>1" + "<tr><td>a<td>b" * 5_000 + "</table>")
    assert text.count("\na" + " " * 100_000 + "b") == 5_000 and len(text) == 100_002 + 5_000 * 100_003


def test_rows(spark):
    df = spark.createDataFrame([(1, None, "t"), (2, "<p>x", "t"), (2, "<p>x", "t"), (None, "", None)], "page_id long, html string, text string")
    assert sorted((r.page_id or 0, r.text) for r in page_texts(df).collect()) == [(0, ""), (1, ""), (2, "x"), (2, "x")]
    assert page_texts(df.limit(0)).count() == 0


def test_all_pages_keep_their_visible_words(spark, data_root):
    pages = {r.page_id: r.html for r in read_table(spark, f"{data_root}/sf0.001", "pages").collect()}
    for row in page_texts_job(spark, f"{data_root}/sf0.001").collect():
        body = re.sub(r"(?s)<head>.*?</head>|<!--.*?-->", " ", pages[row.page_id])
        words = re.sub(r"<[^>]*>", " ", body).replace("&copy;", "©").replace("&middot;", "·").replace("&amp;", "&").split()
        assert [w for w in row.text.split() if w != "-"] == [w for w in words if w != "-"]
