import pytest

from veracity.llm.html_text import extract_text, visible_text

CASES = {
    "a  b\n c": "a b c",
    "<title>T</title>a": "a",
    "<html><head><title>T</title><meta charset=x></head><body>a</body></html>": "a",
    "<head><title>T</title><p>a": "a",
    "<p>one<p>two": "one\n\ntwo",
    "<div>one</div><div>two</div>three": "one\ntwo\nthree",
    "<p>a<b>b<br>c</p>d": "ab\nc\n\nd",
    "x<script>if (a < b) '</p>'</script>y<style>p{}</style>": "xy",
    "a<!-- <b>no</b> -->b<!-- open": "ab",
    "a<!-->b<!--->c<!--x--!>d": "abcd",
    "<ul><li>a<li>b<ul><li>c</ul><li></ul>": "- a\n- b\n\n  - c",
    "<ol><li>a<p>b</p></li><li>c</ol>": "1. a\n\n   b\n2. c",
    "<table><tr><th>Name<th>N<tr><td>Al<td>10<tr><td colspan=2>all of them</table>": "Name  N\nAl    10\nall of them",
    "<table><td>a</td><td>b</td></table>": "a  b",
    "<table><tr><td><table><tr><td>in<td>ner</table><td>x</table>": "in  ner  x",
    "<table><caption>C</caption><tbody><tr><td>1<tbody><tr><td>2</table>": "C\n1\n2",
    "<pre>a\n  b  </pre>c": "a\n  b\n\nc",
    '<p hidden>no</p><div style="color:red; display : none">no<p>no</div><i data-hidden="1">yes</i>': "yes",
    '<a title="a hidden gem">text</a> <div class="menu hidden lg:block">menu</div>': "text\nmenu",
    """<p title="write style='display:none' here">a</p><p data-x=' style=display:none'>b""": "a\n\nb",
    '<p style="backface-visibility: hidden">a<p style="color:red;VISIBILITY:hidden">no<p STYLE=display:none>no': "a",
    "<p class=x hidden=''>no<p/hidden>no<p Hidden = until-found>no<p id=hidden>a": "a",
    '<table><tr><td title="colspan=2">a<td>b<tr><td>long<td>c</table>': "a     b\nlong  c",
    "&lt;b&gt; &amp;amp; &copy &eacute;&nbsp;x": "<b> &amp; © é\xa0x",
    "a </b></div> b </p> c": "a b\n\nc",
    '<a href="x>y">link</a> 1 < 2 <3': "link 1 < 2 <3",
    "<p class=it's>one</p><p>it's two": "one\n\nit's two",
    '<a href="x"">link</a> and "more"': 'link and "more"',
    "<a href=?q='x>link</a> it's": "link it's",
    """<a title = 'x>"y' "z>link</a>""": "link",
    '<a href="x>lost': "",
    "<p>cut <b off": "cut",
    "<td>no table<tr>!": "no table!",
    "<dl><dt>t<dd>d<dt>u</dl>": "t\nd\nu",
    "": "",
    "<": "<",
}


@pytest.mark.parametrize("page", CASES)
def test_layout(page):
    assert visible_text(page) == CASES[page]


def test_deep_and_long_pages():
    assert visible_text("<div>" * 20000 + "x") == "x"
    assert visible_text("<p>a" * 20000).count("a") == 20000
    assert visible_text("<a '" * 20000) == ""


def test_rows(spark):
    pages = spark.createDataFrame([(1, None, "t"), (2, "", "t"), (3, "<p>a", "t"), (3, "<p>a", "t")], "page_id long, html string, text string")
    assert sorted(map(tuple, extract_text(pages).collect()), key=str) == [(1, None), (2, ""), (3, "a"), (3, "a")]
    assert extract_text(pages.limit(0)).collect() == []
