import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.html_text import extract_text, render
from tests.llm.corpora import with_conflicting_columns

LAYOUT_CASES = {
    "paragraphs": ("<h1>Title</h1><p>one\n  two<p>three", "Title\n\none two\n\nthree"),
    "plain blocks": ("a<div>b<div>c</div></div>d", "a\nb\nc\nd"),
    "merged margins": ("<div><p>a</p></div><p></p><div><p>b</p></div>", "a\n\nb"),
    "inline": ("un<b>bro</b>ken <i> and </i> spaced", "unbroken and spaced"),
    "line breaks": ("a<br>b<br><br>c</br>d", "a\nb\n\nc\nd"),
    "break before margin": ("<p><b>a<br><p>b", "a\n\nb"),
    "stray end of paragraph": ("a</p>b", "a\n\nb"),
    "misnested": ("<b>a<p>b</b>c</p>d", "a\n\nbc\n\nd"),
    "entities": (
        "&lt;a&gt; &amp;amp; &copy x&nbsp;&nbsp;y 1 < 2",
        "<a> &amp; © x  y 1 < 2",
    ),
    "quoted bracket": ("<a title='x>y' href=\"a>b\">link</a>", "link"),
    "preformatted": ("a<pre>\n  x  y\n\n\tz</pre>b", "a\n\n  x  y\n\n        z\n\nb"),
    "bullets": (
        "<ul><li>a<li>b<ul><li>c<li>d</ul><li>e</ul>",
        "- a\n- b\n  - c\n  - d\n- e",
    ),
    "numbers": (
        "<ol start=9><li>a<li>b<br>c<li value=3>d</ol>",
        "9. a\n10. b\n    c\n3. d",
    ),
    "reversed": ("<ol reversed><li>a<li hidden>x<li>b</ol>", "2. a\n1. b"),
    "letters": (
        "<ol type=a start=26><li>a<li>b<li value=0>c</ol>",
        "z. a\naa. b\n0. c",
    ),
    "roman": (
        "<ol type=I start=1994><li>a<li value=4000>b</ol>",
        "MCMXCIV. a\n4000. b",
    ),
    "controls": (
        "a<input value='b &amp; c'><input type=SUBMIT value=d>e",
        "a b & c d e",
    ),
    "definitions": ("<dl><dt>a<dd>b<dt>c<dd>d</dl>", "a\n  b\nc\n  d"),
    "table": ("<table><tr><th>name<th>n<tr><td>x<td>100</table>", "name  n\nx     100"),
    "implied row": ("<table><td>a<td>b</table>", "a  b"),
    "spans": (
        "<table><tr><td rowspan=2>aa<td colspan=2>wide cell<td>z<tr><td>b<td>c<td>d</table>",
        "aa  wide cell  z\n    b  c       d",
    ),
    "wide characters": (
        "<table><tr><td>日本<td>a<tr><td>x<td>b</table>",
        "日本  a\nx     b",
    ),
    "nested table": (
        "<table><tr><td>a<td><table><tr><td>b<td>c<tr><td>dd<td>e</table><td>f</table>",
        "a  b   c  f\n   dd  e",
    ),
    "caption and strays": (
        "<table><caption>top<tr><td>a</td>stray</table>",
        "top\nstray\na",
    ),
    "display": (
        "a<i style='display:block'>b</i><p style='display:inline'>c</p>d",
        "a\nb\ncd",
    ),
    "after the body": ("<body>a </body></html>b", "a b"),
}
HIDDEN_FRAGMENTS = [
    "<head><title>x</title><meta charset=utf-8><style>p{}</style></head>",
    "<script>var x = '</p><p>x';</script>",
    "<!-- x <p> --><!DOCTYPE x><?x?><!-->",
    "<template><div>x</template>",
    "<noscript><p>x</noscript>",
    "<div hidden><div>x</div>x</div>",
    "<span STYLE='color:red; DISPLAY : none !important'>x</span>",
    "<span style='visibility:hidden'>x<b>x</b></span>",
    "<dialog>x</dialog>",
    "<video><source src=x>x</video>",
    "<svg><title/><path d='x'/><desc>x</desc></svg>",
    "<input type=hidden value=x><input type=password value=x><input type=radio value=x>",
]
STYLED_PAGE = (
    "<html class=js><body><div id=top><p>a <b class='Note wide:shown'>b</b></div>"
)
HIDING_STYLESHEETS = [
    ".Note{display:none}",
    "i, B.Note { color: red; DISPLAY : None",
    "@import 'x'; /* } */ q{content:'}'} .js #top b{visibility:hidden}",
    "#top b{display:none} p .Note{display:inline}",
    "b{display:inline} b{display:none}",
    "b{display:none !important} #top .Note{display:inline}",
    "b{display:none} p:hover b, b::after{display:inline}",
    "b{display:none} @media print{b{display:inline}}",
]
NON_HIDING_STYLESHEETS = [
    ".note, b.other, p div b, b b{display:none}",
    "/* b{display:none} */",
    "b{display:none} .Note{display:inline}",
    "body{display:none}",
    "@media (max-width:400px){b{display:none}}",
    "b[lang], b:not(.Note), i + b, :is(i, b, :not(q)) q{display:none}",
    "b{display:none} p > b{display:inline}",
    r".Note{display:none} @media (min-width:40em){.wide\:shown{display:inline}}",
]


@pytest.mark.parametrize("case", LAYOUT_CASES)
def test_layout(case):
    html, expected = LAYOUT_CASES[case]
    assert render(html) == expected


@pytest.mark.parametrize("html", HIDDEN_FRAGMENTS)
def test_omits_hidden_content(html):
    assert render(f"a {html} b") == "a b"


@pytest.mark.parametrize("css", HIDING_STYLESHEETS)
def test_stylesheet_hides_text_regardless_of_position(css):
    style = f"<style>{css}</style>"
    assert render(style + STYLED_PAGE) == render(STYLED_PAGE + style) == "a"


@pytest.mark.parametrize("css", NON_HIDING_STYLESHEETS)
def test_keeps_text_unless_stylesheet_definitely_hides_it(css):
    assert render(f"<style>{css}</style>{STYLED_PAGE}") == "a b"


def test_inactive_or_overridden_stylesheets_do_not_hide_text():
    style = "<style>b{display:none}</style>"
    for wrapper in ("<!--{}-->", "<template>{}</template>", "<noscript>{}</noscript>"):
        assert render(wrapper.format(style) + "<b>a") == "a"
    assert render("<style media=print>b{display:none}</style><b>a") == "a"
    assert render(f"{style}<b style='display:inline'>a") == "a"
    assert (
        render("<style>p{visibility:hidden} b{visibility:visible}</style><p>x<b>a")
        == "a"
    )


@given(
    st.lists(st.sampled_from([*"{}()[],;:.#*>\\'/ b", "display:none", "display:block"]))
)
def test_renders_with_arbitrary_stylesheet(fragments):
    assert render(f"<style>{''.join(fragments)}</style>a <b>b</b>") in ("a", "a b")


def test_hidden_content_boundaries():
    assert render("<p hidden>x<p>a") == "a"
    assert (
        render("<i style='visibility:hidden'>x<b style='visibility:visible'>a</b></i>")
        == "a"
    )
    assert (
        render("<details>x<summary>a</summary><p>x</details><details open>b</details>")
        == "a\nb"
    )
    assert render("<span aria-hidden=true>a</span>") == render("<desc>a</desc>") == "a"
    assert render("a<!-- never closed <p>x") == render("a<script>x") == "a"


def test_deeply_nested_and_long_pages_keep_all_text():
    assert (
        render("<div><ul><li><table><td>" * 2000 + "a<script>x</script>").strip(" -")
        == "a"
    )
    assert render("<b>word " * 50_000).split() == ["word"] * 50_000


HTML_FRAGMENTS = "<p> </p> <table> </table> <tr> <td> <li> <ol> </ol> <b> </b> <pre> <br> </div> x".split()


@given(
    st.lists(
        st.sampled_from(
            [*HTML_FRAGMENTS, "<td colspan=3 rowspan=2>", "<td rowspan=0>", "</td>"]
        )
    )
)
def test_malformed_html_keeps_all_text(fragments):
    assert render("".join(fragments)).count("x") == fragments.count("x")


@given(st.text("<>/!-=&#;\"' abp1\n"))
def test_renders_arbitrary_input(html):
    assert isinstance(render(html), str)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", "<p>a"),
        (3, "u", "<p>a"),
        (None, "u", "b"),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )
    actual = extract_text(pages_df).orderBy("page_id").collect()
    assert [row.text for row in actual] == ["b", "", "", "a", "a"]
    assert extract_text(pages_df.limit(0)).isEmpty()


def test_extracts_text_from_stored_pages(spark, small):
    texts = [row.text for row in queries.page_texts(spark, small).collect()]
    assert len(texts) == queries.read_table(spark, small, "pages").count()
    assert all(text and "track(" not in text and "<p>" not in text for text in texts)


def test_table_renders_thead_first_and_tfoot_last():
    html = "<table><tfoot><td>total<td>3<tbody><td>a<td>1<tr><td>b<td>2<thead><th>name<th>n</table>"
    assert render(html).split("\n") == ["name   n", "a      1", "b      2", "total  3"]
