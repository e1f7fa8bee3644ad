"""Compare the HTML page parser with the standard library's parser on generated pages."""

from hypothesis import given, settings
from hypothesis import strategies as st

from rentscope.functions.html_pages import parse_page
from tests import page_oracle

ATTRIBUTES = [
    "",
    ' class="key-features"',
    " CLASS='wide full-description' id=a",
    " class = key-features",
    '\nclass="full-description\tkey-features"',
    ' data-class="key-features"',
    ' class="key-features-old Full-Description"',
    """ title="a > b <ul class='key-features'><!--" hidden""",
    ' class="plain" class="key-features"',
]
LEAF_NODES = [
    "Lift",
    " 1 < 2\n",
    "&amp;lt; &pound;9 &#x1F642;",
    "<br>",
    "<img src=a.jpeg alt='>'/>",
    "<!-- <ul class='key-features'><li>old</li></ul> -->",
    '<SCRIPT>if (1<2) write("</div><li>")</SCRIPT >',
    "<!DOCTYPE html>",
]


def elements(content):
    tags = st.sampled_from(["ul", "li", "div", "DIV", "LI", "b"])
    children = st.lists(content, max_size=4).map("".join)
    return st.builds(
        "<{0}{1}>{2}</{0}>".format, tags, st.sampled_from(ATTRIBUTES), children
    )


MARKUP_STRATEGY = st.recursive(st.sampled_from(LEAF_NODES), elements, max_leaves=25)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(MARKUP_STRATEGY, MARKUP_STRATEGY, MARKUP_STRATEGY)
def test_parse_page_matches_reference_parser(prefix, items, text):
    page = f"{prefix}<ul class=key-features><li>{items}</li></ul><div class=full-description><div>{text}</div></div>"
    expected = page_oracle.read_page("", page)
    assert parse_page(page) == (expected["feature_list"], expected["summary"])


def test_long_unterminated_markup_is_parsed_in_one_pass():
    for fragment in ("<a ", "<a b='", "<!--", "<script>", "<"):
        assert parse_page(fragment * 200_000) == (None, None)
