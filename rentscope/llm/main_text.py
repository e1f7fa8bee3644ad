"""Extracts the main text of web pages by scoring the element tree.

Each paragraph is scored by its length and comma count, and the score is propagated to its ancestors. An element's
score is discounted by its link density. The top-scoring element is kept, along with siblings that look like content.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from rentscope.llm.byte_arrays import iter_texts
from rentscope.llm.tables import prepare_for_udf, sanitize_text

# Nothing backtracks and an unclosed construct matches to end of input, so malformed pages also parse in linear time.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(script|style|title|textarea|noscript|iframe)(?=[\s/>])(?:[^>]*+(?<=/)>|.*?(?:</\1\b[^>]*+>?|\Z))
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")

# Truncate to eight digits: int() rejects thousands of digits, and eight already exceed the maximum code point.
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | frozenset(
    "address caption dd dt figcaption li p pre summary".split()
)
_BOILERPLATE_BLOCK_TAGS = frozenset("aside dialog footer form header menu nav".split())
_CONTAINER_TAGS = frozenset(
    "article blockquote body center details div dl fieldset figure hgroup main ol section table td th tr ul".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | _BOILERPLATE_BLOCK_TAGS | _CONTAINER_TAGS | {"br", "hr"}
_BOILERPLATE_TAGS = _BOILERPLATE_BLOCK_TAGS | frozenset(
    "audio button canvas label object select svg template video".split()
)

# Maps a start tag to the open elements it implicitly closes when their end tag is omitted.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS |= {"tr": ("td", "th", "tr")} | dict.fromkeys(
    _HEADING_TAGS, _HEADING_TAGS
)

# Keywords in a class, id or role that indicate an element's purpose.
_BOILERPLATE_NAME = re.compile(
    r"""(?<![a-z])(?:ad|advert\w*|adsbygoogle|alert|banner|breadcrumb|comment(?:list)?
    |complementary|consent|contentinfo|cookie\w*|dialog|disqus|footer|gdpr|login|masthead|menu(?:bar)?|modal
    |nav(?:bar|igation)?|newsletter|notice|pager|pagination|popup|promo|related|replies|reply|search|share|sharing
    |sidebar|signup|social|sponsor(?:ed)?|subscribe|toolbar|widget)s?(?![a-z])""",
    re.VERBOSE,
)
_HEADER_NAME = re.compile(r"(?<![a-z])header(?![a-z])")
_CONTENT_NAME = re.compile(
    r"(?<![a-z])(?:article|content|entry|main|post|story)(?![a-z])"
)
_TOPIC_OR_LAYOUT = re.compile(
    r"\b(?:(?:category|tag|has|no|with)-\S*|content-sidebar\S*|(?:comments|menu|modal|nav|sidebar)-(?:open|closed)\b)"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_MIN_PARAGRAPH_CHARS = 25
_CONTENT_BONUS = 25
_SIBLING_SCORE_RATIO = 0.2
_LINK_LIST_DENSITY = 0.5
_PROSE_LINK_DENSITY = 0.25
_PROSE_CHARS = 80


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Replace the HTML column with ``text``, the main content without menus, ads, comments and other boilerplate.

    Character references are decoded and whitespace is collapsed. Blocks and ``<br>``-terminated lines are joined with
    newlines. Null and boilerplate-only pages yield an empty string. Pages may be truncated, badly nested and of any
    length or depth. Score ties go to the first element. Rows are processed independently and are not deduplicated.
    Other columns are preserved, except that an existing ``text`` column is overwritten.
    """

    @arrow_udf("string")
    def main_text_udf(markup: pa.Array) -> pa.Array:
        return pa.array(map(main_text, iter_texts(markup)), pa.string())

    extracted = prepare_for_udf(pages).withColumn(
        "text", main_text_udf(sanitize_text(html_column))
    )
    return extracted if html_column == "text" else extracted.drop(html_column)


def main_text(markup: str) -> str:
    """Extract the main text of a single HTML page."""
    elements = _parse_elements(markup)
    _score_elements(elements)
    best = max(
        (element for element in elements if element.points),
        key=_Element.score,
        default=None,
    )
    return (
        "\n".join(_extract_lines(_with_siblings(_expand_to_ancestor(best))))
        if best
        else ""
    )


@dataclass(eq=False)
class _Element:
    """A block element or a text node inside one. A text node has ``text`` and an empty tag."""

    tag: str
    parent: "_Element | None"
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    bonus: int = 0
    points: float = 0.0
    children: list["_Element"] = field(default_factory=list)

    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)

    def score(self) -> float:
        return (self.points + self.bonus) * (1 - self.link_density())


class _TreeBuilder:
    """Collects non-boilerplate block elements, with parents ordered before their children."""

    def __init__(self) -> None:
        self._block = _Element("body", None)
        self.elements = [self._block]
        self._furniture = ""
        self._open: list[tuple[str, _Element, str]] = []
        self._open_counts: Counter[str] = Counter()
        self._block_tags = [""]
        self._run: list[str] = []
        self._run_link_chars = 0

    def text(self, raw: str) -> None:
        if not self._furniture:
            self._run.append(
                html.unescape(
                    _NUMERIC_CHAR_REF.sub(r"&#\1", raw) if "&#" in raw else raw
                )
            )
            if self._open_counts["a"]:
                self._run_link_chars += len(self._run[-1].strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end("p")
            self.end_run()
            while self._block_tags[-1] in _IMPLIED_END_TAGS.get(tag, ()):
                self.end(self._block_tags[-1])
        elif tag == "a":
            self.end("a")
        if tag in _VOID_TAGS or (tag == "svg" and attributes.endswith("/")):
            return
        self._open.append((tag, self._block, self._furniture))
        self._open_counts[tag] += 1
        if tag in _BLOCK_TAGS:
            self._block_tags.append(tag)
        names, is_hidden = (
            _parse_attributes(attributes, self._block_tags[-1] in _HEADING_TAGS)
            if attributes
            else ("", False)
        )
        # Some sites wrap the whole page in a form, or name the wrapper after its sidebar.
        if tag == "main" or (tag == "article" and self._furniture == "form"):
            self._furniture = ""
        if (is_hidden or self._is_furniture(tag, names)) and (
            tag != "form" or not self._furniture
        ):
            self._furniture = tag
        if tag in _BLOCK_TAGS and not self._furniture:
            is_content = tag in ("article", "main") or _CONTENT_NAME.search(names)
            self._block = self._add(
                _Element(tag, self._block, bonus=_CONTENT_BONUS if is_content else 0)
            )

    def end(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag and self._open_counts[tag]:
            closed_tag, parent_block, self._furniture = self._open.pop()
            self._open_counts[closed_tag] -= 1
            if closed_tag in _BLOCK_TAGS:
                self._block_tags.pop()
                self.end_run()
            self._block = parent_block

    def end_run(self) -> None:
        if self._run:
            if text := " ".join("".join(self._run).split()):
                self._add(
                    _Element(
                        "",
                        self._block,
                        text,
                        len(text),
                        min(self._run_link_chars, len(text)),
                    )
                )
            self._run, self._run_link_chars = [], 0

    def _is_furniture(self, tag: str, names: str) -> bool:
        is_highlighted_code = tag == "span" and (
            self._open_counts["pre"] or self._open_counts["code"]
        )
        if tag in ("html", "body", "main") or is_highlighted_code:
            return False
        if _BOILERPLATE_NAME.search(names):
            return True
        if tag == "header" or _HEADER_NAME.search(names):
            return not (
                self._open_counts["article"]
                or _CONTENT_NAME.search(names.replace("main", ""))
            )
        return tag in _BOILERPLATE_TAGS

    def _add(self, element: _Element) -> _Element:
        self._block.children.append(element)
        self.elements.append(element)
        return element


def _parse_attributes(attributes: str, in_heading: bool) -> tuple[str, bool]:
    """Return an element's class, id and role as one string, and whether the element is hidden.

    An id in a heading usually repeats the heading text, so it is ignored unless it exactly matches a boilerplate name.
    """
    values = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes.lower())
    }
    if in_heading and not _BOILERPLATE_NAME.fullmatch(values.get("id", "")):
        values.pop("id", None)
    is_hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(values.get("style", ""))
    )
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    return _TOPIC_OR_LAYOUT.sub("", names), bool(is_hidden)


def _parse_elements(markup: str) -> list[_Element]:
    builder = _TreeBuilder()
    leading_text, *parts = _MARKUP.split(markup.removeprefix("\ufeff"))
    builder.text(leading_text)
    for slash, tag, attributes, text in zip(
        parts[1::5], parts[2::5], parts[3::5], parts[4::5], strict=True
    ):
        if slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        if text:
            builder.text(text)
    builder.end_run()
    return builder.elements


def _score_elements(elements: list[_Element]) -> None:
    """Aggregate character counts bottom-up and propagate each paragraph's score to its ancestor containers."""
    for element in reversed(elements[1:]):
        ancestor = element.parent
        ancestor.chars += element.chars
        ancestor.link_chars += element.link_chars
        if element.text:
            comma_count = sum(map(element.text.count, ",，、،"))
            points = min(element.chars / _MIN_PARAGRAPH_CHARS, 1) ** 2 * (
                1 + comma_count + min(element.chars // 100, 3)
            )
            if ancestor.tag in _PARAGRAPH_TAGS:
                ancestor = ancestor.parent
            for weight in _ANCESTOR_WEIGHTS:
                ancestor.points += points * weight
                if not (ancestor := ancestor.parent):
                    break


def _expand_to_ancestor(best: _Element) -> _Element:
    """Return the enclosing ``<article>`` if there is one, otherwise the outermost wrapper with no additional text."""
    ancestor = best
    while ancestor and ancestor.tag != "article":
        ancestor = ancestor.parent
    while best.parent and best.parent.chars == best.chars:
        best = best.parent
    return ancestor or best


def _with_siblings(best: _Element) -> list[_Element]:
    if not best.parent:
        return [best]
    selected = []
    seen_best = False
    for sibling in best.parent.children:
        seen_best |= sibling is best
        if sibling.tag in _HEADING_TAGS:
            is_content = not seen_best and sibling.link_density() < _LINK_LIST_DENSITY
        elif best.tag in ("article", "main") and sibling.tag != best.tag:
            is_content = False
        elif sibling.text or sibling.tag in _PARAGRAPH_TAGS:
            is_prose = sibling.chars > _PROSE_CHARS or "".join(
                _extract_lines([sibling])
            ).endswith((".", "!", "?"))
            is_content = is_prose and sibling.link_density() < _PROSE_LINK_DENSITY
        else:
            is_content = sibling.score() >= _SIBLING_SCORE_RATIO * best.score()
        if is_content or sibling is best:
            selected.append(sibling)
    return selected


def _extract_lines(elements: list[_Element]) -> list[str]:
    """Return the text of each text node under ``elements`` in document order, skipping nested link lists."""
    lines, stack = [], elements[::-1]
    while stack:
        element = stack.pop()
        if element.text:
            lines.append(element.text)
        for child in reversed(element.children):
            if (
                child.tag not in ("div", "ol", "section", "ul")
                or child.link_density() <= _LINK_LIST_DENSITY
            ):
                stack.append(child)
    return lines
