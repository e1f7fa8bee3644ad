"""An independent reference parser for well-formed detail pages, based on an element tree."""

import re
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, TreeBuilder

VOID_ELEMENTS = {"br", "hr", "img", "input", "link", "meta"}


def read_page(url: str, body: str | None) -> dict:
    root = _ElementTreeParser().read(body or "")
    features = _find_first_by_class(root, "ul", "key-features")
    description = _find_first_by_class(root, "div", "full-description")
    summary_div = None if description is None else description.find(".//div")
    id_match = re.search(r"/properties/(\d+)", url)
    return {
        "id": int(id_match[1]) if id_match else None,
        "feature_list": (
            None
            if features is None
            else ["".join(item.itertext()) for item in features.iter("li")]
        ),
        "summary": None if summary_div is None else "".join(summary_div.itertext()),
    }


def _find_first_by_class(root: Element, tag: str, class_name: str) -> Element | None:
    return next(
        (
            element
            for element in root.iter(tag)
            if class_name in (element.get("class") or "").split()
        ),
        None,
    )


class _ElementTreeParser(HTMLParser):
    def read(self, html: str) -> Element:
        self._builder, self._open = TreeBuilder(), []
        root = self._builder.start("root", {})
        self.feed(html)
        self.close()
        return root

    def handle_starttag(self, tag, attrs):
        if tag not in VOID_ELEMENTS:
            self._open.append(tag)
            self._builder.start(tag, dict(reversed(attrs)))

    def handle_endtag(self, tag):
        if tag not in VOID_ELEMENTS:
            self._builder.end(self._open.pop())

    def handle_data(self, data):
        if "script" not in self._open:
            self._builder.data(data)
