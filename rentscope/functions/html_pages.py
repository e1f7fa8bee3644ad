"""Extraction of the feature list and description from a listing's HTML page."""

import re
from collections.abc import Iterable
from html import unescape

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

FEATURES_CLASS = "key-features"
DESCRIPTION_CLASS = "full-description"

# Tokenizing with a regex is several times faster than html.parser, which the tests use as a reference.
_MARKUP = re.compile(
    r"""
    <(?:  !--.*?(?:-->|\Z)
        | script(?=[\s/>]).*?(?:</script(?=[\s/>])[^>]*>?|\Z)
        | (?P<tag>/?[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
        | [!?/][^>]*>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")


def extract_page_content(html: Column) -> Column:
    """Parse a page into a struct of ``feature_list`` and ``summary``, each null if missing from the page."""
    return pandas_udf(_parse_pages, "feature_list array<string>, summary string")(html)


def parse_page(page: str) -> tuple[list[str] | None, str | None]:
    """The items of the first ``key-features`` list, and the first ``div`` inside the first ``full-description``."""
    parts = _MARKUP.split(page)
    tokens = list(
        zip(
            [tag and tag.lower() for tag in parts[1::3]],
            parts[2::3],
            parts[3::3],
            strict=True,
        )
    )
    blocks = _extract_item_texts(tokens, "div", DESCRIPTION_CLASS, "div")
    return _extract_item_texts(tokens, "ul", FEATURES_CLASS, "li"), (
        blocks[0] if blocks else None
    )


def _parse_pages(pages: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(
        [parse_page(page or "") for page in pages], columns=["feature_list", "summary"]
    )


def _extract_item_texts(
    tokens: Iterable[tuple], parent_tag: str, class_name: str, item_tag: str
) -> list[str] | None:
    """Return the text of each ``item_tag`` element in the first ``parent_tag`` element with the given class.

    Each token is a tuple of (tag, attributes, trailing text).
    """
    tokens = iter(tokens)
    if not any(
        tag == parent_tag and _has_class(attributes, class_name)
        for tag, attributes, _ in tokens
    ):
        return None
    items, open_items, depth = [], [], 1
    for tag, _, text in tokens:
        depth += (tag == parent_tag) - (tag == f"/{parent_tag}")
        if not depth:
            break
        if tag == item_tag:
            items.append([])
            open_items.append(items[-1])
        elif tag == f"/{item_tag}" and open_items:
            open_items.pop()
        for fragments in open_items:
            fragments.append(unescape(text))
    return ["".join(fragments) for fragments in items]


def _has_class(attributes: str, class_name: str) -> bool:
    values = (
        "".join(value)
        for name, *value in _ATTRIBUTE.findall(attributes)
        if name.lower() == "class"
    )
    return class_name in unescape(next(values, "")).split()
