"""Extract the title, links and visible text from HTML in one pass, tolerating malformed markup."""

import re
from dataclasses import dataclass, field
from html import unescape

# Block-level elements, whose opening and closing tags each produce a line break.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote br caption dd details div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table tr
    ul""".split()
)
_CELL_TAGS = ("td", "th")
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "iframe": "src",
    "img": "src",
    "link": "href",
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
# Unclosed markup matches to the end of the page, which avoids repeatedly rescanning the input.
_MARKUP = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
            | (script|style|noscript|template|title)(?![^\s/>]){_ATTRIBUTES}>?
              (.*?)(?:</\1\s*>|\Z)
            | (/?[a-z][^\s/>]*+)({_ATTRIBUTES})>?
            | [!?][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OVERLONG_ENTITY = re.compile(r"&#\d{100,}")
_LINE_BREAK = "\0"


@dataclass
class Page:
    text: str = ""
    title: str | None = None
    language: str | None = None
    links: list[dict[str, str]] = field(default_factory=list)
    metas: list[dict[str, str]] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Parse HTML. The text has one line per block element and omits scripts, styles and comments."""
    page = Page()
    parts = iter(_MARKUP.split(html.replace(_LINE_BREAK, "")))
    text_parts = [next(parts)]
    for hidden_tag, content, tag, attributes, tail_text in zip(*[parts] * 5):
        if tag:
            tag = tag.lower()
            if tag.lstrip("/") in _BLOCK_TAGS:
                text_parts.append(_LINE_BREAK)
            elif tag in _CELL_TAGS:
                text_parts.append(" ")
            elif attributes:
                _collect_attributes(page, tag, attributes)
        elif hidden_tag and page.title is None and hidden_tag.lower() == "title":
            page.title = _normalize_text(content)
        text_parts.append(tail_text)
    lines = map(_normalize_text, filter(None, "".join(text_parts).split(_LINE_BREAK)))
    page.text = "\n".join(filter(None, lines))
    return page


def _normalize_text(text: str) -> str:
    if "&" in text:
        text = unescape(_OVERLONG_ENTITY.sub("&#0", text))
    return " ".join(text.split())


def _collect_attributes(page: Page, tag: str, raw_attributes: str) -> None:
    if tag not in _LINK_ATTRIBUTES and tag not in ("html", "meta"):
        return
    attributes = {}
    for name, *values in _ATTRIBUTE.findall(raw_attributes):
        # Only unescape values with a semicolon: in an attribute, "&copy=1" is a query parameter.
        value = "".join(values).strip()
        attributes.setdefault(
            name.lower(), _normalize_text(value) if ";" in value else value
        )
    if tag == "meta":
        page.metas.append(attributes)
    elif tag == "html":
        page.language = page.language or attributes.get("lang")
    elif url := attributes.get(_LINK_ATTRIBUTES[tag]):
        page.links.append(
            {"path": f"{tag.upper()}@/{_LINK_ATTRIBUTES[tag]}", "url": url}
        )
