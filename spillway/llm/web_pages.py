"""Parse a captured HTTP response: read its headers, decode its body, and extract text and links from its HTML.

Every pattern stops at the next `<` or consumes the rest of the page, so adversarial markup is parsed in linear time.
"""

from __future__ import annotations

import codecs
import html
import re
import zlib
from dataclasses import dataclass, field

_HEADER_END = re.compile(rb"\r?\n\r?\n")
_FOLDED_LINE = re.compile(r"\r?\n[ \t]+")
_CHUNK_SIZE = re.compile(rb"\r?\n?([0-9a-fA-F]{1,8})[^\n]*\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}

# Elements that start a new line of text.
_BLOCK_TAG_NAMES = (
    "address|article|aside|blockquote|body|br|dd|div|dl|dt|figcaption|footer|form|h[1-6]|header|hr|li|main|nav|ol"
    "|option|p|pre|section|table|td|th|title|tr|ul"
)
_HIDDEN_CONTENT = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|template)(?=[\s/>]).*?(?:</\1\s*>|\Z))",
    re.I | re.S,
)
_BLOCK_TAG = re.compile(rf"</?(?:{_BLOCK_TAG_NAMES})(?:[\s/][^<>]*)?>", re.IGNORECASE)
_ANY_TAG = re.compile(r"<[a-zA-Z/!?][^<>]*>")
_METADATA_TAG = re.compile(
    r"<(a|area|base|iframe|img|link|meta|title)(\s[^<>]*)?>([^<]*)", re.IGNORECASE
)
_ATTRIBUTE = re.compile(r"""\s([\w:-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+))""")
_OVERLONG_REFERENCE = re.compile(r"&#\d{12,};?")


@dataclass
class Message:
    """An HTTP response or WARC record, consisting of a start line, header fields and a body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, data: bytes) -> Message:
        head, *body = _HEADER_END.split(data, maxsplit=1)
        first_line, *lines = _FOLDED_LINE.sub(" ", head.decode(errors="replace")).split(
            "\n"
        )
        pairs = (line.partition(":") for line in lines)
        fields = [
            (name.strip(), value.strip()) for name, colon, value in pairs if colon
        ]
        return cls(first_line.strip(), fields, b"".join(body))

    def __post_init__(self):
        self._first_values = {
            name.lower(): value for name, value in reversed(self.fields)
        }

    def get(self, name: str, default: str | None = None) -> str | None:
        """Return the first value of a header field, matching its name case-insensitively."""
        return self._first_values.get(name.lower(), default)

    def field_map(self) -> dict[str, str | list[str]]:
        """Return the header fields as a JSON-serializable dict. Repeated fields map to a list of values."""
        values_by_name: dict[str, list[str]] = {}
        for name, value in self.fields:
            values_by_name.setdefault(name, []).append(value)
        return {
            name: values[0] if len(values) == 1 else values
            for name, values in values_by_name.items()
        }


@dataclass
class Page:
    text: str
    title: str | None = None
    metas: list[dict[str, str]] = field(default_factory=list)
    links: list[dict[str, str]] = field(default_factory=list)


class UnreadableBodyError(ValueError):
    """Raised when a response body cannot be read as text. The message is a short reason code."""


def read_page(response: Message, max_inflated_bytes: int) -> Page:
    """Extract the text of an HTML or plain-text response."""
    content_type = response.get("Content-Type", "text/html").lower()
    if "html" not in content_type and not content_type.startswith("text/"):
        raise UnreadableBodyError("not_text")
    body = response.body
    if "chunked" in response.get("Transfer-Encoding", "").lower():
        body = _decode_chunked_body(body)
    if body and response.get("Content-Encoding", "").lower() not in ("", "identity"):
        body = _inflate(body, max_inflated_bytes)
    text = _decode(body, content_type)
    return parse_html(text) if "html" in content_type else Page(text)


def parse_html(markup: str) -> Page:
    """Extract the visible text (one line per block element), title, meta tags and links. URLs are not resolved."""
    markup = _HIDDEN_CONTENT.sub("", _OVERLONG_REFERENCE.sub("�", markup))
    blocks = (
        " ".join(html.unescape(_ANY_TAG.sub("", block)).split())
        for block in _BLOCK_TAG.split(markup)
        if block
    )
    page = Page("\n".join(filter(None, blocks)))
    for tag, attribute_text, following_text in _METADATA_TAG.findall(markup):
        tag = tag.upper()
        label = " ".join(html.unescape(following_text).split())
        matches = _ATTRIBUTE.findall(attribute_text)
        attributes = {
            name.lower(): html.unescape("".join(value)) for name, *value in matches
        }
        if tag == "TITLE":
            page.title = page.title or label
        elif tag == "META":
            page.metas.append(attributes)
        elif (name := "href" if "href" in attributes else "src") in attributes:
            link = {"path": f"{tag}@/{name}", "url": attributes[name]}
            page.links.append(link | {"text": label} if tag == "A" and label else link)
    return page


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode chunked transfer encoding.

    Some crawlers dechunk the body but keep the header, so a body with no leading chunk size is returned unchanged.
    """
    chunks, offset = [], 0
    while header := _CHUNK_SIZE.match(body, offset):
        offset = header.end() + int(header[1], 16)
        chunks.append(body[header.end() : offset])
        if not chunks[-1]:
            break
    return b"".join(chunks) if chunks else body


def _inflate(body: bytes, max_bytes: int) -> bytes:
    for window_bits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
        inflater = zlib.decompressobj(window_bits)
        try:
            inflated = inflater.decompress(body, max_bytes + 1)
        except zlib.error:
            continue
        if len(inflated) > max_bytes:
            raise UnreadableBodyError("inflates_too_far")
        if inflater.eof:
            return inflated
    raise UnreadableBodyError("bad_content_encoding")


def _decode(body: bytes, content_type: str) -> str:
    """Decode `body` using the charset from its BOM, header or meta tag, in that order, falling back to UTF-8."""
    charsets = [
        charset for bom, charset in _BYTE_ORDER_MARKS.items() if body.startswith(bom)
    ]
    charsets += _CHARSET.findall(content_type) or _CHARSET.findall(
        body[:1024].decode("latin-1")
    )
    for charset in charsets:
        try:
            text = body.decode(charset, errors="replace")
        except (LookupError, ValueError):
            continue
        # A few uncommon codecs emit surrogates that cannot be encoded as UTF-8.
        return text if charset == "utf-8" else text.encode(errors="replace").decode()
    return body.decode(errors="replace")
