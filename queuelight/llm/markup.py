"""Parse possibly malformed HTML into block elements and the text blocks between their tags."""

import html
import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

_TAG = re.compile(
    r"""<(?: (?P<closing>/?) (?P<name>[a-zA-Z][^\s/>]*+)
             (?P<attributes> (?: [^>=]++ | =\s*+ (?: "[^"]*+" | '[^']*+' )?+ )*+ ) (?:>|\Z)
           | !-- (?: -?> | .*? (?:--!?>|\Z) )
           | [!?/] [^>]*+ (?:>|\Z) )""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python raises an error when parsing an integer with thousands of digits, and no code point needs more than seven.
_OVERLONG_REFERENCE = re.compile(r"&#0*([0-9]{8})[0-9]*")

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TABLE_PARTS = frozenset("caption tbody td tfoot th thead tr".split())
_BLOCK_TAGS = frozenset(
    """address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form
    header hgroup legend li main menu nav ol p pre search section summary table ul""".split()
).union(HEADINGS, _TABLE_PARTS)
# Tags never pushed onto the stack: void elements, plus html, head and body, whose end tags browsers also ignore.
_UNPAIRED_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
# Raw text elements, whose content is neither markup nor visible text, mapped to their end tag patterns.
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])|\Z", re.IGNORECASE)
    for name in "iframe noembed noframes noscript script style textarea title".split()
}
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
# Elements implicitly closed by a sibling: start tag -> (tags it closes, container tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, _BLOCK_TAGS),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"tr", "table"})),
}


@dataclass(eq=False)
class Element:
    """A block element. ``names`` joins its class, id and role attributes, and ``anchor`` holds only the id."""

    tag: str
    names: str
    parent: "Element | None"
    anchor: str = ""
    children: int = 0


@dataclass
class Block:
    """A text block with whitespace collapsed. ``linked`` is the number of its characters inside links."""

    element: Element
    text: str
    linked: int


class Page:
    """A parsed page: its block ``elements``, parents before children, and its text ``blocks`` in document order.

    Outside ``<pre>`` and ``<code>``, inline elements with a class matching ``is_insert`` are dropped without
    splitting the surrounding text block.
    """

    def __init__(self, source: str, is_insert: Callable[[str], bool]):
        self._is_insert = is_insert
        self.elements = [Element("body", "", None)]
        self.blocks: list[Block] = []
        # Stack of open tags: (tag name, innermost block element, text is hidden, text is inside a link).
        self._open = [("body", self.elements[0], False, False)]
        self._open_names: Counter[str] = Counter()
        self._run: list[str] = []
        self._linked = 0
        self._after_break = False

        pos = 0
        while match := _TAG.search(source, pos):
            self._add_text(source[pos : match.start()])
            pos = match.end()
            tag = (match["name"] or "").lower()
            if match["closing"]:
                self._end(tag)
            elif tag in _RAW_TEXT_END_PATTERNS and not match["attributes"].endswith(
                "/"
            ):
                pos = _RAW_TEXT_END_PATTERNS[tag].search(source, pos).start()
            elif tag:
                self._start(tag, match["attributes"])
        self._add_text(source[pos:])
        self._end_block()

    def _add_text(self, raw_text: str) -> None:
        _, _, is_hidden, in_link = self._open[-1]
        if raw_text and not is_hidden:
            text = (
                html.unescape(_OVERLONG_REFERENCE.sub(r"&#\1", raw_text))
                if "&" in raw_text
                else raw_text
            )
            self._run.append(text)
            self._linked += in_link and len(" ".join(text.split()))
            self._after_break &= text.isspace()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._run).split()):
            self.blocks.append(
                Block(self._open[-1][1], text, min(self._linked, len(text)))
            )
        self._run, self._linked, self._after_break = [], 0, False

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag == "hr" or (tag == "br" and self._after_break):
            self._end_block()
        elif tag == "br":
            self._run.append(" ")
            self._after_break = True
        if tag in _UNPAIRED_TAGS or (
            tag not in _BLOCK_TAGS and tag != "a" and raw_attrs.endswith("/")
        ):
            return
        if tag in _BLOCK_TAGS and self._open_names["p"]:
            self._end("p")
        if tag in _IMPLIED_END_TAGS:
            self._end_nearest(*_IMPLIED_END_TAGS[tag])

        attrs = {
            key.lower(): "".join(value) for key, *value in _ATTRIBUTE.findall(raw_attrs)
        }
        _, element, is_hidden, in_link = self._open[-1]
        is_hidden |= (
            tag in _SKIPPED_TAGS
            or "hidden" in attrs
            or bool(_INVISIBLE.search(attrs.get("style", "")))
        )
        if tag in _BLOCK_TAGS:
            self._end_block()
            element.children += 1
            names = " ".join(
                attrs[key] for key in ("class", "id", "role") if key in attrs
            )
            element = Element(tag, names.strip(), element, attrs.get("id", ""))
            self.elements.append(element)
        elif not (self._open_names["pre"] or self._open_names["code"]):
            is_hidden |= any(map(self._is_insert, attrs.get("class", "").split()))
        self._open.append(
            (tag, element, is_hidden, in_link or (tag == "a" and "href" in attrs))
        )
        self._open_names[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            self._end_nearest(HEADINGS if tag in HEADINGS else {tag}, set())
        else:
            self._end_nearest({tag}, set() if tag in _SKIPPED_TAGS else _BLOCK_TAGS)

    def _end_nearest(self, tags: set[str], stop_tags: set[str]) -> None:
        """Close the innermost open tag in ``tags`` and its descendants, unless a tag in ``stop_tags`` comes first."""
        if not any(self._open_names[tag] for tag in tags):
            return
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth][0] in tags:
                if self._open[depth - 1][1] is not self._open[-1][1]:
                    self._end_block()
                for tag, *_ in self._open[depth:]:
                    self._open_names[tag] -= 1
                del self._open[depth:]
                return
            if self._open[depth][0] in stop_tags:
                return
