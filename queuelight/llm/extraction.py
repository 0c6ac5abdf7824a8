"""Main-text extraction by tag-path ratios (after Wu et al., "Web News Extraction via Path Ratios", 2013).

The paragraphs of an article share one tag path from the root, and that path holds a lot of
text and punctuation in few nodes. For each page:

1. Aggregate text length and punctuation per path, as totals and as per-node ratios.
2. Combine the four features into one score. Markup hints (tags, classes, ids and roles) only
   weight that score, so a high-scoring path can override them.
3. Smooth scores over the path tree, so that headings, lists and quotations next to a high-scoring
   path inherit its score, to the extent that their subtree's ratios resemble those of the best path.
4. Select the text on every path that reaches a given fraction of the best score.
"""

import math
import re
from collections import defaultdict
from dataclasses import dataclass, field
from functools import cached_property
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from queuelight.llm.frames import map_text_batches
from queuelight.llm.markup import HEADINGS, Block, Element, Page

_PUNCTUATION = re.compile("[.,;:!?…。，、；：！？،؟।]")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_DIGITS = re.compile(r"\d+")
# Tags, and words in a class, id or role, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside dialog fieldset footer form header menu nav search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle alert banner complementary consent contentinfo copyright dialog disclaimer discussion disqus
    foot gdpr header legal login masthead menu modal nav navbar navigation notice pager pagination popup rail
    recommended related replies reply respond responses share sharing side signup social subscribe toolbar topbar
    """.split()
)
# These also match inside a longer word, as in "commentbox".
_BOILERPLATE_STEMS = re.compile(
    "advert|breadcrumb|comment(?!ary)|cookie|footer|newsletter|promo|sidebar|sponsor|widget"
)
# Words that indicate the main content.
_CONTENT_WORDS = frozenset("article content entry main post story".split())
# Classes with these prefixes describe a state or topic rather than a role, as in "has-sidebar" or "tag-cookies".
_MODIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")
_LAYOUT_TAGS = frozenset("article div main section table td".split())
_GROUPING_TAGS = frozenset("blockquote dl li ol tbody ul".split())

# Path segment weights, in order of increasing confidence that the segment is boilerplate.
_WEIGHTS = _UNMARKED, _PERHAPS, _PROBABLY, _CLEARLY = 1.0, 1 / 2, 1 / 16, 1 / 256
_ARTICLE_WEIGHT = 4.0
_UNRELATED_CONTENT_SHARE = 0.25
# Probable boilerplate with a weighted score below this is dropped, even if the page has no other text.
_MIN_MARKED_SCORE = 8.0
_MAX_BYLINE_LENGTH = 60


@dataclass(eq=False)
class TagPath:
    """A tag path from the root, with the ``weight`` of its last segment and statistics for the text directly on it.

    ``named`` counts its elements that have a class, id or role. ``length`` excludes the ``linked``
    (link text) characters, and ``blocks`` holds the indices of its text blocks in the page.
    """

    tag: str
    parent: "TagPath | None"
    weight: float = _UNMARKED
    announced: bool = False
    named: int = 0
    length: int = 0
    linked: int = 0
    punctuation: int = 0
    blocks: list[int] = field(default_factory=list)
    elements: set[Element] = field(default_factory=set)

    def __post_init__(self) -> None:
        self.article = (
            self if self.tag == "article" else self.parent and self.parent.article
        )

    @cached_property
    def containers(self) -> int:
        return len({element.parent for element in self.elements})


def extract_main_text(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Set ``text`` to the main content of each page's full ``html``, as extracted by :func:`main_text`.

    All rows are preserved, including duplicates, and empty input gives empty output. Null or empty HTML,
    and pages with only boilerplate and links, produce an empty string.
    """

    def extract_batch(sources: pa.Array) -> pa.Array:
        decoded = (
            (source or b"").decode(errors="replace")
            for source in sources.cast(pa.binary()).to_pylist()
        )
        return pa.array(
            [main_text(source, threshold) for source in decoded], pa.string()
        )

    return pages.withColumn("text", map_text_batches(extract_batch, "string", "html"))


def main_text(source: str, threshold: float = 0.5) -> str:
    """Return the text of all blocks whose path scores at least ``threshold`` times the best score.

    Blocks are joined in document order, separated by blank lines. Character references are decoded,
    and whitespace within a block is collapsed to a single space.
    """
    page = Page(
        source, is_insert=lambda name: _WEIGHTS[_boilerplate_level(name)] == _CLEARLY
    )
    paths = build_tag_paths(page)
    scores = _smooth_scores(paths, _compute_weighted_scores(paths))
    min_score = threshold * max(scores.values())
    selected_indices = sorted(
        index
        for path in paths
        if scores[path] >= min_score > 0
        for index in path.blocks
    )
    return "\n\n".join(page.blocks[index].text for index in selected_indices)


def build_tag_paths(page: Page) -> list[TagPath]:
    """Return all tag paths in the page, parents first, with text statistics aggregated per path."""
    root, *elements = page.elements
    spans = _get_block_spans(page)
    paths_by_key = {}
    elements_by_path = {}
    wrappers = _find_page_wrappers(page, spans)

    def get_or_create_path(
        tag: str, parent: TagPath | None, weight: float, sibling_key: object = None
    ) -> TagPath:
        if (key := (tag, parent, weight, sibling_key)) not in paths_by_key:
            paths_by_key[key] = TagPath(tag, parent, weight)
        return paths_by_key[key]

    path_by_element = {root: get_or_create_path(root.tag, None, _UNMARKED)}
    for element in elements:
        parent = path_by_element[element.parent]
        in_content = parent.announced or bool(
            _CONTENT_WORDS & {element.tag, *_tokenize_names(element.names)}
        )
        weight = (
            _UNMARKED if element in wrappers else _element_weight(element, in_content)
        )
        path = path_by_element[element] = get_or_create_path(
            element.tag, parent, weight, _sibling_key(element, parent)
        )
        path.announced |= in_content
        path.named += bool(element.names)
        elements_by_path.setdefault(path, []).append(element)
    for path, group in elements_by_path.items():
        if len(group) > 1 and all(
            _has_byline(element, page.blocks, spans.get(element, range(0)))
            for element in group
        ):
            path.weight = min(path.weight, _PROBABLY)
    for index, block in enumerate(page.blocks):
        leaf = path_by_element[block.element]
        leaf = (
            get_or_create_path("a", leaf, _CLEARLY) if _is_link(block, leaf) else leaf
        )
        leaf.length += len(block.text) - block.linked
        leaf.linked += block.linked
        leaf.punctuation += len(_PUNCTUATION.findall(block.text))
        leaf.blocks.append(index)
        leaf.elements.add(block.element)
    return list(paths_by_key.values())


def fused_ratios(path: TagPath) -> float:
    """Return the geometric mean of a path's text length, its punctuation count and their two ratios.

    The ratios are normalized by both node count and container count, since an article's paragraphs share
    one container whereas every teaser or comment has its own.
    """
    # The length term gives long text a score even in scripts that have no punctuation.
    length = path.length
    punctuation = path.punctuation + 1 + path.length / 200
    normalizer = (len(path.blocks) * path.containers**3) ** 0.25
    return (
        length * (length / normalizer) * punctuation * (punctuation / normalizer)
    ) ** 0.25


def _get_block_spans(page: Page) -> dict[Element, range]:
    """Map each element that contains text blocks to the range of their indices."""
    spans: dict[Element | None, range] = {}

    def extend_span(element: Element | None, span: range) -> None:
        current = spans.get(element, span)
        spans[element] = range(
            min(current.start, span.start), max(current.stop, span.stop)
        )

    for index, block in enumerate(page.blocks):
        extend_span(block.element, range(index, index + 1))
    for element in filter(spans.__contains__, reversed(page.elements)):
        extend_span(element.parent, spans[element])
    return spans


def _find_page_wrappers(page: Page, spans: dict[Element, range]) -> set[Element]:
    """Return the elements that wrap the page, regardless of their class, id or role.

    A wrapper holds most of the text along with an ``h1`` or ``main``, or is a form that holds nearly all the text.
    """
    offsets = [0, *accumulate(len(block.text) for block in page.blocks)]
    with_h1_or_main = {
        element for element in page.elements if element.tag in ("h1", "main")
    }
    wrappers = set()
    for element in filter(spans.__contains__, reversed(page.elements)):
        if element in with_h1_or_main:
            with_h1_or_main.add(element.parent)
        text_fraction = (
            offsets[spans[element].stop] - offsets[spans[element].start]
        ) / offsets[-1]
        if element.tag in _LAYOUT_TAGS or element.tag == "form":
            if text_fraction > (
                0.5
                if element in with_h1_or_main
                else 0.9 if element.tag == "form" else 1
            ):
                wrappers.add(element)
    return wrappers


def _tokenize_names(names: str) -> list[str]:
    role_names = (
        name for name in names.split() if not name.startswith(_MODIFIER_PREFIXES)
    )
    return [word.lower() for name in role_names for word in _NAME_WORD.findall(name)]


def _boilerplate_level(name: str, exempt_word: str = "") -> int:
    """Return an index into ``_WEIGHTS``: clear boilerplate if every word in the name matches, probable if only some do."""
    matches = [
        word != exempt_word
        and (word in _BOILERPLATE_WORDS or bool(_BOILERPLATE_STEMS.search(word)))
        for word in _tokenize_names(name)
    ]
    return 2 + all(matches) if any(matches) else 0


def _element_weight(element: Element, in_content: bool) -> float:
    """Return an element's weight from its tag and names. A header inside marked content is not boilerplate.

    The id of a text section, and the other names of an element marked as content, may describe a topic
    rather than a role, so their boilerplate level is reduced by one.
    """
    exempt_word = "header" if in_content else ""
    names = element.names.split()
    if element.tag in _BOILERPLATE_TAGS and element.tag != exempt_word:
        return _CLEARLY
    is_content = not _CONTENT_WORDS.isdisjoint([element.tag, *names])
    topic_id = element.anchor if element.tag != "div" else None
    return _WEIGHTS[
        max(
            [
                0,
                *(
                    _boilerplate_level(name, exempt_word)
                    - (is_content or name == topic_id)
                    for name in names
                ),
            ]
        )
    ]


def _has_byline(element: Element, blocks: list[Block], span: range) -> bool:
    """Return whether an element is a container with text and a byline, such as a user comment."""
    if len(span) < 2 or not (
        element.tag in ("article", "div")
        or (element.names and element.tag in ("li", "section"))
    ):
        return False
    first, last = blocks[span[0]], blocks[span[-1]]
    markup_differs = (first.element.tag, first.element.names) != (
        last.element.tag,
        last.element.names,
    )
    byline = min(first.text, last.text, key=len)
    is_byline = len(byline) <= _MAX_BYLINE_LENGTH and (
        markup_differs or not byline.endswith((".", "!", "?"))
    )
    is_section = first.element.tag in ("h1", "h2", "h3") or last.element.tag in (
        "dd",
        "li",
        "pre",
        "td",
    )
    return is_byline and not is_section


def _is_link(block: Block, path: TagPath) -> bool:
    """Return whether a block is mostly link text. Paragraphs and headings are exempt, except for a site logo ``h1``."""
    is_text = path.tag == "p" or (
        path.tag in HEADINGS and (path.tag != "h1" or path.announced)
    )
    return block.linked > 0.6 * len(block.text) and not is_text


def _sibling_key(element: Element, parent: TagPath) -> object:
    """Return a key that distinguishes same-tag sibling containers.

    The key is the first class or id, or the element itself for an unnamed layout column.
    """
    if element.tag not in _LAYOUT_TAGS:
        return None
    if element.names:
        first_name = element.names.split()[0]
        return (
            _DIGITS.sub("", first_name)
            if element.tag == "section" or parent.article
            else first_name
        )
    return (
        element
        if element.tag in ("div", "td") and element.children > 1 and not parent.article
        else None
    )


def _compute_weighted_scores(paths: list[TagPath]) -> dict[TagPath, float]:
    """Score each path as its fused ratios multiplied by the weights of its segments.

    Paths in the headline's container get a boost, as do paths that the page marks as content.
    """
    weights = {None: _UNMARKED}
    for path in paths:
        weights[path] = weights[path.parent] * path.weight
    under_headline = {
        path.parent
        for path in paths
        if path.tag == "h1" and path.length and weights[path] > _PROBABLY
    }
    scores = dict.fromkeys(paths, 0.0)
    for path in paths:
        if path.parent in under_headline:
            under_headline.add(path)
        score = path.length and fused_ratios(path) * weights[path]
        if weights[path] > _PROBABLY or score >= _MIN_MARKED_SCORE:
            scores[path] = score * _ARTICLE_WEIGHT ** (
                (bool(path.article) + path.announced) / 2 + (path in under_headline)
            )
    return scores


def _smooth_scores(
    paths: list[TagPath], scores: dict[TagPath, float]
) -> dict[TagPath, float]:
    """Propagate each container's best score to its descendants, scaled by each segment's propagation factor."""
    if not scores[best_path := max(paths, key=scores.get)]:
        return scores
    factors = _shares(paths, best_path)
    propagated = dict.fromkeys(paths, 0.0)
    for path in filter(scores.get, paths):
        container = _find_container(path)
        propagated[container] = max(propagated[container], scores[path])
    for path in _find_lead_paths(paths, best_path, scores):
        propagated[path] = max(propagated[path], factors[path] * scores[best_path])
    for path in paths[1:]:
        propagated[path] = max(
            propagated[path], factors[path] * propagated[path.parent]
        )
    return {path: max(scores[path], propagated[path]) for path in paths}


@dataclass
class _SubtreeStats:
    """Text statistics for a path and its descendants.

    ``richest`` is the highest per-node score, ``kept`` and ``rejected`` are character counts, and ``opening``
    is the index and tag of the first block.
    """

    richest: float = 0.0
    kept: int = 0
    rejected: int = 0
    opening: tuple[float, str] = (math.inf, "")


def _shares(paths: list[TagPath], best_path: TagPath) -> dict[TagPath, float]:
    """Return the fraction of its parent's score that each path inherits.

    The best path, its ancestors and the ancestors of an article headline inherit the full score.
    """
    undamped_paths = {best_path}
    factors = {}
    stats_by_path = defaultdict(_SubtreeStats)
    for path in reversed(paths):
        stats = stats_by_path[path]
        parent_stats = stats_by_path[path.parent]
        if path.blocks:
            stats.richest = max(
                stats.richest, _score_per_node(path) * (path.tag not in HEADINGS)
            )
            stats.kept += path.length + path.linked
            stats.opening = min(stats.opening, (path.blocks[0], path.tag))
        factors[path] = (
            1.0
            if path in undamped_paths
            else _propagation_factor(path, stats, best_path)
        )
        if path in undamped_paths or (
            path.tag == "h1" and path.article and _is_unmarked_path(path)
        ):
            undamped_paths.add(path.parent)
        is_kept = factors[path] > _UNRELATED_CONTENT_SHARE
        parent_stats.richest = max(parent_stats.richest, is_kept * stats.richest)
        parent_stats.kept += is_kept * stats.kept
        parent_stats.rejected += stats.rejected + (not is_kept) * stats.kept
        parent_stats.opening = min(parent_stats.opening, stats.opening)
    return factors


def _propagation_factor(
    path: TagPath, stats: _SubtreeStats, best_path: TagPath
) -> float:
    """Return a path's propagation factor. The lower its weight, the higher its nodes must score relative to the best path.

    Text directly inside a named div is treated as possible boilerplate. The factor is capped for unrelated
    content: nested articles, containers of rejected text with at most a heading left, and repeated divs of
    plain text that follow the last paragraph.
    """
    if path.tag in HEADINGS and path.weight > _PROBABLY:
        return 1.0
    is_named_div = path.tag == "div" and path.named > 0
    first_index, first_tag = stats.opening
    is_trailing = (
        is_named_div
        and path.named > 1
        and first_index > best_path.blocks[-1]
        and first_tag in ("div", "p")
    )
    is_mostly_rejected = not stats.richest and stats.rejected > 3 * stats.kept
    if (
        is_trailing
        or is_mostly_rejected
        or (path.tag == "article" and path.parent.article)
    ):
        return min(_UNRELATED_CONTENT_SHARE, path.weight)
    weight = min(path.weight, _PERHAPS if is_named_div and path.blocks else _UNMARKED)
    return (
        1.0
        if weight == _UNMARKED
        else min((4 * weight) ** 2 * stats.richest / _score_per_node(best_path), 1.0)
    )


def _score_per_node(path: TagPath) -> float:
    return fused_ratios(path) / len(path.blocks)


def _is_unmarked_path(path: TagPath) -> bool:
    """Return whether no boilerplate or nested article lies between a path and its outermost enclosing article."""
    while path.parent.article and path.weight == _UNMARKED and path.tag != "article":
        path = path.parent
    return not path.parent.article


def _find_lead_paths(
    paths: list[TagPath], best_path: TagPath, scores: dict[TagPath, float]
) -> list[TagPath]:
    """Return the headline and its sibling paragraphs, if the headline precedes the best path's container.

    If the body starts with its own heading, the headline must be marked as content or share a parent with
    the body's container. Otherwise it is assumed to be the site name.
    """
    container = _find_container(best_path)
    subtree = set()
    for path in paths:
        if path is container or path.parent in subtree:
            subtree.add(path)
    first_path = min(
        (path for path in subtree if scores[path]),
        key=lambda path: path.blocks[0],
        default=None,
    )
    headlines = [path for path in paths if path.tag == "h1" and scores[path]]
    if first_path is None or subtree.intersection(headlines):
        return []
    preceding_headlines = (
        path for path in headlines if path.blocks[-1] < first_path.blocks[0]
    )
    if (
        headline := max(
            preceding_headlines, key=lambda path: path.blocks[-1], default=None
        )
    ) is None:
        return []
    shares_parent = (
        headline.parent is container.parent and headline.parent is not paths[0]
    )
    if first_path.tag in HEADINGS and not (headline.announced or shares_parent):
        return []
    return [
        headline,
        *(
            path
            for path in paths
            if shares_parent and path.parent is headline.parent and path.tag == "p"
        ),
    ]


def _find_container(path: TagPath) -> TagPath:
    """Return the path that encloses the article or body of text this path belongs to."""
    if path.article:
        return path.article
    if (path.tag in _LAYOUT_TAGS and len(path.elements) < 2) or not path.parent:
        return path
    container = path.parent
    is_repeated = path.containers > 1
    while container.parent and (
        container.tag in _GROUPING_TAGS or (is_repeated and container.parent.parent)
    ):
        container, is_repeated = container.parent, False
    return container
