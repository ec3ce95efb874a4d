"""Main content detection based only on a page's own HTML markup."""

from collections.abc import Iterable, Iterator
from itertools import accumulate, repeat

from tillsight.llm.page_outline import Element, Outline

# Tags and class, id or role tokens that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
COMMENT_NAMES = frozenset("comment comments discussion replies reply".split())
BOILERPLATE_NAMES = COMMENT_NAMES | frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs complementary consent contentinfo cookie "
    "cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination popup promo "
    "related share sidebar social sponsor sponsored subscribe widget".split()
)

# Outside an <article> element, blocks above this link density are treated as navigation.
_MAX_LINK_DENSITY = 0.6


def article_blocks(outline: Outline) -> tuple[list[bool], bool]:
    """Return a mask of the main content blocks, and whether they were identified by ``<article>`` markup."""
    is_content = _drop_blocks_within(outline, repeat(True), _find_boilerplate(outline))
    content_text = _TextDistribution(outline, is_content)
    candidates = [
        element for element in outline.elements if content_text.share(element) > 0
    ]
    heading_indexes = [
        candidate.first for candidate in candidates if candidate.tag == "h1"
    ]
    articles = [candidate for candidate in candidates if candidate.tag == "article"]
    in_article = outline.covered(articles)
    title_index = next(
        (
            heading_index
            for heading_index in heading_indexes
            if in_article[heading_index]
        ),
        min(heading_indexes, default=-1),
    )

    # If the title is in an <article>, or in longer content outside one, treat other articles as teasers or replies.
    if main_article := next(
        (article for article in articles if article.holds(title_index)), None
    ):
        other_articles = (
            article for article in articles if not article.holds(title_index)
        )
        return (
            _keep_blocks_within(
                outline,
                _drop_blocks_within(outline, is_content, other_articles),
                [main_article],
            ),
            True,
        )
    if articles and (
        not heading_indexes or max(map(content_text.share, articles)) > 0.5
    ):
        return _keep_blocks_within(outline, is_content, articles), True

    is_prose = (
        link_chars <= _MAX_LINK_DENSITY * len(block)
        for block, link_chars in zip(outline.blocks, outline.linked)
    )
    is_content = [
        content and (prose or index == title_index)
        for index, (content, prose) in enumerate(zip(is_content, is_prose))
    ]
    is_content = _drop_blocks_within(outline, is_content, articles)
    container = next(
        _find_main_containers(
            candidates, title_index, _TextDistribution(outline, is_content)
        ),
        None,
    )
    return (
        _keep_blocks_within(outline, is_content, [container])
        if container
        else is_content
    ), False


class _TextDistribution:
    """Computes each element's share of the characters in the blocks selected by a mask."""

    def __init__(self, outline: Outline, mask: Iterable[bool]) -> None:
        self._before = [
            0,
            *accumulate(
                len(block) * selected for block, selected in zip(outline.blocks, mask)
            ),
        ]

    def share(self, element: Element) -> float:
        return (self._before[element.stop] - self._before[element.first]) / max(
            self._before[-1], 1
        )


def _find_main_containers(
    candidates: list[Element], title_index: int, content_text: _TextDistribution
) -> Iterator[Element]:
    """Yield ``<main>`` elements and containers holding the title and most of the text, innermost first."""
    for candidate in candidates:
        is_title_container = (
            candidate.tag in ("div", "td")
            and candidate.holds(title_index)
            and candidate.stop > title_index + 1
        )
        if candidate.tag == "main" or (
            is_title_container and content_text.share(candidate) > 0.5
        ):
            yield candidate


def _find_boilerplate(outline: Outline) -> Iterator[Element]:
    """Yield boilerplate elements, skipping false positives such as article wrappers and the article's own header."""
    in_article = outline.covered(
        element for element in outline.elements if element.tag in ("article", "main")
    )
    is_heading = outline.covered(
        element for element in outline.elements if element.tag == "h1"
    )
    title_index = next(
        (
            index
            for index, inside in enumerate(in_article)
            if inside and is_heading[index]
        ),
        -1,
    )
    page_text, article_text, heading_text = (
        _TextDistribution(outline, mask)
        for mask in (repeat(True), in_article, is_heading)
    )
    for element in outline.elements:
        if element.tag in BOILERPLATE_TAGS or not element.names.isdisjoint(
            BOILERPLATE_NAMES
        ):
            has_main_content = heading_text.share(element) or (
                article_text.share(element) and element.names.isdisjoint(COMMENT_NAMES)
            )
            is_wrapper = (
                element.holds(title_index)
                if title_index >= 0
                else has_main_content and page_text.share(element) > 0.5
            )
            if not is_wrapper and element.tag not in ("html", "body"):
                yield element


def _keep_blocks_within(
    outline: Outline, is_content: Iterable[bool], elements: Iterable[Element]
) -> list[bool]:
    return [
        content and inside
        for content, inside in zip(is_content, outline.covered(elements))
    ]


def _drop_blocks_within(
    outline: Outline, is_content: Iterable[bool], elements: Iterable[Element]
) -> list[bool]:
    return [
        content and not inside
        for content, inside in zip(is_content, outline.covered(elements))
    ]
