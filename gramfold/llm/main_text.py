"""Extract a page's main text by removing the site template and boilerplate identified by markup."""

import itertools
import re
from bisect import bisect_left
from collections.abc import Container, Iterable

from gramfold.llm.markup import BREAK, Element, Page

# Tags and class, id or role keywords that indicate non-article content.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg video".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo related replies reply share "
    "sidebar social sponsor sponsored subscribe widget".split()
)
_PROSE_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())

_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_MENU_LINK_DENSITY = 0.8


class _Text:
    """A page's text runs, with support for masking by element."""

    def __init__(self, runs: list[str]):
        self._runs = runs
        sizes = (0 if run == BREAK else len(run.strip()) for run in runs)
        self._before = list(itertools.accumulate(sizes, initial=0))

    def size(self, element: Element) -> int:
        return self._before[element.stop] - self._before[element.start]

    def without(self, elements: Iterable[Element]) -> "_Text":
        runs = self._runs[:]
        for element in _outermost(elements):
            runs[element.start : element.stop] = [""] * (element.stop - element.start)
        return _Text(runs)

    def within(self, elements: Iterable[Element]) -> "_Text":
        runs = [BREAK] * len(self._runs)
        for element in _outermost(elements):
            runs[element.start : element.stop] = self._runs[
                element.start : element.stop
            ]
        return _Text(runs)

    def __str__(self) -> str:
        blocks = (" ".join(block.split()) for block in "".join(self._runs).split(BREAK))
        return "\n".join(filter(None, blocks))


def subtree_hashes(page: Page) -> list[int]:
    """Return the distinct subtree hashes of the block elements that contain text."""
    text = _Text(page.runs)
    return sorted({e.subtree for e in page.elements if e.is_block and text.size(e)})


def extract_article(
    page: Page, recurring: Container[int] = (), pervasive: Container[int] = ()
) -> tuple[str, int]:
    """Return the article text, one line per block, and the number of template subtrees removed.

    ``pervasive`` subtrees are removed everywhere. Subtrees that are only ``recurring`` are kept if
    they are prose or inside a semantic article element, since articles can share sentences.
    """
    labels = {element: _attribute_keywords(element) for element in page.elements}
    text = _Text(page.runs)
    text = text.without(_find_boilerplate(page, labels, text))
    articles = _find_semantic_articles(labels, text)
    article_text = text.within(articles)

    def is_template(element: Element) -> bool:
        is_content = element.tag in _PROSE_TAGS or article_text.size(element)
        return element.subtree in (pervasive if is_content else recurring)

    template = _outermost(filter(is_template, page.elements))
    if articles:
        return str(article_text.without(template)), len(template)
    headers = (
        e for e, keywords in labels.items() if e.tag == "header" or "header" in keywords
    )
    return str(_infer_article(page, text.without(template).without(headers))), len(
        template
    )


def _outermost(elements: Iterable[Element]) -> list[Element]:
    """Return the elements not nested in another. The input must be in document order."""
    roots = []
    for element in elements:
        if not roots or element.start >= roots[-1].stop:
            roots.append(element)
    return roots


def _attribute_keywords(element: Element) -> set[str]:
    """Extract descriptive keywords from an element's attributes."""
    keywords = set()
    if element.tag not in ("html", "body"):
        for name, value in _ATTRIBUTE.findall(element.attributes):
            name = name.lower()
            if name in ("class", "id", "role"):
                keywords.update(map(str.lower, _WORD.findall(value)))
            if (name, value.strip("\"'")) in (
                ("role", "main"),
                ("itemprop", "articleBody"),
            ):
                keywords.add("main content")
            if name == "hidden" or name == "style" and _HIDDEN_STYLE.search(value):
                keywords.add("not shown")
    return keywords


def _find_boilerplate(
    page: Page, labels: dict[Element, set[str]], text: _Text
) -> Iterable[Element]:
    """Yield boilerplate such as menus and ads. Skip forms or keyword matches that wrap the article."""
    content_starts = [
        element.start for element in page.elements if element.tag in ("h1", "main")
    ]
    content_starts = (
        content_starts or [e.start for e in page.elements if e.tag == "article"][:1]
    )
    for element, keywords in labels.items():
        if element.tag in _BOILERPLATE_TAGS or "not shown" in keywords:
            yield element
        elif element.tag == "form" or keywords & _BOILERPLATE_KEYWORDS:
            has_most_text = 2 * text.size(element) > text.size(page.elements[0])
            if not (has_most_text and _covers_any(element, content_starts)):
                yield element


def _covers_any(element: Element, positions: list[int]) -> bool:
    return bisect_left(positions, element.start) < bisect_left(positions, element.stop)


def _find_semantic_articles(
    labels: dict[Element, set[str]], text: _Text
) -> list[Element]:
    """Return the articles with an ``h1``, falling back to all articles, then to the main region."""
    non_empty = [element for element in labels if text.size(element)]
    headings = [element.start for element in non_empty if element.tag == "h1"]
    articles = [element for element in non_empty if element.tag == "article"]
    return (
        [article for article in articles if _covers_any(article, headings)]
        or articles
        or [e for e in non_empty if e.tag == "main" or "main content" in labels[e]]
    )


def _infer_article(page: Page, text: _Text) -> _Text:
    """Drop blocks with high link density, then select the article block if the rest is mostly prose.

    This is the innermost block with all the prose, or with an ``h1``, a ``p`` and at least half.
    """
    blocks = [element for element in page.elements if element.is_block]
    prose = [element for element in blocks if element.tag in _PROSE_TAGS]
    link_text = text.without(prose).within(e for e in page.elements if e.tag == "a")
    prose_text = text.within(prose)
    menus = [e for e in blocks if link_text.size(e) > _MENU_LINK_DENSITY * text.size(e)]
    text = text.without(menu for menu in menus if not prose_text.size(menu))
    prose_size = prose_text.size(blocks[0])
    if 2 * prose_size <= text.size(blocks[0]):
        return text
    tag_positions = [
        [e.start for e in prose if e.tag == tag and text.size(e)] for tag in ("h1", "p")
    ]

    def contains_article(block: Element) -> bool:
        has_heading_and_body = all(
            _covers_any(block, positions) for positions in tag_positions
        )
        min_size = prose_size / 2 if has_heading_and_body else prose_size
        return block.tag not in _PROSE_TAGS and prose_text.size(block) >= min_size

    return text.within(list(filter(contains_article, blocks))[-1:])
