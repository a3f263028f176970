"""Main text extraction: select the wrapper slots that contain the article."""

from collections.abc import Iterable, Iterator
from functools import reduce

from edgewarden.llm.html_terms import BOILERPLATE, CURRENT_PAGE, page_term, tag_of
from edgewarden.llm.wrappers import GROUP, OUTLIER_ONE_IN, TEXT, Term, align

# Weights for landmark, boilerplate and template text when scoring candidate article containers.
_LANDMARK_WEIGHTS = {"article": 20, "main": 4}
_FURNITURE_WEIGHT, _LITERAL_WEIGHT = 0.002, 0.05
# Text is part of the template if it is identical on at least this many aligned pages.
_MIN_TEMPLATE_PAGES = 4
# Elements that structure the text of an article rather than the page around it.
_PROSE_TAGS = frozenset(
    "blockquote dd dl dt figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)

_Path = tuple[Term, ...]


def _is_boilerplate(term: Term) -> bool:
    return term.symbol.startswith(BOILERPLATE)


def _is_template(text: Term) -> bool:
    return text.literal is not None and text.n_pages >= _MIN_TEMPLATE_PAGES


def _count_prose_chars(container: Term) -> float:
    """Return a weighted count of a container's own non-link characters across all aligned pages."""
    total = 0.0
    for child in container.parts:
        if child.symbol == TEXT:
            total += child.plain_chars * (_LITERAL_WEIGHT if _is_template(child) else 1)
        elif not _is_boilerplate(child) and (
            tag_of(child.symbol) in _PROSE_TAGS or _is_line_group(child)
        ):
            total += _count_prose_chars(child)
    return total


def _is_line_group(term: Term) -> bool:
    return (
        term.symbol == GROUP
        or term.repeated
        and all(not child.parts for child in term.parts)
    )


def _may_contain_article(boilerplate: Term) -> bool:
    """Check whether a boilerplate element contains a content landmark.

    Some sites wrap whole pages in a form, or in a class such as ``with-sidebar``.
    """
    has_semantic_tag = tag_of(boilerplate.symbol) in (
        "aside",
        "footer",
        "header",
        "nav",
    )
    landmarks = ("main",) if has_semantic_tag else ("main", "article", "h1")
    return any(tag_of(term.symbol) in landmarks for term in boilerplate.walk())


def _score_containers(path: _Path, weight: float) -> Iterator[tuple[float, _Path]]:
    """Yield ``(score, path)`` for this page's containers, scored by weighted mean prose length."""
    yield weight * _count_prose_chars(path[-1]) / path[-1].count, path
    for child in _iter_child_elements(path[-1]):
        tag = tag_of(child.symbol)
        if (
            not child.count_here
            or tag in _PROSE_TAGS
            and not any(_iter_child_elements(child))
        ):
            continue
        if not _is_boilerplate(child):
            yield from _score_containers(
                (*path, child), weight * _LANDMARK_WEIGHTS.get(tag, 1)
            )
        elif _may_contain_article(child):
            yield from _score_containers((*path, child), weight * _FURNITURE_WEIGHT)


def _iter_child_elements(container: Term) -> Iterator[Term]:
    for child in container.parts:
        if child.symbol == GROUP:
            yield from _iter_child_elements(child)
        elif child.symbol != TEXT:
            yield child


def _is_section(term: Term) -> bool:
    is_repeated = (
        term.count_here > 1 or OUTLIER_ONE_IN * (term.count - term.n_pages) > term.count
    )
    return is_repeated or tag_of(term.symbol) in (*_PROSE_TAGS, "section")


def _find_article_path(page: Term) -> _Path:
    """Return the path to the top-scoring container, or its enclosing article or section group."""
    _, path = max(_score_containers((page,), 1), key=lambda candidate: candidate[0])
    article_indices = [
        i for i, term in enumerate(path) if tag_of(term.symbol) == "article"
    ]
    if article_indices:
        return path[: article_indices[-1] + 1]
    while len(path) > 2 and _is_section(path[-1]):
        path = path[:-1]
    return path


def _is_link_list(term: Term) -> bool:
    if tag_of(term.symbol) not in ("div", "ol", "section", "table", "ul"):
        return False
    texts = [text for text in term.walk() if text.symbol == TEXT]
    return sum(text.link_chars for text in texts) > 4 * sum(
        text.plain_chars for text in texts
    )


def _iter_content_texts(container: Term, symbol: str) -> Iterator[tuple[str, Term]]:
    """Yield ``(element symbol, text term)`` pairs, skipping boilerplate and link lists."""
    for child in container.parts:
        if child.symbol == TEXT:
            yield symbol, child
        elif (
            tag_of(child.symbol) == "header"
            or _is_boilerplate(child)
            and "header" in child.symbol
        ):
            yield from filter(_is_headline, _iter_content_texts(child, child.symbol))
        elif not _is_boilerplate(child) and not _is_link_list(child):
            yield from _iter_content_texts(
                child, symbol if child.symbol == GROUP else child.symbol
            )


def _is_headline(named: tuple[str, Term]) -> bool:
    symbol, text = named
    return tag_of(symbol) == "h1" and not _is_template(text) and text.plain_chars > 0


def _find_preceding_headline(path: _Path, position: int) -> list[tuple[int, str]]:
    """Find the nearest headline that varies between pages and precedes the article container."""
    for ancestor in reversed(path[:-1]):
        headlines = filter(_is_headline, _iter_content_texts(ancestor, ancestor.symbol))
        slots = (text for _, text in headlines if text.literal is None)
        preceding_blocks = [
            block for text in slots for block in text.blocks if block[0] < position
        ]
        if preceding_blocks:
            return [max(preceding_blocks)]
    return []


def infer_wrapper(sources: Iterable[str]) -> Term:
    """Infer a site's wrapper by aligning one or more of its pages."""
    pages = (
        page_term(source, origin)
        for origin, source in enumerate(sources, CURRENT_PAGE + 1)
    )
    return reduce(align, pages)


def extract(source: str, wrapper: Term | None) -> str:
    """Extract the article text from a page, one block per line.

    The page is aligned with its site's ``wrapper``, which generalises further where the page does
    not match. The article is the container whose slots hold the most non-link text across the
    site. Boilerplate within it is dropped. Template text shared by the site's pages is also
    dropped, unless it appears in the same kind of element as text that varies between pages.
    """
    page = page_term(source)
    path = _find_article_path(page if wrapper is None else align(wrapper, page))
    texts = list(_iter_content_texts(path[-1], path[-1].symbol))
    slot_symbols = {symbol for symbol, text in texts if text.literal is None}
    n_pages = path[-1].n_pages

    def is_site_notice(symbol: str, text: Term) -> bool:
        is_sitewide = _is_template(text) and 2 * text.n_pages > n_pages
        return (
            is_sitewide
            and bool(slot_symbols)
            and symbol not in slot_symbols
            and tag_of(symbol) != "h1"
        )

    article_texts = [
        (symbol, text)
        for symbol, text in texts
        if text.blocks and not is_site_notice(symbol, text)
    ]
    blocks = sorted(block for _, text in article_texts for block in text.blocks)
    if blocks and not any(tag_of(symbol) == "h1" for symbol, _ in article_texts):
        blocks = _find_preceding_headline(path, blocks[0][0]) + blocks
    return "\n".join(text for _, text in blocks)
