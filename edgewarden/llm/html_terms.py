"""Parsing of possibly malformed HTML into a ``Term`` that matches exactly that page."""

import html
import re
import zlib
from collections import Counter

from edgewarden.llm.wrappers import TEXT, Term

# Symbol prefix for elements whose tag or attributes identify them as boilerplate.
BOILERPLATE = "!"
# Origin id of the page being extracted; the pages a wrapper was inferred from have higher ids.
CURRENT_PAGE = 0

_TOKEN = re.compile(
    r"""
    (?P<text> [^<]++ | <(?![a-z/!?]) )
    | <!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|title|textarea|noscript|template|iframe)(?=[\s>])
      .*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)
      (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
    | <[^>]*+>?
    """,
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# CSS classes that describe an element's features or topic rather than its role.
_MODIFIER = re.compile(r"(?<!\S)(?:has|no|category|tag)[-_]\S*")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Block-level elements, which start a text block, and void elements, which have no content.
_BLOCKS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    section summary table td th tr ul""".split()
)
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes. Every block element also closes <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Tags, and keywords in a class, id or role, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright discussion footer header login
    masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related
    replies reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar
    widget""".split()
)
# Deeper elements still separate blocks, but are flattened to limit recursion depth.
_MAX_DEPTH = 48
# Boilerplate still nests past _MAX_DEPTH; this limit applies only directly inside boilerplate.
_MAX_BOILERPLATE_DEPTH = 64
# One of each of these article landmarks also nests past _MAX_DEPTH, even inside boilerplate.
_LANDMARKS = ("main", "article", "h1")


def tag_of(symbol: str) -> str:
    """Return the tag name of a symbol."""
    return symbol.removeprefix(BOILERPLATE).partition(".")[0]


def _element_signature(tag: str, attributes: str) -> str:
    """Return an element's cross-page signature: its tag, plus its first class or id less digits."""
    if not attributes:
        return BOILERPLATE + tag if tag in _BOILERPLATE_TAGS else tag
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = _MODIFIER.sub(
        "", " ".join(values.get(name, "") for name in ("class", "id", "role"))
    )
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or "hidden" in values
        or _INVISIBLE.search(values.get("style", ""))
        or not _BOILERPLATE_WORDS.isdisjoint(map(str.lower, _NAME_WORD.findall(names)))
    )
    first_name = re.sub(r"\d+", "", names).split()[:1]
    tag = "main" if values.get("role") == "main" else tag
    return (BOILERPLATE if is_boilerplate else "") + ".".join([tag, *first_name])[:80]


class _PageParser:
    """Builds an element tree from tokens. Inline markup is merged into the surrounding text."""

    def __init__(self, origin: int):
        self._pages = {origin: 1}
        self._here = int(origin == CURRENT_PAGE)
        # A flattened element has no symbol and shares its parent's list of children.
        self._open: list[tuple[str, str | None, list[Term]]] = [("", "page", [])]
        self._n_open: Counter[str] = Counter()
        self._nested = ["page"]
        self._pieces: list[str] = []
        self._in_link = False
        self._link_chars = 0
        self._n_blocks = 0
        # Tag and nesting depth of the inline boilerplate being skipped, such as a button.
        self._muting, self._n_muting = "", 0

    def add_text(self, text: str) -> None:
        if not self._n_muting:
            self._pieces.append(html.unescape(text))
            self._link_chars += len(self._pieces[-1]) if self._in_link else 0

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            link_chars = min(self._link_chars, len(text))
            term = Term(
                TEXT,
                (),
                self._pages,
                plain_chars=len(text) - link_chars,
                link_chars=link_chars,
                checksum=zlib.crc32(text.encode()),
                lead=1,
                count_here=self._here,
                blocks=((self._n_blocks, text),) if self._here else (),
            )
            self._open[-1][2].append(term)
            self._n_blocks += 1
        self._pieces, self._link_chars = [], 0

    def _nests(self, symbol: str) -> bool:
        depth, tag = len(self._nested), tag_of(symbol)
        if depth < _MAX_DEPTH:
            return True
        if symbol.startswith(BOILERPLATE):
            return depth < _MAX_BOILERPLATE_DEPTH or not self._nested[-1].startswith(
                BOILERPLATE
            )
        return tag in _LANDMARKS and tag not in map(tag_of, self._nested[_MAX_DEPTH:])

    def _begin(self, tag: str, symbol: str) -> None:
        self._n_open[tag] += 1
        if self._nests(symbol):
            self._open.append((tag, symbol, []))
            self._nested.append(symbol)
        else:
            self._open.append((tag, None, self._open[-1][2]))

    def _close(self) -> str:
        tag, symbol, children = self._open.pop()
        self._n_open[tag] -= 1
        if symbol is not None:
            self._nested.pop()
            self._open[-1][2].append(
                Term(symbol, tuple(children), self._pages, count_here=self._here)
            )
        self._in_link, self._n_muting = False, 0
        return tag

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCKS:
            self._end_block()
            while self._open[-1][0] in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self._close()
            self._begin(tag, _element_signature(tag, attributes))
        elif tag in ("br", "hr"):
            self._end_block()
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif (
            tag not in _VOID
            and tag not in ("html", "body")
            and not attributes.endswith("/")
        ):
            if self._n_muting:
                self._n_muting += tag == self._muting
            elif _element_signature(tag, attributes).startswith(BOILERPLATE):
                self._muting, self._n_muting = tag, 1

    def end(self, tag: str) -> None:
        if tag in _BLOCKS:
            self._end_block()
            if self._n_open[tag]:
                while self._close() != tag:
                    pass
        elif tag == "a":
            self._in_link = False
        elif self._n_muting:
            self._n_muting -= tag == self._muting

    def finish(self) -> Term:
        self._end_block()
        while len(self._open) > 1:
            self._close()
        return Term("page", tuple(self._open[0][2]), self._pages, count_here=self._here)


def page_term(source: str, origin: int = CURRENT_PAGE) -> Term:
    """Parse a page into a term tree tagged with ``origin``, skipping scripts, styles, comments."""
    parser = _PageParser(origin)
    # No code point has more than seven digits, and Python refuses to parse very long integers.
    source = re.sub(r"&#0*+[0-9]{8,}+;?|(&#)0+(?=[0-9])", lambda m: m[1] or "�", source)
    for text, _, closing, tag, attributes in _TOKEN.findall(source):
        if text:
            parser.add_text(text)
        elif closing:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
    return parser.finish()
