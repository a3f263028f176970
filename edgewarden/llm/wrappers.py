"""Wrapper induction: infer a union-free regular expression for a site by aligning its pages.

Each page starts as an expression that matches only itself. Aligning two expressions applies the
minimal generalization for each mismatch: differing text becomes a slot, a term missing from one
side becomes optional, and runs of different lengths become a repetition (Crescenzi et al., 2001).
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from difflib import SequenceMatcher
from functools import reduce
from itertools import groupby
from typing import NamedTuple

TEXT, GROUP = "#text", "#group"

# Alignment is quadratic, so sequences with more runs than this are treated as repetitions.
_MAX_RUNS = 200
# Tolerate one outlier per this many occurrences, so an atypical page cannot invalidate a site rule.
OUTLIER_ONE_IN = 20


class Term(NamedTuple):
    """A wrapper tree node: an element with its children, a text node, or a repeated group."""

    symbol: str
    parts: tuple["Term", ...]
    # Number of pages containing the term, keyed by origin (id of an aligned page or stored wrapper).
    pages: Mapping[int, int]
    # Total occurrences across those pages.
    count: int = 1
    optional: bool = False
    repeated: bool = False
    # Text nodes only: character counts outside and inside links, summed over all occurrences.
    plain_chars: int = 0
    link_chars: int = 0
    # Text nodes only: the leading checksum in a majority vote over occurrences, and its margin.
    checksum: int | None = None
    lead: int = 0
    # Number of occurrences on the page being extracted.
    count_here: int = 0
    # This text node's (position, text) blocks on the page being extracted.
    blocks: tuple[tuple[int, str], ...] = ()

    @property
    def n_pages(self) -> int:
        """The number of pages containing the term."""
        return sum(self.pages.values())

    @property
    def literal(self) -> int | None:
        """The checksum if the text is the same in nearly all occurrences, or None for a slot."""
        return (
            self.checksum
            if OUTLIER_ONE_IN * (self.count - self.lead) <= 2 * self.count
            else None
        )

    def walk(self) -> Iterator["Term"]:
        """Yield this term and its descendants in pre-order."""
        yield self
        for part in self.parts:
            yield from part.walk()

    def to_lists(self) -> list:
        """Serialize the term to nested lists for JSON, summing page counts across origins."""
        return [
            self.symbol,
            [part.to_lists() for part in self.parts],
            self.n_pages,
            *self[3:-2],
        ]

    @staticmethod
    def from_lists(data: list, origin: int = 1) -> "Term":
        """Deserialize the output of ``to_lists``, assigning all pages to ``origin``."""
        parts = tuple([Term.from_lists(part, origin) for part in data[1]])
        return Term(data[0], parts, {origin: data[2]}, *data[3:])

    def __str__(self) -> str:
        inner = "".join(map(str, self.parts))
        if self.symbol == TEXT:
            inner = "#slot" if self.literal is None else "#literal"
        elif self.symbol != GROUP:
            inner = f"<{self.symbol}>{inner}</>"
        quantifier = [["", "+"], ["?", "*"]][self.optional][self.repeated]
        return f"({inner}){quantifier}" if quantifier else inner


def _merge_page_counts(
    first: Mapping[int, int], second: Mapping[int, int]
) -> Mapping[int, int]:
    """Merge page counts, taking the maximum per origin since its terms may share pages."""
    return {
        **first,
        **{origin: n for origin, n in second.items() if n > first.get(origin, 0)},
    }


def _vote_on_checksum(first: Term, second: Term) -> tuple[int | None, int]:
    """Return the leading checksum and margin, or ``(None, 0)`` if the page being extracted differs."""
    if first.checksum == second.checksum:
        return first.checksum, first.lead + second.lead
    if first.blocks or second.blocks:
        return None, 0
    return (first if first.lead >= second.lead else second).checksum, abs(
        first.lead - second.lead
    )


def align(first: Term, second: Term) -> Term:
    """Merge two terms with the same symbol into one that matches everything either matches."""
    if first.symbol == GROUP:
        parts = _build_repeated_group([*first.parts, *second.parts]).parts
    else:
        parts = _align_sequences(first.parts, second.parts)
    return Term(
        first.symbol,
        parts,
        _merge_page_counts(first.pages, second.pages),
        first.count + second.count,
        first.optional or second.optional,
        first.repeated or second.repeated,
        first.plain_chars + second.plain_chars,
        first.link_chars + second.link_chars,
        *_vote_on_checksum(first, second),
        first.count_here + second.count_here,
        first.blocks + second.blocks,
    )


def _align_all(terms: Sequence[Term]) -> Term:
    mid = len(terms) // 2
    return align(_align_all(terms[:mid]), _align_all(terms[mid:])) if mid else terms[0]


def _build_repeated_group(terms: Sequence[Term]) -> Term:
    """Build a repeated group with one optional part per symbol, matching ``terms`` in any order."""
    by_symbol = defaultdict(list)
    pages = reduce(_merge_page_counts, (term.pages for term in terms))
    for term in terms:
        for member in term.parts if term.symbol == GROUP else [term]:
            by_symbol[member.symbol].append(member)
    parts = tuple(
        _align_all(members)._replace(optional=True) for members in by_symbol.values()
    )
    return Term(GROUP, parts, pages, repeated=True)


def _split_into_runs(
    terms: Sequence[Term], grouped: set[str]
) -> tuple[list[str], list[list[Term]]]:
    """Group consecutive terms by symbol and return ``(symbols, runs)``.

    All symbols in ``grouped`` are treated as ``GROUP``.
    """
    runs = groupby(terms, lambda term: GROUP if term.symbol in grouped else term.symbol)
    symbol_runs = [(symbol, list(run)) for symbol, run in runs]
    return [symbol for symbol, _ in symbol_runs], [run for _, run in symbol_runs]


def _align_runs(symbol: str, first: list[Term], second: list[Term]) -> list[Term]:
    combined = first + second
    if symbol == GROUP:
        return [_build_repeated_group(combined)]
    if len(first) == len(second) and (
        len(first) == 1 or not any(term.repeated for term in combined)
    ):
        return list(map(align, first, second))
    return [_align_all(combined)._replace(repeated=True)]


def _collapse_tandem_repeats(terms: list[Term]) -> list[Term]:
    """Collapse adjacent repeats of a pattern with an optional term into a single repeated term."""
    symbols = [term.symbol for term in terms]
    for period in range(1, 5):
        for start in range(len(terms) - 2 * period + 1):
            end = start + 2 * period
            unit = symbols[start : start + period]
            if unit == symbols[start + period : end] and any(
                t.optional for t in terms[start:end]
            ):
                while end < len(terms) and symbols[end] in unit:
                    end += 1
                repeats = terms[start:end]
                merged = (
                    _align_all(repeats)
                    if period == 1
                    else _build_repeated_group(repeats)
                )
                return _collapse_tandem_repeats(
                    [*terms[:start], merged._replace(repeated=True), *terms[end:]]
                )
    return terms


def _align_sequences(first: Sequence[Term], second: Sequence[Term]) -> tuple[Term, ...]:
    if len(first) == len(second) and all(
        a.symbol == b.symbol for a, b in zip(first, second)
    ):
        return tuple(map(align, first, second))
    combined = [*first, *second]
    grouped = {
        part.symbol for term in combined if term.symbol == GROUP for part in term.parts
    }
    if len(_split_into_runs(combined, grouped)[0]) > _MAX_RUNS:
        grouped |= {
            symbol
            for symbol, n in Counter(term.symbol for term in combined).items()
            if n > 2
        }
    (a_symbols, a_runs), (b_symbols, b_runs) = _split_into_runs(
        first, grouped
    ), _split_into_runs(second, grouped)
    aligned: list[Term] = []
    for opcode, a, a_end, b, b_end in SequenceMatcher(
        None, a_symbols, b_symbols, False
    ).get_opcodes():
        if opcode == "equal":
            for symbol, a_run, b_run in zip(
                a_symbols[a:a_end], a_runs[a:a_end], b_runs[b:b_end]
            ):
                aligned += _align_runs(symbol, a_run, b_run)
        else:
            unmatched = a_runs[a:a_end] + b_runs[b:b_end]
            aligned += [
                term._replace(optional=True) for run in unmatched for term in run
            ]
    return tuple(_collapse_tandem_repeats(aligned))
