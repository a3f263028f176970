"""Visibility labels that control read access to elements and property entries.

A null or empty label is public. Any other label combines tokens with ``&``, ``|`` and parentheses,
as in ``sealed|(staff&audit)``. A label is malformed if it contains whitespace or empty operands, or
mixes ``&`` and ``|`` at the same nesting level. Malformed labels deny access to all readers.

Evaluating a label requires no lookup table, join or Python worker, so the same predicate can filter
a scan, a stream or the elements of an array.
"""

import re
from collections.abc import Callable, Iterable

from edgewarden.functions.sql import Sql, let, quote

# Characters allowed in a token.
TOKEN_CHARACTERS = "A-Za-z0-9_:./-"
TOKEN_PATTERN = f"[{TOKEN_CHARACTERS}]+"

# Fast path: labels within these limits (nearly all) are evaluated with two regex matches. The
# length limit bounds the regex engine's recursion depth.
_SHALLOW_DEPTH, _SHALLOW_BYTES = 4, 512
_SINGLE_TOKEN_PATTERN = rf"\A{TOKEN_PATTERN}\z"
_OPERAND_END = r"(?![^&|)])"

# Fallback: encode granted tokens as # and all others as ~, then repeatedly reduce the innermost
# groups to one symbol. These patterns match true and false groups. A malformed group matches
# neither, so its label never reduces to a single symbol.
_TRUE_GROUP = r"\((?:#(?:&#)*+|(?:~\|)*+#(?:\|[#~])*+)\)"
_FALSE_GROUP = r"\((?:~(?:\|~)*+|(?:#&)*+~(?:&[#~])*+)\)"
_LABEL_ALPHABET = rf"\A[&|(){TOKEN_CHARACTERS}]+\z"


def is_token(text: object) -> bool:
    """Check whether ``text`` is a valid visibility token."""
    return isinstance(text, str) and re.fullmatch(TOKEN_PATTERN, text) is not None


def is_public(label: Sql = "visibility") -> Sql:
    """Check whether ``label`` is null or empty."""
    return f"coalesce({label}, '') = ''"


def _any_token_pattern(tokens: Iterable[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, tokens))}){_OPERAND_END}"


def _whole_token_pattern(tokens: Iterable[str]) -> Sql:
    return quote(f"(?<![^&|(]){_any_token_pattern(tokens)}")


def _is_shallow(label: Sql) -> Sql:
    """Check whether ``label`` is a well-formed expression within the depth and length limits."""
    operand = f"{TOKEN_PATTERN}+"
    for depth in range(_SHALLOW_DEPTH + 1):
        # Each operand must end its group or be followed by the same operator that preceded it.
        same_operator = rf"(?=\)|\z|\k<op{depth}>)"
        operands = (
            f"(?![&|])(?:(?<op{depth}>[&|]?){operand}{_OPERAND_END}{same_operator})++"
        )
        operand = rf"(?:\({operands}\)|{TOKEN_PATTERN}+)"
    pattern = quote(rf"\A{operands}\z")
    return f"octet_length({label}) <= {_SHALLOW_BYTES} AND {label} RLIKE {pattern}"


def _satisfies_shallow(label: Sql, tokens: Iterable[str]) -> Sql:
    """Check whether ``tokens`` satisfy ``label``, which must pass ``_is_shallow``."""
    any_token = "[^&|()]++"
    granted_token = _any_token_pattern(tokens)
    any_operand = any_token
    true_operand = granted_token
    for _ in range(_SHALLOW_DEPTH + 1):
        # Operands of | may be skipped on either side, but every operand of & must be true.
        true_operands = (
            rf"(?:{any_operand}\|)*?(?:{true_operand}&?)++(?:\|{any_operand})*+"
        )
        true_operand = rf"(?>\({true_operands}\)|{granted_token})"
        any_operand = rf"(?>\((?:[&|]|{any_operand})++\)|{any_token})"
    pattern = quote(rf"\A{true_operands}\z")
    return f"{label} RLIKE {pattern}"


def _reduce_expression(label: Sql, encoded: Sql) -> Sql:
    """Reduce the encoded ``label`` to ``#`` (true), ``~`` (false) or other text (malformed)."""
    reduce_step = (
        f"regexp_replace(regexp_replace(_rest, {quote(_TRUE_GROUP)}, '#'), "
        f"{quote(_FALSE_GROUP)}, '~')"
    )
    levels = f"sequence(0, octet_length({label}) - octet_length(replace({label}, '(')))"
    reduced = (
        f"aggregate({levels}, concat('(', {encoded}, ')'), "
        f"(_rest, _level) -> if(octet_length(_rest) = 1, _rest, {reduce_step}))"
    )
    return f"if({label} RLIKE {quote(_LABEL_ALPHABET)}, {reduced}, '')"


def is_well_formed(label: Sql = "visibility") -> Sql:
    """Check whether ``label`` is public or a valid expression. The result is never null."""
    encoded = f"regexp_replace({label}, {quote(TOKEN_PATTERN)}, '#')"
    return f"({is_public(label)} OR {_is_shallow(label)} OR {_reduce_expression(label, encoded)} <=> '#')"


class Reader:
    """A reader with a fixed set of authorization tokens."""

    def __init__(self, *tokens: str):
        self.tokens = tuple(sorted(set(filter(is_token, tokens))))

    @classmethod
    def from_auths(cls, auths: str | None) -> "Reader":
        """Create a reader from comma-separated tokens, untrimmed: ``' a'`` does not grant ``a``."""
        return cls(*(auths or "").split(","))

    def sees(self, label: Sql = "visibility") -> Sql:
        """Check whether this reader's tokens satisfy ``label``. The result is never null."""
        if not self.tokens:
            return is_public(label)
        exact_matches = ", ".join(quote(text) for text in ("", *self.tokens))
        partially_encoded = (
            f"regexp_replace({label}, {_whole_token_pattern(self.tokens)}, '#')"
        )
        encoded = f"regexp_replace({partially_encoded}, {quote(TOKEN_PATTERN)}, '~')"
        return f"""CASE
            WHEN coalesce({label}, '') IN ({exact_matches}) THEN true
            WHEN {_is_shallow(label)} THEN {_satisfies_shallow(label, self.tokens)}
            ELSE {_reduce_expression(label, encoded)} <=> '#' END"""


class RowReader:
    """A reader with per-row tokens from an array column. A null array grants no tokens."""

    def __init__(self, tokens: Sql = "tokens"):
        self.tokens = tokens

    def sees(self, label: Sql = "visibility") -> Sql:
        """Check whether the row's tokens satisfy ``label``. The result is never null."""
        symbols = f"regexp_extract_all({label}, {quote(TOKEN_PATTERN + '|.')}, 0)"
        encoded_symbol = (
            "CASE WHEN _symbol IN ('&', '|', '(', ')') THEN _symbol "
            f"WHEN array_contains({self.tokens}, _symbol) THEN '#' ELSE '~' END"
        )
        encoded = f"array_join(transform({symbols}, _symbol -> {encoded_symbol}), '')"
        return f"""CASE
            WHEN {is_public(label)} THEN true
            WHEN {label} RLIKE {quote(_SINGLE_TOKEN_PATTERN)}
                THEN array_contains({self.tokens}, {label}) IS TRUE
            WHEN {_is_shallow(label)} THEN {_satisfies_shallow(encoded, ["#"])}
            ELSE {_reduce_expression(label, encoded)} <=> '#' END"""


def split_auths(auths: Sql = "auths") -> Sql:
    """Split a comma-separated string into distinct, non-empty values without trimming them."""
    return f"array_except(split(coalesce({auths}, ''), ','), array(''))"


def label_tokens(label: Sql = "visibility") -> Sql:
    """Extract the distinct tokens referenced by ``label``."""
    return f"array_distinct(regexp_extract_all({label}, {quote(TOKEN_PATTERN)}, 0))"


def rename_token(label: Sql, old: str, new: str) -> Sql:
    """Replace whole-token matches of ``old`` with ``new``, leaving malformed labels unchanged."""
    for token in (old, new):
        if not is_token(token):
            raise ValueError(f"not a visibility token: {token!r}")
    renamed = f"regexp_replace({label}, {_whole_token_pattern([old])}, {quote(new)})"
    return f"if(contains({label}, {quote(old)}) AND {is_well_formed(label)}, {renamed}, {label})"


def _fold_label(
    label: Sql,
    *,
    never: Sql,
    always: Sql,
    token: Callable[[Sql], Sql],
    both: Callable[[Sql, Sql], Sql],
    either: Callable[[Sql, Sql], Sql],
) -> Sql:
    """Evaluate a well-formed label with custom AND (``both``) and OR (``either``) operations.

    ``_open`` is a stack of open groups, innermost first. Each frame holds the disjunction of the
    completed alternatives (``done``) and the conjunction in progress (``current``).
    """

    def replace_top(pop_count: int, disjunction: Sql, conjunction: Sql) -> Sql:
        frame = f"named_struct('done', {disjunction}, 'current', {conjunction})"
        return f"concat(array({frame}), slice(_open, {pop_count + 1}, size(_open)))"

    innermost = either("_open[0].done", "_open[0].current")
    return f"""aggregate(
        regexp_extract_all({label}, {quote(TOKEN_PATTERN + "|[|()]")}, 0),
        array(named_struct('done', {never}, 'current', {always})),
        (_open, _symbol) -> CASE _symbol
            WHEN '(' THEN {replace_top(0, never, always)}
            WHEN '|' THEN {replace_top(1, innermost, always)}
            WHEN ')' THEN {replace_top(2, "_open[1].done", both("_open[1].current", innermost))}
            ELSE {replace_top(1, "_open[0].done", both("_open[0].current", token("_symbol")))}
        END,
        _open -> {innermost})"""


def reader_mask(label: Sql, token_masks: Sql) -> Sql:
    """Return a bitmask of the readers (up to 64) that satisfy a well-formed, non-public label.

    ``token_masks`` maps each token to the bitmask of readers granted that token.
    """
    return _fold_label(
        label,
        never="0L",
        always="-1L",
        token=lambda name: f"coalesce({token_masks}[{name}], 0L)",
        both=lambda left, right: f"({left} & {right})",
        either=lambda left, right: f"({left} | {right})",
    )


def minimal_token_sets(label: Sql) -> Sql:
    """Return the minimal token sets that satisfy a well-formed label, each as a sorted array."""

    def drop_supersets(sets: Sql) -> Sql:
        has_subset = (
            "exists(_sets, _other -> "
            "size(_other) < size(_set) AND size(array_except(_other, _set)) = 0)"
        )
        return let(
            "_sets",
            f"array_distinct({sets})",
            f"filter(_sets, _set -> NOT {has_subset})",
        )

    def union_pairwise(left: Sql, right: Sql) -> Sql:
        union = "sort_array(array_union(_a, _b))"
        unions = f"transform({right}, _b -> transform({left}, _a -> {union}))"
        return drop_supersets(f"flatten({unions})")

    return _fold_label(
        label,
        never="CAST(array() AS ARRAY<ARRAY<STRING>>)",
        always="CAST(array(array()) AS ARRAY<ARRAY<STRING>>)",
        token=lambda name: f"array(array({name}))",
        both=union_pairwise,
        either=lambda left, right: drop_supersets(f"concat({left}, {right})"),
    )
