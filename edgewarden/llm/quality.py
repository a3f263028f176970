"""Heuristic quality rules: a table of thresholds, compiled into one Spark expression.

The expression splits each text once, computes its counts, and checks the derived ratios against
the thresholds. It uses only built-in functions and needs neither Python workers nor a shuffle.
"""

from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewarden.functions.sql import Sql, let, quote
from edgewarden.llm.batches import with_struct_fields
from edgewarden.llm.words import WORD_PATTERN

# Common function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it was for on with as be are by at this from have not
    der die das und den von zu mit sich des auf für ist im dem nicht ein eine als auch
    de la le et les en un une du que est pour qui dans par pas au sur ne
    el y los del se las por con no una su para es al lo como
    """.split())

# Signals available to rules, as SQL over the counts struct ``n``. Division by zero yields null.
SIGNALS: Mapping[str, Sql] = {
    "word_count": "n.n_words",
    "mean_word_length": "try_divide(n.word_chars, n.n_words)",
    "letter_share": "try_divide(n.word_chars - n.n_non_letters, n.word_chars)",
    "capital_share": "try_divide(n.n_capitals, n.word_chars - n.n_non_letters)",
    "symbols_per_word": "try_divide(n.n_symbols, n.n_words)",
    "stop_word_share": "try_divide(n.n_stop_words, n.n_words)",
    "stutter_share": "try_divide(n.n_stutters, n.n_words)",
    "repeated_word_share": "try_divide(n.n_repeat_words, n.n_words)",
    "duplicate_line_share": "try_divide(n.n_dup_lines, n.n_lines)",
    "bullet_line_share": "try_divide(n.n_bullet_lines, n.n_lines)",
    "ellipsis_line_share": "try_divide(n.n_ellipsis_lines, n.n_lines)",
}


class Rule(NamedTuple):
    """Inclusive bounds on a ``signal``, enforced for texts with at least ``from_words`` words."""

    signal: str
    at_least: float | None = None
    at_most: float | None = None
    from_words: int = 0


RULES = (
    Rule("word_count", at_least=20),
    Rule("mean_word_length", at_least=2.5, at_most=14),
    Rule("letter_share", at_least=0.5),
    Rule("capital_share", at_most=0.4),
    Rule("symbols_per_word", at_most=0.25),
    Rule("stop_word_share", at_least=0.03, from_words=50),
    Rule("stutter_share", at_most=0.3),
    Rule("repeated_word_share", at_most=0.3),
    Rule("duplicate_line_share", at_most=0.5),
    Rule("bullet_line_share", at_most=0.9),
    Rule("ellipsis_line_share", at_most=0.5, from_words=50),
)

_REPEAT_WINDOW = 8


def _repeated_word_count_expr(window: int) -> Sql:
    """Build SQL that counts the ``words`` covered by a repeated n-gram of ``window`` words."""
    ngram_words = ", ".join(f"words[at + {offset}]" for offset in range(window))
    starts = f"sequence(0, size(words) - {window})"
    ngrams = f"transform({starts}, at -> concat_ws(' ', {ngram_words}))"
    sorted_ngrams = (
        "sort_array(transform(windows, (content, at) -> struct(content, at)))"
    )
    is_duplicate = (
        "one.content IN (get(sorted, at - 1).content, get(sorted, at + 1).content)"
    )
    dup_starts = let(
        "sorted",
        sorted_ngrams,
        f"sort_array(filter(sorted, (one, at) -> {is_duplicate}).at)",
    )
    increments = f"transform(starts, (start, at) -> least({window}, get(starts, at + 1) - start))"
    n_covered = let(
        "starts",
        dup_starts,
        f"aggregate({increments}, 0, (total, more) -> total + more)",
    )
    # Most texts have no repeated n-grams, so check with a hash set first to skip the sort.
    count_expr = f"if(size(array_distinct(windows)) = size(windows), 0, {n_covered})"
    return f"if(size(words) <= {window}, 0, {let('windows', ngrams, count_expr)})"


def _count_exprs(stop_words: Collection[str]) -> dict[str, Sql]:
    """Build count expressions over a text's ``body``, ``words`` and non-blank ``lines``."""

    def count_matches(pattern: str) -> Sql:
        return f"regexp_count(body, {quote(pattern)})"

    def count_matching_lines(pattern: str) -> Sql:
        return f"size(filter(lines, line -> line RLIKE {quote(pattern)}))"

    case_variants = sorted(
        {"", *stop_words, *(word.capitalize() for word in stop_words)}
    )
    is_stop_word = f"word IN ({', '.join(map(quote, case_variants))})"
    ends_with_ellipsis = "endswith(rtrim(line), '...') OR endswith(rtrim(line), '…')"
    return {
        "n_words": "size(words)",
        "word_chars": "length(array_join(words, ''))",
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_non_letters": count_matches(r"[^\p{L}\x20\x09-\x0D\p{M}]"),
        "n_stop_words": f"size(filter(words, word -> {is_stop_word}))",
        "n_stutters": "size(filter(words, (word, at) -> word = get(words, at - 1)))",
        "n_repeat_words": _repeated_word_count_expr(_REPEAT_WINDOW),
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_bullet_lines": count_matching_lines(r"^\s*[-*•]\s"),
        "n_ellipsis_lines": f"size(filter(lines, line -> {ends_with_ellipsis}))",
    }


def _rule_failure_expr(rule: Rule) -> Sql:
    """Build SQL that yields the signal name if a text violates ``rule``, and null otherwise."""
    if rule.signal not in SIGNALS:
        raise ValueError(f"{rule.signal!r} is none of the signals {sorted(SIGNALS)}")
    bounds = (("<", rule.at_least), (">", rule.at_most))
    out_of_bounds = [
        f"{SIGNALS[rule.signal]} {op} double('{float(bound)}')"
        for op, bound in bounds
        if bound is not None
    ]
    is_violated = f"n.n_words >= {int(rule.from_words)} AND ({' OR '.join(out_of_bounds) or 'false'})"
    return f"if({is_violated}, {quote(rule.signal)}, NULL)"


def compile_rules(
    rules: Sequence[Rule] = RULES, stop_words: Collection[str] = STOP_WORDS
) -> Sql:
    """Compile ``rules`` to SQL on ``text``: a struct of counts, ``failed_rules`` and ``kept``."""
    count_exprs = _count_exprs(stop_words)
    count_fields = ", ".join(
        f"bigint({expr}) AS {name}" for name, expr in count_exprs.items()
    )
    output_fields = ", ".join(f"n.{name} AS {name}" for name in count_exprs)
    bindings = {
        "body": "coalesce(text, '')",
        "words": f"regexp_extract_all(body, {quote(WORD_PATTERN)}, 0)",
        "lines": f"filter(split(body, '\\n'), line -> line RLIKE {quote(WORD_PATTERN)})",
        "n": f"struct({count_fields})",
        "failed": f"array_compact(array({', '.join([*map(_rule_failure_expr, rules), quote(None)])}))",
    }
    result_expr = (
        f"struct({output_fields}, failed AS failed_rules, size(failed) = 0 AS kept)"
    )
    for name, value in reversed(bindings.items()):
        result_expr = let(name, value, result_expr)
    return result_expr


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add counts over each full ``text``, plus ``failed_rules`` and ``kept``, to ``docs``.

    Words are split on ASCII whitespace and lines on line feeds; blank lines are ignored.
    ``n_dup_lines`` counts duplicates of an earlier line, ``n_stutters`` counts words equal to the
    preceding word, and ``n_repeat_words`` counts words in any 8-gram that occurs more than once in
    the text. For languages other than the four in ``STOP_WORDS``, pass custom ``stop_words`` or
    omit that rule.

    Null text is treated as empty: all counts are 0, and ratios with a zero denominator never fail.
    Bounds are inclusive. Each row is evaluated independently, regardless of id or length. Empty
    input produces empty output. Existing columns with the output names are replaced.
    """
    return with_struct_fields(docs, F.expr(compile_rules(rules, stop_words)))
