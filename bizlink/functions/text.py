"""Column expressions for names, codes and domains.

All are built-in Spark expressions (no Python UDF), so they run inside
whole-stage code generation on the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from bizlink import config

# Unicode White_Space characters.
WHITESPACE = "\t\n\x0B\f\r \x85\xA0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202F\u205F\u3000"

# A word of a name: a maximal run of Unicode letters, digits and underscore.
WORD_PATTERN = r"[\p{L}\p{N}_]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row.

    The optimizer may move a column's expression into the lambdas that read
    it, where it would be computed once per element; a lambda variable stays
    a value wherever the expression ends up.
    """
    return F.transform(F.array(value), use)[0]


def strip_space(c) -> Column:
    """Trim leading and trailing whitespace of every Unicode kind; case is kept."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def blank_to_null(c) -> Column:
    """Trimmed text, or null when nothing is left."""
    s = strip_space(c)
    return F.when(s != "", s)


def first_non_blank(*cols) -> Column:
    """The first candidate that is non-empty after trimming."""
    return F.coalesce(*[blank_to_null(c) for c in cols])


def recode(c, mapping: Mapping[str, str]) -> Column:
    """Replace known codes by their standard names; unknown values pass through."""
    c = _col(c)
    expr = None
    for key, value in mapping.items():
        expr = (F.when(c == key, F.lit(value)) if expr is None
                else expr.when(c == key, F.lit(value)))
    return c if expr is None else expr.otherwise(c)


def legal_name_key(c, noise_words: Iterable[str] = config.NOISE_WORDS,
                   min_length: int = 2) -> Column:
    """Comparison key of a registered name.

    Lower-cases, splits into words of letters, digits and ``_``, drops noise
    words as whole words anywhere, and joins the rest with no separator.
    Null when fewer than ``min_length`` characters remain.
    """
    words = F.regexp_extract_all(F.lower(_col(c)), F.lit(WORD_PATTERN), 0)
    noise = list(noise_words)
    kept = F.filter(words, lambda w: ~w.isin(noise))
    return once(F.array_join(kept, ""), lambda key: F.when(F.length(key) >= min_length, key))


def expand_words(c, table: Column) -> Column:
    """Lower-cased words of a name, joined by spaces, with those in the map ``table`` replaced by its values."""
    words = F.regexp_extract_all(F.lower(_col(c)), F.lit(WORD_PATTERN), 0)
    return F.array_join(F.transform(words, lambda w: F.coalesce(F.try_element_at(table, w), w)), " ")


def expand_abbreviations(c, mapping: Mapping[str, str] = config.ABBREVIATIONS) -> Column:
    """Lower-cased words of a name with abbreviations replaced by their full words.

    ``&`` reads as ``and``; words are split as in :func:`legal_name_key` and
    rejoined with single spaces, so the result can be keyed as usual.
    """
    table = F.create_map(*[F.lit(x) for kv in sorted(mapping.items()) for x in kv])
    return expand_words(F.regexp_replace(_col(c), "&", " and "), table)


def normalize_domain(c) -> Column:
    """Registered domain in lower case with one leading ``www.`` removed."""
    return F.regexp_replace(F.lower(_col(c)), r"^www\.", "")


def _suffix_pattern(suffixes: Iterable[str]) -> str:
    return "(" + "|".join(s.replace(".", r"\.") for s in suffixes) + r")\z"


def has_domain_suffix(c, suffixes: Iterable[str] = config.DOMAIN_SUFFIXES) -> Column:
    """True if the domain ends in one of the accepted suffixes."""
    return once(_col(c), lambda domain: reduce(Column.__or__, [domain.endswith(s) for s in suffixes]))


def domain_name_key(c, suffixes: Iterable[str] = config.DOMAIN_SUFFIXES,
                    prefixes: Iterable[str] = config.HOST_PREFIXES,
                    stop_words: Iterable[str] = config.DOMAIN_STOP_WORDS) -> Column:
    """Name key of a normalised domain.

    Removes a final accepted suffix, then one host prefix; splits on ``-``,
    ``_`` and whitespace; drops empty parts and stop words; joins with single
    spaces. Inner dots stay. Null when nothing is left.
    """
    body = F.regexp_replace(_col(c), _suffix_pattern(suffixes), "")
    prefix_pattern = "^(" + "|".join(p.replace(".", r"\.") for p in prefixes) + ")"
    body = F.regexp_replace(body, prefix_pattern, "")
    parts = F.split(body, r"[-_\t\n\x0B\f\r ]")
    stops = list(stop_words)
    kept = F.filter(parts, lambda w: (w != "") & ~w.isin(stops))
    return once(F.array_join(kept, " "), lambda key: F.when(key != "", key))


def format_address(state, postcode, state_names: Mapping[str, str] = config.STATE_NAMES) -> Column:
    """Full state name, ', ', postcode; the state name alone when there is no postcode."""
    return F.concat_ws(", ", recode(state, state_names), _col(postcode))
