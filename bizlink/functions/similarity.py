"""Column expressions that compare two names.

Trigram sets, trigram count vectors, Jaccard, cosine, word overlap and the
business vetoes, all as built-in higher-order functions evaluated in the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizlink import config
from bizlink.functions.text import once

# Guard added to a vector's norm before dividing, as in the published encoder.
NORM_EPSILON = 1e-8


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _ngrams(text: Column, n: int) -> Column:
    """All overlapping ``n``-character substrings, repeats kept, in order.

    The last dot takes one whole character, so that no gram starts inside a
    letter that Java stores as two units.
    """
    return F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{n}}}))."), 1)


def char_ngrams(c, n: int = 3) -> Column:
    """Distinct ``n``-grams of the lower-cased text with all whitespace removed; no padding."""
    text = F.regexp_replace(F.lower(_col(c)), r"\s", "")
    return F.array_distinct(_ngrams(text, n))


def ngram_jaccard(a_grams, b_grams) -> Column:
    """Intersection over union of two gram sets; 1.0 if both are empty, 0.0 if one is."""
    def jaccard(both: Column) -> Column:
        a, b = both["a"], both["b"]
        inter = F.size(F.array_intersect(a, b))
        union = F.size(F.array_union(a, b))
        return (F.when((F.size(a) == 0) & (F.size(b) == 0), F.lit(1.0))
                 .when((F.size(a) == 0) | (F.size(b) == 0), F.lit(0.0))
                 .otherwise(inter.cast("double") / union))

    return once(F.struct(_col(a_grams).alias("a"), _col(b_grams).alias("b")), jaccard)


def vector_text(c) -> Column:
    """The text a trigram vector is built from: lower-cased ASCII letters and digits only."""
    return F.regexp_replace(F.lower(_col(c)), "[^a-z0-9]", "")


def ngram_count_vector(c, n: int = 3) -> Column:
    """Sparse n-gram vector as ``struct<grams, counts, weights>`` of parallel arrays.

    ``weights`` are the counts divided by (Euclidean norm + 1e-8); all arrays
    are empty for a text with fewer than ``n`` characters.
    """
    def counted(grams: Column) -> Column:
        return once(F.array_sort(F.array_distinct(grams)), lambda distinct: F.struct(
            distinct.alias("grams"),
            F.transform(distinct, lambda g: (F.size(grams) - F.size(F.array_remove(grams, g))).cast("double"))
            .alias("counts")))

    def weighted(v: Column) -> Column:
        norm = F.sqrt(F.aggregate(v["counts"], F.lit(0.0), lambda acc, x: acc + x * x))
        return once(norm, lambda length: F.struct(
            v["grams"].alias("grams"), v["counts"].alias("counts"),
            F.transform(v["counts"], lambda x: x / (length + NORM_EPSILON)).alias("weights")))

    return once(once(_ngrams(vector_text(c), n), counted), weighted)


def with_ngram_vector(df: DataFrame, c: str, out: str, n: int = 3) -> DataFrame:
    """Add column ``out`` = :func:`ngram_count_vector` of ``c``."""
    return df.withColumn(out, ngram_count_vector(c, n))


def sparse_cosine(a_vec, b_vec) -> Column:
    """Inner product of two vectors from :func:`ngram_count_vector`; 0.0 if either is empty."""
    def product(both: Column) -> Column:
        return F.aggregate(
            both["pairs"], F.lit(0.0),
            lambda acc, p: acc + p["w"] * F.coalesce(F.try_element_at(both["weights"], p["g"]), F.lit(0.0)))

    def prepared(both: Column) -> Column:
        a, b = both["a"], both["b"]
        return F.struct(F.arrays_zip(a["grams"].alias("g"), a["weights"].alias("w")).alias("pairs"),
                        F.map_from_arrays(b["grams"], b["weights"]).alias("weights"))

    return once(once(F.struct(_col(a_vec).alias("a"), _col(b_vec).alias("b")), prepared), product)


def hybrid_score(semantic, lexical, semantic_weight: float = 0.7,
                 lexical_weight: float = 0.3) -> Column:
    """Blend of the semantic (cosine) and lexical (Jaccard) scores."""
    return F.lit(semantic_weight) * _col(semantic) + F.lit(lexical_weight) * _col(lexical)


def _words(c) -> Column:
    return F.array_distinct(F.filter(F.split(_col(c), r"[\t\n\x0B\f\r ]+"), lambda w: w != ""))


def word_overlap(a, b) -> Column:
    """Shared distinct words over the smaller word count; null if either has no words."""
    wa, wb = _words(a), _words(b)
    smaller = F.least(F.size(wa), F.size(wb))
    return F.when(smaller > 0, F.size(F.array_intersect(wa, wb)).cast("double") / smaller)


def match_veto(a, b, generic_terms: Iterable[str] = config.GENERIC_TERMS,
               min_length: int = 4, min_overlap: float = 0.5) -> Column:
    """First business rule that rejects the pair, or null to accept.

    ``too_short``: either key under ``min_length`` characters; ``containment``:
    either key contains the other; ``generic_term``: either key contains a
    generic term anywhere; ``word_overlap``: both keys have two or more words
    and share under ``min_overlap`` of the smaller word set.
    """
    a, b = _col(a), _col(b)
    terms = "|".join(generic_terms)
    generic = F.lower(a).rlike(terms) | F.lower(b).rlike(terms)
    wa, wb = _words(a), _words(b)
    low_overlap = ((F.size(wa) >= 2) & (F.size(wb) >= 2)
                   & (word_overlap(a, b) < min_overlap))
    return (F.when((F.length(a) < min_length) | (F.length(b) < min_length), F.lit("too_short"))
             .when(a.contains(b) | b.contains(a), F.lit("containment"))
             .when(generic, F.lit("generic_term"))
             .when(low_overlap, F.lit("word_overlap")))


def l2_normalize(v) -> Column:
    """Vector divided by its Euclidean norm; an all-zero vector stays zero."""
    v = _col(v)
    norm = vector_norm(v)
    return F.transform(v, lambda x: F.when(norm > 0, (x / norm)).otherwise(x).cast("float"))


def vector_norm(v) -> Column:
    """Euclidean norm of a numeric array, in double precision."""
    return F.sqrt(F.aggregate(_col(v), F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))
