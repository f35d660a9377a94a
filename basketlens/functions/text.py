"""Review text expressions: cleaning, model terms, aspects and complaints.

All of them are built-in column expressions, so they run inside whole-stage
code generation on the executors; stop-word and lexicon tests become hash-set
lookups (``InSet``) after optimisation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketlens.functions import lexicons as L
from basketlens.functions.columns import col

# Java regular expressions with Unicode character classes, so that \s matches
# every Unicode white space character.
NON_LETTER_OR_SPACE = r"(?U)[^a-z\s]"
SPACE_RUN = r"(?U)\s+"


def letters_only(text: str | Column) -> Column:
    """Lowercase, then delete every character but ASCII letters and white space."""
    return F.regexp_replace(F.lower(col(text)), NON_LETTER_OR_SPACE, "")


def words(text: str | Column) -> Column:
    """Non-empty white-space separated words of ``letters_only(text)``."""
    return F.filter(F.split(letters_only(text), SPACE_RUN), lambda w: w != F.lit(""))


def clean_text(text: str | Column, stop_words: Sequence[str] = L.STOP_WORDS) -> Column:
    """Cleaned review text: letters and single spaces, stop words dropped.

    A null text cleans to ''. ``I don't like it, NOT well-made!! 10/10``
    becomes ``dont like wellmade``. Repeated words keep their places.
    """
    stop = list(stop_words)
    kept = F.filter(words(F.coalesce(col(text), F.lit(""))), lambda w: ~w.isin(*stop))
    return F.array_join(kept, " ")


def model_unigrams(clean: str | Column) -> Column:
    """Words of two or more letters of cleaned text, in order."""
    return F.filter(F.split(col(clean), " "), lambda t: F.length(t) >= 2)


def with_bigrams(unigrams: str | Column) -> Column:
    """Unigrams followed by the bigrams of consecutive unigrams.

    One-letter words are dropped before bigrams are formed, so a bigram can
    span a removed word.
    """
    toks = col(unigrams)
    pairs = F.greatest(F.size(toks) - 1, F.lit(0))
    bigrams = F.zip_with(F.slice(toks, 1, pairs), F.slice(toks, 2, pairs),
                         lambda a, b: F.concat(a, F.lit(" "), b))
    return F.concat(toks, bigrams)


def _any_contains(lowered: Column, phrases: Sequence[str]) -> Column:
    cond = F.lit(False)
    for phrase in phrases:
        cond = cond | lowered.contains(phrase)
    return cond


def mentioned_aspects(text: str | Column, aspects=L.ASPECT_TERMS) -> Column:
    """Aspect labels whose terms occur as substrings of the lowercased text."""
    lowered = F.lower(col(text))
    return F.array_compact(F.array(*[
        F.when(_any_contains(lowered, terms), F.lit(label)) for label, terms in aspects]))


def lexicon_polarity(text: str | Column, positive: Sequence[str] = L.POSITIVE_WORDS,
                     negative: Sequence[str] = L.NEGATIVE_WORDS) -> Column:
    """``Negative`` if more distinct negative than positive words, else
    ``Positive`` if any positive word, else ``Neutral``. Negation is ignored."""
    distinct = F.array_distinct(words(text))
    pos = F.size(F.filter(distinct, lambda w: w.isin(*positive)))
    neg = F.size(F.filter(distinct, lambda w: w.isin(*negative)))
    return (F.when(neg > pos, F.lit("Negative"))
            .when(pos > 0, F.lit("Positive"))
            .otherwise(F.lit("Neutral")))


def aspect_map(text: str | Column, aspects=L.ASPECT_TERMS) -> Column:
    """Map from each mentioned aspect to the review's lexicon polarity."""
    labels = mentioned_aspects(text, aspects)
    return F.map_from_arrays(labels, F.array_repeat(lexicon_polarity(text), F.size(labels)))


def complaint_labels(text: str | Column, complaints=L.COMPLAINT_PHRASES) -> Column:
    """Complaint labels whose phrases occur as substrings of the lowercased text."""
    lowered = F.lower(col(text))
    return F.array_compact(F.array(*[
        F.when(_any_contains(lowered, phrases), F.lit(label)) for label, phrases in complaints]))


def is_blank(text: str | Column) -> Column:
    """True for null text or text made only of white space."""
    return col(text).isNull() | ~col(text).rlike(r"(?U)\S")
