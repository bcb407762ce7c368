"""Lexicon for the abuse grammar: built-in English words plus insults learned from labelled data."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelvault.functions.frames import top_n_per_key
from parcelvault.llm import transducers as classes
from parcelvault.operators.joins import lookup
from parcelvault.sources.scratch import Scratch

# The grammar's word pattern. It behaves the same in Java and in Python's regex module.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+(?:'\p{L}+)?"

_ENGLISH_WORDS = {
    classes.INSULT: """
        asshole assholes bastard bastards bitch clown clowns cretin disgusting dumb dumbass fool
        fools idiot idiotic idiots imbecile jerk loser losers moron morons pathetic scum scumbag
        stupid trash vermin worthless
    """,
    classes.VIOLENCE: "behead choke hurt kill lynch murder punch rape shoot stab strangle torture",
    classes.INTENT: "going gonna i'll must shall should wanna want we'll will",
    classes.TARGET: "you you'd you'll you're you've your yours yourself yourselves",
    classes.NEGATION: """
        ain't aren't cannot didn't doesn't don't hardly isn't neither never no nobody nor not
        shouldn't wasn't weren't won't wouldn't
    """,
    classes.REPORTING: """
        according alleged called calls claimed claims posted quoted reported said says shouted
        tweeted told writes wrote
    """,
    classes.SPEAKER: "i i've we we've",
    classes.CONTRAST: "although because but however yet",
}
_WORD_TO_CLASS = {
    word: name for name, words in _ENGLISH_WORDS.items() for word in words.split()
}

# A term is either a word prefix (stem) or a whole word followed by this end-of-word marker.
_WORD_END = " "
_STEM_LENGTHS = range(4, 11)
_MAX_TERM_LENGTH = 40


@dataclass(frozen=True)
class Lexicon:
    """Built-in English words plus ``learned`` insult terms, each with a strength of at most 1."""

    learned: Mapping[str, float] = field(default_factory=dict)

    def classify(self, word: str) -> tuple[str, float]:
        """Return the class and strength of a lower-case word."""
        if word in _WORD_TO_CLASS:
            return _WORD_TO_CLASS[word], 1.0
        terms = [word + _WORD_END, *(word[:length] for length in _STEM_LENGTHS)]
        strength = max(self.learned.get(term, 0.0) for term in terms)
        return (classes.INSULT if strength else classes.OTHER), strength

    def triggers(self) -> set[str]:
        """Return the trigger substrings. Any abusive clause contains at least one of them."""
        abuse_classes = (classes.INSULT, classes.VIOLENCE)
        builtin_words = {
            word for word, name in _WORD_TO_CLASS.items() if name in abuse_classes
        }
        return builtin_words | {term.removesuffix(_WORD_END) for term in self.learned}


def learn_lexicon(
    examples_df: DataFrame, min_ratio: float = 15, votes_per_text: int = 3
) -> Lexicon:
    """Learn the words and stems that indicate toxic texts (``label`` 1), in any language.

    A candidate term must be at least ``min_ratio`` times as frequent in toxic texts as in clean
    ones, and significant after correcting for multiple comparisons. Each toxic text then votes for
    the candidates of its most discriminative words. This excludes words that only co-occur with an
    insult, as in a heavily duplicated text, and limits the lexicon to ``votes_per_text`` terms per
    ``example``.
    """
    text = F.replace(F.lower("text"), F.lit("’"), F.lit("'"))
    words = F.array_distinct(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0))
    words_df = examples_df.select("example", "label", F.explode(words).alias("word"))
    is_toxic = F.col("label") == 1
    counts = words_df.groupBy("word").agg(
        F.count_if(is_toxic).alias("toxic"), F.count_if(~is_toxic).alias("clean")
    )
    with Scratch(examples_df.sparkSession) as scratch:
        counts = scratch.pin(counts, toxic=F.sum("toxic"), clean=F.sum("clean"))
        if not (counts.totals["toxic"] and counts.totals["clean"]):
            return Lexicon()
        terms_df = counts.rows.withColumn(
            "term", F.explode(_extract_terms(F.col("word")))
        )
        prior_odds = counts.totals["toxic"] / counts.totals["clean"]
        candidates_df = _select_candidate_terms(
            terms_df, prior_odds, min_ratio, min_evidence=math.log(counts.count)
        )

        order_by = [F.desc("evidence"), F.length("term").desc(), "term"]
        matched_df = lookup(
            terms_df.where("toxic > 0"),
            scratch.pin(candidates_df).rows,
            "term",
            "inner",
        )
        best_terms_df = scratch.pin(
            top_n_per_key(matched_df, ["word"], order_by, 1, "rank")
        ).rows
        toxic_terms_df = lookup(
            words_df.where(is_toxic), best_terms_df, "word", "inner"
        )
        votes_df = top_n_per_key(
            toxic_terms_df, ["example"], order_by, votes_per_text, "rank"
        )
        return Lexicon(dict(votes_df.select("term", "strength").distinct().collect()))


def _extract_terms(word: Column) -> Column:
    stems = [
        F.when(F.length(word) >= length, word.substr(1, length))
        for length in _STEM_LENGTHS
    ]
    full_word = F.when(
        F.length(word) < _MAX_TERM_LENGTH, F.concat(word, F.lit(_WORD_END))
    )
    return F.array_compact(F.array(full_word, *stems))


def _select_candidate_terms(
    terms_df: DataFrame, prior_odds: float, min_ratio: float, min_evidence: float
) -> DataFrame:
    """Select likely toxic terms. ``evidence`` is the log-likelihood ratio versus ``prior_odds``."""
    counts_df = terms_df.groupBy("term").agg(
        *(F.sum(c).alias(c) for c in ("toxic", "clean"))
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    toxic_rate = toxic / (toxic + clean + 0.5)
    base_rate = prior_odds / (1 + prior_odds)
    evidence = toxic * F.log(toxic_rate / base_rate) + clean * F.log(
        (1 - toxic_rate) / (1 - base_rate)
    )
    candidates_df = counts_df.where(
        (toxic >= min_ratio * prior_odds * (clean + 0.5)) & (evidence >= min_evidence)
    )
    return candidates_df.select(
        "term", evidence.alias("evidence"), toxic_rate.alias("strength")
    )
