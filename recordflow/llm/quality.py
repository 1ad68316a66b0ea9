"""Quality rules under weak supervision.

Each rule looks at one measure of a text and votes that it is clean, votes
that it is junk, or abstains. Nobody has to say how far to trust a rule:
expectation-maximisation estimates, from the votes of the whole corpus, how
often each rule gives each vote on clean and on junk texts. A document's
verdict is its posterior probability of being clean.

Everything runs as Spark SQL expressions. The estimation works on the counts
of equal vote patterns, of which there are at most three to the number of
rules, however large the corpus.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.session import fresh_path
from recordflow.sources.tables import store

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
#: A line that ends like a sentence.
CLOSED = r"""[.!?:;…]['")»”]*[ \t-\r]*$"""

#: Name, condition to vote "junk", condition to vote "clean"; neither: the rule abstains.
RULES = [
    ("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    ("capitals", "n_capitals > 0.3 * word_chars", "n_capitals < 0.1 * word_chars"),
    ("repeated_lines", "n_dup_lines > 0.3 * n_lines", "n_dup_lines = 0 and n_lines > 2"),
    ("repeated_words", "n_repeat_words > 0.2 * n_words", "n_repeat_words < 0.05 * n_words"),
    ("variety", "n_distinct_words < least(0.3 * n_words, 3 * sqrt(n_words))",
     "n_distinct_words > 0.5 * n_words"),
    ("word_length", "word_chars > 12 * n_words or word_chars < 2 * n_words",
     "word_chars between 3 * n_words and 9 * n_words"),
    ("sentences", "n_stops = 0 and n_words > 50", "n_stops > 0.02 * n_words"),
    ("line_ends", "n_closed_lines < 0.2 * n_lines", "n_closed_lines > 0.6 * n_lines"),
    ("letters", "n_marks > 0.2 * word_chars", "n_marks < 0.1 * word_chars"),
    ("exclamations", "n_exclamations > 0.1 * n_words", "n_exclamations < 0.02 * n_words"),
]


def _count_of(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def text_measures(docs: DataFrame) -> DataFrame:
    """Add the measures that the rules look at, as long columns.

    Words are runs of anything but ASCII white space. ``n_dup_lines`` counts
    lines that hold a word and equal an earlier line; ``n_repeat_words``
    counts the words inside windows of five words that occur more than once in
    the text, their first occurrence included. Null and empty texts measure
    zero throughout.

    Equal windows are found by sorting each window's hash together with its
    position, so a long text costs little more per word than a short one. The
    hash keeps 64 bits less those of the position.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    split = docs.withColumns({
        "__text": text,
        "__words": F.array_remove(F.split(text, r"[ \t-\r]+"), ""),
        "__lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))})
    n = F.size("__words")
    shift = F.ceil(F.log2(n + F.lit(1))).cast("int")
    marks = split.withColumn("__marks", F.when(n > WINDOW, F.sort_array(F.transform(
        F.sequence(F.lit(1), n - (WINDOW - 1)),
        lambda i: F.call_function("shiftleft", F.xxhash64(F.slice("__words", i, WINDOW)), shift)
        .bitwiseOR(i.cast("long"))))).otherwise(F.array().cast("array<long>")))
    window = lambda mark: F.call_function("shiftright", mark, shift)
    at = lambda k: F.get("__marks", k)
    again = marks.withColumn("__again", F.filter("__marks", lambda mark, k: (
        window(mark).eqNullSafe(window(at(k - 1))) | window(mark).eqNullSafe(window(at(k + 1))))))
    position = lambda mark: mark.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"),
                                                            shift) - 1)
    covered = F.aggregate(
        F.sort_array(F.transform("__again", position)),
        F.struct(F.lit(0).cast("long").alias("words"), F.lit(-WINDOW).cast("long").alias("last")),
        lambda seen, i: F.struct(
            (seen["words"] + F.least(F.lit(WINDOW).cast("long"), i - seen["last"])).alias("words"),
            i.alias("last")))
    text = F.col("__text")
    return again.withColumns({
        "n_words": n.cast("long"),
        "word_chars": F.length(F.translate(text, SPACE, "")).cast("long"),
        "n_symbols": _count_of(text, SYMBOLS),
        "n_lines": F.size("__lines").cast("long"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
        "n_repeat_words": covered["words"],
        "n_distinct_words": F.size(F.array_distinct("__words")).cast("long"),
        "n_capitals": _count_of(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        "n_stops": _count_of(text, ".?!"),
        "n_exclamations": _count_of(text, "!"),
        "n_marks": _count_of(text, "0123456789" + string.punctuation),
        "n_closed_lines": F.size(F.filter("__lines", lambda line: line.rlike(CLOSED))).cast("long"),
    }).drop("__text", "__words", "__lines", "__marks", "__again")


def votes() -> dict[str, Column]:
    """Each rule's vote on a row of :func:`text_measures`: 1 clean, -1 junk, 0 abstains."""
    return {f"vote_{name}": F.when(F.expr(junk), -1).when(F.expr(clean), 1).otherwise(0)
            for name, junk, clean in RULES}


class VoteModel:
    """How often each rule, where it votes, votes clean (1) and junk (-1) on either kind of text.

    ``rates`` has for each vote column and vote the share on clean and on junk
    texts. That a rule abstains says nothing about a text.
    """

    def __init__(self, clean_share: float, rates: dict[str, dict[int, tuple[float, float]]]):
        self.clean_share, self.rates = clean_share, rates

    def posterior(self) -> Column:
        """The probability that a row with these votes is clean."""
        odds = F.lit(math.log(self.clean_share / (1 - self.clean_share)))
        for vote, rates in self.rates.items():
            weight = {v: math.log(clean / junk) for v, (clean, junk) in rates.items()}
            odds = odds + (F.when(F.col(vote) == 1, weight[1]).when(F.col(vote) == -1, weight[-1])
                           .otherwise(0.0))
        return 1 / (1 + F.exp(-odds))


def estimate(voted: DataFrame, most_rounds: int = 30, tolerance: float = 1e-3) -> VoteModel:
    """Fit a :class:`VoteModel` to the vote columns of all rows.

    The first round takes a vote for junk to be rare on clean texts. A table
    without rows keeps that start.
    """
    names = list(votes())
    patterns = store(voted.groupBy(*names).agg(F.count("*").alias("rows")),
                     fresh_path(voted.sparkSession, "vote-patterns"))
    model = VoteModel(0.5, {v: {1: (0.995, 0.7), -1: (0.005, 0.3)} for v in names})
    for _ in range(most_rounds):
        shares = patterns.withColumn("clean", F.col("rows") * model.posterior())
        sums = shares.agg(
            F.sum("rows").alias("rows"), F.sum("clean").alias("clean"),
            *[F.sum(F.when(F.col(v) == vote, F.col(c)).otherwise(0)).alias(f"{v}:{vote}:{c}")
              for v in names for vote in (1, -1) for c in ("rows", "clean")]).first()
        if not sums["rows"]:
            break
        rates = {}
        for v in names:
            clean = {vote: sums[f"{v}:{vote}:clean"] for vote in (1, -1)}
            junk = {vote: sums[f"{v}:{vote}:rows"] - clean[vote] for vote in (1, -1)}
            rates[v] = {vote: ((clean[vote] + 0.1) / (sum(clean.values()) + 0.2),
                               (junk[vote] + 0.1) / (sum(junk.values()) + 0.2))
                        for vote in (1, -1)}
        before, model = model, VoteModel((sums["clean"] + 1) / (sums["rows"] + 2), rates)
        if max(abs(a - b) for v in names for vote in (1, -1)
               for a, b in zip(model.rates[v][vote], before.rates[v][vote])) < tolerance:
            break
    return model


def judge_quality(docs: DataFrame, least_posterior: float = 0.5,
                  keep_text: bool = True) -> DataFrame:
    """Add measures, votes, ``base_failed``, ``posterior`` and ``kept`` to every row.

    ``base_failed`` holds for texts of under 10 words and for those of whose
    words over a fifth lie in repeated windows. Such texts are never kept; of
    the others, those whose posterior is at least ``least_posterior``. All
    columns of ``docs`` stay, but for such as have the name of an added one;
    without ``keep_text`` the text goes.
    """
    measured = text_measures(docs).withColumns(votes())
    voted = store(measured if keep_text else measured.drop("text"),
                  fresh_path(docs.sparkSession, "votes"))
    failed = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    # What fails the fixed limits is decided; its votes would only blur the others'.
    return (voted.withColumn("posterior", estimate(voted.where(~failed)).posterior())
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("posterior") >= least_posterior)))
