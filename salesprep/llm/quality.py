"""Quality of texts from weak rules, combined by how far each can be trusted.

Each rule looks at one measure of a text and votes clean, junk or abstains. Two
rules look for each kind of junk, and a junk vote counts only if both agree, so no
single vote rejects a text. Expectation-maximisation estimates, without any
labels, how often each rule votes each way on clean and on junk texts, and from
that the probability that a text is clean given all of its votes.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesprep.session import materialize, new_work_folder

#: Columns that ``measure`` adds.
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_new_words", "n_upper", "n_marks")

#: Words of a stretch. Words are new or not within theirs, so that long texts don't seem to repeat more.
STRETCH = 200

#: Two rules for each kind of junk, since votes that agree are what tells junk from chance.
#: Rule: the measured share, clean up to the first bound, junk from the second, no vote between.
RULES = {
    "signs": (("n_symbols / word_chars", 0.01, 0.05), ("n_symbols / n_words", 0.05, 0.25)),
    "repetition": (("n_repeat_words / n_words", 0.2, 0.5), ("1 - n_new_words / n_words", 0.4, 0.6)),
    "shouting": (("n_upper / word_chars", 0.15, 0.4), ("n_marks / n_words", 0.02, 0.15)),
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value computed once however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _covered(grams: Column, width: int) -> Column:
    """Words within those of the windows (hashes in text order) that occur twice or more."""

    def repeated(pairs: Column) -> Column:
        def same(i: Column, pair: Column) -> Column:
            return F.coalesce(F.get(pairs, i)["gram"] == pair["gram"], F.lit(False))

        return F.transform(F.filter(pairs, lambda p, i: same(i - 1, p) | same(i + 1, p)), lambda p: p["at"])

    def words(starts: Column) -> Column:
        gaps = F.transform(starts, lambda s, i: F.least(F.lit(width), F.coalesce(F.get(starts, i + 1) - s, F.lit(width))))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    sorted_pairs = F.array_sort(F.transform(grams, lambda g, i: F.struct(g.alias("gram"), i.alias("at"))))
    repeats = _let(F.array_sort(_let(sorted_pairs, repeated)), words)
    return F.when(F.size(F.array_distinct(grams)) == F.size(grams), 0).otherwise(repeats)


def _repeat_words(words: Column) -> Column:
    def grams(w: Column) -> Column:
        windows = F.sequence(F.lit(0), F.size(w) - 3)
        return F.transform(windows, lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))

    return _let(words, lambda w: F.when(F.size(w) < 4, 0).otherwise(_let(grams(w), lambda g: _covered(g, 3))))


def _new_words(words: Column) -> Column:
    def stretches(w: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(w), F.lit(STRETCH))
        new = F.transform(starts, lambda start: F.size(F.array_distinct(F.slice(w, start, STRETCH))))
        return F.aggregate(new, F.lit(0), lambda total, n: total + n)

    return _let(words, lambda w: F.when(F.size(w) == 0, 0).otherwise(stretches(w)))


def measure(docs: DataFrame) -> DataFrame:
    """Adds the columns ``MEASURES`` (long) to documents with a ``text``.

    Words are runs of characters other than space, tab and line ends. The
    measures are: words and their characters; signs of ``#*$%&|<>``; lines
    with a word that equal an earlier line; words in three-word windows that
    occur twice or more in the text; words that are new in their stretch of ``STRETCH``
    words; upper-case letters A to Z; exclamation and question marks. They are 0 for a null text. Existing columns of these names
    are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    spaced = F.translate(text, "\t\n\x0b\x0c\r", "     ")
    words = F.array_remove(F.split(spaced, " "), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(F.translate(line, "\t\x0b\x0c\r", "    ")) != "")

    def count(signs: str) -> Column:
        return F.length(text) - F.length(F.translate(text, signs, ""))

    found = {
        "n_words": F.size(words),
        "word_chars": F.length(F.translate(spaced, " ", "")),
        "n_symbols": count("#*$%&|<>"),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": _repeat_words(words),
        "n_new_words": _new_words(words),
        "n_upper": count("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        "n_marks": count("!?"),
    }
    return docs.withColumns({name: value.cast("long") for name, value in found.items()})


def votes() -> list[Column]:
    """Each rule's vote on a measured text: 1 clean, -1 junk if the other rule of its kind says so too, else 0."""
    found = []
    for rules in RULES.values():
        values = [(F.expr(share.replace("/", "/ nullif(") + ", 0)"), clean, junk) for share, clean, junk in rules]
        agreed = F.lit(True)
        for value, _, junk in values:
            agreed &= value >= junk
        found += [F.when(value <= clean, 1).when(agreed, -1).otherwise(0) for value, clean, _ in values]
    return found


def fit(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 100) -> tuple[float, list[dict[int, tuple[float, float]]]]:
    """Estimates the rules' reliability from how many texts got each pattern of votes.

    Returns the share of clean texts, and per rule and vote the probability of
    that vote on a clean and on a junk text. A missing vote (0) tells nothing. Starts from texts with no junk
    vote being clean, and keeps every probability off 0 and 1 by one text of each kind.
    """
    clean = [0.05 if -1 in pattern else 0.95 for pattern, _ in patterns]
    total = sum(n for _, n in patterns)
    rules = range(sum(map(len, RULES.values())))
    for _ in range(rounds):
        weights = [(n * p, n * (1 - p)) for (_, n), p in zip(patterns, clean, strict=True)]
        sums = [sum(w[side] for w in weights) for side in (0, 1)]
        share = (sums[0] + 1) / (total + 2)
        chance = [{v: [1.0, 1.0] for v in (-1, 0, 1)} for _ in rules]
        for (pattern, _), weight in zip(patterns, weights, strict=True):
            for rule, vote in enumerate(pattern):
                chance[rule][vote][0] += weight[0]
                chance[rule][vote][1] += weight[1]
        table = [{v: (c / (sums[0] + 3), j / (sums[1] + 3)) for v, (c, j) in rule.items()} for rule in chance]
        clean = []
        for pattern, _ in patterns:
            odds = math.log(share / (1 - share))
            odds += sum(math.log(table[rule][vote][0] / table[rule][vote][1]) for rule, vote in enumerate(pattern) if vote)
            clean.append(1 / (1 + math.exp(-max(-700.0, min(700.0, odds)))))
    return share, table


def judge(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Adds ``MEASURES``, ``quality`` (probability of being clean) and ``clean`` to documents with a ``text``.

    The measured documents are written to the shared work folder once, since
    the rules' reliability comes from all of them. The driver gets only the
    number of texts for each pattern of votes, at most ``5 ** len(RULES)``
    rows. A text without words gets no votes and so the share of clean texts. Existing
    columns of the added names are replaced; an empty table stays empty.
    """
    measured = materialize(measure(docs), new_work_folder(docs.sparkSession, "quality"))
    pattern = F.array(*votes()).alias("pattern")
    counts = measured.where("n_words > 0").groupBy(pattern).count().collect()
    share, table = fit([(tuple(row["pattern"]), row["count"]) for row in sorted(counts)])
    odds = F.lit(math.log(share / (1 - share)))
    for vote, chance in zip(votes(), table, strict=True):
        weight = {v: math.log(c / j) for v, (c, j) in chance.items()}
        odds += F.when(vote == 1, weight[1]).when(vote == -1, weight[-1]).otherwise(0.0)
    quality = F.when(F.col("n_words") > 0, 1 / (1 + F.exp(-odds))).otherwise(share)
    return measured.withColumn("quality", quality).withColumn("clean", F.col("quality") >= threshold)
