"""Language identification by compression.

A text compresses best after words of its own language. Each language has a
dictionary of its most frequent words, counted over all labelled texts. A text is compressed once after each
dictionary, and the language with the smallest result wins. Texts are
compressed in blocks, so that the dictionary counts in a long text as it does
in a short one.

A text of none of the languages compresses about equally badly after each
dictionary. How clearly a known language wins is measured on all labelled texts: each half of
them is judged by the words of the other half. Texts with a smaller lead are rejected.
"""

from __future__ import annotations

from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Label of texts that are null or have no letter.
UNDETERMINED = "und"
BLOCK_BYTES = 4096
LEVEL = 3
#: Leads below this are ties.
TIE = 0.0005
#: Longer words are counted in parts.
LONG_WORD = 24


class Languages(NamedTuple):
    """A dictionary per language, and the lead that a text's language must have."""

    dictionaries: dict[str, bytes]
    min_margin: float = TIE


def letters(text: str) -> Column:
    """The text's letters in lower case, with one space for all that lies between."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}]+", " ")


def _dictionaries(texts: DataFrame, words: int) -> dict[int | None, dict[str, bytes]]:
    """Per half of the texts, and under None for both, each language's most frequent words, the most frequent last."""
    counts = texts.select("lang", "half", F.explode(F.split(F.trim(letters("text")), " ")).alias("word"))
    counts = counts.groupBy("lang", "half", "word").agg(F.count(F.lit(1)).alias("n"))
    # scripts without spaces have whole sentences here
    parts = F.when(F.length("word") <= LONG_WORD, F.array("word")).otherwise(F.regexp_extract_all("word", F.lit(".{1,8}"), F.lit(0)))
    counts = counts.select("lang", F.explode(F.array("half", F.lit(None))).alias("half"), parts.alias("parts"), "n")
    counts = counts.select("lang", "half", F.explode("parts").alias("word"), "n").groupBy("lang", "half", "word").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang", "half").orderBy(F.desc("n"), "word")
    frequent = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= words)
    ordered = F.sort_array(F.collect_list(F.struct("rank", "word")), asc=False)["word"]
    found: dict[int | None, dict[str, bytes]] = {0: {}, 1: {}, None: {}}
    for row in frequent.groupBy("lang", "half").agg(F.array_join(ordered, " ").alias("words")).collect():
        found[row["half"]][row["lang"]] = row["words"].encode()
    return found


def learn(docs: DataFrame, language: str = "lang", words: int = 20_000, loss: float = 0.01) -> Languages:
    """What labelled documents (``text`` and the ``language`` column) teach of their languages.

    Every labelled text counts, both for the dictionaries, which keep a language's ``words`` most
    frequent words, and for the margin: it rejects the share ``loss`` of the
    texts whose language is found rightly. Equal texts are in one half, so none is judged by its own words.

    Rows without text, letters or label teach nothing; without any other rows
    the result is empty. Languages come in descending number of documents,
    which settles ties later.
    """
    texts = docs.select(F.col(language).alias("lang"), "text").where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    texts = texts.withColumn("half", F.pmod(F.xxhash64("text"), F.lit(2)).cast("int"))
    order = [r["lang"] for r in texts.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()]
    found = _dictionaries(texts, words)
    known = {half: Languages({lang: ranked[lang] for lang in order if lang in ranked}) for half, ranked in found.items()}
    judged = identify(texts.where("half = 0"), known[1]).unionByName(identify(texts.where("half = 1"), known[0]))
    leads = judged.where("lang = lang_pred").groupBy(F.floor(F.col("score") / TIE).alias("ties")).count()
    margin = leads.agg(F.percentile("ties", F.lit(loss), F.col("count"))).first()[0]
    return known[None]._replace(min_margin=max(TIE, (margin or 0.0) * TIE))


def identify(docs: DataFrame, known: Languages) -> DataFrame:
    """Adds ``lang_pred``, ``score`` and ``lang_rejected`` to documents, judged by ``text`` alone.

    ``score`` is the share by which the best result is smaller than the second
    best. A document is rejected if that share is under the languages' ``min_margin``, or if
    it is null or has no letter: then ``lang_pred`` is ``und`` and the score 0.
    Equal results go to the language that comes first in the dictionaries.
    Without dictionaries every document is ``und``; with one, the score is 1.
    Existing columns of these three names are replaced, all others kept.
    """
    dictionaries, min_margin = known
    names = list(dictionaries)

    @F.arrow_udf("struct<best int, score double>")
    def smallest(texts: pa.Array) -> pa.Array:
        compressors = []
        for sample in dictionaries.values():
            before = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            before.precompute_compress(level=LEVEL)
            compressors.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=before, write_content_size=False))
        best, scores = [], []
        for text in texts:
            data = memoryview(text.as_buffer() or b"")
            blocks = [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
            sizes = [sum(len(c.compress(b)) for b in blocks) for c in compressors]
            first, *others = sorted(sizes)
            best.append(sizes.index(first))
            scores.append((others[0] - first) / max(others[0], 1) if others else 1.0)
        return pa.StructArray.from_arrays([pa.array(best, pa.int32()), pa.array(scores, pa.float64())], ["best", "score"])

    if not names:
        return docs.withColumns(
            {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0), "lang_rejected": F.lit(True)}
        )
    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    judged = docs.withColumns({"lang_pred": smallest(letters("text")), "lang_rejected": ~readable})
    language = F.element_at(F.array(*map(F.lit, names)), F.col("lang_pred.best") + 1)
    return judged.withColumns(
        {
            "lang_pred": F.when(F.col("lang_rejected"), UNDETERMINED).otherwise(language),
            "score": F.when(F.col("lang_rejected"), 0.0).otherwise(F.col("lang_pred.score")),
            "lang_rejected": F.col("lang_rejected") | (F.col("lang_pred.score") < min_margin),
        }
    )
