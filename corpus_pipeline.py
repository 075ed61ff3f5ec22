"""From raw documents to packed training sequences.

``run(spark, folder)`` takes the folder's ``documents`` through all stages.
Each stage is written as Parquet and read again as the next one's input, so a
lost executor costs at most part of one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesprep.llm import jaccard, langid, mixing, packing, quality
from salesprep.llm.tokens import count_tokens, tokenizer_file
from salesprep.session import materialize, new_work_folder


def _through(docs: DataFrame, needed: tuple[str, ...], step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``step`` leaves of the documents, seeing only the needed columns; the others can't clash with its own."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in needed]
    aside = F.struct(*others) if others else F.lit(None)
    left = step(docs.select(*needed, aside.alias("_others")))
    return left.select(*(F.col(c) if c in needed else F.col(f"_others.`{c}`") for c in docs.columns))


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; texts without letters or of unclear language go."""
    known = langid.learn(docs)
    return _through(docs, ("text",), lambda d: langid.identify(d, known).where("not lang_rejected"))


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules, taken together, find clean."""
    return _through(docs, ("text",), lambda d: quality.judge(d).where("clean"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return _through(docs, ("doc_id", "text"), jaccard.drop_similar)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents in training order, those of small sources up to twice."""
    tokens = count_tokens(tokenizer_file())
    return _through(docs, ("doc_id", "source", "text"), lambda d: mixing.mixed_documents(d, tokens))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents in sequences of 2048, by piece."""
    return packing.pack(docs, tokenizer_file())


STAGES = [
    ("language ID", identify_language),
    ("quality rules", keep_quality),
    ("n-gram Jaccard join", drop_near_copies),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The result of the last stage on the folder's documents."""
    docs, work = spark.read.parquet(f"{folder}/documents.parquet"), new_work_folder(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, folder), f"{work}/{number}")
    return docs
