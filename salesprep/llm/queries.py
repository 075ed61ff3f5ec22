"""One function of ``(spark, folder)`` per operator, over the folder's whole tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesprep.llm import (
    jaccard,
    langid,
    lexical,
    merkle,
    mixing,
    nearest,
    packing,
    quality,
    token_files,
    url_filter,
    vectors,
    warc,
)
from salesprep.llm.tokens import count_tokens, tokenizer_file
from salesprep.session import materialize, new_work_folder

#: Verdict, host and start of the path.
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in pieces within training sequences of 2048 tokens, with a checksum of each piece's ids."""
    pieces = packing.pack(_table(spark, folder, "documents"), tokenizer_file())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of them, chosen by id, teaches nothing and tests the rest."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    found = langid.identify(docs, langid.learn(docs.where("not held_out")))
    return found.select("doc_id", "held_out", "lang_pred", "score", "lang_rejected")


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document.

    Texts under 50 words, or with over half of their words in repeated
    three-word windows, fail before the rules' combined verdict counts.
    """
    judged = quality.judge(_table(spark, folder, "documents").select("doc_id", "text"))
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    return judged.drop("text").withColumn("base_failed", failed).withColumn("kept", F.expr("not base_failed and clean"))


def store_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the corpus of token ids, and a checksum of its ids, as read back from the files."""
    shards = token_files.write(_table(spark, folder, "documents"), tokenizer_file())
    return token_files.read(shards).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Order of training on all documents, with small sources repeated up to twice."""
    return mixing.mix(_table(spark, folder, "documents"), count_tokens(tokenizer_file()))


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the url of every page: that of the longest rule that fits, else whether an unwanted domain serves it."""
    pages = _table(spark, folder, "pages").select(
        "page_id", url_filter.host().alias("host"), url_filter.path().alias("path")
    )
    names = pages.select("host").distinct().select(F.explode(url_filter.domains()).alias("key")).distinct()
    levels = url_filter.build(names.where(url_filter.unwanted().isNotNull()), names)
    judged = url_filter.mark_listed(pages, url_filter.domains(), levels)
    judged = judged.withColumn("_rule", url_filter.longest_rule(URL_RULES))
    verdict = F.coalesce("_rule.verdict", F.when(F.col("listed"), "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", F.col("_rule.rule").alias("rule"), verdict.alias("verdict"), "listed")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's record as read back from the web archives it was written to."""
    html = F.coalesce("html", F.lit("")).cast("binary")
    pages = _table(spark, folder, "pages").select(F.col("page_id").alias("record_id"), "url", html.alias("payload"))
    records = warc.read(warc.write(warc.link_equal_payloads(pages))).select(
        F.regexp_extract("record_id", r"(-?\d+)$", 1).cast("long").alias("page_id"),
        F.octet_length("payload").cast("long").alias("n_bytes"),
        F.coalesce(F.sha1("payload"), "digest").alias("payload_digest"),
        "record_type",
        F.regexp_extract("refers_to", r"(-?\d+)$", 1).cast("long").alias("refers_to"),
    )
    records = materialize(records, new_work_folder(spark, "records"))
    revisited = records.where("refers_to is not null").select(F.col("refers_to").alias("page_id")).distinct()
    held = records.where("refers_to is null").join(revisited, "page_id", "left_semi")
    held = held.groupBy(F.col("page_id").alias("refers_to")).agg(F.max("n_bytes").alias("_held"))
    return records.join(held, "refers_to", "left").select(
        "page_id", F.coalesce("n_bytes", "_held").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"
    )


def link_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near copies: three quarters of their five-word shingles shared."""
    return jaccard.similar_groups(_table(spark, folder, "documents"))


def link_similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's links and group of near copies within its label."""
    return vectors.similar_vectors(_table(spark, folder, "embeddings"))


def rank_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item's words best."""
    return lexical.rank(_table(spark, folder, "benchmark"), _table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest embeddings, by inner product, of every one whose id is divisible by 50."""
    return nearest.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def prove_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's proof that it belongs to the dataset, put to the test.

    Of about every seventh document the check sees a copy whose ``n_chars`` is one too high, which must not fold to the root.
    """

    def digest(n_chars: Column) -> Column:
        values = [v.cast("string") for v in (F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))]
        return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values)), 256)

    tampered = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, digest(F.try_add("n_chars", F.lit(1))))
    docs = _table(spark, folder, "documents").select(
        F.col("lang").alias("tree"), F.col("doc_id").alias("id"), digest(F.col("n_chars")).alias("digest"), tampered.alias("claim")
    )
    found = merkle.manifest(docs).withColumn("folded_root", merkle.folded(F.coalesce("claim", "digest"), "path"))
    return found.select(
        F.col("id").alias("doc_id"),
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        F.sha2(merkle.proof(), 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
