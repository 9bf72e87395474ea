"""From raw documents to a tokenised training mix, stage by stage.

Every stage takes the documents that its predecessor kept. ``run`` writes each result
to the shared folder and reads it again, so a lost executor costs at most one stage.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.llm import jobs, language, mixing, near_texts, surrogates
from tallystream.session import materialize


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without any language; a missing ``lang`` is filled in.

    Without labelled documents nothing can be learned, and all stay.
    """
    model = language.fit_languages(docs, jobs.language_pieces())
    if not model.languages:
        return docs
    found = "language found"
    known = docs.withColumn(found, language.identify(F.col("text"), model)["lang"]).where(F.col(found) != language.UNKNOWN)
    return known.withColumn("lang", F.coalesce("lang", found)).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Of rows with one id the smallest stays. Rows without an id all stay.
    """
    dropped = materialize(near_texts.near_copy_groups(docs).where("NOT kept").select("doc_id").distinct(), "dropped-copies")
    repeated = materialize(docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    kept = docs.join(dropped, "doc_id", "left_anti")
    others = [c for c in docs.columns if c != "doc_id"]
    single = kept.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.min(F.struct(*others)).alias("row")).select("doc_id", "row.*")
    return kept.join(repeated, "doc_id", "left_anti").unionByName(single).select(*docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put surrogates in place of personal data and credentials."""
    replaced = surrogates.with_surrogates(docs, secrets.token_hex())
    return replaced.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as the mix of sources asks for; some not at all."""
    copies = mixing.mix(docs).groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0")
    copies = materialize(copies.withColumnRenamed("doc_id", "mixed id").withColumnRenamed("copies", "mixed copies"), "mix")
    taken = docs.join(copies, docs["doc_id"].eqNullSafe(copies["mixed id"]))
    return taken.withColumn("mixed copy", F.explode(F.sequence(F.lit(1), "mixed copies"))).select(*[docs[c] for c in docs.columns])


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of the documents, with a digest of what they decode to."""
    vocabulary = jobs.bpe_vocabulary()
    encoded = docs.select("doc_id", "lang", "source", jobs.bpe.encode(F.col("text"), vocabulary).alias("ids"))
    decoded = jobs.bpe.decode(F.col("ids"), vocabulary)
    return encoded.withColumns({"n_tokens": F.size("ids"), "decoded_sha256": F.sha2(decoded, 256)})


STAGES = [
    ("language", identify_languages),
    ("near copies", drop_near_copies),
    ("personal data", replace_personal_data),
    ("mix", mix_sources),
    ("tokens", tokenise),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), f"stage-{name.replace(' ', '-')}")
    return docs
