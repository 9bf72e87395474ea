"""Whole jobs over the tables documents, pages and embeddings of a folder.

Each takes (spark, folder), reads its whole table and returns one result per row.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallystream.llm import bpe, language, masked_lm, mixing, near_texts, pivots, ranking, surrogates, token_files, url_rules, vector_graph
from tallystream.session import scratch_path

#: Rules for page addresses: verdict, host with its subdomains, and start of the path.
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def bpe_vocabulary(folder: str | None = None) -> str:
    """Content of the word-end BPE file in ``folder``, by default that in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def language_pieces(folder: str | None = None) -> list[str]:
    """Letter strings of the piece vocabulary in ``folder``, by default that in TOKENIZER_DIR."""
    model = SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return language.word_pieces([model.id_to_piece(i).lstrip("▁") for i in range(model.get_piece_size())])


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near copies of every document, by five-word shingles alike by 0.8."""
    return near_texts.near_copy_groups(read(spark, folder, "documents"))


def token_digests(docs: DataFrame, vocabulary: str, *columns: str) -> DataFrame:
    """Number of tokens and digests of the ids and of the decoded text; ``columns`` are kept."""
    encoded = docs.select(*columns, bpe.encode(F.col("text"), vocabulary).alias("ids"))
    return encoded.select(
        *columns, F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of the token ids and the decoded text of every document."""
    return token_digests(read(spark, folder, "documents"), bpe_vocabulary(), "doc_id")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return pivots.nearest_neighbours(read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the address of each page is allowed or blocked."""
    return url_rules.judge_addresses(read(spark, folder, "pages"), URL_RULES)


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood of every document under a model trained on all of them."""
    chunks = masked_lm.pack_documents(read(spark, folder, "documents"))
    vocabulary = masked_lm.count_words(chunks)
    classed = masked_lm.with_classes(chunks, vocabulary)
    scored = masked_lm.score_documents(classed, masked_lm.fit_masked_model(classed, vocabulary))
    return scored.withColumn("per_word", F.try_divide("log_likelihood", "words"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = read(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language.fit_languages(docs.where(~held_out), language_pieces())
    found = docs.select("doc_id", held_out.alias("held_out"), language.identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def training_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix with target shares of the sources takes."""
    mixed = mixing.mix(read(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def documents_with_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with personal data and credentials replaced under a new key."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return surrogates.with_surrogates(docs, secrets.token_hex())


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors with the number of their near copies and the group that these form."""
    return vector_graph.near_copies(read(spark, folder, "embeddings"))


def stored_tokens(spark: SparkSession, folder: str, end: int = 2) -> DataFrame:
    """Write the token ids of all documents to compact files, and index what these hold."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(read(spark, folder, "documents"), path, bpe_vocabulary(), end)
    stored = token_files.read_token_files(spark, path)
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, by weighted words."""
    found = ranking.rank_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select("item_id", "rank", "doc_id", "score")
