"""Ready-to-run corpus jobs: functions of ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import (collocations, language, mixing, packing, passages, quality, secret_scan, set_join, simhash,
                           url_rules)
from shelfcast.sources.tables import read_table


def default_tokenizer() -> str:
    """Path of the lower-case word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and quality verdict of every document."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    rated = quality.rate_documents(docs, keep_columns=["doc_id"])
    return rated.select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        "base_failed", "kept", "p_good", "votes")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id of its near-duplicate group."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    found = simhash.near_duplicates(docs, shingle=3, distance=2, keep_columns=["doc_id"])
    return found.select("doc.doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        "component_id")


def packed_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Every document placed in training sequences of 2048 tokens.

    ``tokenizer`` is the path of the tokenizer file; by default the lower-case
    word tokenizer in the folder that ``TOKENIZER_DIR`` names.
    """
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    packed = packing.pack_documents(docs, tokenizer or default_tokenizer(), length=2048, keep_columns=["doc_id"])
    return packed.select("doc.doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 35 words or more that occur elsewhere."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    cut = passages.remove_repeats(docs, size=35, keep_columns=["doc_id"])
    return cut.select("doc.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


URL_RULES = """
    SELECT * FROM VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
                         ('net', '/es/', 'block'), ('net', '/fr/', 'block') AS rules(host, path, verdict)
"""


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by the rules on its host and path."""
    pages = read_table(spark, folder, "pages", ["page_id", "url"])
    return url_rules.judge(pages, spark.sql(URL_RULES)).select("doc.page_id", "host", "path", "rule", "verdict")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes from each document, repeats counted."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text", "source"])
    mixed = mixing.mix(docs, weights=[3, 1, 2], share=1.5, keep_columns=["doc_id"])
    return mixed.select("doc.doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from learning."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text", "lang"])
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    profiles = language.learn_profiles(docs.filter(~F.coalesce(held_out, F.lit(False))))
    found = language.identify(docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out")),
                              profiles, keep_columns=["doc_id", "held_out"])
    return found.select("doc.*", "lang_pred", "score")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Every possible credential in the documents, with the probability that it is one."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text", "source"])
    dictionary = secret_scan.frequent_words(docs)
    model = secret_scan.train(secret_scan.example_findings(spark, dictionary), dictionary)
    found = secret_scan.scan(docs, model, dictionary, path="source", keep_columns=["doc_id"])
    return found.select("doc.doc_id", "start", F.length("value").cast("bigint").alias("length"),
                        F.sha2("value", 256).alias("value_sha256"), "probability", "secret")


def language_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    docs = read_table(spark, folder, "documents", ["text", "lang"])
    return collocations.mine_phrases(docs, top=2000, min_count=30)


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 percent or more of their four-word shingles."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    found = set_join.similar_documents(docs, shingle=4, percent=85, keep_columns=["doc_id"])
    return found.select("doc.doc_id", "n_shingles", "component_id")
