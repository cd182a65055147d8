"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept and returns those it
keeps, with the same columns; the last returns where each piece of a document
lies in the training sequences.  :func:`run` writes every stage's result to the
shared work folder and reads it back, so a failure repeats one stage at most.

Intermediate tables of a stage are removed when the next one begins, unless its result
is still held or the next stage reads it without its having been stored.
"""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps
from urllib.parse import urlparse
from weakref import ref

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import mixing, packing, quality, secret_scan, simhash
from shelfcast.llm.common import noting_tables, remove_noted, stored
from shelfcast.llm.jobs import default_tokenizer
from shelfcast.sources.tables import read_table


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
#: Results of earlier stages and the intermediate tables they read; each thread has its own.
_left: ContextVar[list[tuple[ref[DataFrame], list[str]]]] = ContextVar("left")


def stage(step: Stage) -> Stage:
    """Remove intermediate tables that nothing reads any more, then take note of those of this stage."""
    @wraps(step)
    def begun(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        read = {urlparse(file).path.rsplit("/", 1)[0] for file in docs.inputFiles()}
        held, tables = [], []
        for result, paths in _left.get([]):
            if any(urlparse(path).path in read for path in paths):
                tables += paths
            elif result() is not None:
                held.append((result, paths))
            else:
                remove_noted(spark, paths)
        with noting_tables(tables):
            found = step(spark, docs, folder)
        _left.set([*held, (ref(found), tables)])
        return found

    return begun


@stage
def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return quality.rate_documents(docs).filter("kept").select("doc.*")


@stage
def one_per_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return simhash.near_duplicates(docs, shingle=3, distance=2).filter("first").select("doc.*")


@stage
def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts by a mark and count the characters anew."""
    dictionary = secret_scan.frequent_words(docs)
    model = secret_scan.train(secret_scan.example_findings(spark, dictionary), dictionary)
    clean = secret_scan.redact(docs, model, dictionary, path="source")
    return clean.select("doc.*").withColumn("n_chars", F.length("text").cast("bigint"))


@stage
def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source gets its share."""
    mixed = mixing.mix(docs, weights=[3, 1, 2], share=1.5)
    return mixed.select(F.explode(F.array_repeat("doc", F.col("copies").cast("int"))).alias("doc")).select("doc.*")


@stage
def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents in training sequences of 2048 tokens."""
    placed = packing.pack_documents(docs, default_tokenizer(), length=2048, keep_columns=["doc_id"])
    return placed.select("doc.doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", one_per_group),
    ("secrets", without_secrets),
    ("source mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, apply in STAGES:
        docs = stored(apply(spark, docs, folder), name.replace(" ", "-"))
    return docs
