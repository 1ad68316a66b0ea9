"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame; all
but the last return documents with the columns they got. :func:`run` stores
what each stage returns before the next one reads it, so that a stage is
computed once and a lost executor costs no more than its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.decontaminate import benchmark_overlaps
from recordflow.llm.lines import drop_boilerplate
from recordflow.llm.packing import pack_documents
from recordflow.llm.quality import judge_quality
from recordflow.llm.simhash import near_duplicates
from recordflow.llm.tokens import WORD_BPE_PARTS, token_pieces, tokenizer_json
from recordflow.operators._util import broadcast_if_small
from recordflow.session import fresh_path
from recordflow.sources.tables import read_table, store


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules keep; those without words go, repeated rows stay."""
    return judge_quality(docs).where("kept").select(docs.columns)


def drop_site_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines their source repeats; ``n_chars`` follows the text."""
    return (drop_boilerplate(docs, host="source", most_ratio=0.02, least_pages=5)
            .withColumn("n_chars", F.when(F.col("text").isNotNull(),
                                          F.length("text").cast("long")).otherwise(F.col("n_chars")))
            .select(docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest ``doc_id``.

    Rows that repeat a ``doc_id`` are one document and one row of them stays.
    Documents without ``doc_id`` stay.
    """
    groups = store(near_duplicates(docs, shingle_words=3, most_bits=3)
                   .where("doc_id is not null").groupBy("doc_id")
                   .agg(F.min("component_id").alias("component_id"), F.count("*").alias("rows")),
                   fresh_path(spark, "near-duplicates"))
    # The list of copies is much smaller than the documents, which stay where they are.
    copies = broadcast_if_small(groups.where("doc_id <> component_id").select("doc_id"))
    rest = docs.join(copies, "doc_id", "left_anti")
    repeated = groups.where("rows > 1").select("doc_id")
    if repeated.isEmpty():
        return rest.select(docs.columns)
    once = rest.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return (rest.join(repeated, "doc_id", "left_anti").select(docs.columns)
            .unionByName(once.select(docs.columns)))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark.

    They are told apart by their texts, so one without ``doc_id`` goes as well.
    """
    text = F.xxhash64("text")
    leaks = benchmark_overlaps(docs.select(text.alias("doc_id"), "text"),
                               read_table(spark, tables_dir, "benchmark"), least_words=12)
    leaks = store(leaks.select(F.col("doc_id").alias("__leak")).distinct(), fresh_path(spark, "leaks"))
    return docs.join(broadcast_if_small(leaks), text == F.col("__leak"), "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' token ids, in pieces with their places in 4096-token sequences.

    An empty or null text is its end id alone, and repeated rows are packed each.
    """
    pieces = token_pieces(docs, tokenizer_json("word_bpe_49k.json"), capacity=4096, end_id=1,
                          parts=WORD_BPE_PARTS)
    return pack_documents(pieces, capacity=4096)


STAGES = [
    ("quality rules", keep_quality),
    ("line dedup", drop_site_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, tables_dir), fresh_path(spark, name.replace(" ", "-")))
    return docs
