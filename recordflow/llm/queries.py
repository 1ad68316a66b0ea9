"""The operators on stored tables, with their production parameters.

Each function takes ``(spark, tables_dir)`` and returns one row per document
or page unless it says otherwise. Texts and token ids stay with the operators;
these queries return digests of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.alignment import align_tokens
from recordflow.llm.decontaminate import benchmark_overlaps
from recordflow.llm.html import extract_text
from recordflow.llm.lines import drop_boilerplate
from recordflow.llm.packing import pack_documents
from recordflow.llm.pieces import decode_pieces, encode_pieces, piece_model
from recordflow.llm.pii import KINDS, personal_data
from recordflow.llm.quality import judge_quality
from recordflow.llm.simhash import near_duplicates
from recordflow.llm.token_counts import recount_tokens
from recordflow.llm.tokens import WORD_BPE_PARTS, token_pieces, tokenizer_json
from recordflow.sources.tables import read_table


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed 4096-token sequences."""
    pieces = token_pieces(read_table(spark, tables_dir, "documents"),
                          tokenizer_json("word_bpe_49k.json"), capacity=4096, end_id=1,
                          parts=WORD_BPE_PARTS)
    digests = pieces.select("doc_id", "piece", "start", "length",
                            F.crc32("ids").alias("ids_crc32"))
    return pack_documents(digests, capacity=4096)


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint of 3-word shingles and its group at 3 bits."""
    return near_duplicates(read_table(spark, tables_dir, "documents"),
                           shingle_words=3, most_bits=3)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's text measures and whether the quality rules keep it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    # The text is only measured: without it, what is stored between the passes is small.
    return judge_quality(docs, keep_text=False).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "posterior")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that hold a benchmark item, one row for each such pair."""
    return benchmark_overlaps(read_table(spark, tables_dir, "documents"),
                              read_table(spark, tables_dir, "benchmark"), least_words=12)


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's text without the lines that its source repeats on many pages."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return drop_boilerplate(docs, host="source", most_ratio=0.02, least_pages=5)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each web page's main text and its length in characters."""
    return extract_text(read_table(spark, tables_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by start and then in the order of the kinds."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"], F.array_position(kinds, s["kind"]), s["end"], s["kind"])))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much personal data each document holds, and where.

    Counts and ``base_sha256`` cover what stands in the text as it is; ``spans``
    also lists disguised finds.
    """
    found = personal_data(read_table(spark, tables_dir, "documents"))
    kinds = F.transform("plain", lambda s: s["kind"])
    counts = [(F.size("plain") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}")
              for k in KINDS]
    return found.select("doc_id", *counts,
                        F.sha2(_listed(F.col("plain")), 256).alias("base_sha256"),
                        _listed(F.concat("plain", "disguised")).alias("spans"))


def token_counts_after_redaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's token count before and after its personal data is masked."""
    found = personal_data(read_table(spark, tables_dir, "documents"), keep_text=True)
    masks = F.transform(F.concat("plain", "disguised"), lambda s: F.struct(
        s["start"], s["end"], F.concat(F.lit("["), s["kind"], F.lit("]")).alias("text")))
    def merge(merged: Column, mask: Column) -> Column:
        """Finds that overlap, such as a phone number within a card number, get one mask."""
        last, n = F.get(merged, F.size(merged) - 1), F.size(merged)
        longer = F.struct(last["start"].alias("start"),
                          F.greatest(last["end"], mask["end"]).alias("end"), last["text"].alias("text"))
        return F.when((n > 0) & (mask["start"] < last["end"]),
                      F.concat(F.slice(merged, 1, n - 1), F.array(longer))).otherwise(
            F.concat(merged, F.array(mask)))

    none = F.array().cast("array<struct<start:int,end:int,text:string>>")
    apart = F.aggregate(F.array_sort(masks), none, merge)
    return recount_tokens(found.select("doc_id", "text", apart.alias("edits")),
                          tokenizer_json("word_bpe_49k.json"), WORD_BPE_PARTS).select(
        "doc_id", "tokens_before", "tokens_after", "encoded_chars")


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two tokenizers' tokens of each document fit together, and how usual their links are."""
    return align_tokens(read_table(spark, tables_dir, "documents"),
                        tokenizer_json("byte_bpe_50k.json"), piece_model("piece_bpe_32k.model"))


def piece_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's piece ids and of the text they decode to."""
    model = piece_model("piece_bpe_32k.model")
    encoded = encode_pieces(read_table(spark, tables_dir, "documents"), model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), "ids")
    return decode_pieces(encoded, model).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))
