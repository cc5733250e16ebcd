"""Queries that run each operator on a full table in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, arrays_overlap, col, crc32, length, lit

from feiralake.llm.decontamination import flag_leaks
from feiralake.llm.language import identify_language, train_language_model
from feiralake.llm.line_dedup import dedup_lines
from feiralake.llm.main_text import extract_main_text
from feiralake.llm.minhash import MinHash
from feiralake.llm.near_duplicates import group_near_duplicates
from feiralake.llm.pieces import decode_pieces, encode_pieces
from feiralake.llm.quality import check_rules, evaluate_documents
from feiralake.llm.runtime import stage_to_scratch
from feiralake.llm.tables import BYTE_RANKS, PIECE_MODEL, read_table, tokenizer_file
from feiralake.llm.url_rules import ALLOW, BLOCK, apply_url_rules, create_rules_df

HELD_OUT_FOLDS = 5

# URL filtering rules for the crawl, as (verdict, host, path) tuples.
URL_RULES = [
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
]


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in characters."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with one of five folds held out."""
    fold = crc32(col("doc_id").cast("string")) % HELD_OUT_FOLDS
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", fold == 0)
    model = train_language_model(docs.where(~col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and report the matching items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_leaks(docs, benchmark)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each page against `URL_RULES`. Pages with no matching rule are allowed."""
    evaluated_pages = apply_url_rules(
        read_table(spark, data_dir, "pages"), create_rules_df(spark, URL_RULES)
    )
    return evaluated_pages.select("page_id", "host", "path", "rule", "verdict")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return dedup_lines(docs)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed rules, and host and document filter results."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    base_rules = lit(["few_words", "repeated_words"])
    return evaluate_documents(stage_to_scratch(check_rules(docs).drop("text"))).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        arrays_overlap("failed", base_rules).alias("base_failed"),
        *("kept", "failed", "host_failure_rate", "host_blocked"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near duplicates using four-word shingles, marking each group's lowest ID as kept."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"), MinHash(shingle_words=4)
    )


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample piece IDs for each document and report whether they decode to the original text."""
    model_file = tokenizer_file(PIECE_MODEL)
    encoded = encode_pieces(read_table(spark, data_dir, "documents"), model_file)
    return decode_pieces(encoded, model_file, output="decoded").select(
        "doc_id",
        "piece_ids",
        array_size("piece_ids").cast("long").alias("n_pieces"),
        col("decoded").eqNullSafe(col("text")).alias("lossless"),
    )
