"""Jobs over the stored corpus tables: each reads its table whole, runs one operator and returns a digest.

Tokenizer files are looked up in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm import (
    collocations,
    language_model,
    near_duplicates,
    packing,
    personal_data,
    quality_rules,
    repeated_lines,
    repeated_text,
    source_mix,
    token_files,
    vector_tree,
)
from crease.llm.text import tokenizer_file
from crease.session import new_output_path

BYTE_LEVEL_VOCABULARY = "byte_bpe_50k.json"
#: Weights of the sources in name order, over and over.
SOURCE_WEIGHTS = [3, 1, 2]


def _documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def quality_bands(spark: SparkSession, docs: DataFrame, tables: str) -> dict[str, quality_rules.Band]:
    """Quality bands learned from the documents labelled good; the wide ones where no labels are stored."""
    try:
        labels = spark.read.parquet(f"{tables}/labels.parquet")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return quality_rules.BANDS
    return quality_rules.learn_bands(docs, labels.where("quality = 1"), tokenizer_file(BYTE_LEVEL_VOCABULARY))


def _kind_count(kind: str) -> Column:
    return F.size(F.filter("personal_data", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def mix_of_sources(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    documents, mix = source_mix.mix_sources(_documents(spark, tables), SOURCE_WEIGHTS)
    return source_mix.words_taken(documents, mix).select("doc_id", "size", "source_size", "target", "taken", "source")


def token_file_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Write the corpus as compressed token files and read it back: each document's place, length and checksum."""
    path = new_output_path(spark, "token-files")
    token_files.write_token_files(_documents(spark, tables), tokenizer_file(BYTE_LEVEL_VOCABULARY), end_id=0, path=path)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Pack the corpus into training sequences of 2048 tokens: each piece's place and checksum."""
    pieces = packing.pack_documents(_documents(spark, tables), tokenizer_file(BYTE_LEVEL_VOCABULARY), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's quality measures and whether it is kept."""
    docs = _documents(spark, tables)
    judged = quality_rules.judge_quality(docs, tokenizer_file(BYTE_LEVEL_VOCABULARY), quality_bands(spark, docs, tables))
    return judged.select("doc_id", "quality.*")


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Where every document holds personal data."""
    found = personal_data.find_personal_data(_documents(spark, tables).select("doc_id", "text"))
    base = F.filter("personal_data", lambda s: s["kind"].isin(*personal_data.BASE_KINDS))
    return found.select(
        "doc_id",
        *[_kind_count(kind) for kind in personal_data.KINDS],
        F.sha2(personal_data.span_list(base).cast("binary"), 256).alias("base_sha256"),
        personal_data.span_list(F.col("personal_data")).alias("spans"),
    )


def near_duplicate_components(spark: SparkSession, tables: str) -> DataFrame:
    """Group near-duplicate documents and mark the one of each group that stays."""
    return near_duplicates.find_near_duplicates(_documents(spark, tables))


def repeated_text_removal(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document when every string of 100 bytes stays only where the corpus first has it."""
    left = repeated_text.remove_repeated_text(_documents(spark, tables))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest embeddings to every hundredth one."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    return vector_tree.nearest_neighbours(vectors, F.col("vec_id") % 100 == 0)


def perplexity_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's perplexity under a model of the documents labelled good, and whether it is kept."""
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    return language_model.judge_perplexity(_documents(spark, tables), labels.where("quality = 1"))


def repeated_line_removal(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document when lines that many documents share stay in the last of them only."""
    docs = _documents(spark, tables)
    left = repeated_lines.drop_marked_lines(docs, repeated_lines.mark_repeated_lines(docs))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The strongest phrases of each language: words that stand together more often than chance has it."""
    return collocations.mine_collocations(_documents(spark, tables))
