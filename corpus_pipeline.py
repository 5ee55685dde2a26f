"""From raw documents to token ids: rules, near duplicates, personal data, source mix, encoding.

Every stage is ``stage(spark, docs, tables_dir) -> DataFrame`` over all documents that the stage before it kept, and
returns their columns; the last one adds ``ids`` and ``n_tokens``. ``n_chars``, where present, follows the text.
Documents need ``doc_id``, ``text`` and ``source``; other columns, whatever their names, are carried along.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm import bpe, jaccard, mixing, pii, quality
from basketlens.llm.blocks import saved
from basketlens.sources.tables import read_table


def packed(docs: DataFrame) -> DataFrame:
    """The columns that the stages work on, and whole rows in ``_row``, out of the way of other names."""
    return docs.select("doc_id", "text", "source", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"))


def unpacked(rows: DataFrame, columns: list[str], text: str | Column = "text") -> DataFrame:
    """The rows' own columns again, with the new text."""
    new = {"text": F.col(text) if isinstance(text, str) else text}
    new["n_chars"] = F.char_length(new["text"]).cast("long")
    return rows.select(*[new[c].alias(c) if c in new else F.col("_row").getField(c).alias(c) for c in columns])


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Lines that fail the rules go, and so do documents that fail or lose too much."""
    judged = quality.judge_documents(packed(docs)).where("quality.kept")
    return unpacked(judged, docs.columns, "quality.clean_text")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near duplicates (five-word n-grams, 80 %), the document with the smallest id stays.

    Documents without an id aren't compared and stay.
    """
    groups = jaccard.near_duplicates(docs)
    first = groups.where("doc_id = part").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id IS NULL"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Personal data in texts is replaced by its kind."""
    return unpacked(pii.redacted(pii.find_personal_data(packed(docs))), docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents are left out or repeated until sources have their target share of words."""
    sized = packed(docs).withColumn("size", mixing.n_words("text"))
    return unpacked(mixing.repeated(mixing.mix_sources(sized)), docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, packed, by the tokenizer file in ``TOKENIZER_DIR``."""
    encoder = bpe.prepare_encoder(docs, "text", os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return bpe.encode_texts(docs, "text", encoder).withColumn("n_tokens", F.floor(F.length("ids") / 4))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", hide_personal_data),
    ("source_mix", mix_to_targets),
    ("token_ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table of documents; what each returns is written before the next one reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, tables_dir), name)
    return STAGES[-1][1](spark, docs, tables_dir)
