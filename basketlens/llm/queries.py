"""The operators of this package applied to whole tables, each as ``query(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm import bpe, collocations, html, jaccard, lm, merkle, mixing, pii, quality, sharding, substrings, toxicity
from basketlens.llm.blocks import saved
from basketlens.sources.tables import read_table


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line figures of every document and whether line-first cleaning keeps it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    judged = quality.judge_documents(docs)
    return judged.select("doc_id", *[f"quality.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_words_kept")])


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of every document, with its source's size and target."""
    docs = read_table(spark, tables_dir, "documents")
    sizes = saved(docs.select("doc_id", "source", mixing.n_words("text").alias("size")), "document-sizes")
    mixed = mixing.mix_sources(sizes)
    return mixed.select("doc_id", "size", "mix.source_size", "mix.target", (F.col("mix.copies") * F.col("size")).alias("taken"), "source")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in one of 40 shards whose row counts differ by one at most."""
    docs = read_table(spark, tables_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = sharding.assign_shards(rows, "doc_id", 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy whose last quarter comes from the next document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = merkle.with_next(docs, "doc_id", "text", "next").withColumn("n_chars", F.char_length("text").cast("long"))
    cut = F.floor(F.col("n_chars") / 4).cast("int")
    pairs = pairs.withColumn("edited", F.concat(F.left("text", F.col("n_chars").cast("int") - cut), F.left("next", cut)))
    for text, name in (("text", "own"), ("edited", "changed"), ("next", "following")):
        pairs = merkle.with_fingerprint(pairs, text, name)
    return pairs.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), merkle.as_string("own").alias("fingerprint"),
                        merkle.as_string("changed").alias("edited_fingerprint"), merkle.likeness("own", "changed").alias("near_edited"),
                        merkle.likeness("own", "following").alias("near_next"))


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document; one seventh of them is held out from training."""
    docs = read_table(spark, tables_dir, "documents")
    part = F.crc32(F.col("doc_id").cast("string")) % 7
    scored = lm.score_texts(docs, "doc_id", "text", training=part != 2, tuning=part == 3)
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document lie in passages of 13 words or more that an earlier document has."""
    parsed = substrings.parse_duplicates(read_table(spark, tables_dir, "documents"))
    return parsed.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "factors")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicate documents that every document belongs to, by three-word n-grams at 90 %."""
    found = jaccard.near_duplicates(read_table(spark, tables_dir, "documents"), n=3, percent=90)
    return found.select("doc_id", F.col("n_grams").alias("n_shingles"), F.col("part").alias("component_id"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of personal data in every document."""
    found = pii.find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("pii.strict", lambda s: s["kind"] == pii.KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, pii.KINDS), F.sha2(pii.as_text(F.col("pii.strict")), 256).alias("base_sha256"),
                        pii.as_text(F.col("pii.all")).alias("spans"))


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text decoded from them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    encoder = bpe.prepare_encoder(docs, "text", tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    decoded = bpe.decode_ids(bpe.encode_texts(docs, "text", encoder), "ids", encoder)
    return decoded.select("doc_id", F.floor(F.length("ids") / 4).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = html.extract_main_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic every document is, from the labels of four fifths of the labelled ones, with the most similar examples."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    scored = toxicity.score_toxicity(docs, toxicity.fit_examples(docs, labels, "toxic"))
    return scored.select("doc_id", held_out.alias("held_out"), "toxicity.score", (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"),
                         "toxicity.evidence")


def collocation_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of two or three words in every language whose words belong together most firmly."""
    docs = read_table(spark, tables_dir, "documents").select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    return collocations.collocations(collocations.count_phrases(docs)).select(
        F.col("group").alias("lang"), "rank", "phrase", "a", "l", "r", "n", "score", "path")
