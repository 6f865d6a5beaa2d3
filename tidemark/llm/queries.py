"""Corpus operators applied to a folder of tables, with their production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    language,
    license_scan,
    line_alignment,
    mixing,
    sentence_spans,
    simhash,
    sorted_projections,
    term_bands,
    toxicity,
    warc,
    whitening,
)
from tidemark.session import scratch_dir
from tidemark.sources.tables import read_table


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """Licences that each document names or quotes.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover the
    places of licence names; ``labels`` adds licences recognised by their
    wording.  ``score`` is the best share of a licence text found, 1 for a name.
    """
    found = license_scan.scan_licenses(read_table(spark, root, "documents"))
    named = F.sort_array(F.array_distinct("names.label"))
    worded = F.sort_array(F.array_union("names.label", "spans.label"))
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        F.size("names").cast("long").alias("n_base"),
        F.array_min("names.first_word").alias("first_word"),
        F.array_max("names.first_word").alias("last_word"),
        F.array_join(named, ",").alias("base_labels"),
        F.array_join(worded, ",").alias("labels"),
        F.when(F.size("names") > 0, 1.0)
        .otherwise(F.least(F.lit(1.0), F.coalesce(F.array_max("spans.covered"), F.lit(0.0))))
        .alias("score"),
    )


def archive_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Store all pages as WARC archives and list the records read back from them."""
    return warc.page_records(read_table(spark, root, "pages"), scratch_dir(spark, "warc"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    return mixing.mix_sources(read_table(spark, root, "documents")).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def edit_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and of their half-replaced versions."""
    return term_bands.edit_fingerprints(read_table(spark, root, "documents")).withColumnRenamed("id", "doc_id")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash of every document, and the smallest id among its near copies."""
    found = simhash.near_copies(read_table(spark, root, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def passage_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the passages that an earlier document already holds."""
    return sentence_spans.remove_repeated_passages(read_table(spark, root, "documents")).withColumnRenamed("id", "doc_id")


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines that align with an earlier document's."""
    return line_alignment.remove_shared_lines(read_table(spark, root, "documents"))


def _remainder(divisor: int):
    """Bucket of a document by its id, the same in every run."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % divisor, F.lit(-1))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a quarter is held out from training."""
    documents = read_table(spark, root, "documents")
    held_out = _remainder(4) == 2
    model = language.train_language_model(documents.where(~held_out))
    found = language.identify_languages(documents, model).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score")


def toxicity_model(spark: SparkSession, root: str, documents: DataFrame) -> toxicity.ToxicityModel:
    """Trained on the labelled ones of ``documents``, a fifth of them held out."""
    return toxicity.train_toxicity_model(documents.where(_remainder(5) != 0), read_table(spark, root, "labels"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, with the nearest labelled examples."""
    documents = read_table(spark, root, "documents")
    found = toxicity.score_toxicity(documents, toxicity_model(spark, root, documents)).withColumnRenamed("id", "doc_id")
    return found.select(
        "doc_id",
        (_remainder(5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "examples",
        "terms",
    )


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings in uncorrelated components of equal variance, one row per component."""
    embeddings = read_table(spark, root, "embeddings")
    model = whitening.fit_whitening(embeddings)
    shares = F.array(*map(F.lit, model.explained if model else [])).cast("array<double>")
    component = F.col("at") + 1
    return whitening.whiten(embeddings, model).select("id", "deviation", F.posexplode("whitened").alias("at", "value")).select(
        F.col("id").alias("vec_id"),
        component.alias("component"),
        F.lit(model.count if model else 0).cast("bigint").alias("n"),
        "deviation",
        F.col("value").alias("whitened"),
        F.get(shares, F.col("at")).alias("explained"),
        F.lit(model.identity_error if model else 0.0).alias("identity_error"),
    )


def near_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Number of near-duplicates of every embedding, and the group that they form."""
    return sorted_projections.near_vectors(read_table(spark, root, "embeddings")).withColumnRenamed("id", "vec_id")
