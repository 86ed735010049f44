"""From raw documents to training tokens, stage by stage.

Every stage takes ``(spark, docs, base_dir)`` and returns a DataFrame, which is stored and
read again as the next stage's ``docs``. All but the last keep the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import bpe, languages, mixing, near_duplicates, private_data
from tallyframe.llm.checkpoints import stored
from tallyframe.llm.queries import tokenizer_path


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents in no language: those without a letter. The others keep their columns as they are."""
    model = languages.fit_languages(docs)
    if not model.names:  # no labelled text to learn from, so no text can be named
        return docs.where(F.regexp_like("text", F.lit(r"\p{L}")))
    rows = docs.select(F.struct(*docs.columns).alias("__columns"))
    return languages.identify_languages(rows, model, text="__columns.text").where("lang_pred <> 'und'").select("__columns.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps the document of the smallest id of every group of near duplicates, once; rows without an id stay."""
    groups = near_duplicates.near_duplicates(docs)
    kept = groups.where("kept and doc_id is not null").select("doc_id").distinct()
    return docs.join(kept, "doc_id").dropDuplicates(["doc_id"]).select(*docs.columns).union(docs.where("doc_id is null"))


def without_private_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind, and counts the characters anew."""
    found = private_data.find_private_data(docs, keep=docs.columns)
    text = private_data.redacted(F.col("text"), F.col("private_spans"))
    clean = found.withColumn("text", text)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeats or drops documents so that the sources reach their target weights."""
    mixed = mixing.mix_sources(docs.withColumn("__columns", F.struct(*docs.columns)))
    return mixed.where("copies > 0").select("__columns", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("__columns.*")


def tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Encodes every document; ``tokens`` holds its ids as little-endian unsigned 32-bit integers."""
    encoded = bpe.encode(docs, tokenizer_path())
    return encoded.select("doc_id", "source", "tokens", F.floor(F.octet_length("tokens") / 4).alias("n_tokens"))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("private data", without_private_data),
    ("source mix", mixed_sources),
    ("tokens", tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over ``documents``, each stored in the shared checkpoint folder before the next."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, base_dir), name)
    return STAGES[-1][1](spark, docs, base_dir)
