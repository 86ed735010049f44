"""Ready-made runs of the corpus operators over the ``documents`` and ``pages`` tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import (
    bpe, languages, mixing, near_duplicates, order_minhash, packing, private_data, quality, search, sharding, token_counts, url_rules, whitening,
)

#: Longest text, in tokens, that fits a context window.
TOKEN_LIMIT = 512
SHARDS = 24
URL_RULES = (
    url_rules.UrlRule("allow", "org", "/"),
    url_rules.UrlRule("block", "example.org", "/es/"),
    url_rules.UrlRule("block", "example.org", "/en/1"),
    url_rules.UrlRule("allow", "com", "/fr/"),
    url_rules.UrlRule("block", "com", "/de/"),
)


#: The token that ends a document in a packed sequence.
END_TOKEN = 1
#: Steps of the grid that vectors are placed on for a length of 1, and the number of its origin.
GRID = 64, 1_000_000


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A file, by default the byte-level BPE one, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def run_encode_and_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    encoded = bpe.encode(docs, tokenizer_path()).select("doc_id", "tokens")
    decoded = bpe.decode(encoded, tokenizer_path())
    return decoded.select(
        "doc_id", F.floor(F.octet_length("tokens") / 4).alias("n_tokens"), F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256")
    )


def run_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measurements of every document and whether the base and the standard policy keep it."""
    ledger = quality.quality_ledger(_table(spark, base_dir, "documents"))
    base = quality.fails(quality.BASE)
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base.alias("base_failed"), (~quality.fails(quality.STANDARD)).alias("kept"), F.col("failed").alias("failed_rules"),
    )


def run_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how alike they and neighbours are."""
    made = order_minhash.fingerprint_documents(_table(spark, base_dir, "documents"))
    own, edited = F.col("fingerprint"), F.col("edited_fingerprint")
    return made.select(
        "doc_id", "n_chars", "edited_sha256", order_minhash.as_string(own).alias("fingerprint"), order_minhash.as_string(edited).alias("edited_fingerprint"),
        order_minhash.likeness(own, edited).alias("near_edited"), order_minhash.likeness(own, F.col("next_fingerprint")).alias("near_next"),
    )


def run_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's shard and slot in a shuffle over 24 shards whose row counts differ by one at most."""
    dealt = sharding.shard_rows(_table(spark, base_dir, "documents"), SHARDS)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def _held_out(id: Column) -> Column:
    """A quarter of the documents, by checksum of the id."""
    return F.coalesce(F.pmod(F.crc32(id.cast("string")), F.lit(4)) == 2, F.lit(False))


def run_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, base_dir, "documents")
    model = languages.fit_languages(docs.where(~_held_out(docs["doc_id"])))
    named = languages.identify_languages(docs.select("doc_id", "text"), model)
    return named.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "lang_shares")


def run_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of every document and whether it is longer than 512 tokens."""
    counted = token_counts.count_tokens(_table(spark, base_dir, "documents").select("doc_id", "text"), tokenizer_path())
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def run_url_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """The verdict on every page's URL by fixed and mined rules."""
    return url_rules.filter_urls(_table(spark, base_dir, "pages"), URL_RULES)


def run_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's group of near duplicates, linked at a similarity of 0.75 of five-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, base_dir, "documents"))


def run_private_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = private_data.find_private_data(_table(spark, base_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda kind: F.size(F.filter("known_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    counts = [of(kind) for kind in private_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("known_spans")), 256).alias("base_sha256"), listed(F.col("private_spans")).alias("spans"))


def run_source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mixture of all sources, weighed 1, 2, 3 in turn, takes from every document."""
    mixed = mixing.mix_sources(_table(spark, base_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def run_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that share the most telling terms with each benchmark item."""
    return search.search(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def run_whitening(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding's coordinates along the 16 leading components, a row for each."""
    points = _table(spark, base_dir, "embeddings").select("vec_id", whitening.grid_points(F.col("embedding"), *GRID).alias("points"))
    model = whitening.fit_whitening(points, "points")
    shares = F.array(*[F.lit(float(v / model.total)) for v in model.values]).cast("array<double>")
    rows = whitening.whiten(points, model, "points").select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(model.identity_error).cast("double").alias("identity_error"),
    )


def run_packing(spark: SparkSession, base_dir: str) -> DataFrame:
    """The place of every document, or piece of a long one, in sequences of 4096 tokens."""
    pieces = packing.cut_documents(_table(spark, base_dir, "documents"), tokenizer_path("word_bpe_49k.json"), END_TOKEN)
    return packing.pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32")))
