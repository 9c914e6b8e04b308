"""The corpus operators applied to stored tables.

Each job takes ``(spark, tables_dir)``, where ``tables_dir`` holds ``<name>.parquet``, and returns a DataFrame.
Digest columns let a caller compare results without moving texts.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chemlists.llm import (bpe, decontamination, event_log, exact_dedup, personal_data, quality, secret_scan, sharding,
                           simhash, token_files, url_filter, whitening)
from chemlists.session import ensure_checkpoint_dir, shared_uri
from chemlists.tables import read_table

SHARDS = tuple(f"shard-{n:03d}" for n in range(64))
TOKENIZER = "byte_bpe_50k.json"
URL_RULES = (
    url_filter.Rule("com", "/", "allow"),
    url_filter.Rule("example.com", "/en/", "block"),
    url_filter.Rule("www.example.com", "/en/", "allow"),
    url_filter.Rule("net", "/es/", "block"),
    url_filter.Rule("net", "/fr/", "block"),
)
COMPONENTS = 16


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def new_digest_index(spark: SparkSession) -> exact_dedup.DigestIndex:
    """An empty index in a folder of its own below the shared folder."""
    return exact_dedup.DigestIndex(spark, f"{shared_uri(spark)}/text-digests/{uuid.uuid4().hex}")


def _joined(spans: Column, kind: str = "kind") -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s[kind], s["start"].cast("string"), s["end"].cast("string"))), ",")


def shard_placement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its shard, out of 64, and the slot that led there."""
    return sharding.place_on_shards(read_table(spark, tables_dir, "documents"), SHARDS)


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again: number and digest of its tokens, digest of the decoded text."""
    path = tokenizer_path()
    encoded = bpe.encode(read_table(spark, tables_dir, "documents").select("doc_id", "text"), path).drop("text")
    return bpe.decode(encoded, path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by fixed format, a digest of those, and all spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = secret_scan.train(secret_scan.labelled_samples(docs))
    found = secret_scan.find_secrets(docs, model).select("doc_id", "secrets")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    fixed = F.filter("secrets", lambda s: s["place"] < len(secret_scan.FORMATS))
    return found.select("doc_id", *map(count, secret_scan.FORMATS), F.sha2(_joined(fixed), 256).alias("base_sha256"),
                        _joined(F.col("secrets")).alias("spans"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is allowed, by rule or by the links between hosts."""
    ensure_checkpoint_dir(spark)
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document: words, words hit, and the items they come from."""
    marked = decontamination.mark_contamination(read_table(spark, tables_dir, "documents").select("doc_id", "text"),
                                                read_table(spark, tables_dir, "benchmark"))
    ends = F.aggregate(F.transform("hit_runs", lambda x, i: F.when(i % 2 == 1, x).otherwise(-x)), F.lit(0), lambda a, b: a + b)
    return marked.select("doc_id", "n_words", ends.cast("long").alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
                         F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (ends > 0).alias("contaminated"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by fixed format, a digest of those, and all spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.fit_on_documents(docs)).drop("text")
    count = lambda kind: F.size(F.filter("fixed_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    place = F.create_map(*(F.lit(x) for k, kind in enumerate(personal_data.KINDS) for x in (kind, k)))
    ranked = F.array_sort(F.transform(F.concat("fixed_spans", "added_spans"), lambda s: F.struct(
        place[s["kind"]].alias("place"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(_joined(F.col("fixed_spans")), 256).alias("base_sha256"),
                        _joined(ranked).alias("spans"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest document id of its near-duplicate group."""
    ensure_checkpoint_dir(spark)
    return simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def _learning_part(rows: DataFrame) -> DataFrame:
    return rows.where(F.crc32(F.col("doc_id").cast("string")) % 5 != 0)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, by a model that saw four fifths of the labels at most."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality.fit_on_labels(docs, _learning_part(read_table(spark, tables_dir, "labels")))
    return quality.score_quality(docs, model).select(
        "doc_id", (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"), "score",
        (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays for its text, after adding all of them to a new digest index."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    index = new_digest_index(spark)
    index.add(docs)
    return index.verdicts(docs)


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document's tokens lie in newly written token files, with a CRC-32 of them, as read back."""
    folder = f"{shared_uri(spark)}/token-files/{uuid.uuid4().hex}"
    token_files.write_tokens(read_table(spark, tables_dir, "documents"), tokenizer_path(), folder)
    return token_files.read_documents(spark, folder).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the 16 leading components of all distinct ones, in steps of 1/64.

    ``deviation`` is the squared distance from the mean, times the square of the number of distinct vectors; null if it exceeds a long.
    """
    ensure_checkpoint_dir(spark)
    rows = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding").where(whitening.is_finite(F.col("embedding")))
    steps = whitening.of_common_length(rows.select("vec_id", F.transform(
        "embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000).alias("steps")), "steps")
    model = whitening.fit(steps, "steps", COMPONENTS)
    off = F.zip_with("steps", F.array(*map(F.lit, model.sums.tolist())), lambda x, s: x * model.n - s)
    deviation = F.aggregate(off, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    explained = F.array(*(F.lit(float(v / model.total_variance)) for v in model.variances))
    return whitening.whiten(steps.withColumn("deviation", deviation), "steps", model).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, "place").alias("explained"), F.lit(model.identity_error).alias("identity_error"))


def chat_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The messages of every conversation, rebuilt from its log of streamed pieces, edits and regenerations."""
    return event_log.final_messages(read_table(spark, tables_dir, "chat_log"))
