"""Each operator applied to the stored tables: functions of ``(spark, root)``.

``root`` holds ``documents.parquet`` (doc_id, text, lang, source, n_chars),
``labels.parquet`` (doc_id, quality, toxic), ``benchmark.parquet`` (item_id, text)
and ``pages.parquet`` (page_id, url, html).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.llm import bpe, contamination, filter_audit, fingerprints, html_text, language, mixing, near_duplicates, quality, repeats, rules, warc


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def fingerprint_edits(spark: SparkSession, root: str) -> DataFrame:
    """Order MinHash fingerprints of all documents, each beside a half-replaced version and the next document."""
    return fingerprints.edit_sensitivity(_table(spark, root, "documents"))


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document; documents of fold 2 of 4 are never learned from."""
    docs, fold = _table(spark, root, "documents"), language.fold("doc_id", 4)
    model = quality.fit(docs, _table(spark, root, "labels").where(fold != 2))
    return quality.score(docs, model).select("doc_id", F.coalesce(fold == 2, F.lit(True)).alias("held_out"), "score", "predicted")


def judge_rules(spark: SparkSession, root: str) -> DataFrame:
    """The rule ledger of every document, with the base and the current policy applied."""
    entries = rules.apply_policy(rules.ledger(_table(spark, root, "documents")))
    base = F.col("failed").bitwiseAND(F.lit(rules.bits(rules.POLICIES["base"]))) != 0
    return entries.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base.alias("base_failed"), "kept", "failed")


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; documents of fold 1 of 3 are never learned from."""
    docs, fold = _table(spark, root, "documents"), language.fold("doc_id", 3)
    model = language.fit(docs.where(fold != 1))
    return language.predict(docs, model).select("doc_id", F.coalesce(fold == 1, F.lit(True)).alias("held_out"), "lang_pred", "score", "accepted")


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages written to WARC archives and read back, equal payloads as revisits."""
    return warc.round_trip(_table(spark, root, "pages")).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract(_table(spark, root, "pages"))


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """Every document as often as the mix of its source draws it, with its place in the training order."""
    drawn = mixing.schedule(_table(spark, root, "documents"))
    each = drawn.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("n_rows").cast("int"))))
    return each.select("doc_id", "source", "n_tokens", "weight", "epoch", "position")


def tokenize_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every document, with digests of the ids and of the text decoded from them."""
    coded = bpe.encode(_table(spark, root, "documents"), bpe.tokenizer_file())
    ids = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    return coded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document, by pairs of neighbouring words."""
    return near_duplicates.group(_table(spark, root, "documents"), shingle_words=2)


def cut_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What every document loses when strings of 400 bytes that occur elsewhere are cut out."""
    return repeats.summarize(_table(spark, root, "documents"))


def find_contamination(spark: SparkSession, root: str) -> DataFrame:
    """The words of every document that lie in passages of benchmark items, and the items they come from."""
    found = contamination.find(_table(spark, root, "documents").select("doc_id", "text"), _table(spark, root, "benchmark"))
    n_hit = F.size("hit").cast("bigint")
    return found.select(
        "row.doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated")
    )


def audit_filters(spark: SparkSession, root: str) -> DataFrame:
    """What five quality filters remove per language, in every order in which they could run."""
    return filter_audit.audit(filter_audit.failure_masks(_table(spark, root, "documents")), _table(spark, root, "labels"))
