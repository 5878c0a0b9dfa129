"""Predefined queries that each apply one operator to a full table in a Parquet data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, sha2, size

from linkrank.llm.bpe import Tokenizer, Vocabulary
from linkrank.llm.embedding_dedup import find_embedding_duplicates
from linkrank.llm.exact_dedup import find_exact_duplicates
from linkrank.llm.html_extraction import (
    extract_main_text,
    label_by_markup,
    sample_pages,
    train_content_model,
)
from linkrank.llm.jaccard_join import find_jaccard_components
from linkrank.llm.language_model import LanguageModel
from linkrank.llm.mixing import MixTarget, classify_by_keywords, mix_to_targets
from linkrank.llm.substring_dedup import remove_duplicate_substrings
from linkrank.llm.toxicity import DEFAULT_THRESHOLD, classify_toxicity
from linkrank.llm.url_filters import SPAM_RULES, SiteRule, apply_url_rules

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

SITE_RULES = (
    SiteRule("allow", "org", "/"),
    SiteRule("block", "example.org", "/es/"),
    SiteRule("block", "example.org", "/en/1"),
    SiteRule("allow", "com", "/fr/"),
    SiteRule("block", "com", "/de/"),
)

# Documents have no topic label, so infer a coarse one from language-independent markers.
TOPIC_KEYWORDS = {
    "legal": ("License", "license", "Copyright", "©"),
    "listing": (" | ",),
    "contact": ("@",),
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet`` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def is_held_out(n_folds: int) -> Column:
    """Flag one of ``n_folds`` deterministic folds; rows with a null id are never held out."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(2)


def build_mix_targets() -> list[tuple[Column | str, MixTarget]]:
    """Return targets that rebalance source, language and topic, in decreasing order of strength."""
    return [
        ("source", MixTarget(exponent=0.5)),
        ("lang", MixTarget(exponent=0.7)),
        (classify_by_keywords(TOPIC_KEYWORDS), MixTarget(exponent=0.9)),
    ]


def compute_token_digests(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Encode and decode ``docs``; return token ids, token counts and digests of both outputs."""
    tokenizer = Tokenizer(spark, Vocabulary.read(VOCABULARY_FILE))
    return tokenizer.round_trip(docs).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2("packed", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded bytes."""
    return compute_token_digests(
        spark, read_corpus_table(spark, data_dir, "documents")
    ).drop("ids")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using the site rules, falling back to the spam patterns."""
    verdicts = apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"), [*SITE_RULES, *SPAM_RULES]
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "pattern")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents")).drop(
        "text_key"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's sampling probability and flag a rebalanced half of the corpus."""
    mixed = mix_to_targets(
        read_corpus_table(spark, data_dir, "documents"), build_mix_targets()
    )
    topic = classify_by_keywords(TOPIC_KEYWORDS).alias("topic")
    return mixed.select(
        "doc_id", "source", "lang", topic, "n_tokens", "probability", "sampled"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 35 words; return word counts and a text digest."""
    cleaned = remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents"), window=35
    )
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on six of seven folds."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out(7)
    )
    model = LanguageModel.train(docs.filter("NOT held_out"), order=3)
    scored = model.score(docs).withColumn(
        "train_tokens", lit(model.n_tokens).cast("bigint")
    )
    count_columns = ["n_tokens", "n_known", "train_tokens"]
    return scored.select(
        "doc_id", "held_out", *count_columns, "base_score", "score", "perplexity"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have a Jaccard similarity of at least 0.8."""
    return find_jaccard_components(
        read_corpus_table(spark, data_dir, "documents")
    ).drop("text_key")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with cosine similarity of at least 0.95, keeping the first per cluster."""
    return find_embedding_duplicates(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using a model also trained on markup-derived labels."""
    pages = read_corpus_table(spark, data_dir, "pages")
    weights = train_content_model(label_by_markup(sample_pages(pages.select("html"))))
    n_chars = length("text").cast("bigint").alias("n_chars")
    return extract_main_text(pages, weights).select("page_id", "url", "text", n_chars)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a toxicity classifier trained on three quarters of the labels.

    ``predicted`` uses the default threshold; ``rejected`` uses the per-language threshold.
    """
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out(4))
    return classify_toxicity(
        read_corpus_table(spark, data_dir, "documents"), train_labels
    ).select(
        "doc_id",
        is_held_out(4).alias("held_out"),
        "score",
        (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )
