"""The corpus operators applied to whole tables, with production parameters.

Each function takes the session and the folder of the tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (bpe, cover_tree, fingerprints, html_text, language, matching_bpe, ngram_join, packing, phrases, quality, repeats, samples,
                         token_alignment, toxicity)
from tessera.sources.tables import read_table

#: Scores from which a document counts as toxic or as of good quality.
LEAST_SCORE = 0.3


def _held_out(parts: int, part: int) -> Column:
    """Documents kept from all learning: an even share by a checksum of the id."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts)) == part, F.lit(False))


def _judged(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with the quarter that took no part in learning marked as held out."""
    documents, held_out = read_table(spark, folder, "documents"), _held_out(4, 2)
    characters = toxicity.fit_characters(documents)
    words = toxicity.fit_toxic_words(samples.labelled_texts(documents, read_table(spark, folder, "labels"), "toxic", ~held_out), characters)
    return _judged(toxicity.score_toxicity(documents, characters, words), held_out)


def tokenizer_round_trip(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts and digests of every document's tokens and of the text decoded from them.  ``vocabulary`` is
    a vocabulary file; it defaults to byte_bpe_50k.json in the folder named by TOKENIZER_DIR."""
    path = vocabulary or bpe.default_vocabulary()
    return bpe.audit_round_trip(read_table(spark, folder, "documents"), path)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_main_text(read_table(spark, folder, "pages"))


def edit_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how alike they are."""
    return fingerprints.compare_with_edits(read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, with the fifth that took no part in learning marked as held out."""
    documents, held_out = read_table(spark, folder, "documents"), _held_out(5, 0)
    model = quality.fit_quality(samples.labelled_texts(documents, read_table(spark, folder, "labels"), "quality", ~held_out))
    return _judged(quality.score_quality(documents, model), held_out)


def length_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Every document assigned to a training batch of texts with like numbers of tokens."""
    return packing.pack_tokens(read_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest id among its near duplicates."""
    return ngram_join.near_duplicates(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, with the quarter that took no part in learning marked as held out."""
    documents, held_out = read_table(spark, folder, "documents"), _held_out(4, 2)
    model = language.fit_languages(documents.where(~held_out))
    return language.identify_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that occur more than once, as counts and a digest."""
    left = repeats.remove_repeats(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors of highest inner product for every fiftieth vector."""
    return cover_tree.top_k(read_table(spark, folder, "embeddings"))


def aligned_tokens(spark: SparkSession, folder: str, vocabularies: tuple[str, str] | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in every document.  ``vocabularies`` are their files; they default to
    byte_bpe_50k.json and piece_bpe_32k.model in the folder named by TOKENIZER_DIR."""
    return token_alignment.align_tokens(read_table(spark, folder, "documents"), *vocabularies or token_alignment.default_vocabularies())


def matched_tokens(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Token counts and digests of every document's tokens and of the bytes decoded from them.  ``ranks`` is a file of
    ranked tokens; it defaults to byte_bpe_multi_50k.tiktoken in the folder named by TOKENIZER_DIR."""
    return matching_bpe.audit_round_trip(read_table(spark, folder, "documents"), ranks or matching_bpe.default_ranks())


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.mine_phrases(read_table(spark, folder, "documents"))
