"""Jobs over a data folder: functions of (spark, data_dir) returning a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatline.llm import arrow_tokens, benchmarks, divergence, jaccard, licences, lines, packing, pages, personal, quality, simhash, toxicity
from heatline.llm.text import let
from heatline.llm.tokens import default_tokenizer
from heatline.session import run_dir
from heatline.sources.tables import table_path


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule ledger of all documents, with the verdict of the base rules and of the prose policy."""
    ledger = quality.rule_ledger(_documents(spark, data_dir))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality.passes(quality.BASE)).alias("base_failed"), quality.passes(quality.PROSE).alias("kept"),
        "n_lines", "n_capitals", "fail_bits",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, how many go because an earlier document has them, and a digest of the rest."""
    kept = lines.with_kept_lines(_documents(spark, data_dir), "kept")
    n_lines = F.size(F.split(F.coalesce("text", F.lit("")), "\n"))
    digest = let(F.col("kept"), lambda k: F.struct(F.size(k).alias("n"), F.sha2(F.array_join(k, "\n"), 256).alias("sha")))
    return kept.select("doc_id", n_lines.cast("bigint").alias("n_lines"), F.inline(F.array(digest))).select(
        "doc_id", "n_lines", (F.col("n_lines") - F.col("n")).alias("n_dropped"), F.col("sha").alias("kept_sha256")
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the SimHash of its 4-word shingles and its group of near copies (4 bits or fewer apart)."""
    found = simhash.near_duplicates(_documents(spark, data_dir), shingle=4, radius=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item, so that scores on that benchmark stay honest."""
    return benchmarks.benchmark_matches(_documents(spark, data_dir), spark.read.parquet(table_path(data_dir, "benchmark")))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents as pieces of training sequences of 1024 tokens, each piece with a digest of its ids."""
    pieces = packing.pack_documents(_documents(spark, data_dir), tokenizer or default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_files(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents written as equal-length sequences to Arrow files, and a digest of each as read back from them."""
    folder = run_dir(spark, "tokens")
    files = arrow_tokens.write_sequences(_documents(spark, data_dir), folder, tokenizer or default_tokenizer(), end_id=2)
    return arrow_tokens.read_documents(files, folder).select(
        F.col("doc").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases in every document: how many, where, and which licences they name."""
    base = F.filter("places", lambda p: p["label"].isin(*licences.BASE))
    word = F.transform(base, lambda p: p["word"])
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    score = F.coalesce(F.array_max(F.transform("places", lambda p: p["score"])), F.lit(0.0))
    return licences.licence_places(_documents(spark, data_dir)).select(
        "doc_id", "n_words", F.size(base).cast("bigint").alias("n_base"), F.array_min(word).alias("first_word"), F.array_max(word).alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("places")).alias("labels"), score.alias("score"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page, without what surrounds it."""
    found = pages.page_texts(spark.read.parquet(table_path(data_dir, "pages")))
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its probabilities of being junk and of being toxic, and whether it counts as toxic."""
    docs = _documents(spark, data_dir)
    labels = spark.read.parquet(table_path(data_dir, "labels")).select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    chain = toxicity.train(*toxicity.labelled_sample(docs, labels, ["junk", "toxic"], "doc_id", "text"))
    return toxicity.score(docs, chain, ["junk", "toxic"]).select("doc_id", (F.col("p_toxic") > 0.5).alias("toxic"), "p_toxic", "p_junk")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the exact spans, and all spans."""
    count = lambda kind: F.size(F.filter("exact", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return personal.personal_spans(_documents(spark, data_dir)).select(
        "doc_id", *map(count, personal.KINDS), F.sha2(listed("exact"), 256).alias("base_sha256"),
        listed(F.concat("exact", "more")).alias("spans"),
    )


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language are from each other in their words, and which words set a source apart."""
    return divergence.source_divergence(spark.read.parquet(table_path(data_dir, "documents")))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its distinct 3-word shingles and its group of documents that share at least 90 % of theirs."""
    return jaccard.similar_documents(_documents(spark, data_dir), width=3, percent=90)
