"""Jobs that run one operator over a whole corpus and return a compact record per document.

A corpus is a folder with the Parquet tables ``documents`` (``doc_id``, ``text``, ``lang``),
``benchmark`` (``item_id``, ``text``), ``pages`` (``page_id``, ``url``, ``html``) and, optionally,
``labels`` (``doc_id``, ``toxic``). Large results are returned as checksums for comparing runs.
Output files are written to scratch space unless the job is given a new ``folder``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.llm import bpe, pii, quality_rules, sharding, simhash, token_files, warc
from cartlake.llm.decontamination import find_contamination
from cartlake.llm.flagged_words import learn_flagged_words
from cartlake.llm.language_id import fit_language_model, identify_language
from cartlake.llm.pii_labelers import BASE_KINDS
from cartlake.llm.token_counts import count_tokens
from cartlake.llm.vocabulary import tokenizer_file
from cartlake.sources import files
from cartlake.sources.scratch import scratch_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"

_ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, corpus: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{corpus}/{table}.parquet")


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a table that has too few files and row groups to give every core a task."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    too_few_splits = len(df.inputFiles()) < cores and files.is_input_within_size(
        df, cores * _ROW_GROUP_BYTES
    )
    return df.repartition(cores) if too_few_splits else df


def learn_corpus_flagged_words(spark: SparkSession, corpus: str) -> list[str]:
    """Learn the words that indicate toxic documents, or return [] without a ``labels`` table."""
    if not files.exists(spark, f"{corpus}/labels.parquet"):
        return []
    docs, labels = (
        read_table(spark, corpus, table) for table in ("documents", "labels")
    )
    return learn_flagged_words(docs, labels)


def packed_token_files(
    spark: SparkSession, corpus: str, end_id: int = 1, folder: str | None = None
) -> DataFrame:
    """Write token files and read back each document's offset, token count and checksum."""
    folder = folder or scratch_path(spark, "tokens")
    docs = read_table(spark, corpus, "documents")
    token_files.write_token_files(docs, folder, tokenizer_file(WORD_VOCABULARY), end_id)
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("token_bytes").alias("ids_crc32")
    )


def balanced_shards(
    spark: SparkSession, corpus: str, n_shards: int = 8, folder: str | None = None
) -> DataFrame:
    """Write shards of near-equal byte size and read back each document's location and checksum.

    The shard key is a hash of the text, which mixes the sources and co-locates duplicates.
    """
    content = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    size = F.length(content).cast("bigint") + 1
    docs = read_table(spark, corpus, "documents")
    sharded = sharding.assign_shards(
        docs, n_shards, F.xxhash64(content), F.col("doc_id"), size
    )
    return sharding.write_shards(
        sharded, folder or scratch_path(spark, "shards")
    ).select(
        "doc_id",
        size.alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(
    spark: SparkSession, corpus: str, folder: str | None = None
) -> DataFrame:
    """Write the rule ledger and evaluate it against the base and current policies."""
    folder = folder or scratch_path(spark, "ledger")
    flagged = learn_corpus_flagged_words(spark, corpus)
    ledger = quality_rules.write_ledger(
        _read_texts(spark, corpus), folder, flagged_words=flagged
    )
    return quality_rules.apply_policy(ledger).select(
        *"doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words".split(),
        (quality_rules.BASE_POLICY.violations() != 0).alias("base_failed"),
        "kept",
        "failed_rules",
        "policy_version",
    )


def benchmark_overlap(spark: SparkSession, corpus: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and summarize the matching items."""
    overlap_df = find_contamination(
        _read_texts(spark, corpus), read_table(spark, corpus, "benchmark")
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        _list_sha256(F.col("item_ids")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def predicted_languages(spark: SparkSession, corpus: str) -> DataFrame:
    """Train on 80% of the documents and predict on all; the other 20% are marked ``held_out``."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    held_out = fold.eqNullSafe(0)
    model = fit_language_model(read_table(spark, corpus, "documents").filter(~held_out))
    return identify_language(_read_texts(spark, corpus), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def bpe_round_trip(spark: SparkSession, corpus: str) -> DataFrame:
    """Encode and decode every document, and return checksums of the token ids and decoded text."""
    encoded = bpe.encode(
        _read_texts(spark, corpus), tokenizer_file(BYTE_VOCABULARY), with_decoded=True
    )
    return encoded.select("doc_id", *encoding_checksums())


def encoding_checksums() -> list[Column]:
    """Return ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` columns for round-tripped rows."""
    return [
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        _list_sha256(F.col("token_ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def personal_data(spark: SparkSession, corpus: str) -> DataFrame:
    """Count each document's base spans by kind, and list all its spans as ``kind:start:end``."""
    base_spans = F.filter("spans", lambda span: span["is_base"])

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    def format_spans(spans: Column) -> Column:
        return F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )

    return pii.find_personal_data(_read_texts(spark, corpus)).select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        _list_sha256(format_spans(base_spans)).alias("base_sha256"),
        F.concat_ws(",", format_spans(F.col("spans"))).alias("spans"),
    )


def warc_round_trip(
    spark: SparkSession, corpus: str, folder: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives and read back each record's metadata."""
    folder = folder or scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, corpus, "pages"), folder)
    return warc.read_archives(spark, folder).select(
        "page_id",
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def simhash_components(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate component id."""
    components = simhash.find_near_duplicates(_read_texts(spark, corpus))
    return components.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def token_counts(spark: SparkSession, corpus: str, limit: int = 2048) -> DataFrame:
    """Count each document's bytes and tokens, and flag those with more tokens than ``limit``."""
    return count_tokens(
        _read_texts(spark, corpus), tokenizer_file(WORD_VOCABULARY)
    ).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )


def _read_texts(spark: SparkSession, corpus: str) -> DataFrame:
    return ensure_parallelism(
        read_table(spark, corpus, "documents").select("doc_id", "text")
    )


def _list_sha256(values: Column) -> Column:
    return F.sha2(F.concat_ws(",", values), 256)
