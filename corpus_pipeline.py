"""From raw documents to token ids: filter, deduplicate, decontaminate, redact, encode.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. All but
the last preserve their input columns, passing extra columns through regardless of name. Empty
input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.llm import bpe, pii, queries, simhash
from cartlake.llm.decontamination import find_contamination
from cartlake.llm.quality_rules import apply_policy, evaluate_rules
from cartlake.llm.stages import run_stages
from cartlake.llm.vocabulary import tokenizer_file
from cartlake.session import get_session
from cartlake.sources import files
from cartlake.sources.scratch import scratch_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including null and empty texts.

    Duplicate rows get the same result. If the corpus has a ``labels`` table, texts are also checked
    for flagged words learned from its toxic documents.
    """
    flagged_words = queries.learn_corpus_flagged_words(spark, sf_dir)

    def filter_accepted(df: DataFrame) -> DataFrame:
        return apply_policy(evaluate_rules(df, flagged_words=flagged_words)).filter(
            "kept"
        )

    return _apply_text_step(docs, filter_accepted)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate group. Texts without words form one group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark. Null and empty texts are kept.

    The whole document is dropped because the text around a test question often contains its answer.
    """
    benchmark_df = queries.read_table(spark, sf_dir, "benchmark")
    return _apply_text_step(
        docs, lambda df: find_contamination(df, benchmark_df).filter("n_hit = 0")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with a placeholder for its type. No rows are dropped and null texts stay null."""
    return _apply_text_step(docs, lambda df: pii.redact(pii.find_personal_data(df)))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id`` and ``token_ids``, with checksums of the ids and decoded text.

    Null and empty texts produce no token ids.
    """
    vocabulary = tokenizer_file(queries.BYTE_VOCABULARY)
    encoded_df = bpe.encode(
        docs.select("doc_id", "text"), vocabulary, with_decoded=True
    )
    return encoded_df.select("doc_id", *queries.encoding_checksums(), "token_ids")


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("pii", redact_personal_data),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, writing each result as Parquet to the shared scratch directory."""
    *_, (_, encoded_df) = stage_results(spark, sf_dir)
    return encoded_df


def stage_results(
    spark: SparkSession, corpus_dir: str, checkpoint_dir: str | None = None
) -> Iterator[tuple[str, DataFrame]]:
    """Run the stages in order, yielding each stage's name and persisted result.

    Args:
        checkpoint_dir: Persists results across runs. Later runs reuse completed stages unless the
            corpus files have changed. Use a new directory if the stages or vocabulary change.
    """
    docs = queries.ensure_parallelism(
        queries.read_table(spark, corpus_dir, "documents")
    )
    if checkpoint_dir is None:
        return run_stages(
            STAGES, docs, corpus_dir, scratch_path(spark, "stages"), "current"
        )
    table_paths = (
        f"{corpus_dir}/{table}.parquet"
        for table in ("documents", "benchmark", "labels")
    )
    return run_stages(
        STAGES, docs, corpus_dir, checkpoint_dir, files.fingerprint(spark, *table_paths)
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line or ``spark-submit``, printing per-stage row counts."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder of the tables documents, benchmark and any labels"
    )
    parser.add_argument("target", help="new folder for the token ids, as Parquet")
    parser.add_argument(
        "--stages", help="folder that keeps each stage's result, to resume from"
    )
    args = parser.parse_args(argv)
    spark = get_session("corpus_pipeline")
    for name, docs in stage_results(spark, args.corpus, args.stages):
        print(f"{name}: {docs.count()} documents", flush=True)
    docs.write.parquet(args.target)


def _apply_text_step(
    docs: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a ``step`` that filters rows or modifies ``text``, preserving the other columns.

    The input columns are packed into a struct to avoid name collisions with the step's output.
    If ``n_chars`` exists, it is recomputed for rows whose text changed.
    """
    result_df = step(docs.select("text", F.struct("*").alias("document")))
    document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length_if_changed = F.when(
            F.col("text") != F.col("document.text"), F.length("text")
        )
        new_n_chars = length_if_changed.cast(docs.schema["n_chars"].dataType)
        document = document.withField(
            "n_chars", F.coalesce(new_n_chars, "document.n_chars")
        )
    return result_df.select(document.alias("document")).select("document.*")


if __name__ == "__main__":
    main()
