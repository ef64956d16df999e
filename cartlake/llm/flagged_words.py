"""Learn the word list for the ``flagged_words`` rule from documents with toxicity labels.

A static blocklist covers only the languages and slang its authors know. This list is derived from
the corpus instead: words that appear in many toxic texts and almost never in non-toxic ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.llm.columns import sanitize_text
from cartlake.llm.text_measures import extract_letter_runs, lowercase_words
from cartlake.sources.scratch import materialize


def learn_flagged_words(
    docs: DataFrame,
    labels: DataFrame,
    min_texts: int = 5,
    min_ratio: int = 30,
    sample_size: int = 20_000,
    max_words: int = 2_000,
) -> list[str]:
    """Return lowercase words indicating toxicity, by descending toxic count, then alphabetically.

    Labels with nulls or no matching document are ignored, as are extra columns. Duplicate texts
    count once, and are toxic if any of their labels is. Null texts are treated as empty, and long
    texts are not truncated. The result is empty unless there are both toxic and non-toxic examples.

    Args:
        labels: ``doc_id`` and ``toxic``, which is 0 or false for a non-toxic document.
        min_texts: Minimum number of toxic texts that must contain a word.
        min_ratio: Minimum ratio of a word's relative document frequency in toxic texts to that in
            non-toxic texts. The non-toxic count uses add-one smoothing.
        sample_size: Maximum number of labelled ids to sample by hash, broadcast and train on.
        max_words: Maximum number of words to collect to the driver.
    """
    examples_df = materialize(_sample_labelled_texts(docs, labels, sample_size))
    count_exprs = F.count_if("toxic").alias("n_toxic"), F.count_if(
        ~F.col("toxic")
    ).alias("n_harmless")
    total_toxic, total_harmless = examples_df.agg(*count_exprs).first()
    n_toxic = F.col("n_toxic")
    n_harmless = F.col("n_harmless")
    flagged_df = (
        examples_df.select(F.explode("words").alias("word"), "toxic")
        .groupBy("word")
        .agg(*count_exprs)
        .filter(n_toxic >= min_texts)
        .filter(
            n_toxic * total_harmless >= (n_harmless + 1) * (min_ratio * total_toxic)
        )
    )
    return [
        row.word for row in flagged_df.orderBy(n_toxic.desc(), "word").take(max_words)
    ]


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    """Return the distinct ``words`` and the ``toxic`` label of each deduplicated sampled text."""
    any_toxic = F.bool_or("toxic").alias("toxic")
    sample_df = (
        labels.select("doc_id", F.col("toxic").cast("boolean"))
        .dropna()
        .groupBy("doc_id")
        .agg(any_toxic)
        .orderBy(F.md5(F.col("doc_id").cast("string")))
        .limit(sample_size)
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample_df), "doc_id")
        .groupBy(sanitize_text().alias("text"))
        .agg(any_toxic)
        .select(
            F.array_distinct(lowercase_words(extract_letter_runs(F.col("text")))).alias(
                "words"
            ),
            "toxic",
        )
    )
