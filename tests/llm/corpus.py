"""Small test corpora. All texts are synthetic, and many are deliberately malformed."""

import random

import pyarrow.parquet as pq

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "one",
    "Two Words",
    "It's  don't\n\n they'll\tWE'RE 12345 3.14 ",
    "a<|endoftext|> b <|startoftext|><|endoftext|>  <|ENDOFTEXT|>",
    "cafe\u0301 \u0301x İstanbul ΟΔΟΣ Straße ǅ",
    "a\u00a0 b\u2003\n c\u3000 \u3000 d\x85 e\x1c f\u200b g\u180e  h",
    "\ufeff😀👩\u200d👩\u200d👧 日本語のテキスト 한국어 \U0001e4d0\U00016d43x",
    "nul\x00byte \x7f \ufffd",
    "aaaaaaa !!!!!!!!! ........ abababab",
]
LONG_TEXTS = [
    "x" * 60_000,
    "lorem ipsum dolor sit amet, " * 12_000,
    " " * 5_000 + "end",
]


def make_documents(spark, texts):
    """Create a DataFrame of the given texts with sequential ``doc_id`` values starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def collect_ordered(df, *columns):
    """Collect the given columns in ``doc_id`` order, as tuples or, for a single column, scalars."""
    sorted_rows = sorted(df.collect(), key=lambda row: row.doc_id)
    selected = [tuple(row[column] for column in columns) for row in sorted_rows]
    return [values[0] for values in selected] if len(columns) == 1 else selected


def make_random_texts(seed, parts, n_texts, max_parts, separator=""):
    """Generate texts by joining up to ``max_parts`` randomly chosen parts."""
    rng = random.Random(seed)
    lengths = (rng.randrange(max_parts + 1) for _ in range(n_texts))
    return [separator.join(rng.choices(parts, k=length)) for length in lengths]


def make_prose(seed, n_words):
    """Generate random words that resemble clean text, with no phrase overlap between seeds."""
    rng = random.Random(seed)
    word_lengths = (rng.randint(3, 8) for _ in range(n_words))
    return " ".join(
        "".join(rng.choices("abcdefghijklmnop", k=length)) for length in word_lengths
    )


def sample_texts(corpus_dir):
    table = pq.read_table(f"{corpus_dir}/documents.parquet").sort_by("doc_id")
    return table["text"].to_pylist()
