"""Builders for small test corpora. All text is synthetic."""

import os
import random
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

_SYLLABLES = "ka lo mi ren tu sha vé dor un i pel ost".split()

# Names the operators use for internal or output columns.
CONFLICTING_COLUMNS = (
    "row id text_hash data origin copies spans size draw slice turns words position epoch target taken group distance "
    "node set first label ids start length score verdict site template payload refers_to n_words kept quality rest"
).split()

# Nulls, blanks, unusual whitespace, non-Latin scripts and a special token.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n ",
    "one",
    "Two  Words\r\n",
    "it's  a\x0bb\x0cc\x1cd e  f \n\n g. , h\x00i",
    "Ünï çö́de ΣΑΣ İ 漢字 🙂🙂, é. ́x",
    "before<|endoftext|>after <|endoftext|> .",
)


def prose(rng: random.Random, words: int) -> str:
    """Generate random pseudo-words with punctuation and line breaks."""
    separators = rng.choices([" ", ", ", ". ", ".\n"], [80, 8, 8, 4], k=words)
    return "".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) + sep
        for sep in separators
    ).strip()


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace up to ``num_edits`` randomly chosen words in the text."""
    words = text.split(" ")
    for i in rng.sample(range(len(words)), min(num_edits, len(words))):
        words[i] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a DataFrame with up to three partitions and extra columns that expose name collisions in operators."""
    df = spark.createDataFrame(list(rows), schema).coalesce(3)
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def reference_token_ids(
    tokenizer_file: str, texts: Iterable[str | None], eos_id: int
) -> list[list[int]]:
    """Encode each full text with the ``tokenizers`` library and append ``eos_id``."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], tokenizer_file))
    )
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for text in texts
    ]
