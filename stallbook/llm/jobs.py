"""Jobs that run each operator with its production settings and return a per-row summary.

The input directory contains ``documents``, ``pages``, ``embeddings`` and ``labels`` as ``<name>.parquet``.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.llm.crf import LineCrf
from stallbook.llm.curriculum import Curriculum, assign_round_robin
from stallbook.llm.frames import materialize, word_count
from stallbook.llm.jaccard_join import find_near_duplicate_groups
from stallbook.llm.outliers import detect_outliers
from stallbook.llm.packing import pack_documents
from stallbook.llm.parity_sketch import JaccardSimilarity
from stallbook.llm.quality import fit_quality_model, score_documents
from stallbook.llm.repeats import find_repeats
from stallbook.llm.style_tree import extract_main_text
from stallbook.llm.threshold_search import quantize, top_inner_products
from stallbook.llm.token_files import read_token_files, write_token_files
from stallbook.llm.tokens import Vocabulary
from stallbook.llm.warc import read_archive, write_archive
from stallbook.storage.scratch import create_scratch_folder

# Source weights at the start, middle and end of training, averaging 1, 2 and 3. Low weights decay; high ones ramp up.
SCHEDULES = assign_round_robin((1.5, 1, 0.5), (2, 2, 2), (1.5, 3, 4.5))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_packing_vocabulary() -> Vocabulary:
    """Load the tokenizer vocabulary used for training sequences."""
    return Vocabulary.load("word_bpe_49k.json", end_id=1)


def is_held_out() -> Column:
    """Return a predicate matching the third of the documents held out for testing."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def train_line_classifier(docs: DataFrame, data_dir: str) -> LineCrf:
    """Fit the line classifier, excluding held-out labels."""
    return fit_quality_model(
        docs, read_table(docs.sparkSession, data_dir, "labels").where(~is_held_out())
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, then read it back and return the record metadata."""
    folder = create_scratch_folder(spark)
    write_archive(read_table(spark, data_dir, "pages"), folder, datetime.now(UTC))
    return read_archive(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as Huffman-coded token ids, then decode them and return their offsets and checksums."""
    folder = create_scratch_folder(spark)
    write_token_files(
        read_table(spark, data_dir, "documents"),
        folder,
        Vocabulary.load("byte_bpe_50k.json", end_id=0),
    )
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each piece's position and checksum."""
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"), load_packing_vocabulary()
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "size_class",
    )


def removed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 400-byte substrings; return removal counts and a digest of each document's remaining bytes."""
    repeats = find_repeats(read_table(spark, data_dir, "documents"), width=400)
    n_spans = F.size("spans").cast("bigint").alias("n_spans")
    return repeats.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th embedding, after quantizing to steps of 1/64."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", 64).alias("vector")
    )
    return top_inner_products(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's curriculum allocation in words and its first training position."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", word_count("text").alias("size")
    )
    allocations = Curriculum(SCHEDULES).allocate(materialize(docs), F.col("size"))
    first_position = F.array_min("turns.position").alias("first_position")
    summary = materialize(
        allocations.select(
            "doc_id", "size", "source_size", "target", "taken", first_position
        )
    )
    return summary.orderBy(F.asc_nulls_last("first_position"), "doc_id")


def outlier_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the outlier filter for its language and source."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scored = detect_outliers(read_table(spark, data_dir, "documents"))
    return scored.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using an 85% Jaccard threshold on four-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"),
        JaccardSimilarity(shingle_words=4, percent=85),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and held-out flag."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_documents(docs, train_line_classifier(docs, data_dir))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


JOBS = (
    archived_pages,
    main_texts,
    outlier_verdicts,
    quality_scores,
    duplicate_groups,
    removed_repeats,
    mixed_documents,
    packed_pieces,
    stored_token_ids,
    best_matches,
)
