"""Predefined corpus jobs over a directory of tables: ``query(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, xxhash64

from placekit.llm import kneser_ney, toxicity
from placekit.llm.best_fit import split_into_windows, pack_best_fit
from placekit.llm.byte_tokenizers import ByteTokenizer
from placekit.llm.chat import format_chats
from placekit.llm.conversation_repair import ConversationRepair
from placekit.llm.exact_search import exact_top_k, quantize
from placekit.llm.frames import stage, filter_by_ids
from placekit.llm.jaccard_join import jaccard_classes
from placekit.llm.mixing import Level, Mixture, Recipe
from placekit.llm.packing import split_into_pieces, pack_pieces
from placekit.llm.perplexity import classify_quality
from placekit.llm.projection_forest import nearest_neighbours
from placekit.llm.token_alignment import Alignment, TokenizerPair, align_tokens
from placekit.llm.token_ledger import TokenLedger, count_tokens, insert_delta
from placekit.llm.token_links import count_links, score_documents
from placekit.llm.tokenizer import Tokenizer, tokenizer_file
from placekit.session import new_output_folder

TRAINING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
END_OF_WINDOWED_DOCUMENT = 2
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")
TOXICITY_THRESHOLD = 0.3
NEIGHBOURS = 5

_DOMAIN = """CASE WHEN source = 'src0' THEN 'crawl'
                  WHEN source IN ('src1', 'src2', 'src3', 'src4') THEN 'curated'
                  ELSE 'community' END"""
TRAINING_MIX = Recipe(
    levels=(
        Level(_DOMAIN, {"crawl": 0.25, "curated": 0.30, "community": 0.45}),
        Level("lang", {"en": 0.46, "de": 0.18, "es": 0.18, "fr": 0.18}, default=0.02),
        Level("source", {"src1": 2.0}),
    ),
    share=0.8,
    max_epochs=2,
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def training_tokenizer(spark: SparkSession) -> Tokenizer:
    """Load the tokenizer used for training mix budgets and sequence packing."""
    return Tokenizer(spark, tokenizer_file(TRAINING_TOKENIZER))


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set for classifier evaluation."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def predict_toxicity(documents: DataFrame, data_dir: str) -> Column:
    """Predict the toxicity of ``text`` with a model trained on labels outside the holdout set."""
    labels = read_table(documents.sparkSession, data_dir, "labels").where(
        ~is_held_out()
    )
    return toxicity.train(documents, labels).judge("text", TOXICITY_THRESHOLD)


def training_pieces(documents: DataFrame) -> DataFrame:
    """Tokenize documents into pieces that fit the sequence length, each with a checksum."""
    tokenizer = training_tokenizer(documents.sparkSession)
    pieces = split_into_pieces(documents, tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return pieces.withColumn("ids_crc32", crc32("ids"))


def aligned_documents(spark: SparkSession, data_dir: str) -> Alignment:
    """Align the byte-level and SentencePiece tokenizations of all documents."""
    tokenizers = (
        ByteTokenizer(spark, tokenizer_file(name)) for name in ALIGNED_TOKENIZERS
    )
    return align_tokens(
        read_table(spark, data_dir, "documents"), TokenizerPair(*tokenizers)
    )


def exact_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five inner products for every 50th embedding, quantized in steps of 1/256."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 256).alias("embedding"))
    return exact_top_k(vectors.where("vec_id % 50 = 0"), vectors, NEIGHBOURS)


def approximate_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours by cosine similarity for every 50th embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.where("vec_id % 50 = 0"), vectors, NEIGHBOURS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the training mix, returning one row per document and epoch with its token count."""
    documents = read_table(spark, data_dir, "documents")
    token_count = training_tokenizer(spark).count("text").alias("tokens")
    doc_hash = xxhash64("doc_id", "text").alias("identity")
    counts = stage(documents.select("doc_id", "lang", "source", token_count, doc_hash))
    sample = Mixture(counts, TRAINING_MIX, col("tokens"), col("identity")).draw()
    return sample.selectExpr(
        "doc_id", f"{_DOMAIN} AS domain", "lang", "source", "tokens", "epoch"
    )


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents and tokens by source and language, with subtotals and a grand total."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), [training_tokenizer(spark)]
    )
    ledger = TokenLedger(spark, new_output_folder(spark, "token_ledger"))
    ledger.commit("all documents", insert_delta(counts))
    return ledger.rollup()


def quality_by_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify documents by perplexity under a trigram model of high-quality, non-toxic ones."""
    documents = read_table(spark, data_dir, "documents")
    trusted = read_table(spark, data_dir, "labels").where("quality = 1 AND toxic = 0")
    model = kneser_ney.train(filter_by_ids(documents, trusted))
    return classify_quality(documents, model, trained_on=trusted)


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    pieces = training_pieces(read_table(spark, data_dir, "documents"))
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents linked to it."""
    return jaccard_classes(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and the spans of its toxic sentences."""
    documents = read_table(spark, data_dir, "documents")
    predictions = documents.select(
        "doc_id", predict_toxicity(documents, data_dir).alias("judged")
    )
    return predictions.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "judged.score",
        (col("judged.score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "judged.sentences",
    )


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as training text, dropping any that is a prefix of a longer one."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all conversation turns after the minimum-cost edits that make roles alternate."""
    return ConversationRepair(read_table(spark, data_dir, "conversations")).repaired()


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document on how its two tokenizations align and how common its links are."""
    alignment = aligned_documents(spark, data_dir)
    return score_documents(alignment, count_links(alignment))


def vocabulary_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the overlaps for each pair of token ids from the two vocabularies."""
    return count_links(aligned_documents(spark, data_dir))


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after best-fit decreasing packing."""
    documents = read_table(spark, data_dir, "documents")
    tokenizer = training_tokenizer(spark)
    pieces = split_into_windows(
        documents, tokenizer, SEQUENCE_TOKENS, END_OF_WINDOWED_DOCUMENT
    )
    columns = ("doc_id", "start", "length", "ids_crc32", "doc_tokens")
    with_checksums = pieces.withColumn("ids_crc32", crc32("ids")).select(
        *columns, "piece"
    )
    return pack_best_fit(with_checksums, SEQUENCE_TOKENS).drop("piece")
