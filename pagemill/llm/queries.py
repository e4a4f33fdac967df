"""Queries that apply the corpus operators to the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.llm.batches import sanitise_text
from pagemill.llm.fill_in_middle import FillInMiddle
from pagemill.llm.jaccard import JaccardJoin
from pagemill.llm.language_id import train_language_identifier
from pagemill.llm.lexical_search import LexicalSearch
from pagemill.llm.merge_dropout import PieceModel, encode
from pagemill.llm.packing import build_sequences, split_into_pieces, pack_pieces
from pagemill.llm.quality import QualityRules, add_text_metrics
from pagemill.llm.secret_scan import (
    ACCESS,
    ASSIGN,
    CREDENTIAL,
    HEX,
    KINDS,
    SecretScanner,
)
from pagemill.llm.shingles import JaccardSimilarity
from pagemill.llm.substring_dedup import find_duplicate_spans, remove_duplicate_spans
from pagemill.llm.token_counts import TokenCountCache
from pagemill.llm.tokenizer import Tokenizer, tokenizer_path
from pagemill.llm.top_k import TopKSearch, quantize
from pagemill.llm.toxicity import train_toxicity_model
from pagemill.llm.words import SPACE
from pagemill.workspace import get_disk_usage, create_scratch_dir

CONTEXT_TOKENS = 1024
END_OF_DOCUMENT_ID, PADDING_ID = 2, 0

# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full corpus, repartitioning only if it has too few splits to use all cores."""
    path = f"{data_dir}/documents.parquet"
    cores = spark.sparkContext.defaultParallelism
    documents = spark.read.parquet(path)
    n_files, n_bytes = get_disk_usage(spark, path)
    n_splits = n_files + n_bytes // _MIN_SPLIT_BYTES
    return documents.repartition(cores) if n_splits < cores else documents


def held_out() -> Column:
    """Return whether a document is in the 20% held out from training. Null ids are always held out."""
    return F.zeroifnull(F.crc32(F.col("doc_id").cast("string")) % 5) == 0


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document, starting from an empty cache."""
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    cache = TokenCountCache(create_scratch_dir(spark, "token-counts"), tokenizer)
    counts = cache.count(read_documents(spark, data_dir))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans seen in earlier documents, returning word counts and a hash of the remaining words."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    single_spaced = F.trim(
        F.regexp_replace(sanitise_text(), rf"{SPACE}{{2,}}|[\x09-\x0D]", " ")
    )
    return remove_duplicate_spans(documents, find_duplicate_spans(documents)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(single_spaced, 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the training sequences."""
    return packing_layout(read_documents(spark, data_dir))


def packing_layout(documents: DataFrame) -> DataFrame:
    """Return the packed document pieces, with each piece's token ids replaced by a checksum."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack_pieces(
        _tokenize_into_pieces(documents).select(
            "doc_id", "start", "length", checksum, "doc_tokens"
        )
    )


def training_sequences(documents: DataFrame) -> DataFrame:
    """Build the sequences described by `packing_layout`, with padded `input_ids`."""
    return build_sequences(pack_pieces(_tokenize_into_pieces(documents)), PADDING_ID)


def _tokenize_into_pieces(documents: DataFrame) -> DataFrame:
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    return split_into_pieces(documents, tokenizer, END_OF_DOCUMENT_ID)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 10 nearest neighbours of every 100th one."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    vectors = embeddings.select("vec_id", quantize(F.col("embedding")).alias("vector"))
    return TopKSearch(k=10).search(vectors.filter(F.col("vec_id") % 100 == 0), vectors)


def dropout_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document with BPE merge dropout and report whether it round-trips losslessly."""
    model = PieceModel(tokenizer_path("piece_bpe_32k.model"))
    encoded = encode(read_documents(spark, data_dir), model)
    return encoded.select(
        "doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), "lossless"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity using a model trained without the held-out labels."""
    documents = read_documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(~held_out())
    scored = train_toxicity_model(documents, labels).score(documents)
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted", "n_hits"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents with at least 90% Jaccard similarity on three-word shingles."""
    join = JaccardJoin(JaccardSimilarity(shingle_words=3, percent=90))
    return join.groups(read_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language using models trained without the held-out documents."""
    documents = read_documents(spark, data_dir)
    predictions = train_language_identifier(documents.filter(~held_out())).identify(
        documents
    )
    return predictions.select(
        "doc_id",
        held_out().alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it passes the rules for its language and source."""
    documents = read_documents(spark, data_dir).select(
        "doc_id", "text", "lang", "source"
    )
    evaluated = QualityRules().judge(add_text_metrics(documents).drop("text"))
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select(
        "doc_id", *metric_cols, "base_failed", "kept", "failed_rules"
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle layout, with hashes of the output and restored text."""
    infilling = FillInMiddle()
    return infilling.transform(read_documents(spark, data_dir)).select(
        "doc_id",
        F.col("n_units").alias("n"),
        *("form", "prefix_chars", "middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infilling.restore(), 256).alias("restored_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a hash of non-credential spans."""
    documents = read_documents(spark, data_dir)
    kind = F.col("kind")
    label = F.concat_ws(":", "kind", "start", "end").alias("label")
    entry = F.struct(
        "start", F.array_position(F.lit(list(KINDS)), kind).alias("order"), label
    )

    def concat_labels(condition: Column) -> Column:
        return F.array_join(
            F.sort_array(F.collect_list(F.when(condition, entry)))["label"], ","
        )

    doc_ids = documents.select("doc_id")
    spans = (
        SecretScanner().find(documents).unionByName(doc_ids, allowMissingColumns=True)
    )
    return spans.groupBy("doc_id").agg(
        *(
            F.count_if(kind == name).alias(f"n_{name}")
            for name in (ASSIGN, ACCESS, HEX)
        ),
        F.sha2(concat_labels(kind != CREDENTIAL), 256).alias("base_sha256"),
        concat_labels(kind.isNotNull()).alias("spans"),
        F.count_if(kind == CREDENTIAL).alias("n_credential"),
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents by lexical relevance for each benchmark item."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return LexicalSearch(k=50).search(items, read_documents(spark, data_dir))
