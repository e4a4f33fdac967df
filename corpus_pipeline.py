"""Transform raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory. All stages but
the last preserve the input columns. Every stage accepts an empty DataFrame, and texts are
evaluated in full, without truncation.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.llm.jaccard import drop_near_duplicates
from pagemill.llm.language_id import train_language_identifier
from pagemill.llm.quality import QualityRules
from pagemill.llm.queries import packing_layout, read_documents, training_sequences
from pagemill.llm.substring_dedup import find_duplicate_spans, remove_duplicate_spans
from pagemill.session import build_session
from pagemill.sinks.results import publishing
from pagemill.workspace import materialize_and_clean_up


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    Duplicate rows all count toward the thresholds and are kept or dropped together. Thresholds are
    inclusive.
    """
    return QualityRules().keep(docs)


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages in `lang`.

    Duplicate rows are kept or dropped together. A document is kept if it is exactly at its
    threshold or tied between two languages. Rows with a null `lang` are excluded from training but
    still classified.
    """
    predictions_df = train_language_identifier(docs).identify(
        _select_with_row_struct(docs, "text")
    )
    return predictions_df.filter("NOT rejected").select("row.*")


def filter_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row for the first document in each near-duplicate cluster, and drop null IDs.

    The similarity threshold is inclusive. Null and empty texts never match other documents, so one
    row is kept for each such document.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans found in an earlier document, and drop documents whose words are all removed.

    Earlier means a smaller `doc_id`, so duplicate rows do not affect each other. Null and empty
    texts are kept. If present, `n_chars` is recomputed for modified documents.
    """
    # Clear the text in the struct so that it is shuffled only once, as a top-level column.
    row_without_text = F.col("row").withField("text", F.lit(""))
    input_df = _select_with_row_struct(docs, "doc_id", "text").withColumn(
        "row", row_without_text
    )
    deduped_df = remove_duplicate_spans(input_df, find_duplicate_spans(docs))
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
            F.col("row.n_chars")
        )
        updated_row = updated_row.withField("n_chars", n_chars)
    filtered_df = deduped_df.filter("n_removed = 0 OR n_removed < n_words")
    return filtered_df.select(updated_row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a training sequence.

    All rows are packed, including duplicates. A null or empty text yields only the end-of-document
    token. Chunks of equal length are placed in ID order.
    """
    return packing_layout(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_language),
    ("near_duplicates", filter_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    return _apply_stages(STAGES, spark, sf_dir)


def write_training_data(spark: SparkSession, data_dir: str, results_dir: str) -> str:
    """Publish the filtered `documents` and packed `sequences`, and return the run directory."""
    with publishing(spark, results_dir) as run_dir:
        filtered_df = _apply_stages(STAGES[:-1], spark, data_dir)
        filtered_df.write.parquet(f"{run_dir}/documents")
        training_sequences(filtered_df).write.parquet(f"{run_dir}/sequences")
    return run_dir


def main() -> None:
    """Run the pipeline on the directories given on the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="data folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="folder that gets a numbered run folder"
    )
    args = parser.parse_args()
    print(write_training_data(build_session(), args.data, args.output))


def _apply_stages(stages: list, spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_documents(spark, data_dir)
    for _, stage in stages:
        docs = materialize_and_clean_up(spark, partial(stage, spark, docs, data_dir))
    return docs


def _select_with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` plus a `row` struct that isolates the input row from columns added later."""
    return docs.select(*columns, F.struct("*").alias("row"))


if __name__ == "__main__":
    main()
