"""Pipeline that turns raw documents into the token ids of a training mix.

Every stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is written to Parquet and read
back as the next stage's input. All stages but the last preserve their input columns.
``sf_dir`` is the directory of the input tables. See the operators' docstrings for how null, empty
and duplicate rows are handled.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR [--work-dir WORK_DIR]
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from ledgerlight.llm.jaccard.join import drop_near_duplicates
from ledgerlight.llm.line_dedup import dedup_lines
from ledgerlight.llm.mixing import mix_sources
from ledgerlight.llm.pieces.codec import encode_pieces
from ledgerlight.llm.production import (
    PIECE_MODEL,
    MIX_CONFIG,
    read_table,
    get_tokenizer_path,
)
from ledgerlight.llm.quality_rules import drop_rejected
from ledgerlight.sources import folders
from ledgerlight.sources.scans import file_count, scanned_bytes
from ledgerlight.sources.scratch import pin, scratch_folder, short_lived_scratch


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or outside their language's perplexity range."""
    return drop_rejected(docs)


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate runs of lines, and drop documents that have no words left as a result."""
    return _apply_text_edits(
        dedup_lines(docs).where(r"size(removed) = 0 OR text RLIKE r'\S'")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Of each group of near duplicates, keep the document with the smallest id."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its word budget. A document appears once per epoch that includes it."""
    return _apply_text_edits(mix_sources(docs, MIX_CONFIG))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row of the mix as SentencePiece ids, verified by a round-trip decode."""
    encoded = encode_pieces(
        docs,
        get_tokenizer_path(PIECE_MODEL),
        keep=["doc_id", "lang", "source"],
        verify=True,
    )
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", delete_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("source_mix", mix_to_weights),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages. Each stage's scratch data is deleted as soon as its output is written."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_dir = scratch_folder(spark, name)
        with short_lived_scratch(spark):
            docs = pin(stage(spark, docs, sf_dir), output_dir)
    return docs


def run_with_checkpoints(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Run all stages, checkpointing each in ``work_dir``. A rerun resumes after the last completed stage.

    A work directory is tied to one input, identified by its path, file count and total size.
    Each stage attempt writes to its own directory, which is never deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    fingerprint = f"{folders.qualify_path(spark, sf_dir)}, {file_count(docs)} files, {scanned_bytes(docs)} bytes"
    _claim_work_dir(spark, work_dir, fingerprint)
    for name, stage in STAGES:
        stage_dir = folders.join(work_dir, name)
        attempts = (
            folders.join(stage_dir, attempt)
            for attempt in folders.list_children(spark, stage_dir)
        )
        output_dir = next(
            (
                attempt
                for attempt in attempts
                if folders.is_write_complete(spark, attempt)
            ),
            None,
        )
        if output_dir is None:
            output_dir = folders.join(stage_dir, folders.unique_name("attempt"))
            with short_lived_scratch(spark):
                stage(spark, docs, sf_dir).write.options(
                    **folders.SUCCESS_MARKER_OPTIONS
                ).parquet(output_dir)
        docs = spark.read.parquet(folders.escape_glob(output_dir))
    return docs


def _claim_work_dir(spark: SparkSession, work_dir: str, given: str) -> None:
    fingerprint_path = folders.join(work_dir, "input.txt")
    if not folders.exists(spark, fingerprint_path):
        folders.write_text(spark, fingerprint_path, given)
    if (stored := folders.read_text(spark, fingerprint_path)) != given:
        raise ValueError(
            f"{work_dir} holds work on another input ({stored}) than this one ({given})"
        )


def _apply_text_edits(edited: DataFrame) -> DataFrame:
    """Flatten ``row`` with the edited ``text`` applied, recomputing ``n_chars`` where the text changed."""
    row = col("row")
    row_schema = edited.schema["row"].dataType
    updated_row = row.withField("text", col("text"))
    if "n_chars" in row_schema.names:
        n_chars = when(col("text") != row.text, length("text")).otherwise(row.n_chars)
        updated_row = updated_row.withField(
            "n_chars", n_chars.cast(row_schema["n_chars"].dataType)
        )
    return edited.select(updated_row.alias("row")).select("row.*")


def main() -> None:
    parser = ArgumentParser(
        description="Turn DATA_DIR/documents.parquet into the token ids of a training mix."
    )
    parser.add_argument("data_dir")
    parser.add_argument("output_dir", help="a folder that does not exist yet")
    parser.add_argument(
        "--work-dir",
        help="keep the result of each stage here, so that a stopped run can go on",
    )
    args = parser.parse_args()
    spark = (
        SparkSession.builder.appName("corpus pipeline")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    data_dir, work_dir = args.data_dir, args.work_dir
    encoded = (
        run_with_checkpoints(spark, data_dir, work_dir)
        if work_dir
        else run(spark, data_dir)
    )
    encoded.write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
