"""Build packed training sequences from raw documents: ``python corpus_pipeline.py DATA_DIR OUTPUT_DIR``.

The data directory contains the ``documents``, ``labels`` and ``benchmark`` tables. Each stage consumes the full output
of the previous stage, and all but the last preserve every column of ``documents``, including extra ones. Every stage
processes full texts, treats null text as empty, allows nulls in other columns, and returns no rows for empty input.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from ridgecast.llm.decontamination import drop_contaminated
from ridgecast.llm.exact_dedup import drop_exact_duplicates
from ridgecast.llm.packing import concatenate_and_chunk
from ridgecast.llm.quality import drop_low_quality, train_quality_model
from ridgecast.llm.queries import (
    END_ID,
    QUALITY_THRESHOLD,
    compute_piece_checksums,
    read_table,
    load_training_encoder,
)
from ridgecast.llm.simhash import drop_near_duplicates
from ridgecast.session import create_session_builder
from ridgecast.sources.stored_table import StoredTable
from ridgecast.sources.workspace import materialise, short_lived_copies


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier co-trained on the input.

    The threshold is inclusive, so nothing is dropped without labels. Duplicate rows are all kept or all dropped.
    """
    model = train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return drop_low_quality(docs, model, QUALITY_THRESHOLD)


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep one row per group: the longest text, then the lowest id."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each SimHash cluster (three-word shingles, linked within Hamming distance 3).

    Null ids sort last, and duplicate rows are reduced to one. All texts without words form a single cluster.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or all of a shorter item. Keep empty texts."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Concatenate token ids and chunk them into 2,048-token sequences. Return one row per piece, with its ``ids``.

    An empty text yields only the end token, and duplicate rows are each packed.
    """
    return compute_piece_checksums(
        concatenate_and_chunk(docs, load_training_encoder(), END_ID), "ids"
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", keep_one_exact_copy),
    ("simhash_near_dedup", keep_one_near_copy),
    ("benchmark_decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result in the shared directory for the next stage."""
    docs = read_table(spark, sf_dir)
    with short_lived_copies(spark):
        for name, stage in STAGES:
            docs = materialise(
                stage(spark, docs, sf_dir), name, keep=name == STAGES[-1][0]
            )
    return docs


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, stages_dir: str
) -> DataFrame:
    """Like ``run``, but checkpoint each result in ``stages_dir`` as a stored table named after its stage.

    An interrupted run resumes from the first incomplete stage. Checkpoints are therefore only valid for one input:
    use a new directory whenever the input tables change.
    """
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        checkpoint = StoredTable(spark, f"{stages_dir}/{name}")
        if not checkpoint.version:
            with short_lived_copies(spark):
                checkpoint.overwrite(stage(spark, docs, sf_dir))
        docs = checkpoint.read()
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output_dir", help="a new folder for the packed pieces")
    parser.add_argument(
        "--stages",
        help="a folder that keeps each stage's result, so that a stopped run can go on",
    )
    args = parser.parse_args()
    spark = create_session_builder("corpus-pipeline").getOrCreate()
    data_dir = args.data_dir
    packed_df = (
        run_with_checkpoints(spark, data_dir, args.stages)
        if args.stages
        else run(spark, data_dir)
    )
    packed_df.write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
