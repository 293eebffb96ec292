"""From raw documents to token files that are ready for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory that also contains the
``labels`` and ``benchmark`` tables. Every stage except the last returns the filtered documents with
their schema unchanged. See ``tractwise.llm.corpus`` for how the stages handle null texts, null and
duplicate ids, extra columns and empty tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.llm.corpus import filter_documents_by_id
from tractwise.llm.decontamination import find_contamination
from tractwise.llm.jaccard_join import jaccard_classes
from tractwise.llm.mixing import mix_to_targets
from tractwise.llm.queries import classify_with_holdout, export_tokens, read_table
from tractwise.session import build_session
from tractwise.sources.scratch import materialize, new_folder, scratch_scope

# Config key for a new token file output directory. If unset, the checkpoint directory is used.
OUTPUT_DIR_CONF = "spark.tractwise.tokenFolder"


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a quality score of at least 0.5. Without labels, all are kept."""
    predictions = classify_with_holdout(docs, read_table(spark, sf_dir, "labels"))
    return filter_documents_by_id(docs, predictions.filter(F.col("predicted") == 1))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id of each class of near duplicates. Blank texts are like no other."""
    clusters = jaccard_classes(docs)
    return filter_documents_by_id(
        docs, clusters.filter(F.col("doc_id") == F.col("component_id"))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words match benchmark text."""
    contamination = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return filter_documents_by_id(docs, contamination.filter(~F.col("contaminated")))


def sample_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, rebalancing source, language and topic. Null is its own level."""
    return filter_documents_by_id(docs, mix_to_targets(docs).filter("selected"))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files and return each document's location. An empty text yields one EOS token."""
    return export_tokens(
        docs, spark.conf.get(OUTPUT_DIR_CONF, None) or new_folder(spark)
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", sample_mixture),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on ``documents``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line and print the output document and token counts."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the token files")
    args = parser.parse_args()
    spark = build_session(settings={OUTPUT_DIR_CONF: args.output})
    with scratch_scope():
        index = run(spark, args.tables)
        index.agg(
            F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
        ).show()


if __name__ == "__main__":
    main()
