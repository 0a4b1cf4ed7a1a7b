"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve their input columns, including extra ones. Empty input yields empty output.
Every stage evaluates the full text regardless of length; only packing splits it.
Stages leave ``SMALL_BATCH_CONF`` set for the downstream write; :func:`run` restores the config.
"""

from pyspark.sql import DataFrame, SparkSession

from tenorlake.llm.exact_dedup import drop_exact_duplicates
from tenorlake.llm.jaccard import drop_near_duplicates
from tenorlake.llm.language import fit_language_model, filter_by_language
from tenorlake.llm.mixing import mix_sources
from tenorlake.llm.queries import SOURCE_WEIGHTS, is_held_out, build_packing_layout
from tenorlake.llm.rows import read_corpus_table
from tenorlake.runtime import materialize

# Spark's default batch sizes suit narrow rows. Full documents produce buffers of tens of megabytes,
# which neither the heap nor Arrow's direct memory pool reuses well. These do not affect results.
SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(1 << 20),
    "spark.sql.parquet.columnarReaderBatchSize": "128",
}


def _apply_spark_conf(spark: SparkSession, settings: dict[str, str]) -> None:
    for name, value in settings.items():
        spark.conf.set(name, value)


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, have no letters, or do not clearly match a labelled language.

    A tie between two languages counts as ambiguous. Rows are classified independently, so duplicate
    rows and rows without an id or label get no special treatment.
    """
    _apply_spark_conf(spark, SMALL_BATCH_CONF)
    return filter_by_language(docs, fit_language_model(docs.filter(~is_held_out())))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the largest id and treating null text as empty.

    Rows with null or duplicate ids are dropped.
    """
    _apply_spark_conf(spark, SMALL_BATCH_CONF)
    return drop_exact_duplicates(docs, keep="largest")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of near-duplicates, plus all texts without words.

    Rows with null or duplicate ids are dropped.
    """
    _apply_spark_conf(spark, SMALL_BATCH_CONF)
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times so every source, including null, meets its weight.

    Rows with null or duplicate ids are dropped first. Upsampled copies keep their document's id.
    """
    _apply_spark_conf(spark, SMALL_BATCH_CONF)
    return mix_sources(docs, SOURCE_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into sequences. A null text emits only the EOS token."""
    _apply_spark_conf(spark, SMALL_BATCH_CONF)
    return build_packing_layout(docs)


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_near_dedup", remove_near_copies),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    original_conf = {name: spark.conf.get(name) for name in SMALL_BATCH_CONF}
    try:
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
    finally:
        _apply_spark_conf(spark, original_conf)
    return docs
