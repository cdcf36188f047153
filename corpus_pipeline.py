"""From raw documents to packed training sequences.

Each stage takes what the one before kept, written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm.common import saved
from stockpulse.llm.jaccard_join import near_duplicates
from stockpulse.llm.mixing import mix_sources
from stockpulse.llm.packing import pack_documents, vocabulary
from stockpulse.llm.secrets import masked, with_secrets
from stockpulse.llm.toxicity import train, with_toxicity
from stockpulse.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove the documents that a model trained on the labels finds toxic."""
    model = train(docs, read_table(spark, data_dir, "labels"))
    return with_toxicity(docs, model, out_col="toxicity").where("toxicity < 0.5").select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, the one with the smallest id.

    Ids may be missing or repeated, so every row gets a number of its own.
    Texts without words resemble no other; one of them stays for each id.
    """
    rows = saved(docs.select(*COLUMNS, F.monotonically_increasing_id().alias("row")), "numbered-documents")
    found = near_duplicates(rows, id_col="row").withColumnRenamed("id", "row").join(rows.select("row", "doc_id"), "row")
    group = [F.when(F.col("n_shingles") > 0, F.col("component_id")), F.when(F.col("n_shingles") == 0, F.col("doc_id"))]
    first = found.groupBy(*group).agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "row")).alias("first"))
    return rows.join(first.select("first.row"), "row", "left_semi").select(*COLUMNS)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace live secrets in the texts; examples that many sources hold stay."""
    return with_secrets(docs).withColumn("text", masked(F.col("text"), F.col("secrets"))) \
        .withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every document its slot in an order in which all sources have equal shares of every stretch."""
    return mix_sources(docs).select(*COLUMNS, "slot")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 1,024, whose ids follow the slots of the mix.

    The order is made here, since files are not read in the order in which they were written.
    """
    order = ["slot", F.xxhash64("doc_id", "text")]
    return pack_documents(docs.repartitionByRange(*order).sortWithinPartitions(*order), vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, data_dir, "documents").select(*COLUMNS)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
