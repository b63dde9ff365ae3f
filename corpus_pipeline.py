"""A training corpus from raw documents, stage by stage.

Each stage is a function of (spark, docs, tables_dir). Its result is written
as Parquet and read back as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.llm import byte_bpe, language, mixing, near_duplicates, personal_data
from roadpulse.llm.common import documents, saved, tokenizer_file
from roadpulse.llm.queries import BYTE_RANKS, WEIGHTS, domain

# A text this unlike every known language is in none of them.
LEAST_LANGUAGE_SCORE = 0.3


def set_aside(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """The documents under neutral column names, and the new name of each, so that no
    column an operator adds can replace one of the table's own."""
    names = {c: f"own{i}" for i, c in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def restored(docs: DataFrame, names: dict[str, str]) -> DataFrame:
    return docs.select(*(F.col(new).alias(old) for old, new in names.items()))


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents without letters and those in no known language.

    Texts of under 100 characters have too few n-grams for a low score to tell.
    If no document names its language, none is known and all documents stay.
    """
    profiles = language.learn_profiles(docs)
    if not profiles:
        return docs
    rows, names = set_aside(docs)
    found = language.identify(rows, profiles, text=names["text"])
    short = F.length(names["text"]) < 100
    return restored(found.where((F.col("lang_pred") != language.UNKNOWN) & ((F.col("score") >= LEAST_LANGUAGE_SCORE) | short)), names)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the least id of each near-duplicate group.

    Of rows that share an id one stays; rows without an id stay unless their
    texts are equal. The texts are shuffled once, by id, for both steps.
    """
    dropped = near_duplicates.near_duplicates(docs).where("NOT kept AND doc_id IS NOT NULL").select("doc_id").distinct()
    rows, names = set_aside(docs)
    doc_id = names["doc_id"]
    unnamed = F.when(F.col(doc_id).isNull(), F.xxhash64(names["text"]))
    place = F.row_number().over(Window.partitionBy(doc_id, unnamed).orderBy(doc_id))
    left = rows.join(saved(dropped.withColumnRenamed("doc_id", doc_id), "near-duplicates"), doc_id, "left_anti")
    return restored(left.withColumn("place", place).where("place = 1"), names)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind."""
    return personal_data.redact(docs, personal_data.learn(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Chooses documents for half of all tokens by target weights, each at most once."""
    rows, names = set_aside(docs)
    path = {"domain": domain(names["source"]), "lang": F.col(names["lang"]), "source": F.col(names["source"])}
    return restored(mixing.mix(rows, path, share=0.5, max_epochs=1, weights=WEIGHTS, seed=1, doc_id=names["doc_id"],
                               tokens=mixing.estimated_tokens(names["text"])), names)


def encode_bytes(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Adds the token ids to train on."""
    return byte_bpe.encode_documents(docs, tokenizer_file(BYTE_RANKS))


STAGES = [("language", identify_language), ("near duplicates", drop_near_duplicates), ("personal data", redact_personal_data),
          ("source mix", mix_sources), ("token ids", encode_bytes)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
