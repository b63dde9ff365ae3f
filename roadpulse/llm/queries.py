"""The text jobs, each over a whole table of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm import (byte_bpe, fertility, language, mixing, near_duplicates, personal_data, pseudo_likelihood,
                           quality, search, token_counts, vector_codes, web_archive)
from roadpulse.llm.common import documents, tokenizer_file
from roadpulse.session import run_folder

PIECES, BYTE_RANKS = "piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken"

# The domains of the sources; sources not listed belong to "web".
DOMAINS = {"reference": ["src1", "src2", "src3"], "books": ["src4", "src5", "src6"], "news": ["src7", "src8", "src9"]}
# Target weights of branches among their siblings, by path; 1 where absent.
WEIGHTS = {("web",): 4.0, ("reference",): 2.0, ("books",): 2.0, ("news",): 1.0, ("web", "en"): 2.0}


def domain(source: str = "source") -> Column:
    known = [F.when(F.col(source).isin(names), F.lit(name)) for name, names in DOMAINS.items()]
    return F.coalesce(*known, F.lit("web"))


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Masked pseudo-likelihood of every document under a network trained on all of them."""
    docs = documents(spark, tables_dir)
    return pseudo_likelihood.score(docs, pseudo_likelihood.learn(docs), keep=["doc_id"])


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of the ids, chosen by hash, teaches nothing."""
    docs = documents(spark, tables_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    profiles = language.learn_profiles(docs.where(~held_out))
    found = language.identify(docs, profiles, keep=["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often training reads each chosen document, for a mix of half the tokens."""
    docs = documents(spark, tables_dir).select("doc_id", "text", "lang", "source")
    chosen = mixing.mix(docs, {"domain": domain(), "lang": F.col("lang"), "source": F.col("source")}, share=0.5,
                        max_epochs=4, weights=WEIGHTS, seed=1)
    return chosen.drop("text")


def tokenizer_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdict on every document from repetition and tokenizer fertility."""
    return fertility.judge(documents(spark, tables_dir), tokenizer_file(PIECES), keep=["doc_id"])


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 4,096."""
    return token_counts.count_tokens(documents(spark, tables_dir), tokenizer_file(PIECES), keep=["doc_id"])


def related_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents nearest by BM25 to every fiftieth document."""
    docs = documents(spark, tables_dir)
    return search.search(docs, docs.where("doc_id % 50 = 0"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE encoding and of its decoding."""
    return byte_bpe.round_trip_digests(documents(spark, tables_dir), tokenizer_file(BYTE_RANKS), keep=["doc_id"])


def grades(labels: DataFrame) -> DataFrame:
    """Ratings as grades: 0 toxic, 1 of low quality, 2 good."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 1, 2)
                         .when(F.col("quality") == 0, 1).alias("grade"))


def document_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade of every document, and whether it is selected as not toxic."""
    docs = documents(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    return quality.grade_documents(docs, quality.learn(docs, grades(labels)), keep=["doc_id"])


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by two-word shingles."""
    return near_duplicates.near_duplicates(documents(spark, tables_dir), length=2)


def private_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts, and all spans as kind:start:end."""
    docs = documents(spark, tables_dir)
    found = personal_data.detect(docs, personal_data.learn(docs), keep=["doc_id"])
    spans = F.arrays_zip(F.col("pii_kinds").alias("kind"), F.col("pii_starts").alias("start"), F.col("pii_ends").alias("end"))

    def count(kind: str) -> Column:
        return F.size(F.filter("pii_kinds", lambda k: k == kind)).cast("long").alias(f"n_{kind}")

    def joined(chosen: Column) -> Column:
        return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter(spans, lambda s: s["kind"].isin(list(personal_data.KINDS[:4])))
    return found.select("doc_id", *map(count, personal_data.KINDS[:4]), F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(spans).alias("spans"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all web pages to archives, equal ones once, and returns what the archives hold."""
    folder = f"{run_folder(spark, 'web-archive')}/records"
    web_archive.write_archives(spark.read.parquet(f"{tables_dir.rstrip('/')}/pages.parquet"), folder)
    return web_archive.read_archives(spark, folder).withColumns(
        {c: F.col(c).cast("long") for c in ("page_id", "refers_to")})


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable vector's code, with its error and that of its label."""
    return vector_codes.compress(spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet"))
