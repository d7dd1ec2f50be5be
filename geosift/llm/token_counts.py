"""Token counts of texts, kept in a table so that no text is encoded twice.

Each text is known by a digest of its normalised content, each tokenizer by a digest of its file.
Texts are looked up in the table of counts. Only different texts without a count there are encoded,
and their counts are added to it."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geosift.llm import tables
from geosift.llm.batches import steps
from geosift.llm.tokenizer_files import TokenizerFile, default_encoder, keeps_spaces, tokenizer_file
from geosift.operators.candidates import block_join

COUNTS = "digest string, n_tokens long, tokenizer string"


def known_counts(spark: SparkSession, cache: str, tokenizer: TokenizerFile) -> DataFrame:
    """`digest` and `n_tokens` of the texts that the table at `cache` has for this tokenizer.

    The table has a folder for each tokenizer. Two jobs that ran at once may both have added a
    text, with the same count."""
    try:
        stored = spark.read.schema(COUNTS).parquet(cache)
    except AnalysisException:  # no table yet
        stored = spark.createDataFrame([], COUNTS)
    return stored.where(F.col("tokenizer") == tokenizer.version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def normalised(text: Column, tokenizer: TokenizerFile) -> Column:
    """The text in a form that all texts with the same tokens by its spaces share; null is empty."""
    filled = F.coalesce(text.cast("string"), F.lit(""))
    return F.translate(filled, "▁", " ") if keeps_spaces(tokenizer) else filled


def encoded(texts: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """`digest` and `n_tokens` for rows of `digest` and `text`."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = default_encoder(tokenizer)
        for batch in batches:
            for part in steps(batch):
                sizes = [len(encode(text.as_py())) for text in part.column("text")]
                yield pa.RecordBatch.from_arrays([part.column("digest"), pa.array(sizes, pa.int64())], ["digest", "n_tokens"])

    return texts.select("digest", "text").mapInArrow(count, "digest string, n_tokens long")


def counted(docs: DataFrame, tokenizer: TokenizerFile, cache: str, keep: list[str], text: str = "text") -> DataFrame:
    """`row` (the columns `keep`), `n_bytes` (UTF-8) and `n_tokens` for each row of `docs`.

    A null text counts as empty and has no tokens. Repeated rows each have their count, an empty
    table gives none. `cache` is the path of the table of counts, which later runs can share.

    Of equal texts only one moves: the one with the smallest hash of its `keep` columns. So a text
    that a third of all rows have is neither encoded often nor gathered in one task."""
    content = normalised(F.col(f"`{text}`"), tokenizer)
    row = F.struct(*[F.col(f"`{c}`") for c in keep])
    n_bytes = F.octet_length(F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))).cast("long")
    texts = docs.select(row.alias("row"), F.sha2(content, 256).alias("digest"), F.xxhash64(row).alias("place"), content.alias("text"), n_bytes.alias("n_bytes"))
    rows = tables.stored(texts.drop("text"), "text-digests")

    missing = rows.groupBy("digest").agg(F.min("place").alias("place")).join(known_counts(docs.sparkSession, cache, tokenizer), "digest", "left_anti")
    chosen = texts.join(missing, ["digest", "place"], "left_semi").select("digest", "place", "text").dropDuplicates(["digest", "place"])
    new = encoded(chosen, tokenizer).withColumn("tokenizer", F.lit(tokenizer.version))
    new.write.mode("append").partitionBy("tokenizer").parquet(cache)
    return block_join(rows, known_counts(docs.sparkSession, cache, tokenizer), "digest", "place").select("row", "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, data_dir: str, cache: str | None = None, limit: int = 4096) -> DataFrame:
    """Tokens of each document, and whether it is over the `limit` of a training sequence.

    Without `cache` the run starts a table of its own, so its cost does not depend on earlier runs."""
    docs = tables.read(spark, data_dir, "documents").select("doc_id", "text")
    found = counted(docs, tokenizer_file("piece_bpe_32k.model"), cache or tables.new_folder(spark, "token-counts"), ["doc_id"])
    return found.select("row.doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
