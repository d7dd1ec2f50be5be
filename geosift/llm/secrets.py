"""Secrets in a corpus, told apart from examples by how many owners have them.

A credential that many owners share was copied from a manual; one that a single owner has looks
live. Candidates are found by pattern and compared by hash, over the whole corpus. Everything is
built from DataFrame functions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geosift.llm import tables


@dataclass(frozen=True)
class Kind:
    """A kind of candidate: its pattern, the group that holds the secret (0: the whole match), and
    the least characters of that group."""

    name: str
    pattern: str
    group: int = 0
    least: int = 1


KINDS = (
    Kind("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Kind("access", r"AKIA[A-Z0-9]{16,}"),
    Kind("hex", r"[0-9a-f]{24,}"),
    Kind("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Kind("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
BASE = ("assign", "access", "hex")


def matches(text: Column, kind: Kind, order: int) -> Column:
    """All matches of a kind in the text, with the characters between each and the one before."""
    pattern = F.lit(kind.pattern)
    found = F.arrays_zip(
        F.split(text, kind.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(kind.group)).alias("value"),
    )
    sized = F.transform(
        F.filter(found, lambda m: m["match"].isNotNull()),  # the text after the last match has none
        lambda m, i: F.struct(
            F.lit(order).alias("kind"),
            i.alias("place"),
            F.length(m["gap"]).alias("gap"),
            F.length(m["match"]).alias("length"),
            (F.length(m["value"]) >= kind.least).alias("valid"),
            F.sha2(m["value"], 256).alias("secret"),
        ),
    )
    return F.when(text.rlike(kind.pattern), sized).otherwise(F.array().cast("array<struct<kind:int,place:int,gap:int,length:int,valid:boolean,secret:string>>"))


def candidates(docs: DataFrame, key: str, text: str, owner: str, repository: str, kinds: tuple[Kind, ...]) -> tuple[DataFrame, DataFrame]:
    """The rows of `docs` without their text, and the candidates: `row`, `kind`, `start`, `end`
    (code points, end exclusive), `owner`, `repository`, `secret` (a hash).

    Found matches are stored once; both results read them from there. A null text has none."""
    found = F.concat(*[matches(F.coalesce(F.col(text), F.lit("")), kind, i) for i, kind in enumerate(kinds)])
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(key).alias("key"),
        F.col(owner).alias("owner"),
        F.col(repository).alias("repository"),
        found.alias("found"),
    )
    rows = tables.stored(rows, "secrets")
    each = rows.select("row", "owner", "repository", F.explode("found").alias("m")).select("row", "owner", "repository", "m.*")
    so_far = Window.partitionBy("row", "kind").orderBy("place")
    placed = each.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(so_far)).where("valid")
    start = (F.col("end") - F.col("length")).alias("start")
    return rows.select("row", "key"), placed.select("row", "kind", start, "end", "owner", "repository", "secret")


def ownership(found: DataFrame) -> DataFrame:
    """For each secret, how many `owners` and `repositories` have it.

    A repository belongs to its owner. Repeats are removed step by step, each time before the
    shuffle too, so a secret that is everywhere costs a row for each owner at most."""
    by_owner = found.select("secret", "owner", "repository").distinct().groupBy("secret", "owner").agg(F.count(F.lit(1)).alias("n"))
    return by_owner.groupBy("secret").agg(F.count(F.lit(1)).alias("owners"), F.sum("n").alias("repositories"))


def scan(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    owner: str = "source",
    repository: str = "doc_id",
    most_owners: int = 2,
    kinds: tuple[Kind, ...] = KINDS,
) -> DataFrame:
    """`key` and `secrets` for each row: kind, start, end, owners, repositories and live.

    A secret is `live` if at most `most_owners` owners have it; null owners count as one.
    Secrets are ordered by start, then by kind as listed. Rows without any have an empty list,
    and repeated rows each have their own."""
    rows, found = candidates(docs, key, text, owner, repository, kinds)
    counted = found.join(ownership(found), "secret")
    names = F.array(*[F.lit(k.name) for k in kinds])
    span = F.struct(
        "start",
        F.col("kind").alias("place"),
        F.element_at(names, F.col("kind") + 1).alias("kind"),
        "end",
        "owners",
        "repositories",
        (F.col("owners") <= most_owners).alias("live"),
    )
    by_row = counted.groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("secrets"))
    joined = rows.join(by_row, "row", "left")
    return joined.select("key", F.coalesce("secrets", F.array().cast(by_row.schema["secrets"].dataType)).alias("secrets"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and spans of the secrets in each document, and how many look live.

    A document names only its source: the source is the owner, each document a repository."""
    found = scan(tables.read(spark, data_dir, "documents").select("doc_id", "text", "source"))
    secrets = F.col("secrets")

    def number(test) -> Column:
        return F.size(F.filter(secrets, test)).cast("long")

    def of_kind(kind: str):
        return lambda s: s["kind"] == kind

    def joined(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    return found.select(
        F.col("key").alias("doc_id"),
        *[number(of_kind(k)).alias(f"n_{k}") for k in BASE],
        F.sha2(joined(F.filter(secrets, lambda s: s["kind"].isin(*BASE))), 256).alias("base_sha256"),
        joined(secrets).alias("spans"),
        number(lambda s: s["live"]).alias("n_live"),
        number(lambda s: ~s["live"]).alias("n_shared"),
    )
