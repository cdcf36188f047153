"""Secrets in documents, judged by who else holds them.

Patterns find candidates.  Across the whole corpus, the hash of each candidate
is counted by distinct repositories and owners.  A value that many owners or
repositories hold is an example copied from documentation; one that few hold
looks like a live credential.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm.common import let, saved, text_of
from stockpulse.sources.tables import read_table

#: Kinds of secrets in order: name, pattern, the group that holds the secret, and the secret's least length.
BASE_KINDS = [
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]
#: Long tokens of letters and digits count only outside the other kinds, and only while few owners hold them.
OPAQUE = ("opaque", r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{24,}", 0, 24)
KIND_NAMES = [kind[0] for kind in (*BASE_KINDS, OPAQUE)]
MAX_OWNERS = 2  # a secret with more owners is a copied example
MAX_REPOSITORIES = 50  # so is one in more repositories, even if one owner holds them all
MASK = "[secret]"


def _matches(text: Column, number: int, pattern: str, group: int, least: int) -> Column:
    """Leftmost matches that do not overlap: start, kind, end, where the secret starts, and its hash.

    Splitting the text at the matches gives the lengths between them, and so
    their positions in code points.
    """
    empty = F.array().cast("array<struct<start:int,kind:int,end:int,secret_start:int,secret:string>>")

    def locate(parts: Column) -> Column:
        def add(state: Column, i: Column) -> Column:
            start = state["at"] + F.length(F.get(parts["gaps"], i))
            end = start + F.length(F.get(parts["found"], i))
            secret = F.get(parts["secrets"], i)
            span = F.struct(start.alias("start"), F.lit(number).alias("kind"), end.alias("end"),
                            (end - F.length(secret)).alias("secret_start"), F.sha2(secret, 256).alias("secret"))
            spans = F.when(F.length(secret) >= least, F.array_append(state["spans"], span)).otherwise(state["spans"])
            return F.struct(end.alias("at"), spans.alias("spans"))

        return F.aggregate(F.sequence(F.lit(0), F.size(parts["found"]) - 1),
                           F.struct(F.lit(0).alias("at"), empty.alias("spans")), add, lambda state: state["spans"])

    parts = F.struct(F.split(text, pattern, -1).alias("gaps"),
                     F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
                     F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("secrets"))
    shortest = pattern.replace("[0-9a-f]+", "[0-9a-f]{32}")  # prose is full of single hexadecimal letters
    return F.when(text.rlike(shortest), let(parts, locate)).otherwise(empty)


def candidate_spans(text: Column) -> Column:
    """All candidates of a text, opaque tokens only where no other kind overlaps them."""
    base = F.concat(*[_matches(text, i, *kind[1:]) for i, kind in enumerate(BASE_KINDS)])
    opaque = _matches(text, len(BASE_KINDS), *OPAQUE[1:])
    return let(base, lambda known: F.concat(known, F.filter(opaque, lambda o: ~F.exists(
        known, lambda b: (b["start"] < o["end"]) & (o["start"] < b["end"])))))


def ownership(candidates: DataFrame) -> DataFrame:
    """For each secret's hash the number of distinct repositories and owners that hold it.

    ``candidates`` has ``secret, repository, owner``.  Equal triples are
    combined before the shuffle, so a secret in a third of all documents is
    no large group.  A null repository or owner is not counted.
    """
    return candidates.groupBy("secret").agg(F.count_distinct("repository").alias("n_repositories"),
                                            F.count_distinct("owner").alias("n_owners"))


def with_secrets(docs: DataFrame, text_col: str = "text", repository_col: str = "doc_id", owner_col: str = "source",
                 max_owners: int = MAX_OWNERS, max_repositories: int = MAX_REPOSITORIES) -> DataFrame:
    """Every row of ``docs`` with ``secrets``, an array ordered by start, then kind.

    Each secret has ``kind, start, end`` (code points, end exclusive),
    ``secret_start``, ``n_repositories``, ``n_owners`` and ``live``: at most
    ``max_owners`` owners and ``max_repositories`` repositories hold it.  Opaque tokens are listed only if live.
    Null and empty texts have none; repeated rows stay repeated; a column
    named ``secrets`` is replaced.

    What a text holds is found once per distinct text and joined back by the
    text's SHA-256.
    """
    kept = [c for c in docs.columns if c != "secrets"]
    key = F.sha2(text_of(text_col), 256).alias("text_key")
    found = docs.select(key, F.col(repository_col).alias("repository"), F.col(owner_col).alias("owner"),
                        candidate_spans(text_of(text_col)).alias("spans")).where(F.size("spans") > 0)
    found = saved(found, "secret-candidates")
    owners = ownership(found.select(F.explode("spans.secret").alias("secret"), "repository", "owner"))
    live = (F.col("n_owners") <= max_owners) & (F.col("n_repositories") <= max_repositories)
    kinds = F.array(*[F.lit(name) for name in KIND_NAMES])
    secrets = found.dropDuplicates(["text_key"]).select("text_key", F.explode("spans").alias("span")) \
        .select("text_key", "span.*").join(owners, "secret") \
        .where(live | (F.col("kind") < len(BASE_KINDS))) \
        .groupBy("text_key").agg(F.sort_array(F.collect_list(F.struct(
            "start", F.col("kind").alias("order"), kinds[F.col("kind")].alias("kind"), "end", "secret_start",
            "n_repositories", "n_owners", live.alias("live")))).alias("secrets"))
    none = F.array().cast(secrets.schema["secrets"].dataType)
    return docs.select(*kept, key).join(secrets, "text_key", "left") \
        .select(*kept, F.coalesce("secrets", none).alias("secrets"))


def masked(text: Column, secrets: Column, mask: str = MASK) -> Column:
    """The text with each live secret replaced by ``mask``; the words around it stay."""
    def hide(state: Column, secret: Column) -> Column:
        fresh = secret["secret_start"] >= state["at"]
        between = text.substr(state["at"] + 1, secret["secret_start"] - state["at"])
        return F.struct(F.greatest(state["at"], secret["end"]).alias("at"),
                        F.when(fresh, F.concat(state["done"], between, F.lit(mask))).otherwise(state["done"]).alias("done"))

    live = F.array_sort(F.transform(F.filter(secrets, lambda s: s["live"]), lambda s: F.struct(
        s["secret_start"].alias("secret_start"), s["end"].alias("end"))))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))
    return F.when(F.size(live) == 0, text).otherwise(F.aggregate(
        live, start, hide, lambda state: F.concat(state["done"], text.substr(state["at"] + 1, F.length(text)))))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds secrets, by kind, and how many of them look live."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")

    def listed(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(name: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")

    base = F.filter("secrets", lambda s: s["order"] < len(BASE_KINDS))
    return with_secrets(docs).select(
        "doc_id", *[of_kind(kind[0]) for kind in BASE_KINDS], F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"), F.size(F.filter("secrets", lambda s: s["live"])).alias("n_live"))
