"""Credentials in texts, told apart from copied examples by who else has them.

Three patterns find assignments of secrets, access keys and long hexadecimal
strings. Further long tokens are only candidates, and only if they look random:
with small and capital letters and digits that change places often, which paths,
web addresses and UUIDs don't do. The hashes of all of them are counted over the
whole corpus by distinct owners and repositories. A value that many owners have is
a widely copied example; one that stays with few looks live. Live candidates are
added to what the patterns found, and copied examples among the latter are marked. A value of a
single owner is live however often it is repeated; how many repositories have it
counts only if several owners share it.

Spans count characters, end exclusive. A text that is NULL or empty has none.
Values whose owner or repository is unknown count as one more owner or
repository. Repeated rows each get their spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercantile.sources.tables import materialize

ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{32,}"
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}"
#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "live")
MIN_ASSIGNED = 8
#: A value with more owners than these, or shared by several in more repositories, is a copied example.
MAX_OWNERS = 2
MAX_REPOSITORIES = 10

_SPAN = "struct<start:int,rank:int,end:int,value:string>"


def _matches(text: Column, pattern: str, rank: int, group: int = 0) -> Column:
    """All matches from left to right as structs of start, rank (of the kind), end and value."""
    found, values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    # What lies between the matches gives their places.
    parts = F.arrays_zip(F.slice(F.split(text, pattern, -1), 1, F.size(found)).alias("gap"), found.alias("hit"), values.alias("value"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["hit"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    none = F.array().cast(f"array<{_SPAN}>")
    spans = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda state: state["spans"])
    return F.when(F.regexp_like(text, F.lit(pattern)), spans).otherwise(none)


def _looks_random(value: Column) -> Column:
    """Whether a value has all three kinds of characters, in runs of 2.5 or fewer on average."""
    plain = F.regexp_replace(value, "[^a-zA-Z0-9]+", "")
    runs = F.length(F.regexp_replace(plain, "[a-z]+|[A-Z]+|[0-9]+", "."))
    return value.rlike("[0-9]") & value.rlike("[A-Z]") & value.rlike("[a-z]") & (runs * 5 >= F.length(plain) * 2)


def _candidates(text: Column) -> Column:
    return F.filter(_matches(text, CANDIDATE, 3), lambda s: _looks_random(s["value"]))


def find_credentials(
    docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", owner: str = "source", repository: str = "doc_id",
    max_owners: int = MAX_OWNERS, max_repositories: int = MAX_REPOSITORIES,
) -> DataFrame:
    """One row per document: doc_id, text_hash, found (by the patterns), live (added by ownership) and copied (examples among found).

    These are arrays of structs (start, rank, end, value), where rank is the place of the kind in ``KINDS``.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    read = docs.select(
        F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.col(owner).alias("owner"), F.col(repository).alias("repository"),
        F.filter(_matches(body, ASSIGNMENT, 0, 1), lambda s: F.length(s["value"]) >= MIN_ASSIGNED).alias("assign"),
        _matches(body, ACCESS_KEY, 1).alias("access"), _matches(body, HEX, 2).alias("hex"), _candidates(body).alias("candidates"),
    )
    spans = read.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "text_hash", "owner", "repository",
        F.sort_array(F.concat("assign", "access", "hex")).alias("found"), "candidates",
    )
    # Rows hold spans, not texts, and are read three times.
    spans = materialize(spans)
    apart = F.filter("candidates", lambda c: ~F.exists("found", lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"])))
    judged = spans.select("row", "owner", "repository", F.explode(F.concat("found", apart)).alias("span")).withColumn("key", F.sha2("span.value", 256))
    owners = judged.groupBy("key").agg(
        F.count_distinct(F.coalesce(F.col("owner").cast("string"), F.lit(""))).alias("owners"),
        F.count_distinct(F.coalesce(F.col("repository").cast("string"), F.lit(""))).alias("repositories"),
    )
    few = (F.col("owners") <= max_owners) & ((F.col("owners") == 1) | (F.col("repositories") <= max_repositories))
    added = F.col("span.rank") == KINDS.index("live")
    told = judged.join(owners.select("key", few.alias("few")), "key").where(added == F.col("few"))
    pick = lambda chosen: F.sort_array(F.collect_list(F.when(chosen, F.col("span"))))
    told = told.groupBy("row").agg(pick(added).alias("live"), pick(~added).alias("copied"))
    none = F.array().cast(f"array<{_SPAN}>")
    return spans.join(told, "row", "left").select("doc_id", "text_hash", "found", *[F.coalesce(c, none).alias(c) for c in ("live", "copied")])


def span_list(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas, ordered by start and kind."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    one = lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])
    return F.array_join(F.transform(F.sort_array(spans), one), ",")


def mask_credentials(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", mask: str = "[SECRET]", **options) -> DataFrame:
    """``docs`` with every credential replaced by ``mask``; all other texts and columns stay as they are."""
    found = find_credentials(docs, doc_id=doc_id, text=text, **options)
    found = found.select("doc_id", "text_hash", F.sort_array(F.concat("found", "live")).alias("spans"))
    found = found.where(F.size("spans") > 0).dropDuplicates(["doc_id", "text_hash"])
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))
    body = F.col("document")[text]
    both = rows.join(found, F.col("document")[doc_id].eqNullSafe(F.col("doc_id")) & (F.xxhash64(body) == F.col("text_hash")), "left")

    def cut(state: Column, span: Column) -> Column:
        gap = F.substring(body, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        piece = F.when(span["start"] >= state["at"], F.concat(gap, F.lit(mask))).otherwise("")
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["text"], piece).alias("text"))

    rest = lambda s: F.concat(s["text"], F.substring(body, s["at"] + 1, F.length(body)))
    masked = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), cut, rest)
    new = F.when(F.col("spans").isNotNull(), masked).otherwise(body)
    return both.select(*[(new if c == text else F.col("document")[c]).alias(c) for c in docs.columns])
