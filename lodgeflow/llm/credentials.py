"""Secrets in text, told apart by how widely the corpus copies them.

Three patterns find the base spans.  A broader one proposes further candidates,
long strings that mix letters and digits.  Every candidate value is counted over
the whole corpus by distinct repositories and owners: one that many owners hold
is an example that people copy, one that few hold looks like a live credential.
Everything here is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.staging import stage, whole_text

# Kinds in the order in which spans that start together are listed, with the
# pattern, the group that holds the value, and the fewest characters it may have.
KINDS: dict[str, tuple[str, int, int]] = {
    "assign": (
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}

# Candidates beyond the base patterns: 20 characters or more with a digit, an upper-case and a
# lower-case letter.
OWNED = "owned"
_CANDIDATE = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])(?=[a-z0-9_-]*[A-Z])(?=[A-Z0-9_-]*[a-z])[A-Za-z0-9_-]{20,}"

# Owners from which on a value counts as a widely copied example.
COPIED_OWNERS = 3

REDACTED = "[SECRET]"

# Matches whose places are summed up together; an array of all of a text's matches never grows one by one.
_BLOCK = 256

_SPAN = "struct<start:bigint,rank:int,kind:string,end:bigint,value:string>"


def pattern_spans(text: Column, kind: str, rank: int, pattern: str, group: int, least: int) -> Column:
    """Leftmost non-overlapping matches whose value is long enough, as an array of spans.

    Splitting at the pattern gives the text between its matches, so positions
    are running sums of lengths, in code points.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches
    gaps = F.split(text, pattern, -1)

    def length(item: Column) -> Column:
        return (F.char_length(item["gap"]) + F.char_length(item["match"])).cast("long")

    def add(done: Column, item: Column) -> Column:
        begin = done["at"] + F.char_length(item["gap"])
        end = begin + F.char_length(item["match"])
        span = F.struct(
            begin.alias("start"),
            F.lit(rank).alias("rank"),
            F.lit(kind).alias("kind"),
            end.alias("end"),
            item["value"].alias("value"),
        )
        spans = F.when(F.char_length(item["value"]) >= least, F.array_append(done["spans"], span))
        return F.struct(end.alias("at"), F.coalesce(spans, done["spans"]).alias("spans"))

    items = F.arrays_zip(
        F.slice(gaps, F.lit(1), F.size(matches)).alias("gap"), matches.alias("match"), values.alias("value")
    )
    blocks = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(matches) - 1) / _BLOCK).cast("int")),
        lambda number: F.slice(items, number * _BLOCK + 1, F.lit(_BLOCK)),
    )
    # Where each block starts in the text.
    starts = F.aggregate(
        blocks,
        F.array(F.lit(0).cast("long")),
        lambda known, block: F.array_append(
            known, F.element_at(known, -1) + F.aggregate(block, F.lit(0).cast("long"), lambda at, item: at + length(item))
        ),
    )
    none = F.array().cast(f"array<{_SPAN}>")
    found = F.flatten(
        F.zip_with(
            blocks,
            F.slice(starts, F.lit(1), F.size(blocks)),
            lambda block, at: F.aggregate(block, F.struct(at.alias("at"), none.alias("spans")), add, lambda done: done["spans"]),
        )
    )
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(f"array<{_SPAN}>"))


def scan_documents(
    docs: DataFrame, repository: Column, owner: Column, doc_id: str = "doc_id", text: str = "text",
    copied_owners: int = COPIED_OWNERS,
) -> DataFrame:
    """Secrets of every document: ``doc_id``, ``base`` and ``added`` spans, and ``live`` values.

    ``base`` holds all matches of the base patterns.  ``added`` holds further
    candidates that lie outside base spans and that fewer than ``copied_owners``
    owners have.  ``live`` lists the values, of either, that so few owners have.
    ``repositories`` gives the most repositories that share a value of the
    document.  A null text is empty and has no spans; a null owner or repository
    counts as one of its own.  Every row gets its own result, so ids may repeat
    or be null.
    """
    content = whole_text(text)
    kinds = [
        pattern_spans(content, kind, rank, *how) for rank, (kind, how) in enumerate(KINDS.items())
    ]
    others = pattern_spans(content, OWNED, len(KINDS), _CANDIDATE, 0, 20)
    found = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(doc_id).alias("doc_id"),
        F.coalesce(owner.cast("string"), F.lit("")).alias("owner"),
        F.coalesce(repository.cast("string"), F.lit("")).alias("repository"),
        F.array_sort(F.concat(*kinds)).alias("base"),
        others.alias("others"),
    )
    found = found.withColumn(
        "others",
        F.when(F.size("base") == 0, F.col("others")).otherwise(
            F.filter(
                "others",
                lambda other: ~F.exists("base", lambda b: (b["start"] < other["end"]) & (other["start"] < b["end"])),
            )
        ),
    )
    found = stage(found, "credential-candidates")
    candidates = found.select(
        "row", "owner", "repository", F.explode(F.concat("base", "others")).alias("span")
    ).select("*", F.sha2("span.value", 256).alias("hash"))
    # One row per value, owner and repository before anything is counted, however often it is copied.
    holders = candidates.groupBy("hash", "owner", "repository").agg(F.lit(1).alias("one"))
    by_owner = holders.groupBy("hash", "owner").agg(F.count("*").alias("repositories"))
    spread = by_owner.groupBy("hash").agg(
        F.count("*").alias("owners"), F.sum("repositories").alias("repositories")
    )
    judged = candidates.join(stage(spread, "credential-owners"), "hash")
    owned = F.col("owners") < copied_owners
    # A value ends where its match does.
    place = F.struct(
        (F.col("span.end") - F.char_length("span.value")).alias("start"), F.col("span.end").alias("end")
    )
    verdicts = judged.groupBy("row").agg(
        F.array_sort(F.collect_list(F.when(owned & (F.col("span.kind") == OWNED), F.col("span")))).alias("added"),
        F.array_sort(F.collect_set(F.when(owned, F.col("span.value")))).alias("live"),
        F.array_sort(F.collect_set(F.when(owned, place))).alias("live_places"),
        F.max("repositories").alias("repositories"),
    )
    return found.select("row", "doc_id", "base").join(verdicts, "row", "left").select(
        "doc_id",
        "base",
        F.coalesce("added", F.array().cast(f"array<{_SPAN}>")).alias("added"),
        F.coalesce("live", F.array().cast("array<string>")).alias("live"),
        F.coalesce("live_places", F.array().cast("array<struct<start:bigint,end:bigint>>")).alias("live_places"),
        F.coalesce("repositories", F.lit(0)).alias("repositories"),
    )


def redact(text: Column, places: Column) -> Column:
    """``text`` with what stands at the given places, in ascending order, masked; overlapping ones are masked together."""

    def mask(done: Column, place: Column) -> Column:
        between = F.substring(text, (done["at"] + 1).cast("int"), (place["start"] - done["at"]).cast("int"))
        masked = F.when(place["start"] >= done["at"], F.concat(done["text"], between, F.lit(REDACTED))).otherwise(done["text"])
        return F.struct(F.greatest(done["at"], place["end"]).alias("at"), masked.alias("text"))

    return F.aggregate(
        places,
        F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("text")),
        mask,
        lambda done: F.concat(done["text"], F.substring(text, (done["at"] + 1).cast("int"), F.lit(2**31 - 1))),
    )


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
