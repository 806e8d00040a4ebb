"""Personal data in text: exact patterns, and candidates judged by boosted trees.

Exact patterns with their checks find the base spans.  Looser generators propose
every run of digit groups that could be a phone, card or IP number, and every
address-like run, each with its own kind and overlapping ones included.  Boosted
trees learn from the format and the words around a candidate whether it is
personal data.  Positive examples are confirmed by an exact pattern, negative
ones ruled out by their format or surroundings; the others have no label, and
only they can be added.  A kind's threshold is the lowest at which held-out
examples are precise enough.  Of the candidates above it that overlap, those
covering the most text are added.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.staging import stage, whole_text

# Kinds in the order in which spans that start together are listed.
KINDS = ("email", "ip", "card", "phone")

# An e-mail address is a run of these characters, then an at sign and a domain.
_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match can only start where a run of digits does, which saves long numbers from being read again from each digit.
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

_ADDRESS_LIKE = re.compile(r"[^\s@<>(),;]{1,64}@[^\s@<>(),;]{2,255}")
_NUMBER_RUN = re.compile(r"[0-9]+(?:[\x20().-]{1,3}[0-9]+)*")
_GROUP = re.compile(r"[0-9]+")

# What a run of digit groups has to look like to be proposed as a kind.
_PHONE_FORM = re.compile(r"(\+?[0-9]{1,3}[\x20.-]?)?(\([0-9]{1,5}\)[\x20.-]{0,2})?[0-9]+([\x20.-]{1,3}[0-9]+)*")
_PHONE_LEAD = re.compile(r"\+?\(?$")
_CARD_FORM = re.compile(r"[0-9]+([\x20-][0-9]+)*")
_IP_FORM = re.compile(r"[0-9]{1,3}(\.[0-9]{1,3}){3}")

# Dates, decimal fractions, and numbers that a sign or word beside them gives another meaning.
_OTHER_FORM = re.compile(r"(19|20)[0-9]{2}([.\x20-])[0-9]{1,2}\2[0-9]{1,2}([\x20-].*)?|[0-9]{1,2}([.\x20-])[0-9]{1,2}\4(19|20)[0-9]{2}|[0-9]+\.[0-9]+")
_OTHER_BEFORE = re.compile(r"(\b(version|isbn|issn|order|invoice)\b\W*|[\w$€£#/]|[0-9][,:])$", re.IGNORECASE)
_OTHER_AFTER = re.compile(r"\w|\x20?[%$€£]|[,:/][0-9]")

# Words near a candidate that tell what it is.
_CUES = ("mail", "phone", "tel", "call", "card", "pay", "ip", "server", "contact")
_CONTEXT = 24

MAX_TRAINING_ROWS = 20_000
LEAST_PRECISION = 0.95
_BINS = 200

_FOUND = (
    "row long, doc_id long, base array<struct<start:long,rank:int,kind:string,end:long>>, "
    "candidates array<struct<start:long,end:long,kind:string,label:double,features:array<double>>>"
)

_SPAN = pa.struct([("start", pa.int64()), ("rank", pa.int32()), ("kind", pa.string()), ("end", pa.int64())])


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _is_octet(digits: str) -> bool:
    value = digits.lstrip("0")
    return len(value) <= 3 and int(value or 0) <= 255


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, read back from each at sign to where the run before it or the last address ends."""
    done, sign = 0, text.find("@")
    while sign >= 0:
        start = sign
        while start > done and text[start - 1] in _LOCAL_PART:
            start -= 1
        match = _DOMAIN.match(text, sign) if start < sign else None
        if match:
            done = match.end()
            yield start, done
        sign = text.find("@", max(done, sign + 1))


def base_spans(text: str) -> list[tuple[int, int, str, int]]:
    """Spans that an exact pattern and its check find, as (start, rank, kind, end)."""
    found = [(start, 0, "email", end) for start, end in _emails(text)] if "@" in text else []
    for match in _IP.finditer(text):
        if all(map(_is_octet, match[0].split("."))):
            found.append((match.start(), 1, "ip", match.end()))
    for match in _CARD.finditer(text):
        digits = _digits(match[0]) if 14 <= len(match[0]) <= 40 else ""
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((match.start(), 2, "card", match.end()))
    for match in _PHONE.finditer(text):
        if 10 <= len(_digits(match[0])) <= 15:
            found.append((match.start(), 3, "phone", match.end()))
    return sorted(found)


def features(text: str, start: int, end: int, kind: str, context_end: int | None = None) -> list[float]:
    """Format of a candidate and words before it; nothing of the exact patterns or of what rules candidates out."""
    item = text[start:end].lstrip("+")
    before = start if context_end is None else context_end
    groups = [len(group) for group in _GROUP.findall(item)] or [0]
    near = text[max(0, before - _CONTEXT) : before].lower()
    return [
        float(KINDS.index(kind)),
        float(len(item)),
        float(sum(groups)),
        float(len(groups)),
        float(max(groups)),
        float(min(groups)),
        float(groups[-1]),
        float(item.count(".")),
        float(item.count("-") + item.count(" ")),
        float(len(item.rpartition(".")[2])),
        *(float(cue in near) for cue in _CUES),
    ]


def proposals(text: str) -> Iterator[tuple[int, int, str]]:
    """Every run that could be personal data, as (start, end, kind); those of numbers in order of their first digit."""
    if "@" in text:
        for match in _ADDRESS_LIKE.finditer(text):
            start, end = match.span()
            while not text[start].isalnum() and text[start] != "@":
                start += 1
            while not text[end - 1].isalnum() and text[end - 1] != "@":
                end -= 1
            if text[start] != "@" and text[end - 1] != "@":
                yield start, end, "email"
    for run in _NUMBER_RUN.finditer(text):
        if run.end() - run.start() < 7:
            continue
        groups = [match.span() for match in _GROUP.finditer(text, *run.span())]
        for first, (start, _) in enumerate(groups):
            digits = 0
            for count, (begin, end) in enumerate(groups[first : first + 19], 1):
                digits += end - begin
                if digits > 19:
                    break
                if digits < 4:
                    continue
                if count == 4 and _IP_FORM.fullmatch(text, start, end) and all(int(part) <= 255 for part in text[start:end].split(".")):
                    yield start, end, "ip"
                if digits >= 14 and _CARD_FORM.fullmatch(text, start, end) and passes_luhn(_digits(text[start:end])):
                    yield start, end, "card"
                if 7 <= digits <= 15 and 2 * count <= digits + 2:  # one-digit groups are a country code or trunk prefix
                    lead = _PHONE_LEAD.search(text, max(0, start - 2), start)[0]
                    opened = start - len(lead) if text.find(")", start, end) > 0 else start - lead.endswith("+")
                    if _PHONE_FORM.fullmatch(text, opened, end):
                        yield opened, end, "phone"


def _ruled_out(text: str, start: int, end: int, kind: str) -> bool:
    """Whether format or surroundings show that a candidate is something else."""
    if kind == "email":
        return "." not in text[start:end].rpartition("@")[2]
    return bool(
        (kind == "phone" and (_OTHER_FORM.fullmatch(text, start, end) or _IP_FORM.fullmatch(text, start, end)))
        or _OTHER_BEFORE.search(text[max(0, start - _CONTEXT) : start])
        or _OTHER_AFTER.match(text, end)
    )


def candidates(text: str, base: list[tuple[int, int, str, int]]) -> list[tuple]:
    """Every proposal as (start, end, kind, label, features); the label is null where nothing tells.

    An ending of a confirmed phone number is the same number as written nearer
    to it, without country or area code, and so a positive example too.  All else
    that overlaps a confirmed span is a wrong reading of it.
    """
    found, at, numbers = [], 0, False
    for start, end, kind in proposals(text):
        if kind != "email" and not numbers:
            at, numbers = 0, True
        while at < len(base) and base[at][3] <= start:
            at += 1
        label, context_end, near = None, None, at
        while near < len(base) and base[near][0] < end:
            begin, _, base_kind, stop = base[near]
            near += 1
            if stop <= start:
                continue
            same = kind == "email" or end == stop and (start == begin or kind == "phone" and start > begin)
            if kind == base_kind and same:
                label, context_end = 1.0, begin
                break
            label = 0.0
        if label is None and _ruled_out(text, start, end, kind):
            label = 0.0
        found.append((start, end, kind, label, features(text, start, end, kind, context_end)))
    return found


def best_spans(spans: list[tuple[int, int, float]]) -> list[int]:
    """Positions of the spans (start, end, probability) that cover most text without overlap; if equal, the likelier ones."""
    order = sorted(range(len(spans)), key=lambda n: spans[n][1])
    ends = [spans[n][1] for n in order]
    best: list[tuple[int, float]] = [(0, 0.0)]
    taken: list[int | None] = [None]
    for place, n in enumerate(order):
        start, end, probability = spans[n]
        before = bisect_right(ends, start, 0, place)
        value = (best[before][0] + end - start, best[before][1] + probability)
        better = value > best[-1]
        best.append(value if better else best[-1])
        taken.append(before if better else None)
    chosen, place = [], len(order)
    while place:
        if taken[place] is None:
            place -= 1
        else:
            chosen.append(order[place - 1])
            place = taken[place]
    return chosen[::-1]


def scan_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``base`` and ``added`` spans of every document; a null text is empty.

    Without examples of both classes to learn from, nothing is added.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        candidate = pa.struct(
            [
                ("start", pa.int64()),
                ("end", pa.int64()),
                ("kind", pa.string()),
                ("label", pa.float64()),
                ("features", pa.list_(pa.float64())),
            ]
        )
        for batch in batches:
            texts = batch.column(2).to_pylist()
            base = [base_spans(item) for item in texts]
            more = [candidates(item, spans) for item, spans in zip(texts, base)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array([[dict(zip(_SPAN.names, x)) for x in spans] for spans in base], pa.list_(_SPAN)),
                    pa.array([[dict(zip(candidate.names, x)) for x in items] for items in more], pa.list_(candidate)),
                ],
                ["row", "doc_id", "base", "candidates"],
            )

    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(doc_id).cast("long").alias("doc_id"), whole_text(text).alias("text")
    )
    found = stage(texts.mapInArrow(scan, _FOUND), "personal-data")
    proposed = found.select("row", F.explode("candidates").alias("c")).select(
        "row",
        "c.*",
        F.pmod(F.xxhash64("row", "c.start", "c.end", "c.kind"), F.lit(1 << 20)).alias("bucket"),
        array_to_vector("c.features").alias("vector"),
    )
    examples = proposed.where("label IS NOT NULL")
    counts = {row["label"]: row["count"] for row in examples.groupBy("label").count().collect()}
    if len(counts) < 2:
        return found.select("doc_id", "base", F.slice("base", 1, 0).alias("added"))
    share = int((1 << 20) * min(1.0, MAX_TRAINING_ROWS / sum(counts.values())))
    trees = GBTClassifier(featuresCol="vector", labelCol="label", maxIter=10, maxDepth=4, seed=1)
    trained_on = (F.col("bucket") < share) & (F.col("bucket") % 5 != 0)
    model = trees.fit(stage(examples.where(trained_on), "pii-training"))

    def judged(some: DataFrame) -> DataFrame:
        return model.transform(some).withColumn("probability", vector_to_array("probability")[1])

    @F.arrow_udf("array<struct<start:long,rank:int,kind:string,end:long>>")
    def best(column: pa.Array) -> pa.Array:
        return pa.array(map(_without_overlaps, column.to_pylist()), pa.list_(_SPAN), size=len(column))

    thresholds = calibrated_thresholds(judged(examples.where(~trained_on)))
    accepted = F.lit(False)
    for kind, threshold in thresholds.items():
        accepted |= (F.col("kind") == kind) & (F.col("probability") >= threshold)
    span = F.struct("start", "end", "kind", "probability")
    likely = judged(proposed.where("label IS NULL")).where(accepted).groupBy("row").agg(F.collect_list(span).alias("likely"))
    return found.select("row", "doc_id", "base").join(likely, "row", "left").select(
        "doc_id", "base", best("likely").alias("added")
    )


def _without_overlaps(likely: list[dict] | None) -> list[dict]:
    """The best of a document's likely candidates, as spans in order."""
    spans = sorted(likely or [], key=lambda x: (x["start"], x["end"], x["kind"]))
    best = best_spans([(x["start"], x["end"], x["probability"]) for x in spans])
    return [{"start": x["start"], "rank": KINDS.index(x["kind"]), "kind": x["kind"], "end": x["end"]} for x in map(spans.__getitem__, best)]


def calibrated_thresholds(held_out: DataFrame, least_precision: float = LEAST_PRECISION) -> dict[str, float]:
    """The lowest probability of each kind from which on enough held-out examples are positive."""
    bins = held_out.groupBy("kind", F.floor(F.col("probability") * _BINS).alias("bin")).agg(
        F.count("*").alias("rows"), F.sum("label").alias("positive")
    )
    thresholds: dict[str, float] = {}
    totals: dict[str, list[float]] = {}
    for row in bins.orderBy(F.desc("bin")).collect():  # at most _BINS + 1 rows a kind
        total = totals.setdefault(row["kind"], [0, 0])
        total[0] += row["rows"]
        total[1] += row["positive"]
        if total[1] >= least_precision * total[0]:
            thresholds[row["kind"]] = row["bin"] / _BINS
    return thresholds
