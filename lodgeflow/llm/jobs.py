"""The corpus jobs, one function per job taking ``(spark, tables_dir)``.

Each reads a whole table, runs one operator of this package over it and returns
a digest of the full result: one row per document, page, vector or query.
"""

from __future__ import annotations

from datetime import UTC, datetime
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm import (
    bit_sliced,
    byte_bpe,
    chat_tree,
    credentials,
    neighbour_graph,
    packing,
    periodic_runs,
    personal_data,
    simhash,
    toxicity,
    url_reputation,
    warc,
)
from lodgeflow.llm.staging import read_table, tokenizer_file
from lodgeflow.session import new_run_dir


def encode_and_decode_documents(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Byte-level BPE ids of every document and the text they decode to, as digests."""
    ranks = byte_bpe.load_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir))
    bpe = byte_bpe.ByteBpe(ranks)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = byte_bpe.encode_documents(docs, bpe).drop("text")
    return byte_bpe.decode_documents(encoded, bpe).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def group_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle_words=4)
    return groups.select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def pack_corpus(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's ids packed into sequences of at most 4,096, one row per piece."""
    return packed_pieces(read_table(spark, tables_dir, "documents"), tokenizer_dir)


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    with open(tokenizer_file("word_bpe_49k.json", tokenizer_dir), encoding="utf-8") as file:
        tokenizer = packing.WordTokenizer(file.read())
    return packing.pack_documents(docs, tokenizer, end_id=2).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that has seen four fifths of the labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity_model(spark, docs, tables_dir)
    return toxicity.score_documents(docs, model, score="score").select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def toxicity_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> toxicity.Model:
    """A model of the labelled documents that are not held out for measuring it."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    return toxicity.train(docs.select("doc_id", "text").where(~_held_out()).join(labels, "doc_id"))


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def find_credentials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document, with what the corpus says about who holds them."""
    found = document_credentials(read_table(spark, tables_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in credentials.KINDS),
        F.sha2(credentials.span_list(F.col("base")), 256).alias("base_sha256"),
        credentials.span_list(F.array_sort(F.concat("base", "added"))).alias("spans"),
        F.size("live").alias("n_live"),
        "repositories",
    )


def document_credentials(docs: DataFrame) -> DataFrame:
    """Credentials of documents; a source owns one repository for each language it writes in."""
    repository = F.concat_ws("/", "source", "lang")
    return credentials.scan_documents(docs, repository=repository, owner=F.col("source"))


URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's verdict by rule, else by its host's labelled pages.

    The number in a page's path names the document it shows; that document's
    labels, low quality or toxic, are the page's outcome.
    """
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    labels = read_table(spark, tables_dir, "labels")
    host, path = url_reputation.url_parts(F.col("url"))
    shown = F.regexp_extract(path, r"/([0-9]{1,18})(?:[/.]|$)", 1)
    outcomes = (
        pages.select(host.alias("host"), shown.alias("shown"))
        .where("shown != ''")
        .select("host", F.col("shown").cast("long").alias("doc_id"))
        .join(labels, "doc_id")
        .select("host", F.greatest(1 - F.col("quality"), F.col("toxic")).alias("bad"))
    )
    return url_reputation.judge_urls(pages, outcomes, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "bad_share"
    )


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to WARC archives in the shared folder, and what those archives hold."""
    folder = new_run_dir(spark, "warc")
    if "://" not in folder and not folder.startswith("file:"):
        folder = f"file://{folder}"
    records = warc.plan_records(read_table(spark, tables_dir, "pages"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    archives = warc.write_archives(records, folder, date)
    return warc.read_archives(spark, archives, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors with the highest integer inner product for every fiftieth vector."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return bit_sliced.top_k(vectors, vectors.where("vec_id % 50 = 0"), count=5)


def group_similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every vector, among those with its label."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return neighbour_graph.near_duplicate_vectors(vectors, least_cosine=0.93).withColumn(
        "kept", F.col("vec_id") == F.col("component_id")
    )


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: exact spans, and those that the trees add."""
    found = personal_data.scan_documents(read_table(spark, tables_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in personal_data.KINDS),
        F.sha2(credentials.span_list(F.col("base")), 256).alias("base_sha256"),
        credentials.span_list(F.array_sort(F.concat("base", "added"))).alias("spans"),
    )


def summarize_runs(docs: DataFrame) -> DataFrame:
    """How every document repeats itself: its number of runs, the longest one, and digests of all runs and of the rest.

    Ties for the longest run go to the smallest start, then to the smallest
    period.  Documents without a run have nulls in its place.
    """
    found = periodic_runs.collapse_runs(docs.select("doc_id", "text"))
    first = F.array_min(
        F.transform("runs", lambda run: F.struct((-run["length"]).alias("rank"), run["start"], run["period"]))
    )
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    return found.select("doc_id", "runs", "collapsed", first.alias("longest"), lines.alias("lines")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        (-F.col("longest.rank")).alias("length"),
        F.col("longest.period").alias("period"),
        F.expr("longest.rank * -1000 div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("lines", lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def digest_conversations(conversations: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Conversations formatted as prefix trees, then read back: what each says and what of it is learned, as digests."""
    ranks = byte_bpe.load_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir))

    def add(state: tuple, role: str, text: str, learned: str, formatted: str) -> tuple:
        n_turns, turns, loss_chars, loss, formatted_chars = state
        turns, loss = turns.copy() if turns else sha256(), loss.copy() if loss else sha256()
        turns.update(f"{role}\n{text}\n".encode())
        loss.update(learned.encode())
        return n_turns + 1, turns, loss_chars + len(learned), loss, formatted_chars + len(formatted)

    def finish(state: tuple) -> tuple:
        n_turns, turns, loss_chars, loss, formatted_chars = state
        return n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), formatted_chars

    return chat_tree.fold_conversations(
        chat_tree.format_conversations(conversations, ranks),
        ranks,
        (0, None, 0, None, 0),
        add,
        finish,
        "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
