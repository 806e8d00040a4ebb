"""Manifests grown block by block, against trees built level by level in memory; rows are made up."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from lodgeflow.llm import merkle


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and the siblings on every leaf's way to it."""
    siblings = [[] for _ in leaves]
    level = [(leaf, [at]) for at, leaf in enumerate(leaves)]
    while len(level) > 1:
        pairs = [level[at : at + 2] for at in range(0, len(level), 2)]
        for pair in pairs:
            for (_, below), (other, _) in zip(pair, pair[::-1]):
                for at in below:
                    siblings[at] += [other] if len(pair) == 2 else []
        level = [(digest(*(root for root, _ in pair)), [at for _, below in pair for at in below]) for pair in pairs]
    return level[0][0], siblings


@pytest.mark.parametrize("block_levels", [1, 2, 12])
def test_roots_and_proofs(spark, block_levels):
    rows = [(n, lang, f"text {n}") for lang, size in {None: 1, "": 7, "de": 13, "é": 16, "en": 3}.items() for n in range(size)]
    rows += [(None, "de", None), (None, "de", None), (2, "de", "text 2")]  # missing ids and repeated rows
    table = spark.createDataFrame([(*row, "clash", "clash") for row in rows], "doc_id long, lang string, text string, root string, place string")
    leaves = table.withColumn("leaf", merkle.leaf_digest([F.col("doc_id"), F.col("text")]))
    manifest = merkle.fold_witnesses(merkle.build_manifest(leaves.repartition(5), block_levels=block_levels)).collect()

    by_lang = defaultdict(list)
    for n, lang, text in rows:
        parts = ("-" if part is None else f"{len(str(part).encode())}:{part}" for part in (n, text))
        by_lang[lang].append((-1 if n is None else n, digest(*parts)))
    langs = sorted(by_lang, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: tree([leaf for _, leaf in sorted(by_lang[lang])]) for lang in langs}
    root, tops = tree([trees[lang][0] for lang in langs])
    want = [
        (lang, leaf, trees[lang][0], root, digest(*below, *above))
        for lang, above in zip(langs, tops)
        for (_, leaf), below in zip(sorted(by_lang[lang]), trees[lang][1])
    ]
    assert sorted(map(str, want)) == sorted(str((r["lang"], r["leaf"], r["subroot"], r["root"], r["proof_sha256"])) for r in manifest)
    assert {r["folded_root"] for r in manifest} == {root} and {r["place"] for r in manifest} == {"clash"}


def test_a_changed_row_leads_elsewhere(spark):
    rows = spark.range(40).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    manifest = merkle.build_manifest(rows, block_levels=3)
    changed = manifest.withColumn("leaf", F.when(F.col("doc_id") != 7, F.col("leaf")).otherwise(F.sha2(F.lit("other"), 256)))
    assert [r["doc_id"] for r in merkle.fold_witnesses(changed).where("folded_root != root").collect()] == [7]
    missing = merkle.fold_witnesses(manifest.withColumn("leaf", F.lit(None).cast("string")))
    assert missing.where("folded_root IS NULL AND proof_sha256 IS NULL").count() == 40


def test_an_empty_table_has_no_manifest(spark):
    rows = spark.createDataFrame([], "doc_id long, lang string, leaf string")
    assert merkle.build_manifest(rows).count() == 0
