"""Corpus operators on hostile texts, clashing columns and odd tables; all of it made up."""

import os
import random
import sys
import time

import pytest
from pyspark.sql import functions as F

import edgetally.llm.components as components
import edgetally.llm.near_duplicates as near
from edgetally.llm.exact_duplicates import drop_exact_duplicates, mark_exact_duplicates
from edgetally.llm.language_id import drop_unidentified, fit_languages, predict_languages
from edgetally.llm.license_scan import CONTAINMENT_PERCENT, TEMPLATES, _template_words, scan_licenses
from edgetally.llm.near_duplicates import drop_near_duplicates
from edgetally.llm.packing import pack_documents
from edgetally.llm.piece_tokenizer import EncodingCache
from edgetally.llm.quality import common_words, score_quality
from edgetally.llm.secret_scan import find_secrets, redact_secrets
from edgetally.llm.warc import archive_round_trip, open_file_system
from tests.llm import plain

SSH_LINE = "AAAAC3NzaC1lZDI1NTE5AAAAIAABAgMEBQYHCAkKCwwNDg8QERITFBUWFxgZGhscHR4f\n"


@pytest.mark.parametrize("part", [
    "eyJ", "eyJ.", "eyJhIjp7", "a.eyJhbGciOiJIUzI1NiJ9.", SSH_LINE, SSH_LINE[:40] + "\n", "MIIBOgIBAAJBAKj34GkxFhD90vcNLYLInFEX6Ppy1tPf9Cnzj4p4WGeK\n",
    "MIQAAAAAAgEAAAAAAAAAAAAA\n", "b3BlbnNzaC1rZXktdjEAAAAABG5vbmU\n", "30", "secret: ", "AKIA", "\n",
])
def test_long_texts_are_scanned_in_linear_time(part):
    text = part * (1_000_000 // len(part))
    begun = time.perf_counter()
    find_secrets(text)
    assert time.perf_counter() - begun < 20


def test_tokens_behind_other_text():
    token = "eyJhbGciOiJIUzI1NiJ9.e30.c2ln"
    for before in ("", "x", "id_", "eyJ", "www.site.", "a.b."):
        found = [s for s in find_secrets(f"- {before}{token} -") if s[2] == "jwt"]
        assert found == [(2 + len(before), 2 + len(before) + len(token), "jwt")]
    assert len(find_secrets(SSH_LINE * 50)) == 50


def test_filters_keep_the_tables_own_columns(spark):
    text = lambda i: " ".join(f"{w}{i}" for w in ("alpha", "beta", "gamma", "delta", "omega", "kappa", "sigma"))
    columns = ("_id", "text_sha256", "_text_hash", "text_hash", "_normal", "_content_hash", "row", "id", "key", "kept", "keep_id")
    rows = [(i, text(i % 6), "en", *(f"{c}{i}" for c in columns)) for i in range(12)]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, lang string, {', '.join(f'`{c}` string' for c in columns)}")
    for stage in (drop_unidentified, drop_exact_duplicates, drop_near_duplicates, redact_secrets):
        kept = stage(docs)
        assert kept.columns == docs.columns
        assert set(map(tuple, kept.collect())) <= set(rows)
    assert drop_exact_duplicates(docs).count() == drop_near_duplicates(docs.filter("doc_id < 6")).count() == 6
    if "TOKENIZER_DIR" in os.environ:
        file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        assert pack_documents(docs, file).select("doc_id").distinct().count() == 12


@pytest.fixture
def low_skew_limits(spark):
    """Limits low enough for small tables to have hot partitions."""
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10000",
    }
    before = {name: spark.conf.get(name, None) for name in small}
    for name, value in small.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _is_split(df):
    return "skew=true" in df._jdf.queryExecution().executedPlan().toString()


def test_a_hot_text_is_split_over_tasks(spark, low_skew_limits):
    ids = spark.range(0, 60_000, numPartitions=12)
    docs = ids.select(F.col("id").alias("doc_id"), F.when(F.col("id") % 100 != 0, "hot").otherwise(F.col("id").cast("string")).alias("text"))
    marked = mark_exact_duplicates(docs)
    assert len([r for r in marked.collect() if r.group_size == 59_400]) == 59_400
    assert _is_split(marked)


def test_edges_of_a_hot_node_are_split_over_tasks(spark, low_skew_limits):
    ids = spark.range(1, 60_001, numPartitions=12)
    edges = ids.select(F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") - 1).alias("low"), F.col("id").alias("high"))
    step = components._large_star(edges)
    assert len(step.collect()) == 60_000
    assert _is_split(step)


def test_one_bucket_for_all_documents_loses_no_link(spark, monkeypatch):
    # Made-up texts: groups of similar ones, of which the bucket's oldest member knows only its own.
    rng, texts = random.Random(9), []
    for _ in range(40):
        words = [f"w{rng.randrange(10**6)}" for _ in range(60)]
        texts += [" ".join(words), " ".join([*words[:-4], "another", "end"]), " ".join(["new", *words[3:]])]
    rows = list(enumerate(rng.sample(texts, len(texts))))
    signatures = near.signatures
    monkeypatch.setattr(near, "signatures", lambda docs: signatures(docs).withColumn("bands", F.array(F.lit(7).cast("long"))))
    marked = near.mark_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    found = sorted((r.doc_id, r.n_shingles, r.component_id) for r in marked.collect())
    assert found == plain.near_duplicates(rows)
    assert len({component for _, _, component in found}) == 40


def test_frequent_words_are_learned_for_every_language(spark):
    # Made-up languages with frequent words of their own; a menu has none of them.
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    frequent = {lang: [f"{lang}{i}" for i in "abcd"] for lang in ("ka", "lo", "mi", "nu", "po")}
    prose = lambda lang: " ".join(word() if i % 4 else rng.choice(frequent[lang]) for i in range(200))
    rows = [(i * 10 + n, prose(lang), lang) for i in range(20) for n, lang in enumerate(frequent)]
    rows += [(1000, " ".join(word() for _ in range(200)), None), (1001, prose("po"), None), (1002, None, "po"), (1003, "", "zz")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {lang: set(frequent[lang]) <= set(words) for lang, words in common_words(docs).items() if lang != "zz"} == dict.fromkeys(frequent, True)
    assert {r.doc_id for r in score_quality(docs).collect() if not r.kept} == {1000, 1002, 1003}


def test_kept_encodings_are_bounded_by_bytes():
    cache, texts = EncodingCache(1 << 20), [f"word{i}" for i in range(50_000)]
    for text in texts:
        cache.keep(text, "1,2,3")
        cache.keep(text * 100, "1")
    held = {**cache.recent, **cache.older}
    assert texts[-1] in held and texts[0] not in held
    assert 1 << 18 < sum(sys.getsizeof(k) + sys.getsizeof(v) for k, v in held.items()) < 1 << 20


def test_only_letters_have_a_language(spark):
    labelled = spark.createDataFrame([("the quick fox", "en"), ("le renard vif", "fr")] * 5, "text string, lang string")
    odd = spark.createDataFrame([(1, "12 ½"), (2, "x² "), (3, "²³ Ⅷ"), (4, "é")], "doc_id long, text string")
    found = {r.doc_id: r.lang_pred == "und" for r in predict_languages(odd, fit_languages(labelled)).collect()}
    assert found == {1: True, 2: False, 3: True, 4: False}


def test_archives_of_odd_pages(spark):
    schema, html = "page_id long, url string, html string", "<p>" + "x" * 200
    assert archive_round_trip(spark.createDataFrame([], schema)).count() == 0
    pages = spark.createDataFrame([(None, None, html), (5, "u", html), (None, "u", "short"), (6, "u", html)], schema)
    found = sorted(((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in archive_round_trip(pages).collect()), key=str)
    assert found == [(5, 203, "response", None), (6, 203, "revisit", 5), (None, 203, "response", None), (None, 5, "response", None)]
    with pytest.raises(ValueError, match="can't be read back"):
        open_file_system("nowhere://folder")


def test_license_notices_of_each_family(spark):
    program = "This program is free software: you can redistribute it and/or modify it under the terms of the\nGNU{} General Public " \
              "License as published by\nthe Free Software Foundation, either version {} of the License, or any later version."
    texts = {
        program.format("", 3): "gpl-3", program.format(" Affero", 3): "agpl-3", program.format(" Lesser", 3): "lgpl-3",
        program.format("", 2): "gpl-2", "Licensed under the GNU Affero General Public License, version 3": "agpl-3",
        "# SPDX-License-Identifier: AGPL-3.0-or-later": "agpl-3", "// SPDX-License-Identifier: MIT": "mit",
        "/* SPDX-License-Identifier: BSD-3-Clause */": "bsd", "the license of the general public": "",
    }
    found = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r.labels for r in found.orderBy("doc_id").collect()] == list(texts.values())


def test_licenses_are_those_that_some_line_contains(spark):
    rng, rows = random.Random(3), []
    for label, notice in TEMPLATES:
        for dropped in range(4):
            words = notice.split()
            for _ in range(min(dropped, len(words) - 1)):
                words.pop(rng.randrange(len(words)))
            rows.append((len(rows), " ".join(words)))
    found = {r.doc_id: set(filter(None, r.labels.split(","))) for r in
             scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        held = {
            label for label, notice in TEMPLATES
            if 100 * len(_template_words(notice) & _template_words(text)) >= CONTAINMENT_PERCENT * len(_template_words(notice))
        }
        # A notice whose words another one explains better gives no label of its own.
        assert found[i] <= held and bool(found[i]) == bool(held), text
