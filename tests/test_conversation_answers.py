"""Training files and answers to conversation turns."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tessera.operators import profile
from tessera.plans import conversations as C


def test_training_files_are_whole_documents(spark, tmp_path):
    # made-up records with line breaks, quotes, Unicode and nulls
    records = [{"Context": "", "Question": 'a "b"\n\\c', "Answer": "é – 東京\r\n"}, {"Context": None, "Question": None, "Answer": ""}]
    folder = tmp_path / "train"
    folder.mkdir()
    (folder / "7.json").write_text(json.dumps(records, indent=2), encoding="utf-8")
    (folder / "8.json").write_text(json.dumps(records[:1], ensure_ascii=False), encoding="utf-8")
    (folder / "9.json").write_text("[]")
    (folder / "cut.json").write_text(json.dumps(records, indent=2)[:-30])
    (folder / "blank.json").write_text("\n")
    (folder / "empty.json").write_text("")
    loaded, unreadable = C.load_training_files(spark, str(folder), str(tmp_path / "out"))
    want = [(7, 0, *records[0].values()), (7, 1, *records[1].values()), (8, 0, *records[0].values())]
    assert sorted(map(tuple, loaded.collect()), key=lambda r: r[:2]) == want
    assert sorted(r.file for r in unreadable.collect()) == ["blank.json", "cut.json"]


def test_every_distinct_user_turn_has_an_answer(spark, tiny):
    got = C.answer_conversation_turns(spark, tiny)
    assert got.count() == C.conversations(spark, tiny).where(F.col("role") == "user").count()


def test_quantiles_with_one_value_in_half_the_rows(spark):
    rows = spark.range(10_001).select(F.lit("a").alias("column_name"), F.when(F.col("id") % 2 == 0, 7.0).otherwise(F.col("id") / 100).alias("v"))
    values = sorted(r.v for r in rows.collect())
    got = profile.exact_quantiles(rows.repartition(6), [0.0, 0.1, 0.5, 0.93, 1.0]).first()
    assert [got[f"q{i}"] for i in range(5)] == [values[0], values[1000], values[5000], values[9300], values[-1]]
