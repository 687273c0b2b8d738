"""The whole pipeline on tables with nulls and a column that clashes."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from eventtally.llm import jobs
from eventtally.sources.tables import table_path


def test_pipeline_on_odd_tables(spark, data_root, tmp_path):
    folder, data = os.path.join(data_root, "odd"), str(tmp_path)
    docs = jobs.read(spark, folder, "documents").withColumn("size_class", F.lit("kept"))
    docs.write.parquet(table_path(data, "documents"))
    for name in ("labels", "benchmark"):
        jobs.read(spark, folder, name).write.parquet(table_path(data, name))
    rows = corpus_pipeline.run(spark, data).collect()
    assert rows and {r.size_class for r in rows} == {"kept"}
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
