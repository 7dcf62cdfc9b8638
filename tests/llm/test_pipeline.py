import os

import corpus_pipeline
from barkit.sources.tables import shared_dir
from tests.llm import texts


def test_all_stages_run_and_keep_clean_documents(spark, scratch_dir):
    clean = [(i, texts.prose(200 + i, 150), "en", "s", 1, 7, "x", "y") for i in range(40)]
    poor = [(100 + i, "buy # now $ " * 60, "en", "s", 1, 7, "x", "y") for i in range(20)]
    copy = [(300, clean[0][1], "en", "s", 1, 7, "x", "y")]
    texts.table(spark, clean + poor + copy + texts.rows()[:13]).write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    labels = [(r[0], 1, 0) for r in clean[:20]] + [(r[0], 0, 0) for r in poor[:12]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(os.path.join(scratch_dir, "labels.parquet"))
    before = set(os.listdir(shared_dir(spark))) if os.path.exists(shared_dir(spark)) else set()
    packed = {r.doc_id for r in corpus_pipeline.run(spark, scratch_dir).select("doc_id").distinct().collect()}
    assert packed >= {r[0] for r in clean} and not packed & {r[0] for r in poor + copy}
    # the stages' results stay, the tables on the way to them do not
    left = {name.rsplit("-", 1)[0] for name in set(os.listdir(shared_dir(spark))) - before}
    assert left == {f"corpus-{name.replace(' ', '-')}" for name, _ in corpus_pipeline.STAGES}
