"""Tables that are stored on the way to a result."""

from barkit.llm import storage


def test_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield batch.select(["id"]).append_column("n_bytes", [batch.nbytes] * len(batch))

    before = {name: spark.conf.get(name, None) for name in storage.WRITING}
    texts = spark.range(0, 4000, 1, 1).selectExpr("id", "repeat('word ', 2000) AS text")
    rows = storage.stored(texts.mapInArrow(sizes, "id long, n_bytes long"), "batch-sizes").collect()
    assert sorted(r.id for r in rows) == list(range(4000))
    assert max(r.n_bytes for r in rows) < 5 << 20
    assert {name: spark.conf.get(name, None) for name in storage.WRITING} == before
