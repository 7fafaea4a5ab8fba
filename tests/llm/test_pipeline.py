import corpus_pipeline


def test_stages_keep_clean_documents(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    left = {r.doc_id for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, sf_small)
        assert out.columns == docs.columns, name
        kept = [r.doc_id for r in out.collect()]
        assert len(kept) == len(set(kept)) and set(kept) <= left and len(kept) > 0.8 * len(left), name
    packed = corpus_pipeline.run(spark, sf_small)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} < left


def test_stages_take_odd_rows(spark, odd_texts, sf_small):
    rows = [(i, t, "en", "s", 1) for i, t in enumerate(odd_texts)] + [(None, None, None, None, None)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for some in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            assert stage(spark, some, sf_small).count() >= 0


def test_decisions_hold_for_rows_not_ids(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").where("n_chars > 500")
    clean = docs.orderBy("doc_id").limit(2).collect()
    leaked = spark.read.parquet(f"{sf_small}/benchmark.parquet").first().text
    # Rows made up for the test: clean ones without an id or with a repeated one, beside rows to be dropped.
    rows = [(None, clean[0].text), (None, clean[0].text), (7, clean[1].text), (7, clean[1].text), (None, None), (7, "123"), (None, leaked)]
    odd = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in rows], docs.schema)
    texts = lambda frame: sorted(r.text or "" for r in frame.collect())
    stages = dict(corpus_pipeline.STAGES)
    model = docs.where("doc_id is not null").union(odd)
    known = stages["language ID"](spark, model, sf_small).where("doc_id is null or doc_id = 7 and source = 's'")
    assert texts(known) == sorted([clean[0].text] * 2 + [clean[1].text] * 2 + [leaked])
    assert texts(stages["near-duplicates"](spark, odd.where("text is not null"), sf_small)) == sorted(
        [clean[0].text, clean[1].text, "123", leaked])
    assert leaked not in texts(left := stages["benchmark decontamination"](spark, odd, sf_small)) and left.count() == 6
