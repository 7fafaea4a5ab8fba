import zlib

import numpy as np

from costline.llm.sharding import jump, sharded_documents, write_shards


def plain_jump(key, shards):
    reached, ahead = 0, 0
    while ahead < shards:
        reached = ahead
        key = (key * 2862933555777941757 + 1) % 2**64
        ahead = int((reached + 1) * (2**31 / ((key >> 33) + 1)))
    return reached


def test_jumps():
    keys = np.random.default_rng(3).integers(0, 1 << 64, 3000, np.uint64, endpoint=False)
    before = np.zeros(len(keys), int)
    for shards in range(1, 40):
        found = jump(keys, shards)
        assert found.tolist() == [plain_jump(int(k), shards) for k in keys]
        moved = found != before
        assert (found[moved] == shards - 1).all()  # only into the new shard
        assert abs(moved.mean() - (shards > 1) / shards) < 0.04
        before = found


def test_rows_keep_their_columns_and_get_slots(spark, odd_texts):
    rows = [(i, t, "clash", "x") for i, t in enumerate(odd_texts)] + [(None, "a", "c", "y")] * 3 + [(7, "b", "c", "z")] * 400
    docs = spark.createDataFrame(rows, "id long, text string, Shard string, slot string").repartition(6)
    got = write_shards(docs, 3, "id").collect()
    assert sorted(str((r.id, r.text)) for r in got) == sorted(str(r[:2]) for r in rows)
    for shard in range(3):
        slots = [r.slot for r in got if r.shard == shard]
        assert sorted(slots) == list(range(len(slots)))
    assert len({r.shard for r in got if r.id is None}) == len({r.shard for r in got if r.id == 7}) == 1
    assert write_shards(docs.limit(0), 3, "id").count() == 0


def test_query(spark, sf_small):
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    got = sharded_documents(spark, sf_small).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in got} == {i: (len(t) + 1, zlib.crc32(t)) for i, t in texts.items()}
    assert len(got) == len(texts)
    assert all(r.grown_shard in (r.shard, 8) for r in got)
    assert {r.shard for r in got} == set(range(8))

